"""Lightweight metadata operations on any Hadoop file system configured in Spark."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """File metadata: relative path, URL as reported by Spark scans, size in bytes and modification time in ms."""

    name: str
    url: str
    size: int
    modified: int


class Folder:
    """A directory on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def path(self, *names: str) -> str:
        """Return the fully qualified path of an entry in this directory."""
        return posixpath.join(self.uri, *names)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._resolve("")).isFile()

    def walk(self, name: str = "") -> Iterator[StoredFile]:
        """Recursively yield all files, including empty and hidden ones. A file path yields only that file."""
        for status in self._fs.listStatus(self._resolve(name)):
            path = status.getPath()
            child = posixpath.join(name, path.getName())
            if status.isDirectory():
                yield from self.walk(child)
            else:
                url = self._hadoop_path(path.toString()).toUri().toString()
                yield StoredFile(
                    child, url, status.getLen(), status.getModificationTime()
                )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def make_until_exit(self) -> None:
        """Create this directory, which must not exist, and register it for deletion on application exit."""
        self._make_new()
        self._fs.deleteOnExit(self._resolve(""))

    @contextmanager
    def made_for_block(self) -> Iterator[str]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        self._make_new()
        try:
            yield self.uri
        finally:
            self._fs.delete(self._resolve(""), True)

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(
                f"Could not rename {self.path(source)} to {self.path(target)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        parent, filename = posixpath.split(name)
        temp_name = posixpath.join(parent, f".{filename}.{uuid.uuid4().hex}.partial")
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _make_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.uri)
        self.make()

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
