"""Versioned output directories with atomic commits.

Spark's overwrite mode deletes the old output before the new one is complete, so an interrupted job loses
both. Here every write goes to a hidden staging directory, which is renamed to ``version=N`` and committed by
adding its ``_manifest.json``. Readers use the highest committed version, searching forward from the one named
in ``_latest``. Concurrent writers to the same directory are not supported.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from amberline.sinks.files import Folder

_PREFIX = "version="
_MANIFEST = "_manifest.json"
_LATEST_HINT_FILE = "_latest"


@dataclass(frozen=True)
class Version:
    """A single write: its final directory name, the current path of its files, and its manifest."""

    name: str
    path: str
    manifest: dict[str, Any] = field(default_factory=dict)


class VersionedFolder(Folder):
    """A directory of numbered versions, where the latest committed version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.spark = spark
        self._made: set[str] = set()

    def version_names(self) -> list[str]:
        """List all version directory names, oldest first."""
        return [name for name in self.children() if name.startswith(_PREFIX)]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in reversed(self._recent_names()):
            if self.exists(f"{name}/{_MANIFEST}"):
                return Version(name, self.path(name), self.manifest_of(name))
        return None

    def manifest_of(self, name: str) -> dict[str, Any]:
        """Read the manifest of a committed version."""
        return json.loads(self.read_text(f"{name}/{_MANIFEST}"))

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.uri}")
        return version

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a staged version to write into, and commit it unless the block raises."""
        existing_names = self._recent_names()
        staging_name = f".draft-{uuid.uuid4().hex}"
        staged = Version(
            _next_version_name(existing_names[-1] if existing_names else "0"),
            self.path(staging_name),
        )
        yield staged
        self.make(staging_name)
        self.rename(staging_name, staged.name)
        self.write_text(
            f"{staged.name}/{_MANIFEST}", json.dumps(staged.manifest, indent=1)
        )
        self._made.add(staged.name)
        hint_stream = self._fs.create(self._resolve(_LATEST_HINT_FILE), True)
        try:
            hint_stream.write(staged.name.encode())
        finally:
            hint_stream.close()

    def discard_own_versions(self, retained: Collection[str]) -> None:
        """Delete the versions committed by this instance, except ``retained``. Other versions are never deleted."""
        for name in self._made.difference(retained):
            self._fs.delete(self._resolve(name), True)
            self._made.remove(name)

    def _recent_names(self) -> list[str]:
        """List versions from the ``_latest`` hint on. It only avoids a listing and may be missing, corrupt or stale."""
        try:
            names = (
                [self.read_text(_LATEST_HINT_FILE)]
                if self.exists(_LATEST_HINT_FILE)
                else []
            )
        except Py4JJavaError:
            names = []
        if not (
            names
            and names[0].startswith(_PREFIX)
            and self.exists(f"{names[0]}/{_MANIFEST}")
        ):
            return self.version_names()
        while self.exists(_next_version_name(names[-1])):
            names.append(_next_version_name(names[-1]))
        return names


def _next_version_name(name: str) -> str:
    return f"{_PREFIX}{int(name.removeprefix(_PREFIX)) + 1:09d}"
