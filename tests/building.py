"""Helpers for building small test inputs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql import DataFrame, SparkSession

from amberline.operators import sizing, skew
from amberline.sinks.files import Folder
from amberline.sources.exports import EXPORT_HEADERS
from amberline.sources.tables import COLUMNS
from tests.comparison import table_to_rows

HEADER = ",".join(EXPORT_HEADERS.values())

# Local midnight of 2024-09-08 in the default time zone. All test timestamps are naive UTC.
MIDNIGHT = datetime(2024, 9, 7, 17)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, days: int = 0) -> datetime:
    return MIDNIGHT + timedelta(days=days, minutes=minutes)


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame. ``schema`` is an input table name or a DDL string such as ``a int, b string``."""
    columns = COLUMNS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(directory: Path, **rows: Sequence[Sequence]) -> str:
    for name, columns in COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def collect_rows(df: DataFrame) -> list[tuple]:
    return table_to_rows(df.toArrow())


def read_csv_lines(directory: str | Path) -> list[str]:
    """Return the header followed by the data rows of every CSV file in a directory, in file name order."""
    lines_per_file = [
        file.read_text().splitlines()
        for file in sorted(Path(str(directory).removeprefix("file:")).glob("*.csv"))
    ]
    return lines_per_file[0][:1] + [
        line for file_lines in lines_per_file for line in file_lines[1:]
    ]


def make_request_rows(*requests: Sequence) -> list[tuple]:
    """Build request rows from (ts, entity_id, latency_us, is_error) tuples, with no ingestion delay."""
    return [
        (request_id, *request, request[0] or MIDNIGHT)
        for request_id, request in enumerate(requests)
    ]


def minutes(
    entity_id: str, values: Mapping[float, float | None], metric: str = "avg"
) -> list[tuple]:
    """Build minute series rows from a mapping of minutes after midnight to latency in milliseconds."""
    return [
        (
            metric,
            entity_id,
            f"/{entity_id}",
            at(minute),
            None if millis is None else millis * 1000.0,
            at(days=9),
        )
        for minute, millis in values.items()
    ]


def exports(resolution: str, **lines: Sequence[str]) -> list[tuple]:
    """Build one successful export per metric from CSV lines of entity id, API name, timestamp and value."""
    return [
        (
            export_id,
            MIDNIGHT,
            "main",
            metric,
            resolution,
            200,
            "\n".join([HEADER, *(f"m,{line}" for line in body)]),
        )
        for export_id, (metric, body) in enumerate(lines.items())
    ]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_for_huge_data(spark: SparkSession) -> Iterator[None]:
    """Force large-scale plans on small data: treat inputs as large and groups as skewed, and disable auto-broadcast."""
    overrides = {
        skew.HOT_GROUP_ROWS_SETTING: "25",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "FULL_SPLIT_BYTES", 0)
        yield


@contextmanager
def stopped_at_publication(number: int) -> Iterator[None]:
    """Fail the n-th manifest write, leaving its data files written but uncommitted, and expect the block to raise."""
    original_write_text = Folder.write_text
    commit_counter = count(1)

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if name.endswith("_manifest.json") and next(commit_counter) == number:
            raise OSError("power cut")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "write_text", failing_write_text)
        yield


@contextmanager
def calls_to_jvm(spark: SparkSession) -> Iterator[list[str]]:
    """Record the Py4J method calls that this process makes inside the block. Each is a round trip to the JVM."""
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def recording_send_command(command: str, *args, **kwargs):
        if command.startswith(CALL_COMMAND_NAME):
            calls.append(command)
        return original_send_command(command, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(client, "send_command", recording_send_command)
        yield calls
