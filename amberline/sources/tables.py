"""Input tables and their declared schemas. Timestamps are UTC instants."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from amberline.sinks.files import Folder

_SERIES_COLUMNS = {
    "metric": "string",
    "entity_id": "string",
    "api_name": "string",
    "ts": "timestamp",
    "value": "double",
    "fetched_at": "timestamp",
}

COLUMNS = {
    "requests": {
        "request_id": "bigint",
        "ts": "timestamp",
        "entity_id": "string",
        "latency_us": "bigint",
        "is_error": "boolean",
        "received_at": "timestamp",
    },
    "entities": {"entity_id": "string", "api_name": "string"},
    "zones": {"zone_id": "string", "entity_id": "string"},
    "minute_series": _SERIES_COLUMNS,
    "daily_series": _SERIES_COLUMNS,
    "metric_exports": {
        "export_id": "bigint",
        "fetched_at": "timestamp",
        "zone_id": "string",
        "metric": "string",
        "resolution": "string",
        "http_status": "int",
        "body": "string",
    },
    "export_scopes": {
        "export_id": "bigint",
        "metric": "string",
        "resolution": "string",
        "entity_id": "string",
        "range_start": "timestamp",
        "range_end": "timestamp",
    },
    "report_specs": {
        "spec_id": "bigint",
        "start_local": "string",
        "end_local": "string",
        "tz": "string",
        "zone_id": "string",
        "series_cap": "int",
    },
}


def table_schema(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS[name].items())


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    For single-table jobs, ``data_dir`` may also be the table's own ``.parquet`` path.
    """
    location = str(data_dir).rstrip("/")
    return location if location.endswith(".parquet") else f"{location}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Raises ``ValueError`` if a column is missing. Spark would fill it with nulls, which looks like a day of no traffic.
    """
    path = table_path(data_dir, name)
    actual_cols = spark.read.parquet(path).columns
    missing_cols = [column for column in COLUMNS[name] if column not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"Table {name} at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return spark.read.schema(table_schema(name)).parquet(path).select(*COLUMNS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists."""
    return Folder(spark, table_path(data_dir, name)).exists()


def tables_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a hash that changes whenever a file in these tables is added, removed or rewritten."""
    folders = [Folder(spark, table_path(data_dir, name)) for name in names]
    return hashlib.sha256(
        repr([(folder.uri, sorted(folder.walk())) for folder in folders]).encode()
    ).hexdigest()
