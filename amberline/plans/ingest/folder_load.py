"""Incrementally sync a series table with a folder of saved export responses."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    sort_array,
    substring_index,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.times import local_day
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sinks.table import Table, distinct_days
from amberline.sources.export_files import list_export_files, read_export_lines
from amberline.sources.exports import (
    EXPORT_HEADERS,
    LINE_REJECT_REASONS,
    parse_exports,
    split_rejects,
)

# Change detection: a file is treated as unchanged if these columns match its ledger entry.
_FILE_STATE_COLUMNS = ["export_id", "size", "fetched_at"]
_COUNT_COLUMNS = ["stored", "rejected", "endpoints"]
_LEDGER_COLUMNS = (
    "file_name",
    "resolution",
    "metric",
    "status",
    *_COUNT_COLUMNS,
    "first_ts",
    "last_ts",
    "max_value",
)


class FolderTables(NamedTuple):
    """Loaded records, rejects with their reasons, and a ledger with one row per file. All have a ``path`` column."""

    series: Table
    quarantine: Table
    ledger: Table


def sync_folder(
    spark: SparkSession, folder: str, output_dir: str, tz: str = TIME_ZONE
) -> FolderTables:
    """Load a folder's new and modified files, and delete the stale records of modified and removed files.

    Unchanged files are not read, and only day partitions with deleted records are rewritten. The ledger is
    committed last, and an interrupted run's writes to the other tables are rolled back first.
    """
    series = Table(spark, f"{output_dir}/series", ["resolution", "day"])
    quarantine, ledger = (
        Table(spark, f"{output_dir}/{name}", []) for name in ("quarantine", "ledger")
    )
    series.roll_back(ledger.progress.get("series"))
    quarantine.roll_back(ledger.progress.get("quarantine"))

    current_files = list_export_files(spark, folder)
    pending_files = (
        materialize(current_files.join(ledger.read(), _FILE_STATE_COLUMNS, "left_anti"))
        if ledger.exists
        else current_files
    )
    columns = "export_id", "path", "metric", "resolution", *EXPORT_HEADERS
    records, rejects = split_rejects(
        parse_exports(read_export_lines(pending_files, folder)), *columns
    )
    records = records.withColumn("day", local_day("ts", tz))
    entries = _build_ledger_entries(pending_files, records, rejects)
    stale_days = []
    has_stale_rejects = False

    if ledger.exists:
        stale_entries = materialize(
            ledger.read().join(current_files, _FILE_STATE_COLUMNS, "left_anti")
        )

        def drop_stale_rows(df: DataFrame) -> DataFrame:
            return skew_aware_join(
                df, stale_entries.select("export_id"), ["export_id"], "left_anti"
            )

        stale_days = distinct_days(stale_entries.select(explode("days").alias("day")))
        has_stale_rejects = not stale_entries.filter(
            (col("status") != "loaded") | (col("rejected") > 0)
        ).isEmpty()
        records = records.unionByName(drop_stale_rows(series.read(stale_days)))
        entries = entries.unionByName(drop_stale_rows(ledger.read()))
        if has_stale_rejects:
            rejects = rejects.unionByName(drop_stale_rows(quarantine.read()))

    series.replace(records, stale_days)
    (quarantine.overwrite if has_stale_rejects else quarantine.append)(
        rejects.filter(col("reason") != "no_data")
    )
    ledger.overwrite(
        entries, {"series": series.version, "quarantine": quarantine.version}
    )
    return FolderTables(series, quarantine, ledger)


def export_folder_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Sync a series table with a folder of saved responses, and return the ledger entry for every file.

    ``data_dir`` is the folder to sync. A file's ``status`` is either ``loaded`` or the reason it was rejected.
    """
    tables = sync_folder(
        spark, data_dir, output_dir or scratch_dir(spark, "exports"), tz
    )
    return tables.ledger.read().select(*_LEDGER_COLUMNS)


def _build_ledger_entries(
    files: DataFrame, records: DataFrame, rejects: DataFrame
) -> DataFrame:
    record_stats = records.groupBy("export_id").agg(
        count("*").alias("stored"),
        count_distinct("entity_id").alias("endpoints"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("value").alias("max_value"),
    )
    export_days = (
        records.select("export_id", "day")
        .distinct()
        .groupBy("export_id")
        .agg(collect_list("day").alias("days"))
    )
    is_line_reject = col("reason").isin(*LINE_REJECT_REASONS)
    reject_stats = rejects.groupBy("export_id").agg(
        count_if(is_line_reject).alias("rejected"),
        F.max(when(~is_line_reject, nullif("reason", lit("no_data")))).alias("status"),
    )
    entries = files.withColumn("file_name", substring_index("path", "/", -1))
    for summary in (
        record_stats,
        export_days.withColumn("days", sort_array("days")),
        reject_stats,
    ):
        entries = entries.join(summary, "export_id", "left")
    return (
        entries.fillna(0, _COUNT_COLUMNS)
        .fillna("loaded", "status")
        .select(*_FILE_STATE_COLUMNS, "path", *_LEDGER_COLUMNS, "days")
    )
