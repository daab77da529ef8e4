"""Validate fetched exports and load them into series tables."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.times import local_day
from amberline.operators.points import POINT_KEY, normalize_series
from amberline.plans.ingest.folder_load import sync_folder
from amberline.plans.ingest.loads import pending_loads
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sinks.table import Table
from amberline.sources.export_files import (
    export_folder,
    list_export_files,
    read_export_lines,
    read_exports,
    save_bodies,
)
from amberline.sources.exports import (
    EXPORT_HEADERS,
    LINE_REJECT_REASONS,
    export_key,
    fetch_succeeded,
    parse_exports,
    split_rejects,
)
from amberline.sources.tables import has_table, read_table

_SERIES_COLUMNS = ("export_id", "metric", "resolution", *EXPORT_HEADERS)
_POINT_COLUMNS = ("metric", "entity_id", "api_name", "ts", "value", "fetched_at")


def audit_exports(exports: DataFrame) -> DataFrame:
    """Return a verdict for each export, with counts of its rejected, missing-value and valid lines."""
    key_cols = export_key(exports)
    problem = col("problem")
    is_line_reject = problem.isin(*LINE_REJECT_REASONS)
    verdict = coalesce(
        F.max(when(is_line_reject, "damaged").otherwise(problem)), lit("ok")
    )
    # Pre-aggregate by problem so the per-line work uses a hash aggregate, which max() on strings would prevent.
    line_counts = (
        parse_exports(exports)
        .groupBy(*key_cols, "problem", isnull("value").alias("blank"))
        .count()
    )
    conditions = {
        **{name: problem == name for name in LINE_REJECT_REASONS},
        "missing_values": problem.isNull() & col("blank"),
        "good_values": problem.isNull() & ~col("blank"),
    }
    return line_counts.groupBy(*key_cols).agg(
        verdict.alias("verdict"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )


def load_exports(exports: DataFrame, output_dir: str, tz: str = TIME_ZONE) -> Table:
    """Write new exports to landing files, then append valid records to ``series`` and rejects to ``quarantine``.

    Each load writes and reads only its own landing folder. The ``ledger`` table tracks loaded export IDs and is
    committed last, so an interrupted load's writes to the other two tables are rolled back on the next run.
    """
    spark = exports.sparkSession
    series = Table(spark, f"{output_dir}/series", ["resolution", "day"])
    quarantine, ledger = (
        Table(spark, f"{output_dir}/{name}", []) for name in ("quarantine", "ledger")
    )
    series.roll_back(ledger.progress.get("series"))
    quarantine.roll_back(ledger.progress.get("quarantine"))
    if ledger.exists:
        new_ids = materialize(
            exports.select("export_id").join(ledger.read(), "export_id", "left_anti")
        )
        if new_ids.isEmpty():
            return series
        exports = exports.join(new_ids, "export_id", "left_semi")

    landing_dir = f"{output_dir}/landing/load-{uuid.uuid4().hex}"
    succeeded = exports.filter(fetch_succeeded())
    save_bodies(
        succeeded, format_string("%s/%d.csv", export_folder(), "export_id"), landing_dir
    )
    export_id = regexp_extract("path", r"(-?\d+)\.csv$", 1).cast("bigint")
    files = (
        list_export_files(spark, landing_dir)
        .withColumn("export_id", export_id)
        .drop("fetched_at")
    )
    # Force a sort-merge join: both sides have a row per export, so neither should be broadcast, however well it compresses.
    landed_files = materialize(
        files.join(
            succeeded.select("export_id", "fetched_at").hint("merge"), "export_id"
        )
    )
    parsed = parse_exports(read_export_lines(landed_files, landing_dir))
    records, rejects = split_rejects(parsed, *_SERIES_COLUMNS, "fetched_at")
    failed = exports.filter(~fetch_succeeded()).select(
        "export_id", col("body").alias("text")
    )
    quarantine.append(
        rejects.unionByName(
            failed.withColumn("reason", lit("failed")), allowMissingColumns=True
        )
    )
    series.append(records.withColumn("day", local_day("ts", tz)))
    ledger.append(
        exports.select("export_id"),
        {"series": series.version, "quarantine": quarantine.version},
    )
    return series


def merge_archive(target: Table, archive: DataFrame, tz: str = TIME_ZONE) -> None:
    """Upsert newly archived fetches into the stored points. Archive rows win ties on ``fetched_at``."""

    def keep_latest(df: DataFrame) -> DataFrame:
        precedence = "fetched_at", (col("change") == "loaded").alias("is_archived")
        latest = F.max(
            struct(*precedence, "api_name", "value", "change", "changed_in")
        ).alias("latest")
        points = df.groupBy(*POINT_KEY, "day").agg(latest).select("*", "latest.*")
        return points.select(*_POINT_COLUMNS, "change", "changed_in", "day")

    if loads := pending_loads(archive, "fetched_at", target):
        updates = normalize_series(
            reduce(DataFrame.union, (load.rows for load in loads))
        )
        progress = {
            key: row_count for load in loads for key, row_count in load.progress.items()
        }
        target.merge(_with_storage_columns(updates, tz), keep_latest, progress)


def merge_records(target: Table, records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Upsert export records into the stored points, and return all points with the ``action`` taken on each.

    A record replaces a stored point only if it was fetched strictly later. Records for the same point are
    deduplicated by latest fetch, then highest export ID, value and name. Each stored row tracks which merge
    last changed it and how, so a no-op merge leaves every row unchanged.
    """
    merge_id = target.progress.get("merges", 0) + 1
    is_stored = isnull("export_id")

    def resolve_conflicts(df: DataFrame) -> DataFrame:
        precedence = [
            "fetched_at",
            is_stored.alias("stays"),
            "export_id",
            "value",
            "api_name",
        ]
        deduplicated = df.groupBy(*POINT_KEY, "day").agg(
            F.max(struct(*precedence, "change", "changed_in")).alias("winner"),
            bool_or(is_stored).alias("existed"),
        )
        is_unchanged = col("stays")
        change = (
            when(is_unchanged, col("change"))
            .when(col("existed"), "updated")
            .otherwise("inserted")
        )
        return deduplicated.select("*", "winner.*").select(
            *_POINT_COLUMNS,
            change.alias("change"),
            when(is_unchanged, col("changed_in"))
            .otherwise(merge_id)
            .alias("changed_in"),
            "day",
        )

    target.merge(
        _with_storage_columns(records, tz), resolve_conflicts, {"merges": merge_id}
    )
    action = when(col("changed_in") == merge_id, col("change")).otherwise("kept")
    return target.read().select(*_POINT_COLUMNS, action.alias("action"))


def export_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every fetch so that a failed, empty or corrupt export is not mistaken for a low-traffic day."""
    return audit_exports(read_exports(spark, data_dir))


def scan_metric_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Load CSV exports with any column order into one typed series table, and quarantine unparseable input.

    Responses already saved as files skip the landing step and are loaded as in ``export_folder_load``.
    """
    output_dir = output_dir or scratch_dir(spark, "exports")
    if has_table(spark, data_dir, "metric_exports"):
        series = load_exports(
            read_table(spark, data_dir, "metric_exports"), output_dir, tz
        )
    else:
        series = sync_folder(spark, data_dir, output_dir, tz).series
    return series.read().select(*_SERIES_COLUMNS)


def daily_export_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    exports_dir: str | None = None,
) -> DataFrame:
    """Upsert new daily exports into the stored daily points, labeling each point inserted, updated or kept.

    Exports are read from ``exports_dir`` if given, otherwise from ``data_dir``. No archive is required when
    ``data_dir`` is a folder of saved responses.
    """
    output_dir = output_dir or scratch_dir(spark, "daily-points")
    target = Table(spark, f"{output_dir}/points")
    quarantine = Table(spark, f"{output_dir}/quarantine", [])
    exports = read_exports(spark, exports_dir or data_dir, "1d")
    if exports_dir or any(
        has_table(spark, data_dir, name) for name in ("daily_series", "metric_exports")
    ):
        merge_archive(target, read_table(spark, data_dir, "daily_series"), tz)
    records, rejects = split_rejects(
        parse_exports(exports), *_POINT_COLUMNS, "export_id"
    )
    if quarantine.exists:
        rejects = rejects.join(
            quarantine.read().select("export_id").distinct(), "export_id", "left_anti"
        )
    quarantine.append(rejects)
    return merge_records(target, records, tz)


def _with_storage_columns(points: DataFrame, tz: str) -> DataFrame:
    return points.withColumns(
        {"change": lit("loaded"), "changed_in": lit(0), "day": local_day("ts", tz)}
    )
