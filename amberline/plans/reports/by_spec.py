"""Build reports for many specs in shared passes. Each spec has its own time range, time zone and zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unix_micros,
)

from amberline.defaults import DAILY_PERCENTILES
from amberline.functions.bands import (
    BANDS,
    latency_band_from_micros,
    band_count_aggregates,
)
from amberline.functions.numbers import percentage
from amberline.functions.times import format_utc
from amberline.operators.orders import (
    SPECS_PER_PASS,
    in_passes,
    aggregate_orders,
    apply_series_caps,
)
from amberline.operators.percentiles import percentiles_to_millis
from amberline.operators.rollups import (
    latency_measures,
    traffic_measures,
    with_mean_latency,
)
from amberline.sinks.csv_files import read_csv, write_csv
from amberline.sinks.files import Folder
from amberline.sinks.reports import AVERAGE_BAND_LAYOUT
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sinks.versions import VersionedFolder
from amberline.sources.specs import invalid_specs, validate_specs
from amberline.sources.tables import read_table, read_tables, tables_fingerprint

_TABLES = ("requests", "entities", "zones")
_REPORT_SCHEMA = (
    "api_name string, green bigint, yellow bigint, red bigint, spec_id bigint"
)


def average_bands_by_spec(
    requests: DataFrame, entities: DataFrame, zones: DataFrame, specs: DataFrame
) -> DataFrame:
    """Compute the average band report for every valid spec, applying that spec's series cap."""
    timed_requests = requests.filter(isnotnull("latency_us"))
    minute_stats = with_mean_latency(
        aggregate_orders(
            timed_requests, zones, specs, "1m", latency_measures("latency_us")
        )
    )
    band_counts = minute_stats.groupBy("spec_id", "entity_id").agg(
        *band_count_aggregates(latency_band_from_micros("avg"))
    )
    return (
        apply_series_caps(band_counts, entities, specs)
        .filter(isnotnull("api_name") & (greatest(*BANDS) > 0))
        .groupBy("spec_id", "api_name")
        .agg(*(F.sum(band).alias(band) for band in BANDS))
    )


def publish_reports_by_spec(
    raw_specs: DataFrame,
    requests: DataFrame,
    entities: DataFrame,
    zones: DataFrame,
    output_dir: str,
    input_fingerprint: str,
    specs_per_pass: int = SPECS_PER_PASS,
) -> DataFrame:
    """Publish ``invalid_specs`` and one CSV per valid spec under ``reports``, and return the report rows.

    Specs are processed in batches of ``specs_per_pass``, and each batch is published as it completes. A rerun
    reuses a published report only if all of its spec's fields and ``input_fingerprint`` are unchanged. The
    fingerprint must change whenever any of the three input tables does.
    """
    spark = raw_specs.sparkSession
    hash_cols = (
        "spec_id",
        unix_micros("start"),
        unix_micros("end"),
        "tz",
        "zone_id",
        "series_cap",
        lit(input_fingerprint),
    )
    specs = materialize(
        validate_specs(raw_specs).withColumn(
            "terms", sha2(to_json(struct(*hash_cols)), 256)
        )
    )
    with VersionedFolder(spark, f"{output_dir}/invalid_specs").new_version() as draft:
        write_csv(invalid_specs(specs), draft.path)

    reports = VersionedFolder(spark, f"{output_dir}/reports")
    published_paths = reports.current().manifest["reports"] if reports.latest() else {}
    is_published = col("terms").isin(list(published_paths))
    completed_paths = {
        row.terms: published_paths[row.terms]
        for row in specs.filter(is_published).select("terms").collect()
    }
    for batch in in_passes(specs.filter(~is_published), specs_per_pass):
        spec_ids_by_hash = dict(batch.select("terms", "spec_id").collect())
        if spec_ids_by_hash or completed_paths != published_paths:
            with reports.new_version() as draft:
                if spec_ids_by_hash:
                    rows = average_bands_by_spec(requests, entities, zones, batch)
                    _write_reports(rows, list(spec_ids_by_hash.values()), draft.path)
                completed_paths |= {
                    spec_hash: f"{draft.name}/spec_id={spec_id}"
                    for spec_hash, spec_id in spec_ids_by_hash.items()
                }
                draft.manifest["reports"] = completed_paths

    report_rows = read_csv(
        spark,
        list(map(reports.path, completed_paths.values())),
        _REPORT_SCHEMA,
        reports.uri,
    )
    return report_rows.select("spec_id", *AVERAGE_BAND_LAYOUT.headers)


def report_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report spec and return its status, UTC bounds and title."""
    return validate_specs(read_table(spark, data_dir, "report_specs")).select(
        "spec_id",
        "status",
        format_utc("start").alias("from_utc"),
        format_utc("end").alias("to_utc"),
        "date_range",
    )


def band_reports_by_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specs_path: str | None = None,
    specs_per_pass: int = SPECS_PER_PASS,
) -> DataFrame:
    """Write each spec's average band report to its own CSV, and list the invalid specs.

    Specs are read from ``specs_path`` if given, otherwise from ``data_dir``.
    """
    specs = read_table(spark, specs_path or data_dir, "report_specs")
    input_fingerprint = tables_fingerprint(spark, data_dir, *_TABLES)
    tables = read_tables(spark, data_dir, *_TABLES)
    output_dir = output_dir or scratch_dir(spark, "reports")
    return publish_reports_by_spec(
        specs, *tables, output_dir, input_fingerprint, specs_per_pass
    )


def daily_metrics_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, error rate and exact percentiles per spec, endpoint and day in the spec's time zone."""
    requests, zones, raw_specs = read_tables(
        spark, data_dir, "requests", "zones", "report_specs"
    )
    specs = materialize(validate_specs(raw_specs))
    daily_stats = aggregate_orders(
        requests, zones, specs, "1d", traffic_measures(), DAILY_PERCENTILES
    )
    error_rate = percentage("errors", "requests").alias("error_rate")
    return daily_stats.select(
        "spec_id",
        "day",
        "entity_id",
        "requests",
        error_rate,
        *percentiles_to_millis(DAILY_PERCENTILES),
    )


def _write_reports(rows: DataFrame, spec_ids: list[int], path: str) -> None:
    write_csv(rows.orderBy("spec_id", "api_name"), path, partition_by=["spec_id"])
    output_folder = Folder(rows.sparkSession, path)
    for partition_dir in (f"spec_id={spec_id}" for spec_id in spec_ids):
        if not output_folder.exists(partition_dir):
            output_folder.write_text(
                f"{partition_dir}/empty.csv",
                ",".join(AVERAGE_BAND_LAYOUT.headers) + "\n",
            )
