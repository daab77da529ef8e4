"""Metric exports generated from the request log, in the metrics service's export format."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from amberline.defaults import DAILY_PERCENTILES, MINUTE_PERCENTILES, TIME_ZONE
from amberline.operators.daily_summary import summary_metrics
from amberline.operators.orders import (
    in_passes,
    aggregate_orders,
    build_pass_log,
    apply_series_caps,
)
from amberline.operators.points import percentile_metrics
from amberline.operators.rollups import (
    unpivot_metrics,
    daily_metrics,
    latency_measures,
    minute_metrics,
    traffic_measures,
    with_mean_latency,
    with_traffic_metrics,
)
from amberline.operators.selection import (
    TimeRange,
    attach_names,
    limit_endpoints,
    filter_time_range,
    optional_range,
    series_order,
    zone_members,
)
from amberline.operators.sizing import fits_broadcast, repartition_by_range
from amberline.operators.skew import prefilter_by_keys
from amberline.sinks.csv_files import read_csv, write_csv
from amberline.sinks.files import Folder
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sinks.versions import VersionedFolder
from amberline.sources.exports import EXPORT_HEADERS
from amberline.sources.specs import invalid_specs, single_spec, validate_specs
from amberline.sources.tables import read_table, read_tables

_MINUTE_METRICS = ["avg", *percentile_metrics(MINUTE_PERCENTILES)]
_SERIES_KEY = ["spec_id", "entity_id"]
_POINT_COLUMNS = ("metric", "entity_id", "api_name", "ts", "value")
_FIELD_TYPES = {"ts": "timestamp", "value": "double"}
_LINE_SCHEMA = ", ".join(
    f"`{header}` {_FIELD_TYPES.get(name, 'string')}"
    for name, header in EXPORT_HEADERS.items()
)

# Above this fraction of an input split, stored buckets expand to more rows than one task should sort.
_SPARSE_BUCKET_FRACTION = 1 / 32


def export_series(
    buckets: DataFrame,
    entities: DataFrame,
    metrics: Sequence[str],
    output_dir: str,
    series_cap: int | None = None,
) -> DataFrame:
    """Publish one sorted CSV export per metric column of ``buckets``, and return the exported rows.

    Buckets are range-partitioned before being unpivoted to one row per metric, which keeps the shuffle small.
    """
    is_catalog_small = fits_broadcast(entities)
    # The series cap and the sort each scan their input twice. After a shuffle join, the sort reuses the shuffle output.
    if series_cap is not None or is_catalog_small:
        buckets = materialize(buckets)
    # Skip hot key detection: buckets per endpoint are bounded by the time span, regardless of traffic.
    named_buckets = attach_names(
        limit_endpoints(buckets, entities, series_cap),
        entities,
        is_catalog_small,
        hottest={},
    )
    exports = VersionedFolder(buckets.sparkSession, output_dir)
    with exports.new_version() as staged:
        partitioned = repartition_by_range(
            named_buckets,
            *series_order(),
            "ts",
            splits_per_core=_SPARSE_BUCKET_FRACTION,
        )
        _write_exports(unpivot_metrics(partitioned, metrics), ["metric"], staged.path)
    return _read_exports(
        buckets.sparkSession, exports.current().path, "metric string"
    ).select(*_POINT_COLUMNS)


def export_series_by_spec(
    raw_specs: DataFrame,
    requests: DataFrame,
    entities: DataFrame,
    zones: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Atomically publish ``invalid_specs`` and the exports of all valid specs; return the exported rows.

    Each spec's exports are written to ``exports/spec_id=N``, which export-based reports use as their data directory.
    """
    spark = raw_specs.sparkSession
    specs = materialize(validate_specs(raw_specs))
    batch_results = (
        _buckets_within_caps(requests, entities, zones, spec_batch)
        for spec_batch in in_passes(specs)
    )
    # Range partitioning evaluates its input twice, first to sample the range boundaries.
    buckets = materialize(reduce(DataFrame.union, batch_results))
    points = unpivot_metrics(buckets, sorted({*_MINUTE_METRICS, *summary_metrics()}))
    export_points = points.filter(
        isnotnull("value") & (_is_traffic_metric() == col("is_traffic"))
    )

    exports = VersionedFolder(spark, output_dir)
    partition_cols = ["spec_id", "resolution", "metric"]
    with exports.new_version() as staged:
        write_csv(invalid_specs(specs), f"{staged.path}/invalid_specs")
        export_folder = Folder(spark, f"{staged.path}/exports")
        partitioned = repartition_by_range(
            export_points,
            *partition_cols,
            *series_order(),
            "ts",
            splits_per_core=_SPARSE_BUCKET_FRACTION,
        )
        _write_exports(partitioned, partition_cols, export_folder.uri)
        for (spec_id,) in (
            specs.filter(col("status") == "ok").select("spec_id").toLocalIterator()
        ):
            if not export_folder.exists(f"spec_id={spec_id}"):
                header = ",".join(EXPORT_HEADERS.values())
                export_folder.write_text(
                    f"spec_id={spec_id}/resolution=1d/metric=count/empty.csv",
                    f"{header}\n",
                )
    path = f"{exports.current().path}/exports"
    exported = _read_exports(
        spark, path, "spec_id bigint, resolution string, metric string"
    )
    return exported.select("spec_id", "resolution", *_POINT_COLUMNS)


def minute_series_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    start: str | None = None,
    end: str | None = None,
    zone: str | None = None,
    series_cap: int | None = None,
) -> DataFrame:
    """Export each endpoint's average, p50, p75 and p95 latency per minute as CSV.

    The local time range, zone filter and cap on the number of endpoints are optional and applied in that order.
    """
    aggregate_minutes = partial(minute_metrics, percents=MINUTE_PERCENTILES)
    minutes = _aggregate_buckets(
        spark, data_dir, aggregate_minutes, optional_range(start, end, tz), zone
    )
    output_dir = output_dir or scratch_dir(spark, "exports")
    return export_series(
        minutes,
        read_table(spark, data_dir, "entities"),
        _MINUTE_METRICS,
        output_dir,
        series_cap,
    )


def daily_series_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    start: str | None = None,
    end: str | None = None,
    zone: str | None = None,
    series_cap: int | None = None,
) -> DataFrame:
    """Export each endpoint's p50, p70, p90, request count and error rate per local day as CSV.

    The local time range, zone filter and cap on the number of endpoints are optional and applied in that order.
    """
    days = _aggregate_buckets(
        spark,
        data_dir,
        partial(daily_metrics, tz=tz),
        optional_range(start, end, tz),
        zone,
    )
    output_dir = output_dir or scratch_dir(spark, "exports")
    return export_series(
        days,
        read_table(spark, data_dir, "entities"),
        summary_metrics(),
        output_dir,
        series_cap,
    )


def series_exports_by_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specs_path: str | None = None,
    tz: str = TIME_ZONE,
    start: str | None = None,
    end: str | None = None,
    zone: str | None = None,
    series_cap: int | None = None,
) -> DataFrame:
    """Export minute and daily series for every report spec, applying its time range, zone and series cap.

    Specs are read from ``specs_path``, which defaults to ``data_dir``. If a time range is given instead, a single
    spec with ID 0 is built from that range, ``tz``, ``zone`` and ``series_cap``.
    """
    if time_range := optional_range(start, end, tz):
        raw_specs = single_spec(spark, time_range, zone, series_cap)
    elif zone is None and series_cap is None:
        raw_specs = read_table(spark, specs_path or data_dir, "report_specs")
    else:
        raise ValueError("A zone or a series cap needs a start and an end")
    tables = read_tables(spark, data_dir, "requests", "entities", "zones")
    return export_series_by_spec(
        raw_specs, *tables, output_dir or scratch_dir(spark, "exports")
    )


def _buckets_within_caps(
    requests: DataFrame, entities: DataFrame, zones: DataFrame, specs: DataFrame
) -> DataFrame:
    """Return daily and minute buckets with API names, capping each spec's traffic and latency series separately."""
    traffic = traffic_measures()
    latency = latency_measures("latency_us")
    pass_log = build_pass_log(requests, specs, traffic | latency)
    days = materialize(
        with_traffic_metrics(
            aggregate_orders(pass_log, zones, specs, "1d", traffic, DAILY_PERCENTILES)
        )
    )

    # Within a spec, all latency metrics share one set of endpoints, as do the two traffic metrics.
    daily_points = unpivot_metrics(days, summary_metrics()).filter(isnotnull("value"))
    candidate_series = daily_points.select(
        *_SERIES_KEY, _is_traffic_metric().alias("is_traffic")
    ).distinct()
    capped_series = materialize(
        apply_series_caps(candidate_series, entities, specs, "is_traffic")
    )

    # Aggregate minutes only for zone members that are within at least one spec's cap.
    members = (
        capped_series.filter(~col("is_traffic"))
        .join(specs, "spec_id")
        .select("zone_id", "entity_id")
    )
    minutes = with_mean_latency(
        aggregate_orders(pass_log, members, specs, "1m", latency, MINUTE_PERCENTILES)
    )
    buckets = days.withColumn("resolution", lit("1d")).unionByName(
        minutes.withColumn("resolution", lit("1m")), allowMissingColumns=True
    )
    return (
        buckets.drop("day")
        .join(capped_series, _SERIES_KEY)
        .filter((col("resolution") == "1d") | ~col("is_traffic"))
    )


def _is_traffic_metric() -> Column:
    return col("metric").isin("count", "error_rate")


def _aggregate_buckets(
    spark: SparkSession,
    data_dir: str,
    measure: Callable[[DataFrame], DataFrame],
    time_range: TimeRange | None,
    zone: str | None,
) -> DataFrame:
    """Aggregate requests in the time range and zone. A zone too large to broadcast is joined after aggregation."""
    requests = filter_time_range(read_table(spark, data_dir, "requests"), time_range)
    if zone is None:
        return measure(requests)
    members = zone_members(read_table(spark, data_dir, "zones"), zone)
    return measure(prefilter_by_keys(requests, members)).join(
        members, "entity_id", "left_semi"
    )


def _write_exports(points: DataFrame, folders: Sequence[str], path: str) -> None:
    sorted_points = points.sortWithinPartitions(
        *folders, *series_order(), "ts"
    ).withColumn("metric_id", col("metric"))
    export_cols = (col(name).alias(header) for name, header in EXPORT_HEADERS.items())
    write_csv(sorted_points.select(*export_cols, *folders), path, partition_by=folders)


def _read_exports(spark: SparkSession, path: str, folder_schema: str) -> DataFrame:
    exported = read_csv(spark, path, f"{_LINE_SCHEMA}, {folder_schema}")
    return exported.toDF(*EXPORT_HEADERS, *exported.columns[len(EXPORT_HEADERS) :])
