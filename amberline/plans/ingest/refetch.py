"""Plan which series and time ranges to refetch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from amberline.functions.numbers import indicator
from amberline.functions.times import DAY, MINUTE, format_utc, shift
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.skew import skew_aware_join, prefilter_by_keys
from amberline.sinks.reports import ReportLayout, publish_report
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sources.exports import (
    complete_export_ids,
    parse_exports,
    filter_valid_records,
)
from amberline.sources.tables import read_tables

_SERIES_KEY = ["metric", "resolution", "entity_id"]
_RANGE_COLUMNS = ["range_start", "range_end"]
_LAYOUT = ReportLayout(
    (*_SERIES_KEY, "range_start"),
    {name: name for name in (*_SERIES_KEY, *_RANGE_COLUMNS, "failed_fetches")},
)


def find_missing_ranges(
    failed_ranges: DataFrame, covered_ranges: DataFrame
) -> DataFrame:
    """Subtract ``covered_ranges`` from ``failed_ranges`` and return the maximal contiguous ranges left per series.

    Uses a sweep line: range boundaries become +1/-1 deltas, and running sums give the coverage between them.
    There is no range join, so the cost grows with the number of ranges, not with their length or overlap.
    """
    failed_series = failed_ranges.select(*_SERIES_KEY).distinct()
    deltas = _boundary_deltas(failed_ranges, asked=1, covered=0).union(
        _boundary_deltas(
            prefilter_by_keys(covered_ranges, failed_series), asked=0, covered=1
        )
    )
    delta_aggs = (
        F.sum("asked").alias("asked"),
        F.sum("covered").alias("covered"),
        F.max(F.abs("asked")).alias("asks"),
    )
    # Deltas cancel out where one delivered minute ends and the next begins.
    events = (
        deltas.groupBy(*_SERIES_KEY, "at")
        .agg(*delta_aggs)
        .filter((col("asks") > 0) | (col("covered") != 0))
    )
    running_sums = {
        "asked_before": (F.sum, "asked"),
        "covered_before": (F.sum, "covered"),
    }
    coverage = add_running_aggregates(
        materialize(skew_aware_join(events, failed_series, _SERIES_KEY)),
        _SERIES_KEY,
        ["at"],
        running_sums,
    ).fillna(0, list(running_sums))
    was_missing = (col("asked_before") > 0) & (col("covered_before") == 0)
    is_missing = (col("asked_before") + col("asked") > 0) & (
        col("covered_before") + col("covered") == 0
    )
    boundaries = materialize(
        coverage.withColumns(
            {"opens": is_missing & ~was_missing, "closes": was_missing & ~is_missing}
        )
    )
    range_start_aggs = {
        "opened": (F.sum, indicator("opens")),
        "range_start": (F.max, when(col("opens"), col("at"))),
    }
    timeline = add_running_aggregates(
        boundaries, _SERIES_KEY, ["at"], range_start_aggs
    ).fillna(0, "opened")
    # Missing ranges are numbered from 0 per series: "opened" counts those started before an event, "closed" those ended by then.
    timeline = materialize(
        timeline.withColumn(
            "closed", col("opened") - indicator(was_missing & is_missing)
        )
    )
    missing_ranges = timeline.filter("closes").withColumns(
        {"range_end": col("at"), "number": col("opened") - 1}
    )
    return missing_ranges.join(
        _count_failed_fetches(failed_ranges, timeline), [*_SERIES_KEY, "number"]
    ).select(*_LAYOUT.headers)


def publish_refetch_plan(
    exports: DataFrame, scopes: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the refetch plan as CSV and return it. Invalid scopes and failed fetches with no valid scope are rejects.

    A fetch counts as failed unless its response is stored, parseable and not truncated. Its requested ranges are
    missing, except for ranges requested by complete fetches and points delivered by any parseable response.
    """
    has_null = exists(array(*map(isnull, scopes.columns)), lambda is_null: is_null)
    reject_reason = when(has_null, "null_in_scope").when(
        col("range_start") >= col("range_end"), "empty_range"
    )
    complete_ids = materialize(complete_export_ids(exports))
    valid_scopes = scopes.filter(reject_reason.isNull())
    failed_ranges = materialize(
        skew_aware_join(valid_scopes, complete_ids, ["export_id"], "left_anti")
    )

    bucket_micros = when(col("resolution") == "1m", MINUTE).otherwise(DAY)
    delivered_ranges = filter_valid_records(parse_exports(exports)).select(
        *_SERIES_KEY, "ts", shift("ts", bucket_micros)
    )
    complete_ranges = skew_aware_join(
        valid_scopes, complete_ids, ["export_id"], "left_semi"
    ).select(*_SERIES_KEY, *_RANGE_COLUMNS)
    plan = materialize(
        find_missing_ranges(failed_ranges, complete_ranges.union(delivered_ranges))
    )

    fetches = exports.select("export_id", "metric", "resolution")
    all_fetches = fetches.unionByName(
        scopes.select(*fetches.columns)
        .join(fetches, "export_id", "left_anti")
        .distinct()
    )
    unscoped_failures = all_fetches.join(
        complete_ids.union(failed_ranges.select("export_id")), "export_id", "left_anti"
    )
    rejects = scopes.withColumn("reason", reject_reason).filter(
        reject_reason.isNotNull()
    )
    rejects = rejects.unionByName(
        unscoped_failures.withColumn("reason", lit("no_usable_scope")),
        allowMissingColumns=True,
    )
    formatted_bounds = {bound: format_utc(bound) for bound in _RANGE_COLUMNS}
    publish_report(
        plan.withColumns(formatted_bounds),
        _LAYOUT,
        output_dir,
        rejects=rejects.withColumns(formatted_bounds),
    )
    return plan


def export_refetch_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the series and ranges to refetch because an export failed or was truncated and no retry filled the gap."""
    exports, scopes = read_tables(spark, data_dir, "metric_exports", "export_scopes")
    return publish_refetch_plan(
        exports, scopes, output_dir or scratch_dir(spark, "refetch")
    )


def _boundary_deltas(ranges: DataFrame, asked: int, covered: int) -> DataFrame:
    def build_event(bound: str, sign: int) -> Column:
        deltas = lit(sign * asked).alias("asked"), lit(sign * covered).alias("covered")
        return struct(col(bound).alias("at"), *deltas)

    return ranges.select(
        *_SERIES_KEY,
        inline(array(build_event("range_start", 1), build_event("range_end", -1)))
    )


def _count_failed_fetches(failed_ranges: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count the distinct failed fetches that overlap each missing range, keyed by series and range ``number``."""
    for bound, count_col in zip(_RANGE_COLUMNS, ("closed", "opened")):
        failed_ranges = skew_aware_join(
            failed_ranges,
            timeline.select(*_SERIES_KEY, col("at").alias(bound), count_col),
            [*_SERIES_KEY, bound],
        )
    fetch_window = (
        Window.partitionBy(*_SERIES_KEY, "export_id")
        .orderBy("closed")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        failed_ranges.select(*_SERIES_KEY, "export_id", "closed", "opened")
        .distinct()
        .withColumn("first", greatest("closed", F.max("opened").over(fetch_window)))
        .filter(col("first") < col("opened"))
        .select(
            *_SERIES_KEY, explode(sequence("first", col("opened") - 1)).alias("number")
        )
        .groupBy(*_SERIES_KEY, "number")
        .agg(count("*").alias("failed_fetches"))
    )
