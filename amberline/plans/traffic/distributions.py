"""Latency histograms, day-over-day distribution shift and attribution of latency changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    struct,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.columns import ColumnOrName, as_column
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.rollups import (
    bucket_by_day,
    latency_avg,
    collect_daily_api_latencies,
    request_count,
    filter_valid_latency,
)
from amberline.operators.selection import named_entities
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_table, read_tables

# Lower bounds of the histogram buckets. They double at each step and include both band thresholds.
HISTOGRAM_BOUNDS_MS = (0, 125, 250, 500, 1000, 2000, 4000, 8000, 16000)

_SAFE_IN_BIGINT = 2**62


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each API's requests in exponential latency buckets, including empty buckets."""
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    count_columns = {bound: f"from_{bound}" for bound in HISTOGRAM_BOUNDS_MS}
    api_counts = (
        filter_valid_latency(requests)
        .groupBy("entity_id")
        .agg(
            *(
                count_if(col("latency_us") >= bound * 1000).alias(name)
                for bound, name in count_columns.items()
            )
        )
        .join(named_entities(entities), "entity_id")
        .groupBy("api_name")
        .agg(*(F.sum(name).alias(name) for name in count_columns.values()))
    )

    def build_bucket(lower: int, upper: int | None) -> Column:
        total = col(count_columns[0])
        count_above = col(count_columns[upper]) if upper else lit(0)
        return struct(
            lit(lower).alias("lower_ms"),
            lit(upper).cast("int").alias("upper_ms"),
            (col(count_columns[lower]) - count_above).alias("requests"),
            ((total - count_above) / total).alias("cumulative_share"),
        )

    buckets = map(build_bucket, HISTOGRAM_BOUNDS_MS, [*HISTOGRAM_BOUNDS_MS[1:], None])
    return api_counts.select("api_name", inline(array(*buckets)))


def latency_distribution_shift(
    spark: SparkSession, data_dir: str, min_requests: int = 20, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each API's latencies on consecutive days."""
    keys = ["api_name", "day"]
    daily_latencies = collect_daily_api_latencies(
        *read_tables(spark, data_dir, "requests", "entities"), tz
    )
    paired_days = _duplicate_to_next_day(
        daily_latencies.select(*keys, "timed", "values")
    )
    sample_sizes = materialize(
        paired_days.groupBy(*keys)
        .agg(
            _sum_current_day("timed").alias("requests"),
            _sum_previous_day("timed").alias("previous_requests"),
        )
        .filter(
            (col("requests") >= min_requests)
            & (col("previous_requests") >= min_requests)
        )
    )
    samples = skew_aware_join(
        paired_days, sample_sizes, keys, weight=col("timed")
    ).withColumn("latency_us", explode("values"))

    # Scale the empirical CDFs by both sample sizes so that their difference is an integer and ties are exact.
    max_size_product = sample_sizes.agg(
        F.max(col("requests").cast("double") * col("previous_requests"))
    ).first()[0]
    integer_type = (
        "bigint" if (max_size_product or 0) < _SAFE_IN_BIGINT else "decimal(28,0)"
    )
    step = when(col("is_today"), col("previous_requests")).otherwise(-col("requests"))
    cdf_steps = samples.groupBy(*sample_sizes.columns, "latency_us").agg(
        F.sum(step.cast(integer_type)).alias("step")
    )
    combined_size = col("requests") + col("previous_requests")
    running_totals = add_running_aggregates(
        cdf_steps,
        keys,
        ["latency_us"],
        {"before": (F.sum, "step")},
        sized_by=sample_sizes,
        weight=combined_size,
    )
    cdf_diff = coalesce("before", lit(0)) + col("step")
    max_gap = F.min(
        struct(
            (-F.abs(cdf_diff)).alias("gap"),
            "latency_us",
            (cdf_diff < 0).alias("slower"),
        )
    )
    return (
        running_totals.groupBy(*sample_sizes.columns)
        .agg(max_gap.alias("widest"))
        .select(
            *sample_sizes.columns,
            (
                F.abs("widest.gap").cast("double")
                / col("requests")
                / col("previous_requests")
            ).alias("distance"),
            col("widest.latency_us").alias("at_us"),
            "widest.slower",
        )
    )


def latency_change_attribution(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Decompose the day-over-day change in overall mean latency into per-endpoint speed and traffic mix effects."""
    daily_stats = materialize(
        bucket_by_day(filter_valid_latency(read_table(spark, data_dir, "requests")), tz)
        .groupBy("day", "entity_id")
        .agg(request_count().alias("requests"), (latency_avg() / 1000).alias("ms"))
    )
    totals = (
        _duplicate_to_next_day(daily_stats)
        .groupBy("day")
        .agg(
            _sum_current_day("requests").alias("total"),
            _sum_previous_day("requests").alias("previous_total"),
        )
        .dropna()
    )
    day_over_day = (
        skew_aware_join(_duplicate_to_next_day(daily_stats), totals, ["day"])
        .groupBy("day", "entity_id")
        .agg(
            coalesce(_sum_current_day(col("requests") / col("total")), lit(0.0)).alias(
                "traffic_share"
            ),
            coalesce(
                _sum_previous_day(col("requests") / col("previous_total")), lit(0.0)
            ).alias("previous_share"),
            coalesce(_sum_current_day("ms"), _sum_previous_day("ms")).alias("mean_ms"),
            coalesce(_sum_previous_day("ms"), _sum_current_day("ms")).alias(
                "previous_mean_ms"
            ),
        )
    )
    share = col("traffic_share")
    previous_mean = col("previous_mean_ms")
    return day_over_day.withColumns(
        {
            "speed_effect_ms": share * (col("mean_ms") - previous_mean),
            "mix_effect_ms": (share - col("previous_share")) * previous_mean,
        }
    )


def _duplicate_to_next_day(rows: DataFrame) -> DataFrame:
    """Emit each row twice: for its own day with ``is_today`` true, and for the next day with it false."""
    duplicated = rows.withColumn("is_today", explode(lit([True, False])))
    return duplicated.withColumn(
        "day", when(col("is_today"), col("day")).otherwise(date_add("day", 1))
    )


def _sum_current_day(value: ColumnOrName) -> Column:
    return F.sum(when(col("is_today"), as_column(value)))


def _sum_previous_day(value: ColumnOrName) -> Column:
    return F.sum(when(~col("is_today"), as_column(value)))
