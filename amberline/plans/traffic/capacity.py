"""Endpoint peak concurrency and the correlation between load and latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    lit,
    max_by,
    rank,
    stddev_pop,
    struct,
    timestamp_micros,
    try_add,
    try_divide,
    unix_micros,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.times import local_day
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.rollups import (
    BUCKET_KEY,
    filter_attributable_requests,
    bucket_by_minute,
    deduplicate_requests,
    latency_avg,
    request_count,
    filter_valid_latency,
)
from amberline.sources.tables import read_table


def peak_concurrency(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute the peak number of concurrent requests per endpoint and local day, after deduplication.

    Uses a sweep line: each request emits +1 at its start and -1 at its end. End events sort first on ties,
    so a request that ends exactly when another starts doesn't overlap it.
    """
    requests = filter_attributable_requests(
        read_table(spark, data_dir, "requests")
    ).filter(col("latency_us") > 0)
    start = unix_micros("ts")
    event_specs = [(start, 1), (try_add(start, col("latency_us")), -1)]
    events = (
        deduplicate_requests(requests, "entity_id", "ts", "latency_us")
        .select(
            "entity_id",
            inline(
                array(
                    *(
                        struct(event_time.alias("at"), lit(delta).alias("step"))
                        for event_time, delta in event_specs
                    )
                )
            ),
        )
        .filter(isnotnull("at"))
    )
    measures = {"open": (F.sum, "step")}
    running_totals = add_running_aggregates(
        events,
        ["entity_id"],
        ["at", "step"],
        measures,
        sized_by=requests,
        weight=lit(len(event_specs)),
    )
    in_flight = coalesce("open", lit(0)) + 1
    return (
        running_totals.filter(col("step") == 1)
        .groupBy(
            "entity_id",
            local_day(timestamp_micros("at"), tz).alias("day"),
            in_flight.alias("in_flight"),
        )
        .agg(request_count().alias("requests"), F.min("at").alias("first_at"))
        .groupBy("entity_id", "day")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("in_flight").alias("peak_in_flight"),
            timestamp_micros(max_by("first_at", "in_flight")).alias("peak_at"),
        )
    )


def load_latency_correlation(
    spark: SparkSession, data_dir: str, min_minutes: int = 10
) -> DataFrame:
    """Compute Pearson and Spearman correlations between each endpoint's requests per minute and mean latency.

    Ranks are computed over per-minute aggregates, so even the busiest endpoint adds at most 1,440 rows
    a day to its window partition.
    """

    def mean_rank(measure: str) -> Column:
        rank_window = Window.partitionBy("entity_id").orderBy(measure)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    def correlation(x: str, y: str) -> Column:
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    return (
        bucket_by_minute(filter_valid_latency(read_table(spark, data_dir, "requests")))
        .groupBy(*BUCKET_KEY)
        .agg(request_count().alias("load"), latency_avg().alias("latency"))
        .withColumns(
            {"load_rank": mean_rank("load"), "latency_rank": mean_rank("latency")}
        )
        .groupBy("entity_id")
        .agg(
            count("*").alias("active_minutes"),
            correlation("load", "latency").alias("pearson"),
            correlation("load_rank", "latency_rank").alias("spearman"),
        )
        .filter(col("active_minutes") >= min_minutes)
    )
