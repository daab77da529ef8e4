"""Exact latency percentiles over requests pooled by API, zone, route prefix or rolling week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    substring_index,
    transform,
    try_divide,
    unix_date,
)

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.numbers import percentage
from amberline.operators.percentiles import aggregate_percentiles, percentiles_to_millis
from amberline.operators.rollups import (
    bucket_by_day,
    collect_latencies,
    collect_daily_api_latencies,
)
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_tables

_API_DAY_KEY = ["day", "api_name"]


def route_prefixes(api_name: Column, max_depth: int) -> Column:
    """Return an array of route prefixes from ``/`` up to ``max_depth`` segments, ignoring the query string."""
    segments = array_remove(split(substring_index(api_name, "?", 1), "/"), "")
    depths = sequence(lit(0), least(size(segments), lit(max_depth)))
    return transform(
        depths,
        lambda depth: concat(lit("/"), array_join(F.slice(segments, 1, depth), "/")),
    )


def pooled_daily_percentiles(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Give each API's true daily percentiles, beside the daily summary's mean of endpoint percentiles."""
    daily_latencies = collect_daily_api_latencies(
        *read_tables(spark, data_dir, "requests", "entities"), tz
    )
    pooled = aggregate_percentiles(
        daily_latencies,
        _API_DAY_KEY,
        "values",
        DAILY_PERCENTILES,
        F.sum("timed").alias("requests"),
    )
    endpoint_means = (
        aggregate_percentiles(
            daily_latencies, [*_API_DAY_KEY, "entity_id"], "values", [90]
        )
        .groupBy(*_API_DAY_KEY)
        .agg(
            count("*").alias("endpoints"),
            (avg("p90") / 1000).alias("mean_endpoint_p90_ms"),
        )
    )
    return pooled.join(endpoint_means, _API_DAY_KEY).select(
        *_API_DAY_KEY,
        "requests",
        "endpoints",
        *percentiles_to_millis(DAILY_PERCENTILES),
        "mean_endpoint_p90_ms"
    )


def zone_daily_summary(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Summarize traffic, errors and latency per zone and local day. An endpoint can belong to multiple zones."""
    requests, zones = read_tables(spark, data_dir, "requests", "zones")
    keys = ["zone_id", "day"]
    return aggregate_percentiles(
        collect_latencies(
            bucket_by_day(requests, tz), ["entity_id", "day"], zones.distinct()
        ),
        keys,
        "values",
        DAILY_PERCENTILES,
        F.sum("requests").alias("requests"),
        count_distinct("entity_id").alias("endpoints"),
        percentage(F.sum("errors"), F.sum("requests")).alias("error_rate"),
        (try_divide(F.sum("total_us"), F.sum("timed")) / 1000).alias("avg_ms"),
    ).select(
        *keys,
        "requests",
        "endpoints",
        "error_rate",
        "avg_ms",
        *percentiles_to_millis(DAILY_PERCENTILES)
    )


def route_prefix_rollup(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Roll up traffic, errors and p90 at each route prefix level: root, service, version and resource."""
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    routes = entities.filter(col("api_name").startswith("/"))
    prefixes = posexplode(route_prefixes(col("api_name"), max_depth)).alias(
        "depth", "prefix"
    )
    return aggregate_percentiles(
        collect_latencies(
            requests.filter(isnotnull("entity_id")), ["entity_id"], routes
        ).select("*", prefixes),
        ["prefix", "depth"],
        "values",
        [90],
        count_distinct("entity_id").alias("endpoints"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    ).select(
        "prefix",
        "depth",
        "endpoints",
        "requests",
        "errors",
        *percentiles_to_millis([90])
    )


def rolling_week_percentiles(
    spark: SparkSession, data_dir: str, days: int = 7, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute each API's exact percentiles over a trailing week; averaging daily percentiles would be incorrect."""
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    daily_latencies = collect_daily_api_latencies(requests, entities, tz).select(
        *_API_DAY_KEY, "timed", "values"
    )
    # Replicate latencies only into windows that end on a day when the API has requests.
    lookahead_window = (
        Window.partitionBy("api_name")
        .orderBy(unix_date("day"))
        .rangeBetween(0, days - 1)
    )
    window_ends = (
        daily_latencies.select(*_API_DAY_KEY)
        .distinct()
        .withColumn("ends", collect_list("day").over(lookahead_window))
    )
    # Materialize because the percentiles take up to four passes, each of which would rerun the name and window joins.
    joined = materialize(
        skew_aware_join(
            daily_latencies, materialize(window_ends), _API_DAY_KEY, weight=col("timed")
        )
    )
    window_latencies = joined.withColumnRenamed("day", "active_day").withColumn(
        "day", explode("ends")
    )
    totals = F.sum("timed").alias("requests"), size(collect_set("active_day")).cast(
        "bigint"
    ).alias("active_days")
    window_stats = aggregate_percentiles(
        window_latencies, _API_DAY_KEY, "values", DAILY_PERCENTILES, *totals
    )
    return window_stats.select(
        "api_name",
        "day",
        "requests",
        "active_days",
        *percentiles_to_millis(DAILY_PERCENTILES)
    )
