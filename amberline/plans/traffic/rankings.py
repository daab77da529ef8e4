"""Rankings of APIs and requests by latency and total wait time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, dense_rank, desc, lit

from amberline.defaults import TIME_ZONE
from amberline.operators.ordered import add_running_aggregates, add_row_number
from amberline.operators.percentiles import aggregate_percentiles
from amberline.operators.rollups import (
    bucket_by_day,
    collect_daily_api_latencies,
    request_count,
    filter_valid_latency,
)
from amberline.operators.selection import join_api_names, named_entities
from amberline.sources.tables import read_tables


def slowest_apis_per_day(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    min_requests: int = 20,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Return the top N APIs by p90 latency for each local day, with their rank on the previous day."""
    daily_latencies = collect_daily_api_latencies(
        *read_tables(spark, data_dir, "requests", "entities"), tz
    )
    daily_p90 = (
        aggregate_percentiles(
            daily_latencies,
            ["day", "api_name"],
            "values",
            [90],
            F.sum("requests").alias("requests"),
        )
        .filter(col("requests") >= min_requests)
        .select(
            "day", "api_name", F.round(col("p90") / 1000, 4).alias("p90_ms"), "requests"
        )
    )
    ranked = add_row_number(daily_p90, ["day"], [desc("p90_ms"), "api_name"], "place")
    rank = col("place").cast("int")
    previous_ranks = ranked.select(
        date_add("day", 1).alias("day"), "api_name", rank.alias("previous_place")
    )
    return (
        ranked.filter(rank <= top_n)
        .join(previous_ranks, ["day", "api_name"], "left")
        .select(
            "day",
            rank.alias("place"),
            "api_name",
            "p90_ms",
            "requests",
            "previous_place",
        )
    )


def slowest_requests_per_api(
    spark: SparkSession, data_dir: str, top_n: int = 5, tz: str = TIME_ZONE
) -> DataFrame:
    """Return the N slowest distinct requests per API and local day, as examples to investigate."""
    detail_cols = ["entity_id", "ts", "latency_us", "is_error"]
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    api_requests = join_api_names(
        bucket_by_day(filter_valid_latency(requests), tz), entities
    )
    # Duplicates share a dense rank, so Spark can limit each group before the shuffle and deduplicate afterwards.
    rank = dense_rank().over(
        Window.partitionBy("day", "api_name").orderBy(desc("latency_us"), "request_id")
    )
    ranked = api_requests.select(
        "day", "api_name", rank.alias("place"), "request_id", *detail_cols
    )
    return ranked.filter(col("place") <= top_n).distinct()


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all APIs by total wait time and flag those that account for the top 80% of it."""
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    api_totals = (
        requests.filter(col("latency_us") > 0)
        .groupBy("entity_id")
        .agg(request_count().alias("requests"), F.sum("latency_us").alias("wait_us"))
        .join(named_entities(entities), "entity_id")
        .groupBy("api_name")
        .agg(F.sum("requests").alias("requests"), F.sum("wait_us").alias("wait_us"))
    )
    # Sum as decimal because the total wait time across all APIs can overflow a bigint.
    aggregates = {
        "ahead": (F.sum, lit(1)),
        "waited": (F.sum, col("wait_us").cast("decimal(38,0)")),
    }
    ranked = add_running_aggregates(
        api_totals, [], [desc("wait_us"), "api_name"], aggregates
    )
    preceding_wait = coalesce("waited", lit(0))
    total_wait = col("waited_total")
    return ranked.select(
        "api_name",
        (coalesce("ahead", lit(0)) + 1).alias("place"),
        "requests",
        "wait_us",
        (
            (preceding_wait + col("wait_us")).cast("double") / total_wait.cast("double")
        ).alias("cumulative_share"),
        (preceding_wait * 5 < total_wait * 4).alias("in_top_80"),
    )
