"""Latency band breakdowns by API, zone and time, and transitions between bands."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.bands import (
    BANDS,
    latency_band_from_micros,
    band_count_aggregates,
)
from amberline.functions.numbers import finite_or_null
from amberline.functions.times import MINUTE, local_day, local_hour
from amberline.operators.percentiles import aggregate_percentiles
from amberline.operators.points import (
    get_latest_points,
    pivot_metrics,
    get_valid_points,
)
from amberline.operators.selection import select_metric
from amberline.operators.timelines import with_lagged_values
from amberline.sources.tables import read_table, read_tables


def daily_band_counts(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Count minutes per band by local day, API and metric, including those the band reports exclude."""
    band = latency_band_from_micros("value")
    is_missing = isnull(finite_or_null("value"))
    return (
        get_latest_points(read_table(spark, data_dir, "minute_series"))
        .filter(isnotnull("api_name"))
        .groupBy(local_day("ts", tz).alias("day"), "api_name", "metric")
        .agg(
            *band_count_aggregates(band),
            count_if(band.isNull() & ~is_missing).alias("on_threshold"),
            count_if(is_missing).alias("missing"),
        )
        .withColumn("red_share", _red_share())
    )


def band_heatmap(
    spark: SparkSession, data_dir: str, metric: str = "avg", tz: str = TIME_ZONE
) -> DataFrame:
    """Count endpoint minutes in each latency band by zone, local weekday and local hour."""
    series, zones = read_tables(spark, data_dir, "minute_series", "zones")
    weekday = F.weekday(local_day("ts", tz)) + 1
    return (
        get_valid_points(series, metric)
        .groupBy(
            "entity_id",
            weekday.alias("weekday"),
            local_hour("ts", tz).alias("local_hour"),
        )
        .agg(*band_count_aggregates(latency_band_from_micros("value")))
        .filter(greatest(*BANDS) > 0)
        .join(zones.distinct(), "entity_id")
        .groupBy("zone_id", "weekday", "local_hour")
        .agg(
            *(F.sum(band).alias(band) for band in BANDS),
            count_if(col("red") > 0).alias("red_endpoints"),
        )
        .withColumn("red_share", _red_share())
    )


def band_transitions(
    spark: SparkSession, data_dir: str, metric: str = "avg"
) -> DataFrame:
    """Compute minute-to-minute band transition probabilities per API, to distinguish flapping from slowness."""
    banded_points = (
        get_valid_points(read_table(spark, data_dir, "minute_series"), metric)
        .select(
            "entity_id",
            "ts",
            "api_name",
            latency_band_from_micros("value").alias("to_band"),
        )
        .filter(isnotnull("to_band"))
    )
    lag_specs = {"api_name": ("api_name", MINUTE), "from_band": ("to_band", MINUTE)}
    transitions = with_lagged_values(banded_points, ["entity_id"], lag_specs)
    from_band_total = F.sum("transitions").over(
        Window.partitionBy("api_name", "from_band")
    )
    return (
        transitions.filter(isnotnull("api_name"))
        .groupBy("api_name", "from_band", "to_band")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_band_total)
    )


def tail_only_degradation(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Count minutes with tail-only degradation, general degradation or out-of-order percentiles per day and API."""
    series = read_table(spark, data_dir, "minute_series")
    p50 = col("p50")
    p75 = col("p75")
    p95 = col("p95")
    complete_minutes = (
        pivot_metrics(series, "p50", "p75", "p95")
        .select(
            local_day("ts", tz).alias("day"),
            col("p95_name").alias("api_name"),
            p50,
            p75,
            p95,
        )
        .dropna()
    )
    median_band = latency_band_from_micros(p50)
    tail_band = latency_band_from_micros(p95)
    return aggregate_percentiles(
        complete_minutes,
        ["day", "api_name"],
        when(p50 > 0, p95 / p50),
        [50],
        count("*").alias("complete_minutes"),
        count_if((median_band == "green") & (tail_band == "red")).alias("tail_only"),
        count_if(median_band == "red").alias("general"),
        count_if((p50 > p75) | (p75 > p95)).alias("out_of_order"),
        sized_by=select_metric(series, "p95").withColumn("day", local_day("ts", tz)),
    ).withColumnRenamed("p50", "median_tail_ratio")


def _red_share() -> Column:
    return try_divide("red", col("green") + col("yellow") + col("red"))
