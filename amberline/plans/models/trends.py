"""Latency trends and traffic forecasts per endpoint. Window partitions here hold only one row per day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    inline,
    least,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.times import local_day
from amberline.operators.points import daily_traffic, get_valid_points
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_table

# Weight, in observations, of the prior for each day of the week: the median of all working or all weekend days.
_PRIOR_DAYS = 3

# Half-life of an observation's weight when estimating the current level.
_HALF_LIFE_DAYS = 7

# Daily traffic is clipped to within this factor of its expected value, to limit the effect of outliers.
_OUTLIER_FACTOR = 1.3


def latency_trend_model(
    spark: SparkSession,
    data_dir: str,
    metric: str = "p90",
    min_days: int = 7,
    days_ahead: int = 7,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Fit a least-squares line to each endpoint's daily latency and extrapolate it by ``days_ahead`` days."""
    endpoint_window = Window.partitionBy("entity_id")
    coefficients = {
        "slope_ms_per_day": regr_slope("ms", "offset").over(endpoint_window),
        "level_ms": regr_intercept("ms", "offset").over(endpoint_window),
    }

    def predict(offset: Column | int) -> Column:
        return col("level_ms") + col("slope_ms_per_day") * offset

    return (
        get_valid_points(read_table(spark, data_dir, "daily_series"), metric)
        .groupBy("entity_id", local_day("ts", tz).alias("day"))
        .agg((avg("value") / 1000).alias("ms"))
        .withColumns(
            {
                "observed_days": count("*").over(endpoint_window),
                "last_day": F.max("day").over(endpoint_window),
            }
        )
        .filter(col("observed_days") >= min_days)
        .withColumn("offset", datediff("day", "last_day"))
        .withColumns(coefficients)
        .groupBy("entity_id", "observed_days", "last_day", *coefficients)
        .agg(
            predict(days_ahead).alias("projected_ms"),
            sqrt(avg((col("ms") - predict(col("offset"))) ** 2)).alias("rmse_ms"),
        )
    )


def forecast_traffic(
    traffic: DataFrame, first_day: date, days_ahead: int, min_days: int
) -> DataFrame:
    """Return a ``forecast`` per endpoint and day from ``first_day``, with the historical mean as ``baseline``.

    The expected traffic for a day of the week is its median, shrunk towards the median of all working or
    all weekend days so that a single spike can't distort it. The forecast scales this by the recency-weighted
    ratio of actual to expected traffic. Only days before ``first_day`` are used.
    """
    endpoint_window = Window.partitionBy("entity_id")
    day_type_window = Window.partitionBy("entity_id", "weekend")
    weekday_window = Window.partitionBy("entity_id", "weekend", "weekday")
    weekday_count = count("*").over(weekday_window)
    expected = (
        median("traffic").over(weekday_window) * weekday_count
        + col("of_kind") * _PRIOR_DAYS
    ) / (weekday_count + _PRIOR_DAYS)
    history = (
        traffic.filter(col("day") < first_day)
        .withColumns({"weekday": weekday("day"), "weekend": weekday("day") >= 5})
        .withColumn("days", count("*").over(endpoint_window))
        .filter(col("days") >= min_days)
        .withColumn("of_kind", median("traffic").over(day_type_window))
        .withColumn("usual", greatest(expected, lit(0.0)))
    )
    weight = F.pow(lit(0.5), datediff(lit(first_day), "day") / _HALF_LIFE_DAYS)
    clipped = least(
        greatest("traffic", col("usual") / _OUTLIER_FACTOR),
        col("usual") * _OUTLIER_FACTOR,
    )
    level = coalesce(
        try_divide(F.sum(weight * clipped), F.sum(weight * col("usual"))), lit(1.0)
    )

    def forecast_day(day: date) -> Column:
        expected_for_day = coalesce(
            F.max(when(col("weekday") == day.weekday(), col("usual"))),
            avg(when(col("weekend") == (day.weekday() >= 5), col("usual"))),
            avg("usual"),
        )
        return struct(
            lit(day).alias("day"), (expected_for_day * level).alias("forecast")
        )

    forecasts = array(
        *(
            forecast_day(first_day + timedelta(days=offset))
            for offset in range(days_ahead)
        )
    )
    models = history.groupBy("entity_id").agg(
        forecasts.alias("forecasts"), avg("traffic").alias("baseline")
    )
    return models.select("entity_id", inline("forecasts"), "baseline")


def daily_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-09-09",
    days_ahead: int = 3,
    min_days: int = 14,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Forecast each endpoint's daily requests from its history, alongside a baseline and the actual values."""
    traffic = materialize(
        daily_traffic(read_table(spark, data_dir, "daily_series"), tz)
    )
    forecasts = forecast_traffic(
        traffic, date.fromisoformat(first_day), days_ahead, min_days
    )
    return forecasts.join(
        traffic.withColumnRenamed("traffic", "actual"), ["entity_id", "day"], "left"
    )
