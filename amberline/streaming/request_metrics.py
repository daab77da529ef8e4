"""Streaming metrics over the request log. Requests are not deduplicated, so a redelivered request is counted again."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, window

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.bands import BANDS, latency_band_from_micros
from amberline.functions.columns import select_measure_inputs, merge_measures
from amberline.functions.numbers import percentage
from amberline.functions.times import local_day
from amberline.operators.band_counts import count_bands, pivot_bands
from amberline.operators.percentiles import percentiles_to_millis
from amberline.operators.rollups import (
    filter_attributable_requests,
    bucket_by_day,
    bucket_by_minute,
    latency_measures,
    traffic_measures,
    with_mean_latency,
)
from amberline.operators.selection import join_api_names, named_entities
from amberline.operators.sketches import estimate_percentiles, latency_bucket
from amberline.sources.tables import read_table
from amberline.streaming.live import (
    DAY_PARTITION_COLUMNS,
    RESULT_TABLE,
    MicroBatch,
    StreamingJob,
)
from amberline.streaming.replay import replay

_MINUTE_KEY = ["entity_id", "minute_start", *DAY_PARTITION_COLUMNS]
_API_DAY_KEY = ["day", "api_name"]


def live_minute_metrics(requests: DataFrame, tz: str = TIME_ZONE) -> StreamingJob:
    """Build a job that aggregates traffic, errors, latency and latency band per endpoint and minute."""
    measures = (
        traffic_measures()
        | latency_measures("latency_us")
        | {"max_us": (F.max, "latency_us")}
    )

    def aggregate_minutes(df: DataFrame) -> DataFrame:
        minute_metrics = df.groupBy(*_MINUTE_KEY).agg(*merge_measures(measures))
        mean_latency = try_divide("total_us", "timed")
        return minute_metrics.withColumns(
            {"avg_us": mean_latency, "band": latency_band_from_micros(mean_latency)}
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(
            RESULT_TABLE,
            batch.rows.withColumn("part", batch.time_part("minute_start", tz)),
            aggregate_minutes,
        )

    updates = _with_minute_buckets(requests, tz).select(
        "entity_id", "minute_start", "day", *select_measure_inputs(measures)
    )
    output_columns = [
        "entity_id",
        "minute_start",
        "requests",
        "errors",
        "avg_us",
        "max_us",
        "band",
    ]
    return StreamingJob(updates, process_batch, output_columns)


def live_daily_band_counts(
    requests: DataFrame, entities: DataFrame, tz: str = TIME_ZONE
) -> StreamingJob:
    """Build a job that counts minutes per local day, API and latency band.

    A partition of a day is recomputed whenever one of its minutes changes.
    """

    def count_minutes_by_band(minute_metrics: DataFrame) -> DataFrame:
        return count_bands(
            with_mean_latency(minute_metrics).withColumnRenamed("avg", "value"),
            [*DAY_PARTITION_COLUMNS, "entity_id"],
        )

    def aggregate_by_api_day(band_counts: DataFrame) -> DataFrame:
        return pivot_bands(
            band_counts.join(named_entities(entities), "entity_id"), _API_DAY_KEY
        )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn("part", batch.time_part("minute_start", tz))
        batch.accumulate(
            "minutes", batch_df, _MINUTE_KEY, latency_measures("latency_us")
        )
        batch.derive("counts", "minutes", count_minutes_by_band)
        batch.derive(RESULT_TABLE, "counts", aggregate_by_api_day, ["day"])

    timed_requests = _with_minute_buckets(requests.filter(isnotnull("latency_us")), tz)
    return StreamingJob(
        timed_requests.select("entity_id", "minute_start", "day", "latency_us"),
        process_batch,
        [*_API_DAY_KEY, *BANDS],
    )


def live_daily_summary(
    requests: DataFrame, entities: DataFrame, tz: str = TIME_ZONE
) -> StreamingJob:
    """Build a job that summarizes requests per local day and API.

    Totals and error rates are exact; pooled percentiles are accurate to within 1%.
    """

    def summarize_buckets(buckets: DataFrame) -> DataFrame:
        total_requests = F.sum("requests")
        aggregates = [
            total_requests.alias("total_request"),
            percentage(F.sum("errors"), total_requests).alias("error_rate"),
        ]
        estimates = estimate_percentiles(
            buckets, [*_API_DAY_KEY, "part"], DAILY_PERCENTILES, *aggregates
        )
        return estimates.select(
            *_API_DAY_KEY,
            "part",
            "total_request",
            "error_rate",
            *percentiles_to_millis(DAILY_PERCENTILES),
        )

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = join_api_names(batch.rows, entities).withColumn(
            "part", batch.key_part("api_name")
        )
        batch.accumulate(
            "buckets",
            enriched_df,
            [*_API_DAY_KEY, "part", "bucket"],
            traffic_measures(),
        )
        batch.derive(RESULT_TABLE, "buckets", summarize_buckets)

    bucket = latency_bucket("latency_us").alias("bucket")
    bucketed_requests = bucket_by_day(requests, tz).select(
        "entity_id", "day", "is_error", bucket
    )
    percentile_columns = [f"p{percent}_ms" for percent in DAILY_PERCENTILES]
    return StreamingJob(
        bucketed_requests,
        process_batch,
        [*_API_DAY_KEY, "total_request", "error_rate", *percentile_columns],
    )


def live_error_breaches(
    requests: DataFrame,
    entities: DataFrame,
    min_requests: int = 10,
    min_percent: int = 5,
    tz: str = TIME_ZONE,
) -> StreamingJob:
    """Build a job that finds the 15-minute windows, sliding every 5 minutes, in which an API's error rate is too high.

    A window is a breach if it has at least ``min_requests`` requests and an error rate of at least ``min_percent``.
    """

    def filter_breaches(windows: DataFrame) -> DataFrame:
        request_count = col("requests")
        error_count = col("errors")
        breaches = windows.filter(
            (request_count >= min_requests)
            & (error_count * 100 >= request_count * min_percent)
        )
        return breaches.withColumn("error_rate", percentage(error_count, request_count))

    def process_batch(batch: MicroBatch) -> None:
        windowed_df = (
            join_api_names(batch.rows, entities)
            .withColumn(
                "window_start", window("ts", "15 minutes", "5 minutes")["start"]
            )
            .withColumns(
                {
                    "day": local_day("window_start", tz),
                    "part": batch.time_part("window_start", tz),
                }
            )
        )
        batch.accumulate(
            "windows",
            windowed_df,
            ["api_name", "window_start", *DAY_PARTITION_COLUMNS],
            traffic_measures(),
        )
        batch.derive(RESULT_TABLE, "windows", filter_breaches)

    request_outcomes = filter_attributable_requests(requests).select(
        "entity_id", "ts", "is_error"
    )
    return StreamingJob(
        request_outcomes,
        process_batch,
        ["api_name", "window_start", "requests", "errors", "error_rate"],
    )


def stream_minute_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Aggregate the request stream into per-minute traffic, error and latency series for every endpoint."""
    return replay(
        partial(live_minute_metrics, tz=tz), "requests", spark, data_dir, output_dir
    )


def stream_daily_band_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Maintain each API's daily minute counts per band, reclassifying a minute when late requests change its mean."""
    job_factory = partial(
        live_daily_band_counts, entities=read_table(spark, data_dir, "entities"), tz=tz
    )
    return replay(job_factory, "requests", spark, data_dir, output_dir)


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Keep a live daily summary per API, with exact totals and near-exact pooled percentiles."""
    job_factory = partial(
        live_daily_summary, entities=read_table(spark, data_dir, "entities"), tz=tz
    )
    return replay(job_factory, "requests", spark, data_dir, output_dir)


def stream_sliding_error_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_requests: int = 10,
    min_percent: int = 5,
) -> DataFrame:
    """Monitor each API's server error rate over 15-minute sliding windows and return the threshold breaches."""
    entities = read_table(spark, data_dir, "entities")
    job_factory = partial(
        live_error_breaches,
        entities=entities,
        min_requests=min_requests,
        min_percent=min_percent,
    )
    return replay(job_factory, "requests", spark, data_dir, output_dir)


def _with_minute_buckets(requests: DataFrame, tz: str) -> DataFrame:
    return bucket_by_minute(bucket_by_day(requests, tz)).withColumnRenamed(
        "ts", "minute_start"
    )
