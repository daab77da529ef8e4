"""Roll up the raw request log into per-endpoint metrics by minute or day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.columns import (
    ColumnOrName,
    Measures,
    as_column,
    select_measure_inputs,
    merge_measures,
)
from amberline.functions.numbers import indicator, percentage
from amberline.functions.times import MINUTE, day_start, local_day, period_start
from amberline.operators.percentiles import (
    aggregate_percentiles_single_scan,
    pack_values,
)
from amberline.operators.selection import named_entities
from amberline.operators.skew import skew_aware_join

BUCKET_KEY = ("entity_id", "ts")


def request_count() -> Column:
    """Return an aggregate that counts requests."""
    return count("*")


def error_count() -> Column:
    """Return an aggregate that counts server errors. A null ``is_error`` does not count as an error."""
    return count_if("is_error")


def server_error_rate() -> Column:
    """Return an aggregate for server errors as a percentage of all requests."""
    return percentage(error_count(), request_count())


def latency_avg() -> Column:
    """Return an aggregate for the mean of the non-null latencies, in microseconds."""
    return avg("latency_us")


def traffic_measures() -> Measures:
    """Return the additive measures ``requests`` and ``errors``, which can be summed across time or batches."""
    return {
        "requests": (F.sum, lit(1).cast("bigint")),
        "errors": (F.sum, indicator("is_error")),
    }


def latency_measures(latency: ColumnOrName) -> Measures:
    """Return the additive components of mean latency: the count ``timed`` and the sum ``total_us``."""
    latency = as_column(latency)
    # Sum as a double: it is exact up to 285 years of total latency and doesn't overflow beyond that.
    return {
        "timed": (F.sum, indicator(latency.isNotNull())),
        "total_us": (F.sum, latency.cast("double")),
    }


def with_mean_latency(df: DataFrame) -> DataFrame:
    """Replace the ``latency_measures`` columns with the ``avg`` metric."""
    return df.withColumn("avg", try_divide("total_us", "timed")).drop(
        "total_us", "timed"
    )


def with_traffic_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``traffic_measures`` columns with the ``count`` and ``error_rate`` metrics."""
    metrics = {"count": col("requests"), "error_rate": percentage("errors", "requests")}
    return df.withColumns(metrics).drop("requests", "errors")


def valid_latency() -> Column:
    """Return the request latency, or null if it is negative due to a clock error."""
    return when(col("latency_us") >= 0, col("latency_us"))


def filter_valid_latency(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-negative latency."""
    return requests.filter(col("latency_us") >= 0)


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with ``request_id`` and the given columns.

    Redelivered requests are exact duplicates, so ``distinct`` is sufficient, and it drops duplicates
    map-side before the shuffle.
    """
    return requests.select("request_id", *columns).distinct()


def filter_attributable_requests(requests: DataFrame) -> DataFrame:
    """Keep requests that have both an endpoint and a timestamp."""
    return requests.filter(isnotnull("entity_id") & isnotnull("ts"))


def bucket_by_minute(requests: DataFrame) -> DataFrame:
    """Truncate ``ts`` to the minute, dropping requests without an endpoint or timestamp."""
    return filter_attributable_requests(requests).withColumn(
        "ts", period_start("ts", MINUTE)
    )


def bucket_by_day(requests: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add the local ``day``, dropping requests without an endpoint or timestamp."""
    return filter_attributable_requests(requests).withColumn("day", local_day("ts", tz))


def collect_latencies(
    requests: DataFrame, keys: Sequence[str], endpoint_lookup: DataFrame
) -> DataFrame:
    """Pre-aggregate each group into measures and a ``values`` array of valid latencies, then join on ``entity_id``."""
    measures = traffic_measures() | latency_measures(valid_latency())
    inputs = requests.select("*", *select_measure_inputs(measures))
    packs = pack_values(inputs, keys, valid_latency(), *merge_measures(measures))
    return skew_aware_join(packs, endpoint_lookup, ["entity_id"], weight=col("timed"))


def collect_daily_api_latencies(
    requests: DataFrame, entities: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Apply ``collect_latencies`` per named endpoint and local day to the requests with a valid latency."""
    return collect_latencies(
        bucket_by_day(filter_valid_latency(requests), tz),
        ["entity_id", "day"],
        named_entities(entities),
    )


def minute_metrics(requests: DataFrame, percents: Sequence[int] = ()) -> DataFrame:
    """Compute ``avg`` and optional percentiles such as ``p50`` per endpoint and minute with a non-null latency."""
    bucketed = bucket_by_minute(requests.filter(isnotnull("latency_us")))
    if not percents:
        return bucketed.groupBy(*BUCKET_KEY).agg(latency_avg().alias("avg"))
    return with_mean_latency(
        aggregate_percentiles_single_scan(
            bucketed, BUCKET_KEY, "latency_us", percents, latency_measures("latency_us")
        )
    )


def daily_metrics(
    requests: DataFrame,
    tz: str = TIME_ZONE,
    percents: Sequence[int] = DAILY_PERCENTILES,
) -> DataFrame:
    """Compute percentiles, ``count`` and ``error_rate`` per endpoint and local ``day``, which starts at ``ts``."""
    bucketed = bucket_by_day(requests, tz)
    aggregated = aggregate_percentiles_single_scan(
        bucketed, ["entity_id", "day"], "latency_us", percents, traffic_measures()
    )
    return with_traffic_metrics(aggregated).withColumn("ts", day_start("day", tz))


def unpivot_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows, keeping the other columns."""
    metric_structs = [
        struct(lit(metric).alias("metric"), col(metric).cast("double").alias("value"))
        for metric in metrics
    ]
    return df.select("*", inline(array(*metric_structs))).drop(*metrics)
