"""Alerts that open after three consecutive red minutes and close only after three consecutive green minutes.

Points are partitioned by day and time of day, and each partition is summarized as a few *marks* (streak
transitions) per endpoint. A batch reads points only from the affected partitions. Alerts are computed from the
marks, regardless of how long they have been open.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    max_by,
    struct,
    unix_micros,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.bands import latency_band_from_micros
from amberline.functions.times import MINUTE, local_day, shift
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.selection import select_metric
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize
from amberline.sinks.table import Table
from amberline.streaming.live import (
    DAY_PARTITION_COLUMNS,
    RESULT_TABLE,
    MicroBatch,
    StreamingJob,
)
from amberline.streaming.replay import replay

_COLUMNS = ["entity_id", "opened_at", "closed_at", "red_points"]

# Time between the first and last points of a three-minute streak.
_STREAK_SPAN = 2 * MINUTE


def mark_streaks(points: DataFrame) -> DataFrame:
    """Emit a mark, per endpoint and partition, at each point that completes a streak of a new colour.

    A mark has that point's ``ts``, the ``streak`` colour, and the count of ``red_points`` up to the next mark.
    Red points before a partition's first streak get a mark with a null ``streak``.
    """
    partition_cols = ["entity_id", *DAY_PARTITION_COLUMNS]
    window = Window.partitionBy(*partition_cols).orderBy(unix_micros("ts"))
    first_band, second_band = (
        F.max("band").over(window.rangeBetween(-lag, -lag))
        for lag in (_STREAK_SPAN, MINUTE)
    )
    streak = when(
        (col("band") == first_band) & (col("band") == second_band), col("band")
    )
    prev_streak = last("streak", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_red = col("band") == "red"
    return (
        points.withColumn("band", latency_band_from_micros("value"))
        .filter(col("band").isin("green", "red"))
        .withColumn("streak", streak)
        .filter(col("is_own") & (is_red | isnotnull("streak")))
        .withColumn(
            "turns", isnotnull("streak") & ~col("streak").eqNullSafe(prev_streak)
        )
        .withColumn("mark", count_if("turns").over(window))
        .groupBy(*partition_cols, "mark")
        .agg(
            F.min("ts").alias("ts"),
            F.max("streak").alias("streak"),
            count_if(is_red).alias("red_points"),
        )
        .drop("mark")
    )


def find_alerts(marks: DataFrame) -> DataFrame:
    """Aggregate streak marks into alerts.

    A mark belongs to an alert if the latest red streak is more recent than the latest preceding green
    streak. All marks of one alert share that green streak, so it serves as the grouping key.
    """

    def streak_ts(band: str) -> Column:
        return when(col("streak") == band, col("ts"))

    last_streak_aggs = {
        f"last_{band}": (F.max, streak_ts(band)) for band in ("red", "green")
    }
    last_red_ts = coalesce(streak_ts("red"), "last_red")
    red_points_while_open = when(col("streak") == "green", 0).otherwise(
        col("red_points")
    )
    return (
        add_running_aggregates(marks, ["entity_id"], ["ts"], last_streak_aggs)
        .filter(last_red_ts == greatest(last_red_ts, "last_green"))
        .groupBy("entity_id", "last_green")
        .agg(F.min("ts"), F.max(streak_ts("green")), F.sum(red_points_while_open))
        .drop("last_green")
        .toDF(*_COLUMNS)
    )


def live_red_alerts(
    series: DataFrame, metric: str = "p95", tz: str = TIME_ZONE
) -> StreamingJob:
    """Build a job that maintains each endpoint's alerts, revising them when points arrive late or are refetched."""

    def keep_latest(points: DataFrame) -> DataFrame:
        return points.groupBy("entity_id", "ts", *DAY_PARTITION_COLUMNS, "is_own").agg(
            max_by("value", "fetched_at").alias("value"),
            F.max("fetched_at").alias("fetched_at"),
        )

    def process_batch(batch: MicroBatch) -> None:
        # Replicate a point into the next partition if it could start a streak that ends there.
        timestamps = (shift("ts", offset) for offset in (0, MINUTE, _STREAK_SPAN))
        partitions = [
            struct(
                local_day(ts, tz).alias("day"), batch.time_part(ts, tz).alias("part")
            )
            for ts in timestamps
        ]
        replicated = batch.rows.select("*", inline(array_distinct(array(*partitions))))
        batch.merge(
            "points",
            replicated.withColumn(
                "is_own", struct(*DAY_PARTITION_COLUMNS) == partitions[0]
            ),
            keep_latest,
        )
        batch.derive("marks", "points", mark_streaks)
        if batch.is_new_to(batch.table(RESULT_TABLE)):
            _recompute_alerts(
                batch, batch.table("marks"), batch.table(RESULT_TABLE), tz
            )

    return StreamingJob(
        select_metric(series, metric).select("entity_id", "ts", "value", "fetched_at"),
        process_batch,
        _COLUMNS,
    )


def stream_red_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "p95",
) -> DataFrame:
    """Raise an alert when an endpoint stays red for three minutes, and clear it after three green minutes."""
    return replay(
        partial(live_red_alerts, metric=metric),
        "minute_series",
        spark,
        data_dir,
        output_dir,
    )


def _recompute_alerts(batch: MicroBatch, marks: Table, alerts: Table, tz: str) -> None:
    """Recompute the alerts of each changed endpoint, starting from the last time it had no open alert.

    That is its earliest changed point, or the start of the alert that was open at that point.
    """
    part = batch.key_part("entity_id")
    changed = batch.rows.groupBy("entity_id").agg(F.min("ts").alias("since"))
    if alerts.exists:
        not_yet_closed = isnull("closed_at") | (col("closed_at") >= col("since"))
        since = F.min(least("since", when(not_yet_closed, col("opened_at"))))
        changed = (
            changed.join(alerts.read(), "entity_id", "left")
            .groupBy("entity_id")
            .agg(since.alias("since"))
        )
    changed = materialize(changed)
    first_days = changed.groupBy(part).agg(local_day(F.min("since"), tz)).collect()
    days = {*marks.days, *alerts.days}
    affected_partitions = [
        {"day": day, "part": part_id}
        for part_id, first_day in first_days
        for day in days
        if day >= first_day
    ]

    recent_marks = skew_aware_join(
        marks.read({partition["day"] for partition in affected_partitions}),
        changed,
        ["entity_id"],
    )
    updated = find_alerts(recent_marks.filter(col("ts") >= col("since")))
    if alerts.exists:
        existing = alerts.read(affected_partitions).join(changed, "entity_id", "left")
        unchanged = existing.filter(isnull("since") | (col("opened_at") < col("since")))
        updated = updated.unionByName(unchanged.select(*_COLUMNS))
    alerts.replace(
        updated.withColumns({"day": local_day("opened_at", tz), "part": part}),
        affected_partitions,
        batch.progress,
    )
