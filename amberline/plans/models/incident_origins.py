"""Detect incidents that span multiple endpoints and rank the likely origins of each.

Endpoints are grouped by home zone, the smallest zone each shares with another endpoint; an endpoint with no
home zone forms its own group. A *run* (the ``stretch`` column) is a period in which at least one endpoint of
a group is red, allowing for short gaps.

Runs in different zones are linked if their endpoints turn red within minutes of each other and overlap in
time. Each run keeps only the edge to its largest linked run, and each connected component is an incident.
Keeping every edge would merge all history into one incident in a fleet so large that some endpoint is always
turning red.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    sequence,
    struct,
    timestamp_micros,
)

from amberline.defaults import RED_MS
from amberline.functions.bands import is_red
from amberline.functions.columns import Measures, select_measure_inputs, merge_measures
from amberline.functions.numbers import indicator
from amberline.functions.times import (
    MINUTE,
    format_utc,
    micros_between,
    period_index,
    period_start,
)
from amberline.operators.components import label_components
from amberline.operators.ordered import add_running_aggregates, add_row_number
from amberline.operators.points import get_valid_points
from amberline.operators.skew import skew_aware_join
from amberline.operators.timelines import collapse_runs
from amberline.plans.series.episodes import with_episode_impact
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_tables

# Weight of each evidence score (scaled from 0 to 1) in the overall score.
WEIGHTS = {"onset": 0.45, "severity": 0.25, "errors": 0.15, "history": 0.15}

_INCIDENT_KEY = ["incident_id"]


def home_zones(zones: DataFrame) -> DataFrame:
    """Return the smallest zone that each endpoint shares with another endpoint."""
    members = zones.distinct()
    zone_sizes = members.groupBy("zone_id").count().filter(col("count") > 1)
    smallest_zone = F.min(struct("count", "zone_id"))["zone_id"]
    return (
        skew_aware_join(members, zone_sizes, ["zone_id"])
        .groupBy("entity_id")
        .agg(smallest_zone.alias("zone_id"))
    )


def incident_members(
    red_points: DataFrame, max_pause_minutes: int, max_lead_minutes: int
) -> DataFrame:
    """Return each endpoint's red time range, duration and peak latency per incident of two or more endpoints.

    ``red_points`` must include the home ``zone_id``, or null if there is none. Runs are built from each zone's
    distinct red minutes, so their input does not grow with the size of the zone.
    """
    group_key = coalesce(
        concat(lit("zone "), "zone_id"), concat(lit("endpoint "), "entity_id")
    )
    keyed_points = red_points.withColumns(
        {"circle": group_key, "minute": period_index("ts", MINUTE)}
    )
    runs = collapse_runs(
        keyed_points.select(
            "circle", period_start("ts", MINUTE).alias("ts")
        ).distinct(),
        ["circle"],
        lit(True),
        lambda _, __, gap: gap <= (max_pause_minutes + 1) * MINUTE,
        {},
    )
    minutes = explode(
        sequence(period_index("first_ts", MINUTE), period_index("last_ts", MINUTE))
    )
    run_minutes = runs.select(
        "circle", concat_ws(" ", format_utc("first_ts"), "circle"), minutes
    )
    run_points = skew_aware_join(
        keyed_points,
        materialize(run_minutes.toDF("circle", "stretch", "minute")),
        ["circle", "minute"],
    )
    measures: Measures = {
        "started_at": (F.min, "ts"),
        "ended_at": (F.max, timestamp_micros((col("minute") + 1) * MINUTE)),
        "red_minutes": (F.sum, lit(1)),
        "peak_ms": (F.max, col("value") / 1000),
    }
    member_key = ["stretch", "zone_id", "entity_id"]
    run_members = (
        run_points.select(*member_key, *select_measure_inputs(measures))
        .groupBy(*member_key)
        .agg(*merge_measures(measures))
    )
    run_members = materialize(run_members)
    labelled = label_components(
        run_members, "stretch", _largest_linked_runs(run_members, max_lead_minutes)
    )
    by_incident = labelled.groupBy(
        col("group_id").alias("incident_id"), "zone_id", "entity_id"
    )
    members = materialize(by_incident.agg(*merge_measures(measures)))
    incidents = members.groupBy(*_INCIDENT_KEY).agg(
        F.min("started_at").alias("incident_started_at"),
        F.max("ended_at").alias("incident_ended_at"),
        count("*").alias("endpoints"),
        F.max("peak_ms").alias("worst_ms"),
    )
    return skew_aware_join(
        members, incidents.filter(col("endpoints") > 1), _INCIDENT_KEY
    )


def incident_origin_ranking(
    spark: SparkSession,
    data_dir: str,
    max_pause_minutes: int = 2,
    max_lead_minutes: int = 5,
) -> DataFrame:
    """Rank the endpoints of each multi-endpoint incident by how likely they are to be its origin.

    The score ranges from 0 to 1. It favours endpoints that turned red first, exceeded the threshold the
    most, had a higher error rate than just before the incident, and were first to turn red in earlier
    incidents. An incident may span zones; ``zone_id`` is each endpoint's home zone.
    """
    series, requests, zones = read_tables(
        spark, data_dir, "minute_series", "requests", "zones"
    )
    red_points = (
        get_valid_points(series, "avg")
        .filter(is_red("value"))
        .select("entity_id", "ts", "value")
    )
    red_points = materialize(
        skew_aware_join(
            red_points, materialize(home_zones(zones)), ["entity_id"], "left"
        )
    )
    onset_delay = micros_between("incident_started_at", "started_at") / MINUTE
    members = incident_members(
        red_points, max_pause_minutes, max_lead_minutes
    ).withColumn("onset_delay_minutes", onset_delay)
    history_measures = {
        "earlier_incidents": (F.sum, lit(1)),
        "earlier_leads": (F.sum, indicator(col("onset_delay_minutes") == 0)),
    }
    members = add_running_aggregates(
        with_episode_impact(members, requests),
        ["entity_id"],
        ["started_at"],
        history_measures,
        sized_by=red_points,
    )
    score = sum(
        WEIGHTS[name] * evidence_score
        for name, evidence_score in _evidence_scores().items()
    )
    scored = members.fillna(0, list(history_measures)).withColumn(
        "score", F.round(score, 6)
    )
    return add_row_number(
        scored, _INCIDENT_KEY, [desc("score"), "entity_id"], "place"
    ).select(
        *_INCIDENT_KEY,
        "incident_started_at",
        "incident_ended_at",
        "endpoints",
        "place",
        "entity_id",
        "zone_id",
        "score",
        "onset_delay_minutes",
        "red_minutes",
        "peak_ms",
        "requests",
        "errors",
        *history_measures,
    )


def _largest_linked_runs(run_members: DataFrame, max_lead_minutes: int) -> DataFrame:
    """Map each run (``stretch``) to the largest run it is linked to, which may be itself.

    Each row is exploded into one join key per pair of onset minutes in which it could be the earlier or the
    later onset. Only the largest run on each side of a pair is kept, which avoids a pairwise endpoint join.
    """
    onset = period_index("started_at", MINUTE)
    last_minute = period_index("ended_at", MINUTE) - 1

    def build_key(earlier_onset: Column, lead: int, is_earlier: bool) -> Column:
        return struct(
            earlier_onset.alias("earlier"),
            lit(lead).alias("lead"),
            lit(is_earlier).alias("is_earlier"),
        )

    leads = range(max_lead_minutes + 1)
    join_keys = array(
        *(build_key(onset, lead, True) for lead in leads),
        *(build_key(onset - lead, lead, False) for lead in leads),
    )
    with_run_size = skew_aware_join(
        run_members, run_members.groupBy("stretch").count(), ["stretch"]
    )
    candidates = with_run_size.select("*", inline(join_keys)).filter(
        col("earlier") + col("lead") <= last_minute
    )
    by_opposite_side = candidates.groupBy(
        "earlier", "lead", (~col("is_earlier")).alias("is_earlier")
    )
    largest_runs = materialize(
        by_opposite_side.agg(F.max(struct("count", "stretch")).alias("largest"))
    )
    linked = skew_aware_join(
        candidates, largest_runs, ["earlier", "lead", "is_earlier"]
    )
    return linked.groupBy("stretch").agg(F.max("largest")["stretch"])


def _evidence_scores() -> dict[str, Column]:
    """Return a score from 0 to 1 per evidence type. Additive smoothing keeps small samples from looking certain."""
    error_rate = col("errors") / (col("requests") + 2)
    error_rate_before = col("errors_before") / (col("requests_before") + 2)
    return {
        "onset": 1 / (1 + col("onset_delay_minutes")),
        "severity": log(col("peak_ms") / RED_MS) / log(col("worst_ms") / RED_MS),
        "errors": greatest(error_rate - error_rate_before, lit(0.0)),
        "history": (col("earlier_leads") + 1 / col("endpoints"))
        / (col("earlier_incidents") + 1),
    }
