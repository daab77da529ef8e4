"""Detect endpoints that are red in the same minutes, which suggests a shared dependency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from amberline.functions.bands import is_red
from amberline.functions.times import DAY, period_index
from amberline.operators.components import summarize_components
from amberline.operators.points import get_valid_points
from amberline.operators.similarity import (
    SimilarityThreshold,
    find_connecting_pairs,
    find_similar_pairs,
)
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_table

MIN_SHARED_MINUTES = 5
MIN_SIMILARITY = 0.5


def red_minute_sets(series: DataFrame) -> DataFrame:
    """Return the minutes in which each endpoint's average latency is red, as set membership rows."""
    red_points = get_valid_points(series, "avg").filter(is_red("value"))
    members = red_points.select("entity_id", unix_micros("ts"), period_index("ts", DAY))
    return materialize(members.toDF("set_id", "item", "chunk"))


def co_degradation_pairs(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = MIN_SHARED_MINUTES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find all endpoint pairs whose red minutes meet the overlap and similarity thresholds."""
    members = red_minute_sets(read_table(spark, data_dir, "minute_series"))
    pairs = find_similar_pairs(members, SimilarityThreshold(min_shared, min_similarity))
    return pairs.toDF(
        "entity_a", "entity_b", "red_a", "red_b", "shared_minutes", "similarity"
    )


def co_degradation_groups(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = MIN_SHARED_MINUTES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find failure domains: connected components of endpoints with similar red minutes."""
    members = red_minute_sets(read_table(spark, data_dir, "minute_series"))
    edges = find_connecting_pairs(
        members, SimilarityThreshold(min_shared, min_similarity)
    )
    count_columns = {"group_endpoints": "set_id", "group_red_minutes": "item"}
    return summarize_components(
        members, "set_id", edges, count_columns
    ).withColumnRenamed("set_id", "entity_id")
