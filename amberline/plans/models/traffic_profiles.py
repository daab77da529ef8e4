"""Cluster endpoints by their hourly traffic profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.times import local_hour
from amberline.operators.rollups import filter_attributable_requests
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_table

_HOURS_PER_DAY = 24
_PROFILES_PER_TASK = 100_000
# K-means always converges, so no iteration limit is needed.
_UNLIMITED_ITERATIONS = 2**31 - 1


def hourly_profiles(requests: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return each endpoint's total ``requests`` and its ``profile``, the share of requests in each local hour."""
    hours = sequence(lit(0), lit(_HOURS_PER_DAY - 1))
    shares = transform(
        hours,
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0))
        / col("requests"),
    )
    return (
        filter_attributable_requests(requests)
        .groupBy("entity_id", local_hour("ts", tz).alias("hour"))
        .count()
        .groupBy("entity_id")
        .agg(
            F.sum("count").alias("requests"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .select("entity_id", "requests", shares.alias("profile"))
    )


def assign_clusters(profiles: DataFrame, clusters: int, seed: int = 1) -> DataFrame:
    """Add each profile's k-means ``cluster_id``.

    K-means initialization depends on partitioning and row order. Both are derived from the data
    alone, so the same request log gives the same result on any Spark cluster.
    """
    profiles = materialize(profiles)
    row_count, distinct_count = profiles.agg(
        count("*"), count_distinct(xxhash64("profile"))
    ).first()
    clusters = min(clusters, distinct_count)
    if clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    features = array_to_vector(col("profile"))
    repartitioned = profiles.repartition(
        math.ceil(row_count / _PROFILES_PER_TASK), "entity_id"
    )
    kmeans = KMeans(
        k=clusters,
        seed=seed,
        initSteps=5,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=1e-5,
        predictionCol="cluster_id",
    )
    model = kmeans.fit(
        repartitioned.sortWithinPartitions("entity_id").withColumn("features", features)
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def traffic_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    min_requests: int = 50,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Cluster endpoints by their traffic per hour of day, to plan capacity and maintenance per group."""
    profiles = hourly_profiles(read_table(spark, data_dir, "requests"), tz)
    clustered = assign_clusters(
        profiles.filter(col("requests") >= min_requests), clusters
    )
    centroid = array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "entity_id",
        "requests",
        (array_position("profile", array_max("profile")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )
