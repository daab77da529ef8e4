"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node
is relabelled to a nearby node that ranks low in a random order, and the remaining edges form a smaller graph.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize


def label_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest node id in each row's connected component. ``key`` is the node id column.

    ``edges`` has two columns of node ids. Each iteration shrinks the graph by a constant factor, so the iteration
    count is logarithmic in the graph size, even for a long chain. A star or a clique takes one iteration.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_leaders(edges, len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mapping)
        edges = _normalize_edges(edges)
    labelled = nodes.withColumn("group_id", col(key))
    if not mappings:
        return labelled

    final_mapping = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_mapping = materialize(
            _relabel_nodes(previous_mapping, "leader", final_mapping)
        )
    min_nodes = (
        final_mapping.groupBy("leader").agg(F.min("node")).toDF("node", "leader")
    )
    return _relabel_nodes(
        labelled,
        "group_id",
        materialize(_relabel_nodes(final_mapping, "leader", min_nodes)),
    )


def summarize_components(
    df: DataFrame, key: str, edges: DataFrame, count_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per node with its ``group_id`` and its component's distinct counts.

    ``count_columns`` maps each output name to the column whose distinct values are counted.
    """
    labelled = label_components(df, key, edges)
    counts = [
        count_distinct(column).alias(name) for name, column in count_columns.items()
    ]
    groups = materialize(labelled.groupBy("group_id").agg(*counts))
    return skew_aware_join(
        labelled.select(key, "group_id").distinct(), groups, ["group_id"]
    ).select(key, *groups.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lesser, in hash order, of its minimum neighbour and that node's own."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(iteration)).alias("hash"),
            col(node_col).alias("node"),
        )

    directed_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    min_neighbours = materialize(
        directed_edges.groupBy("node").agg(
            F.min(sort_key("neighbour"))["node"].alias("leader")
        )
    )
    two_hops = _relabel_nodes(
        min_neighbours.withColumn("next", col("leader")), "next", min_neighbours
    )
    return two_hops.select(
        "node", least(sort_key("leader"), sort_key("next"))["node"].alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        df, mapping.select("node", "leader").toDF(column, "_renamed"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_renamed", column)).select(*df.columns)
