"""Exact Jaccard set similarity join, using prefix filtering to avoid comparing all sets that share an item.

Follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008).
With each set's items sorted by ascending frequency, two similar sets must share an item in their
prefixes. An item contained in nearly every set sorts last, so it generates no candidate pairs.

Input sets are distinct rows of ``set_id``, ``item`` and ``chunk``. ``chunk`` is a coarse function of
the item, used to split a large set into arrays that fit in a row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from amberline.operators.components import label_components
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.sizing import repartition_across_cores
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize

# Sets that share an item are compared in blocks of roughly this many sets per side.
_BLOCK_SETS = 1_000

# An item is treated as a hot key if it is in the prefix of more than this many sets.
_CROWD_SETS = 200

# Tolerance that keeps floating-point error from pushing an integer-valued bound above its exact value.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum overlap (``min_shared``) and Jaccard similarity (``min_similarity``) for two sets to be similar."""

    min_shared: int
    min_similarity: float

    def is_reachable(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes would be similar if they shared ``overlap`` items."""
        required_overlap = (
            (size + other_size) * self.min_similarity / (1 + self.min_similarity)
        )
        return (overlap >= self.min_shared) & (overlap >= required_overlap - _EPSILON)

    def could_meet_larger(self) -> Column:
        """Prefix filter: check whether an item can be the first one shared with a similar set at least as large."""
        return self.is_reachable(col("rest"), col("size"), col("size"))

    def could_meet_smaller(self) -> Column:
        """Prefix filter: check whether an item can be the first one shared with a similar set at most as large."""
        return self.is_reachable(
            col("rest"), col("size"), col("size") * self.min_similarity
        )


def find_similar_pairs(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return all similar pairs as ``id_a`` < ``id_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``."""
    ranked = _rank_items(members, threshold)
    return _verify_candidates(
        _candidate_pairs(ranked, ranked, threshold), ranked, threshold
    )


def find_connecting_pairs(
    members: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return a subset of the similar pairs (``id_a``, ``id_b``) that yields the same connected components.

    A large cluster of near-duplicate sets has a quadratic number of similar pairs. Its sets are therefore
    first compared with a single hub set from the cluster, and sets connected this way are not compared again.
    """
    ranked = _rank_items(members, threshold)
    hubs = materialize(
        ranked.filter(threshold.could_meet_larger())
        .groupBy("item")
        .agg(
            min_by(_set_info_struct(), xxhash64("set_id", "item")).alias("x"),
            count("*").alias("crowd"),
        )
        .filter(col("crowd") > _CROWD_SETS)
    )
    if hubs.isEmpty():
        return _verify_candidates(
            _candidate_pairs(ranked, ranked, threshold), ranked, threshold
        ).select("id_a", "id_b")

    prefixes = ranked.filter(threshold.could_meet_smaller())
    hub_candidates = skew_aware_join(
        prefixes.withColumn("y", _set_info_struct()), hubs, ["item"]
    )
    hub_edges = materialize(
        _verify_candidates(hub_candidates, ranked, threshold).select("id_a", "id_b")
    )
    labelled = materialize(label_components(prefixes, "set_id", hub_edges))
    component_sizes = labelled.groupBy("item", "group_id").count()
    largest_components = component_sizes.groupBy("item").agg(
        F.max(struct("count", "group_id"))["group_id"].alias("group_id")
    )
    inside, outside = (
        skew_aware_join(labelled, largest_components, largest_components.columns, how)
        for how in ("left_semi", "left_anti")
    )
    remaining = _candidate_pairs(outside, labelled, threshold).union(
        _candidate_pairs(inside, outside, threshold)
    )
    return hub_edges.union(
        _verify_candidates(remaining, ranked, threshold).select("id_a", "id_b")
    )


def _rank_items(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Add the set ``size``, the item ``frequency``, and ``rest``, the length of the suffix starting at the item."""
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    running_counts = add_running_aggregates(
        skew_aware_join(members, frequencies, ["item"]),
        ["set_id"],
        [desc("frequency"), desc("item")],
        {"commoner": (F.sum, lit(1))},
        sized_by=members,
    )
    suffix_length = coalesce("commoner", lit(0)) + 1
    ranked = running_counts.select(
        *members.columns,
        "frequency",
        col("commoner_total").alias("size"),
        suffix_length.alias("rest"),
    )
    return materialize(ranked.filter(col("size") >= threshold.min_shared))


def _set_info_struct() -> Column:
    return struct("size", "set_id", "rest")


def _candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return pairs of sets ``x`` and ``y`` that share a prefix item and have enough items after it to be similar."""
    num_blocks = ceil(col("frequency") / _BLOCK_SETS)
    block_id = pmod(xxhash64("set_id"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    join_keys = ["item", "row", "column"]
    left = smaller.filter(threshold.could_meet_larger()).select(
        "item", block_id, all_block_ids, _set_info_struct()
    )
    right = larger.filter(threshold.could_meet_smaller()).select(
        "item", all_block_ids, block_id, _set_info_struct()
    )
    x, y = col("x"), col("y")
    return (
        repartition_across_cores(left.toDF(*join_keys, "x"), *join_keys)
        .join(
            repartition_across_cores(right.toDF(*join_keys, "y"), *join_keys), join_keys
        )
        .filter(
            (x < y)
            & threshold.is_reachable(least(x["rest"], y["rest"]), x["size"], y["size"])
        )
        .select(x, y)
    )


def _verify_candidates(
    candidates: DataFrame, ranked: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Compute the exact overlap of each candidate pair, chunk by chunk, and keep the similar pairs."""
    sides = [struct(f"{side}.set_id", f"{side}.size") for side in ("x", "y")]
    a, b = least(*sides), greatest(*sides)
    pairs = candidates.select(a["set_id"], b["set_id"], a["size"], b["size"]).toDF(
        "id_a", "id_b", "size_a", "size_b"
    )
    chunks = ranked.groupBy("set_id", "chunk").agg(collect_list("item").alias("items"))
    with_a = skew_aware_join(
        materialize(pairs.distinct()), chunks.toDF("id_a", "chunk", "items_a"), ["id_a"]
    )
    with_both = skew_aware_join(
        with_a, chunks.toDF("id_b", "chunk", "items_b"), ["id_b", "chunk"]
    )
    overlap = col("shared")
    return (
        with_both.groupBy(*pairs.columns)
        .agg(F.sum(F.size(array_intersect("items_a", "items_b"))).alias("shared"))
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
        .filter(
            (overlap >= threshold.min_shared)
            & (col("similarity") >= threshold.min_similarity)
        )
    )
