"""Test the distributed operators against brute-force results, using both small-data and large-data plans."""

import random
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, size, spark_partition_id, when

from amberline.functions.times import HOUR
from amberline.operators import similarity, skew
from amberline.operators.components import label_components
from amberline.operators.ordered import (
    top_n_per_group,
    add_running_aggregates,
    add_row_number,
)
from amberline.operators.percentiles import (
    aggregate_percentiles,
    input_partition_id,
    pack_values,
    merge_packs,
)
from amberline.operators.similarity import (
    SimilarityThreshold,
    find_connecting_pairs,
    find_similar_pairs,
)
from amberline.operators.sizing import fits_broadcast
from amberline.operators.timelines import collapse_runs
from amberline.sinks.scratch import materialize
from tests.building import at, collect_rows, make_df, settings
from tests.comparison import assert_same_rows

PERCENTS = [0, 50, 70, 99, 100]


@pytest.fixture(
    params=["no hot groups", "listed", "broadcast", "too many to broadcast"]
)
def any_size(request, monkeypatch):
    if request.param != "no hot groups":
        request.getfixturevalue("as_if_huge")
    if "broadcast" in request.param:
        monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    if "too many" in request.param:
        monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 2)


@pytest.fixture
def groups() -> dict[str | None, list[int | None]]:
    rng = random.Random(1)
    return {
        "spread": [
            round(rng.lognormvariate(12, 3)) * rng.choice([-1, 1, 1])
            for _ in range(700)
        ],
        "one bin": [10**12 + rng.randrange(10**6) for _ in range(300)],
        "equal": [30_000_000] * 200,
        "extremes": [-(2**63), 2**63 - 1] * 20,
        "unknown": [None] * 50,
        "single": [7, None],
        None: list(range(40)),
    }


def make_grouped_df(spark, groups):
    return make_df(
        spark,
        "key string, n bigint",
        [(key, n) for key, values in groups.items() for n in values],
    )


def expected_percentiles(groups):
    for key, values in groups.items():
        non_null = [float(value) for value in values if value is not None]
        yield key, len(values), *(
            np.percentile(non_null, PERCENTS).tolist()
            if non_null
            else [None] * len(PERCENTS)
        )


@pytest.mark.usefixtures("any_size")
def test_percentiles_are_exact(spark, groups):
    result_df = aggregate_percentiles(
        make_grouped_df(spark, groups), ["key"], "n", PERCENTS, F.count("*")
    )
    assert_same_rows(collect_rows(result_df), expected_percentiles(groups), 1e-13)


@pytest.mark.usefixtures("any_size")
def test_percentiles_of_packed_values_are_exact(spark, groups):
    packed_df = pack_values(
        make_grouped_df(spark, groups), ["key"], "n", F.count("*").alias("rows")
    )
    result_df = aggregate_percentiles(
        packed_df, ["key"], "values", PERCENTS, F.sum("rows")
    )
    assert_same_rows(collect_rows(result_df), expected_percentiles(groups), 1e-13)


@pytest.mark.usefixtures("as_if_huge")
def test_merged_packs_do_not_span_input_partitions(spark):
    df = spark.range(0, 400, 1, 4).withColumns(
        {"day": lit(0), "minute": col("id") % 10}
    )
    daily_df = merge_packs(
        pack_values(df, ["day", "minute"], "id", input_partition_id()), ["day"]
    )
    assert collect_rows(daily_df.select(size("values"))) == [(100,)] * 4


@pytest.mark.usefixtures("any_size")
def test_add_running_aggregates(spark, groups):
    groups = {
        key: sorted({n % 10**6 for n in values if n is not None})
        for key, values in groups.items()
    }
    result_df = add_running_aggregates(
        make_grouped_df(spark, groups),
        ["key"],
        ["n"],
        {"sum": (F.sum, "n"), "last": (F.max, "n")},
    )
    expected = [
        (key, n, preceding_sum, previous_value, sum(values), values[-1])
        for key, values in groups.items()
        for n, preceding_sum, previous_value in zip(
            values, [None, *accumulate(values)], [None, *values]
        )
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_row_numbers_are_consecutive_with_many_ties(spark):
    groups = {"a": [1, *[5] * 300, 9], "b": list(range(50))}
    numbered_df = add_row_number(
        make_grouped_df(spark, groups), ["key"], ["n"], "place"
    )
    expected = [
        (key, n, row_number)
        for key, values in groups.items()
        for row_number, n in enumerate(values, 1)
    ]
    assert_same_rows(collect_rows(numbered_df), expected)


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(3000).withColumn("key", col("id") % 2)
    expected = [(n, n % 2, n // 2 + 1) for n in range(2 * limit)]
    assert_same_rows(
        collect_rows(top_n_per_group(df, ["key"], ["id"], limit, "place")), expected
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, groups, how):
    fact_df = make_grouped_df(spark, groups)
    dimension_df = make_df(
        spark,
        "key string, label int",
        [("spread", 1), ("spread", 2), ("single", 3), (None, 4)],
    )
    salted_df = skew.skew_aware_join(fact_df, dimension_df, ["key"], how)
    plain_df = fact_df.join(dimension_df, "key", how)
    assert_same_rows(collect_rows(salted_df), collect_rows(plain_df))


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(0, 1200, 1, 12).select(
        when(col("id") > 9, 0).otherwise(col("id")).alias("id")
    )
    partition_counts_df = (
        skew.skew_aware_join(fact_df, spark.range(10), ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in collect_rows(partition_counts_df)) < 800


def test_fits_broadcast_respects_size_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert fits_broadcast(spark.range(10))
        assert fits_broadcast(spark.range(100_000).filter("id < 10"))
        assert not fits_broadcast(spark.range(100_000))


@pytest.mark.parametrize("hot_group_rows", ["25", "1000000"])
def test_highly_compressed_large_table_is_not_broadcast(spark, capsys, hot_group_rows):
    names_df = materialize(
        spark.range(0, 5000, 1, 1).withColumn("name", lit("/cart" * 100))
    )
    fact_df = spark.range(50_000).select(least("id", lit(4999)).alias("id"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            skew.HOT_GROUP_ROWS_SETTING: hot_group_rows,
        },
    ):
        joined_df = skew.skew_aware_join(fact_df, names_df, ["id"], "left")
        joined_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert collect_rows(joined_df.groupBy("name").count()) == [
            ("/cart" * 100, 50_000)
        ]


def test_collapse_runs_across_multiple_day_boundaries(spark):
    rng = random.Random(2)
    states = [
        state % 2 for state in range(30) for _ in range(rng.choice([1, 2, 24, 80]))
    ]
    points_df = make_df(
        spark,
        "key int, ts timestamp, state int",
        [(0, at(60 * n), s) for n, s in enumerate(states)],
    )
    runs_df = collapse_runs(
        points_df,
        ["key"],
        "state",
        lambda prev, curr, gap: (prev == curr) & (gap == HOUR),
        {"size": (F.sum, lit(1))},
    )
    hours_by_run = [
        [hour for hour, _ in run]
        for _, run in groupby(enumerate(states), lambda point: point[1])
    ]
    expected = [(at(60 * run[0]), at(60 * run[-1]), len(run)) for run in hours_by_run]
    assert_same_rows(
        collect_rows(runs_df.select("first_ts", "last_ts", "size")), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(299, n) for n in range(200, 299)]
    edges_df = make_df(spark, "a bigint, b bigint", [*chain, *star, *star, (170, 170)])
    expected = [(n, 0 if n <= 150 else min(n, 200)) for n in range(300)]
    assert_same_rows(
        collect_rows(label_components(spark.range(300), "id", edges_df)), expected
    )


def make_membership_df(spark, sets):
    rows = [
        (set_id, item, item // 5) for set_id, items in enumerate(sets) for item in items
    ]
    return make_df(spark, "set_id int, item int, chunk int", rows)


def expected_similar_pairs(sets, threshold):
    return [
        (i, j, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold.min_shared
        and len(a & b) / len(a | b) >= threshold.min_similarity
    ]


def expected_components(pairs):
    component_by_node = {}
    for a, b, *_ in pairs:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_of_random_graph(spark):
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(400), 2)) for _ in range(260)]
    expected_labels = {
        node: min(component)
        for component in expected_components(edges)
        for node in component
    }
    labeled_df = label_components(
        spark.range(400), "id", make_df(spark, "a bigint, b bigint", edges)
    )
    assert_same_rows(
        collect_rows(labeled_df),
        [(node, expected_labels.get(node, node)) for node in range(400)],
    )


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityThreshold(5, 0.5),
        SimilarityThreshold(1, 0.2),
        SimilarityThreshold(2, 0.7),
        SimilarityThreshold(1, 1.0),
    ],
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, likeness):
    monkeypatch.setattr(similarity, "_BLOCK_SETS", 16)
    rng = random.Random(3)
    sets = [{0, *rng.sample(range(16), rng.randint(0, 11))} for _ in range(120)]
    expected = expected_similar_pairs(sets, likeness)
    assert expected
    assert_same_rows(
        collect_rows(find_similar_pairs(make_membership_df(spark, sets), likeness)),
        expected,
    )


def test_connecting_pairs_sparsify_dense_cluster_and_preserve_components(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_CROWD_SETS", 20)
    rng = random.Random(4)
    threshold = SimilarityThreshold(5, 0.5)
    dense_cluster = [
        {*range(20), *rng.sample(range(20, 200), rng.choice([0, 1, 2, 3, 19]))}
        for _ in range(300)
    ]
    chain = [set(range(start, start + 20)) for start in range(5, 60, 5)]
    other_sets = [set(rng.sample(range(300, 316), 7)) for _ in range(40)]
    sets = dense_cluster + chain + other_sets
    actual = collect_rows(
        find_connecting_pairs(make_membership_df(spark, sets), threshold)
    )
    expected = expected_similar_pairs(sets, threshold)
    assert expected_components(
        pair for pair in actual if pair[0] != pair[1]
    ) == expected_components(expected)
    assert len(actual) < len(expected) / 5
