"""Hot key detection and skew-aware joins.

These functions run a small counting job while the query plan is built. The counts only affect which
plan is chosen; every plan returns the same rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from amberline.operators.sizing import (
    fits_broadcast,
    input_bytes,
    is_large,
    prevent_oversized_broadcast,
)
from amberline.sinks.scratch import materialize

HOT_GROUP_ROWS_SETTING = "spark.amberline.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 1_000_000

# Hot groups are identified by 8-byte hashes. These limit how many are inlined in an IN list or broadcast.
MAX_LISTED_GROUPS = 10_000
MAX_BROADCAST_GROUPS = 5_000_000

# Assumed on-disk row size, used to rule out hot groups from the input size alone.
_STORED_ROW_BYTES = 8


def may_have_hot_groups(rows: DataFrame) -> bool:
    """Return False if the whole input fits in one task, so skew detection can be skipped."""
    return input_bytes(rows) > _STORED_ROW_BYTES * _hot_group_threshold(rows)


def hot_group_filter(
    rows: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> Column | None:
    """Return a predicate on ``keys`` that matches every hot group, or None if there are none.

    A group is hot if its row count exceeds ``spark.amberline.hotGroupRows``. If ``weight`` is given, each
    row counts as that many rows. The predicate may have false positives, and matches all groups if there
    are too many hot ones to broadcast. Any group it does not match is guaranteed to be small.
    """
    if weight is None and not may_have_hot_groups(rows):
        return None
    hot_groups = _find_hot_groups(rows, keys, weight)
    hashes = list(_collect_hottest_groups(hot_groups))
    if not hashes:
        return None
    if len(hashes) < MAX_LISTED_GROUPS:
        return xxhash64(*keys).isin(hashes)
    if hot_groups.count() <= MAX_BROADCAST_GROUPS:
        return xxhash64(*keys).isin(broadcast(materialize(hot_groups.select("hash"))))
    return lit(True)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to ``keys_df`` if it can be broadcast, else return ``rows`` as is. The caller must still join."""
    return (
        rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> dict[int, int]:
    """Map the hash of each of the hottest keys to the number of tasks its rows would fill."""
    return _collect_hottest_groups(_find_hot_groups(rows, keys, weight))


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
    is_small: bool | None = None,
    hottest: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table with few rows per key.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled: each hot key is
    salted in proportion to its row count, and its dimension rows are replicated for every salt.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Each fact counts as ``weight`` rows.

    Sizing either side evaluates it an extra time. To avoid that, pass ``fits_broadcast`` of the dimension as
    ``is_small``, or ``find_hot_keys`` of the facts as ``hottest``.
    """
    keys = list(keys)
    if is_small is None:
        is_small = fits_broadcast(dimension)
    if is_small:
        return facts.join(broadcast(dimension), keys, how)
    dimension = prevent_oversized_broadcast(dimension)
    if hottest is None and may_have_hot_groups(facts):
        hottest = find_hot_keys(facts, keys, weight)
    if not hottest:
        return facts.join(dimension, keys, how)
    num_salts = _salts_per_key(keys, hottest)
    # Salt by input partition ID because, unlike a random number, it is stable across task retries.
    salted = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hot_group_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )


def _find_hot_groups(
    rows: DataFrame, keys: Sequence[str], weight: Column | None
) -> DataFrame:
    """Return each hot group's ``hash`` and the number of ``tasks`` it would fill."""
    threshold = _hot_group_threshold(rows)
    group_size = count("*") if weight is None else F.sum(weight)
    groups = rows.groupBy(xxhash64(*keys).alias("hash")).agg(
        ceil(group_size / threshold).alias("tasks")
    )
    hot_groups = groups.filter(col("tasks") > 1)
    # Materialize so that reusing the result does not rescan a large input.
    return materialize(hot_groups) if is_large(rows) else hot_groups


def _collect_hottest_groups(hot_groups: DataFrame) -> dict[int, int]:
    return dict(hot_groups.orderBy(desc("tasks")).limit(MAX_LISTED_GROUPS).collect())


def _salts_per_key(keys: Sequence[str], tasks_by_hash: Mapping[int, int]) -> Column:
    """Return each key's salt count: two to four per task it would fill. Powers of two keep the expression short."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_tasks in tasks_by_hash.items():
        hashes_by_salt_count[2 << num_tasks.bit_length()].append(key_hash)
    cases = (
        when(xxhash64(*keys).isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))
