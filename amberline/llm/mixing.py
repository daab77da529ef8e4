"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Each source gets a target: its weighted share of the budget, capped at a maximum number of passes over the source.
2. Output blocks are apportioned as seats. A source's quotient for its n-th seat is ``target / (2n - 1)``, and seats go
   to the highest quotients. Consecutive seats form shards, so each shard has an integer quota per source, and every
   prefix of the shard sequence is itself apportioned fairly.
3. Each source's documents are concatenated in a seeded order and split into blocks. Its seats are filled with
   blocks sampled by a seeded hash, exhausting one pass before starting the next.

Only document sizes are shuffled until the texts are requested. Ranks and prefix sums are computed in range buckets
(stripes), so a source of any size is distributed across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from amberline.llm.documents import (
    WORD_PATTERN,
    index_range,
    document_key,
    elements,
    evaluate_once,
    deduplicate_documents,
    null_to_empty,
    temp_column_name,
    join_results,
    extract_words,
)
from amberline.llm.tasks import store
from amberline.operators.ordered import add_running_aggregates, add_row_number
from amberline.operators.sizing import input_bytes
from amberline.operators.skew import skew_aware_join

BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
# By default, small mixes shrink the block size to reach this many blocks, which keeps rounding error low.
MIN_BLOCKS = 4096

# Approximate size of one stripe of a materialized table. The stripe count is clamped between 2 ** 6 and 2 ** 16.
_STRIPE_BYTES = 16 << 20
_BLOCKS_PER_ROW = 1 << 16

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, [], [asc_nulls_last("source")], "rank")
        index = ((col("rank") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in pattern])[index]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """The plan for a source mix.

    - ``documents``: one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    - ``seats``: the ``shard`` and ``source`` assigned to each zero-based ``block`` of the mix.
    - ``pieces``: the document slices that fill the blocks. Each has ``n_words`` words, starting at ``first_word`` in
      the document and at ``position`` in the block. Both offsets are zero-based.
    """

    documents: DataFrame
    seats: DataFrame
    pieces: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words sampled from each (``taken``), including repeats."""
        word_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        joined = self.documents.join(word_counts, "row", "left").fillna(0, "taken")
        return joined.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mix: one row of ``docs`` per piece, with the piece columns added and ``text`` sliced to the piece.

        Slices keep trailing whitespace, so an unsplit document is unchanged. Other columns pass through unless
        their names collide with a piece column.
        """
        key_col = temp_column_name()
        result_col = temp_column_name()
        piece_col = temp_column_name()
        fields = ["shard", "block", "position", "first_word", "n_words"]
        doc_pieces = store(
            self.pieces.groupBy("key", "size").agg(
                collect_list(struct(*fields)).alias("pieces")
            )
        )
        pieces = col(result_col)["pieces"]
        size = col(result_col)["size"]

        def add_piece_texts(words: Column) -> Column:
            def slice_text(piece: Column) -> Column:
                sliced = array_join(
                    elements(words, piece["first_word"], piece["n_words"]), ""
                )
                return when(piece["n_words"] == size, col("text")).otherwise(sliced)

            return transform(
                pieces, lambda piece: piece.withField("text", slice_text(piece))
            )

        is_split = exists(pieces, lambda piece: piece["n_words"] < size)
        words_with_whitespace = when(
            is_split, extract_words(null_to_empty(), rf"\s*{WORD_PATTERN}\s*")
        )
        df = join_results(
            deduplicate_documents(docs, document_key("source"), key_col),
            doc_pieces,
            result_col,
            col(key_col),
        )
        df = df.withColumn(
            piece_col, explode(evaluate_once(words_with_whitespace, add_piece_texts))
        )
        return df.withColumns(
            {name: col(piece_col)[name] for name in ["text", *fields]}
        ).drop(key_col, result_col, piece_col)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_passes: int = 1,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``docs``, which must also have a ``source`` column.

    Each target is capped at ``max_passes`` times the source size, and the excess is redistributed by weight among
    sources with remaining capacity. No word is sampled more than ``max_passes`` times. Each source ends up within about
    one block of its target. All blocks are the same size, except that a capped source, however small, gets a partial
    block for its remaining words. The result is deterministic for the same rows and seed, regardless of storage layout.

    Words are delimited by ASCII whitespace. Null or empty texts have no words and are never sampled; long texts span
    multiple blocks. A null source is treated as a regular source and sorts last in ties. Duplicate rows are counted
    separately. Other columns are ignored.
    """
    if (
        budget < 0
        or min(max_passes, shard_blocks, 1 if block_words is None else block_words) < 1
    ):
        raise ValueError(
            "budget must not be negative, and passes and sizes must be at least 1"
        )
    word_counts = docs.select(
        "doc_id",
        document_key("source").alias("key"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("origin"),
        regexp_count(null_to_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    sizes = store(word_counts.withColumn("row", monotonically_increasing_id()))
    sources = store(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = store(_allocate_targets(store(weight_fn(sources)), budget, max_passes))
    block_words = block_words or min(
        BLOCK_WORDS, max(1, _rounded_sum(sources, "target") // MIN_BLOCKS)
    )

    quotas = _compute_block_quotas(sources, max_passes, block_words)
    blocks = store(_explode_source_blocks(quotas))
    seats = store(
        _apportion_blocks(blocks, _rounded_sum(quotas, "votes"), shard_blocks)
    )
    sampled = _sample_blocks(blocks, block_words, seed).join(seats, ["origin", "claim"])
    documents = skew_aware_join(
        sizes, sources.select("origin", "source", "source_size", "target"), ["origin"]
    )
    pieces = _split_documents_into_blocks(
        documents, max_passes, block_words, seed
    ).join(sampled, ["origin", "number"])
    return MixPlan(
        documents, seats, pieces.drop("origin", "number", "claim"), block_words
    )


def _allocate_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate targets by water-filling: all uncapped sources get the same level of words per unit of weight.

    Sources saturate in order of capacity per unit of weight. Assuming that any prefix of that order is saturated gives
    a lower bound on the level, and one of those bounds is exact, so the maximum is the true level.
    """
    budget_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = max_passes * col("source_size")
    weight = greatest("weight", lit(0.0))
    aggs = {"full": (F.sum, capacity), "spent": (F.sum, weight)}
    cumulative = add_running_aggregates(
        sources.filter(weight > 0), [], [capacity / weight, "source"], aggs
    ).fillna(0, list(aggs))
    level = cumulative.agg(
        F.max(try_divide(budget_words - col("full"), col("spent_total") - col("spent")))
    ).first()[0]
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * (level or 0.0))
    )


def _rounded_sum(df: DataFrame, column: str) -> int:
    """Sum a column and round the total, using decimals so that row order cannot affect the rounding."""
    return round(df.agg(F.sum(col(column).cast("decimal(30, 6)"))).first()[0] or 0)


def _compute_block_quotas(
    sources: DataFrame, max_passes: int, block_words: int
) -> DataFrame:
    """Return sources with a positive target, with ``n_blocks`` across all passes and the target in blocks (``votes``)."""
    capacity = max_passes * col("source_size")
    capped_blocks = when(col("target") >= capacity, ceil(capacity / block_words))
    return sources.filter(col("target") > 0).select(
        "origin",
        "source_size",
        coalesce(capped_blocks, floor(capacity / block_words)).alias("n_blocks"),
        coalesce(capped_blocks, col("target") / block_words).alias("votes"),
    )


def _explode_source_blocks(sources: DataFrame) -> DataFrame:
    """Explode each source into one row per block, indexed by ``number``."""
    n_blocks = col("n_blocks")
    batch = explode(index_range(ceil(n_blocks / _BLOCKS_PER_ROW)))
    # An explicit partition count stops AQE from coalescing the small partitions.
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = sources.withColumn("batch", batch).repartition(
        n_partitions, "origin", "batch"
    )
    batch_start = col("batch") * _BLOCKS_PER_ROW
    block_numbers = explode(
        sequence(batch_start, least(batch_start + _BLOCKS_PER_ROW, n_blocks) - 1)
    )
    return batches.select(
        "origin", "source_size", "votes", block_numbers.alias("number")
    )


def _apportion_blocks(blocks: DataFrame, n_seats: int, shard_blocks: int) -> DataFrame:
    """Return the ``n_seats`` candidates with the highest quotients. Each source has one zero-based ``claim`` per block."""
    candidates = blocks.select(
        "origin", "origin.source", "votes", col("number").alias("claim")
    )
    quotient = col("votes") / (2 * col("claim") + 1)
    stripe = floor(-log2(quotient) * (1 << _estimate_stripe_bits(blocks)))
    ranked = _add_prefix_sum(
        candidates,
        [],
        stripe,
        [quotient.desc(), asc_nulls_last("source")],
        lit(1),
        "block",
    )
    shard = expr(f"block div {shard_blocks}").alias("shard")
    return ranked.filter(col("block") < n_seats).select(
        shard, "block", "source", "origin", "claim"
    )


def _sample_blocks(blocks: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Rank each source's blocks by pass and then by seeded hash. The rank is the ``claim`` that the block would fill."""
    sort_hash = xxhash64(lit(seed), "origin", "number")
    stripe = array(
        expr(f"number * {block_words} div source_size"),
        shiftright(sort_hash, 64 - _estimate_stripe_bits(blocks)),
    )
    return _add_prefix_sum(
        blocks, ["origin"], stripe, [sort_hash, "number"], lit(1), "claim"
    ).drop("source_size", "votes")


def _split_documents_into_blocks(
    documents: DataFrame, max_passes: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents at block boundaries, returning one row per document and source block ``number`` it overlaps."""
    sort_hash = xxhash64(lit(seed), "key")
    stripe = shiftright(sort_hash, 64 - _estimate_stripe_bits(documents))
    non_empty = documents.filter(col("size") > 0).select(
        "row", "key", "doc_id", "origin", "size", "source_size"
    )
    with_offsets = _add_prefix_sum(
        non_empty, ["origin"], stripe, [sort_hash, "key", "row"], col("size"), "offset"
    )
    starts = transform(
        index_range(lit(max_passes)),
        lambda pass_idx: pass_idx * col("source_size") + col("offset"),
    )
    block_numbers = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    overlaps = with_offsets.withColumn("start", explode(starts)).withColumn(
        "number", explode(block_numbers)
    )
    block_start = col("number") * block_words
    begin = greatest("start", block_start)
    end = least(col("start") + col("size"), block_start + block_words)
    piece_cols = {
        "position": begin - block_start,
        "first_word": begin - col("start"),
        "n_words": end - begin,
    }
    overlaps = overlaps.withColumns(
        {name: column.cast("int") for name, column in piece_cols.items()}
    )
    return overlaps.drop("source_size", "offset", "start")


def _estimate_stripe_bits(df: DataFrame) -> int:
    """Estimate log2 of the stripe count. Stripes preserve the sort order, so their count does not affect results."""
    return min(max(6, (input_bytes(df) // _STRIPE_BYTES).bit_length()), 16)


def _add_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    stripe: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``stripe`` and then by ``order_by``.

    Each group has a bounded number of stripes, and only the stripe totals are shuffled to a single task.
    """
    striped = df.withColumn("stripe", stripe)
    totals = striped.groupBy(*keys, "stripe").agg(F.sum(value).alias("total"))
    stripe_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("stripe")
    ) - col("total")
    stripe_window = (
        Window.partitionBy(*keys, "stripe")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = striped.join(
        totals.select(*keys, "stripe", stripe_offset.alias("carried")),
        [*keys, "stripe"],
    )
    return joined.select(
        *df.columns,
        (col("carried") + F.sum(value).over(stripe_window) - value).alias(output_col),
    )
