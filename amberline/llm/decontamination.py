"""Detect benchmark contamination in training documents and remove the affected passages or documents.

The benchmark's normalised word n-grams are broadcast as a hash table, so documents are scanned without a shuffle.
When a word matches the first word of an n-gram, the candidate starting there is hashed, and any hit is verified word
by word. Only hits are shuffled. A benchmark too large for one broadcast is split into shards, with one scan per shard.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from amberline.llm.documents import (
    index_range,
    document_key,
    lower_ascii,
    evaluate_once,
    null_to_empty,
    temp_column_name,
    join_results,
    exclude_documents,
    extract_words,
)
from amberline.llm.tasks import store

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Maximum benchmark bytes per broadcast, and Spark's row format overhead per word or item ID.
BROADCAST_BYTES = 64 << 20
_ELEMENT_BYTES = 16

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters, with
    A to Z lower-cased. Each item yields n-grams of ``ngram_size`` words, or one n-gram of all its words if shorter.
    ``hit_words`` holds the sorted zero-based positions of words covered by a matching n-gram, and ``item_ids`` the
    sorted IDs of the matching items. A document is contaminated if it has a match and at least ``threshold_percent``
    percent of its words are covered.

    Null or empty text has no words, in either table; long text is not truncated. Duplicate documents get the same
    result and duplicate items count once. Items with a null ID still match but are omitted from ``item_ids``.
    Other columns are ignored.
    """
    hits = _find_benchmark_hits(docs, benchmark, ngram_size)
    n_words = regexp_count(null_to_empty(), lit(_WORD_PATTERN)).cast("long")
    word_counts = store(
        docs.select("doc_id", document_key().alias("key"), n_words.alias("n_words"))
    )
    array_cols = {
        name: coalesce(col("found")[name], array())
        for name in ("hit_words", "item_ids")
    }
    docs_with_hits = join_results(word_counts, hits, "found", col("key")).withColumns(
        array_cols
    )
    n_hit = size("hit_words").cast("long").alias("n_hit")
    return docs_with_hits.select(
        "doc_id",
        "n_words",
        n_hit,
        *array_cols,
        _is_contaminated(threshold_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop rows that ``measure_contamination`` flags as contaminated, leaving the others unchanged."""
    return exclude_documents(
        docs,
        _find_benchmark_hits(docs, benchmark, ngram_size).filter(
            _is_contaminated(threshold_percent)
        ),
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, preserving all rows and other content."""
    hits_col = temp_column_name()
    hit_words = col(hits_col)["hit_words"]

    def remove_hit_words(tokens: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(tokens)), hit_words), lambda i: tokens[i]
            ),
            "",
        )

    leading_separators = regexp_extract(null_to_empty(), f"^[{_SEPARATORS}]*", 0)
    cleaned_text = concat(
        leading_separators,
        evaluate_once(
            extract_words(null_to_empty(), f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
            remove_hit_words,
        ),
    )
    docs_with_hits = join_results(
        docs, _find_benchmark_hits(docs, benchmark, ngram_size), hits_col
    )
    return docs_with_hits.withColumn(
        "text", when(hit_words.isNull(), col("text")).otherwise(cleaned_text)
    ).drop(hits_col)


def _is_contaminated(threshold_percent: float) -> Column:
    n_hit = size("hit_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words"))


def _normalized_words() -> Column:
    return extract_words(lower_ascii(null_to_empty()), _WORD_PATTERN).alias("words")


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram (``window``) with its ``hash`` and the ``item_ids`` that contain it."""
    length = least(size("words"), lit(ngram_size))
    start = explode(index_range(when(length > 0, size("words") - length + 1)))
    ngram_starts = benchmark.select("item_id", _normalized_words()).withColumn(
        "start", start
    )
    by_ngram = ngram_starts.groupBy(
        F.slice("words", col("start") + 1, length).alias("window")
    )
    return by_ngram.agg(collect_set("item_id").alias("item_ids")).withColumn(
        "hash", xxhash64("window")
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``n_words``, ``hit_words`` and ``item_ids`` for each document with a match."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    ngrams = store(_build_benchmark_ngrams(benchmark, window_words))
    row_bytes = octet_length(concat_ws("", "window")) + _ELEMENT_BYTES * (
        size("window") + size("item_ids")
    )
    n_shards = (ngrams.agg(F.sum(row_bytes)).first()[0] or 0) // BROADCAST_BYTES + 1
    shard_matches = (
        store(_match_ngrams(docs, ngrams.filter(pmod("hash", n_shards) == shard)))
        for shard in range(n_shards)
    )

    def collect_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    hit_positions = sequence("start", col("start") + col("length") - 1)
    by_document = reduce(DataFrame.union, shard_matches).groupBy("key", "n_words")
    return store(
        by_document.agg(
            collect_union(hit_positions).alias("hit_words"),
            collect_union(col("item_ids")).alias("item_ids"),
        )
    )


def _match_ngrams(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find all occurrences in ``docs`` of the n-grams in ``windows``, which must be small enough to broadcast."""
    first_words = windows.select(
        col("window")[0].alias("word"), size("window").alias("length")
    ).distinct()
    # With a non-outer explode, Spark would infer a non-empty filter and tokenise the text a second time.
    tokens = docs.select(document_key().alias("key"), _normalized_words()).select(
        "key", "words", posexplode_outer("words").alias("start", "word")
    )
    candidate = F.slice("words", col("start") + 1, "length")
    is_hash_match = (xxhash64(candidate) == col("hash")) & (
        col("length") == size("window")
    )
    # Use between() because an equality would make the word array part of the hash join key.
    is_exact_match = is_hash_match & col("window").between(candidate, candidate)
    matches = tokens.join(broadcast(first_words), "word").join(
        broadcast(windows), is_exact_match
    )
    return matches.select(
        "key",
        size("words").cast("long").alias("n_words"),
        "start",
        "length",
        "item_ids",
    )
