"""Filter out documents whose statistics are outliers within their language and source.

Two base rules reject documents that are too short or too repetitive to score. The statistics of the rest are
transformed to be approximately normal, and a document is rejected if its Mahalanobis distance from its group's robust
estimate exceeds a threshold. Outliers cannot mask themselves by inflating that estimate, as long as three quarters
of the group are inliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from amberline.llm.documents import (
    WORD_PATTERN,
    index_range,
    document_key,
    null_to_empty,
    exclude_documents,
    extract_words,
)
from amberline.llm.robust_covariance import fit_mcd, squared_mahalanobis_distance
from amberline.llm.tasks import store
from amberline.operators.skew import skew_aware_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# In five dimensions, about one in a million normally distributed points exceeds this distance.
MAX_DISTANCE = 6.0
# Sources with fewer documents in a language are too small for a reliable estimate, so they are pooled.
MIN_GROUP_SIZE = 25

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Maps each feature expression to its minimum standard deviation, which is tolerated even in a zero-variance group.
_MIN_SPREADS = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.12,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def evaluate_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Return the ``doc_id``, statistics and filter result for each row. Also requires ``lang`` and ``source`` columns.

    - ``n_words`` (delimited by ASCII whitespace), ``word_chars`` and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_lines``: lines containing a word, and ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: under 10 words, or over 20% of them repeated. These documents are excluded from the estimates;
    - ``distance``: distance from the group's estimate, null if ``base_failed``;
    - ``kept``: whether the document passes the filter.

    Null or empty texts have no words and fail; long texts are not truncated. A null language or source is treated as
    a regular value. Duplicate rows are all counted and get the same result. Other columns are ignored.
    """
    return _compute_verdicts(docs, max_distance).select(
        "doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_low_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = store(
        _compute_verdicts(docs, max_distance).filter(~col("kept")).select("key")
    )
    return exclude_documents(docs, rejected, document_key("lang", "source"))


def _compute_verdicts(docs: DataFrame, max_distance: float) -> DataFrame:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    stats = store(_compute_statistics(docs)).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )
    features = store(_build_grouped_features(stats.filter(~col("base_failed"))))
    estimates = fit_mcd(features, list(_MIN_SPREADS.values()))
    distance = sqrt(greatest(squared_mahalanobis_distance(len(_MIN_SPREADS)), lit(0.0)))
    scored = skew_aware_join(features, estimates, ["group"]).select(
        *stats.columns, distance.alias("distance")
    )
    combined = scored.unionByName(stats.filter("base_failed"), allowMissingColumns=True)
    return combined.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def _build_grouped_features(stats: DataFrame) -> DataFrame:
    doc_counts = store(stats.groupBy("origin").count())
    has_own_group = col("count") >= MIN_GROUP_SIZE
    group = struct(
        "origin.lang",
        has_own_group.alias("is_own"),
        when(has_own_group, col("origin.source")).alias("source"),
    )
    features = array(*map(expr, _MIN_SPREADS))
    return skew_aware_join(stats, doc_counts, ["origin"]).select(
        *stats.columns, group.alias("group"), features.alias("point")
    )


def _compute_statistics(docs: DataFrame) -> DataFrame:
    """Compute document statistics in one pass without a shuffle. Each step adds an array column that the next reuses."""
    text = null_to_empty()
    tokenized = docs.select(
        "doc_id",
        document_key("lang", "source").alias("key"),
        struct(
            *(col(name).cast("string").alias(name) for name in ("lang", "source"))
        ).alias("origin"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    ngram_starts = index_range(size("words") - REPEAT_WINDOW + 1)
    with_counts = tokenized.withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(array_join("words", "")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "windows": transform(
                ngram_starts,
                lambda start: concat_ws(
                    " ", *(col("words")[start + n] for n in range(REPEAT_WINDOW))
                ),
            ),
        }
    )
    # Most texts have no repeated n-gram, so skip the sort for them.
    indexed_ngrams = transform(
        "windows",
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    has_repeats = size(array_distinct("windows")) < size("windows")
    with_sorted_ngrams = with_counts.withColumn(
        "ordered", when(has_repeats, sort_array(indexed_ngrams))
    )
    stats = with_sorted_ngrams.withColumn(
        "n_repeat_words", coalesce(_count_repeated_words(col("ordered")), lit(0))
    )
    return stats.select(
        "doc_id",
        "key",
        "origin",
        *(col(name).cast("long").alias(name) for name in STATISTICS)
    )


def _count_repeated_words(sorted_ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. The input must be sorted so that duplicates are adjacent."""

    def is_repeated(ngram: Column, i: Column) -> Column:
        return ngram["window"].isin(
            get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
        )

    covered = transform(
        F.filter(sorted_ngrams, is_repeated)["start"],
        lambda pos: sequence(pos, pos + REPEAT_WINDOW - 1),
    )
    return array_size(array_distinct(flatten(covered)))
