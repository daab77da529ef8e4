"""Shared helpers for document operators: tokenization, document keys, and joining results to the input.

A document is a row with an integer ``doc_id`` and a ``text``. Operators work on a projection of these columns, so
additional columns may have any name; a column with the same name as an output column is overwritten.
"""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from amberline.functions.columns import ColumnOrName, as_column
from amberline.operators.skew import skew_aware_join

# Matches a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = (1 << 63) - 1


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def elements(array: Column, start: Column, count: Column) -> Column:
    """Return ``count`` elements starting at the zero-based index ``start``.

    Avoids ``F.slice``, which copies the whole array when used inside a higher-order function.
    """
    return transform(index_range(count), lambda offset: array[start + offset])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a higher-order function, Spark would otherwise re-evaluate it for every element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def document_key(*columns: str) -> Column:
    """Build a key that identifies a document and sorts by ``doc_id``, nulls last.

    Rows with the same id, text and ``columns`` are treated as one document. Other rows that share an id are ordered
    by a content hash, so results do not depend on row order or partitioning.
    """
    extra_hash_cols = [to_json(struct(*columns))] if columns else []
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    # Cast to the type the key has once stored. A type mismatch would add a shuffle when joining with stored keys.
    return struct(doc_id, xxhash64(null_to_empty(), *extra_hash_cols)).cast(
        "struct<id: bigint, content: bigint>"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    docs: DataFrame, results: DataFrame, output_col: str, key: Column | None = None
) -> DataFrame:
    """Left join ``results``, which has one row per ``key``, as the struct column ``output_col`` (null if unmatched)."""
    return _join_by_key(
        docs,
        key,
        results.select("key", struct(*results.drop("key").columns).alias(output_col)),
        "left",
    )


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows whose key is not in the ``key`` column of ``excluded_keys``."""
    return _join_by_key(docs, key, excluded_keys.select("key"), "left_anti")


def deduplicate_documents(docs: DataFrame, key: Column, key_col: str) -> DataFrame:
    """Keep the first row for each key, ordering by the columns other than ``text``.

    The key is added as ``key_col``; a subsequent join on that column needs no additional shuffle.
    """
    tiebreak_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    ]
    window = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreak_cols)))
    rank_col = temp_column_name()
    ranked = docs.withColumn(key_col, key).withColumn(
        rank_col, row_number().over(window)
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def _join_by_key(
    docs: DataFrame, key: Column | None, other: DataFrame, how: str
) -> DataFrame:
    key_col = temp_column_name()
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    return skew_aware_join(
        keyed, other.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)
