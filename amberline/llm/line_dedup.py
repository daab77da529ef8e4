"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over a document's line hashes, and a chunk ends at each local minimum (Bjørner, Blass and
Gurevich, 2010). A boundary therefore depends only on a few nearby lines, so a shared passage is split the same way in
every document, regardless of what precedes it. These boundaries rarely align with the ends of the passage, so every
sliding window of lines is also looked up in the corpus, and a boundary is forced wherever a run of duplicate windows
starts or ends. Chunks inside these runs are removed. Windows are grouped by rolling hash and bytes with partial
aggregation, so even a very frequent window shuffles only one row per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from amberline.llm.documents import (
    WORD_PATTERN,
    index_range,
    document_key,
    elements,
    evaluate_once,
    null_to_empty,
    temp_column_name,
    join_results,
)
from amberline.llm.tasks import store

ROLLING_LINES = 2
MIN_CHUNK_LINES = 2


def split_into_chunks(
    text: Column, rolling_lines: int = ROLLING_LINES, min_lines: int = MIN_CHUNK_LINES
) -> Column:
    """Split text on line feeds and group the lines into an array of chunks, each an array of lines.

    A chunk has at least ``min_lines`` non-blank lines, unless the text has fewer, and about twice as many on
    average. Blank lines attach to the preceding non-blank line, or to the following one at the start of the text.
    """

    def build_chunks(lines: Column, nonblank_indices: Column) -> Column:
        return _split_at_boundaries(
            lines,
            nonblank_indices,
            _content_defined_boundaries(
                lines, nonblank_indices, rolling_lines, min_lines
            ),
        )

    return _with_lines(text, build_chunks)


def remove_repeated_chunks(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    min_lines: int = MIN_CHUNK_LINES,
) -> DataFrame:
    """Remove from ``text`` every run of lines that is byte-identical to an earlier one, and add removal counts.

    Occurrences are ordered by document id (nulls last), then by start position within the document. A run needs at
    least ``min_lines`` non-blank lines, and their attached blank lines are removed too (see ``split_into_chunks``).
    Every row is returned, with ``n_chunks``, ``n_removed_chunks`` and ``n_removed_lines``; the edges of removed runs
    also count as chunk boundaries. A duplicate of an earlier document may end up with empty text.

    Null or empty text is unchanged, and long text is not truncated. Rows with the same id and text are treated as one
    document and get the same result. Other columns pass through unless they have the same name as an output column.
    """
    first_windows_col = temp_column_name()
    result_col = temp_column_name()
    joined, result = _build_dedup_results(
        docs, first_windows_col, rolling_lines, min_lines
    )
    output_cols = {
        name: col(result_col)[name]
        for name in ("text", "n_chunks", "n_removed_chunks", "n_removed_lines")
    }
    return (
        joined.withColumn(result_col, result)
        .withColumns(output_cols)
        .drop(first_windows_col, result_col)
    )


def drop_repeated_chunks(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    min_lines: int = MIN_CHUNK_LINES,
) -> DataFrame:
    """Like ``remove_repeated_chunks``, but update only ``text`` and drop documents that lose all their words."""
    first_windows_col = temp_column_name()
    result_col = temp_column_name()
    joined, result = _build_dedup_results(
        docs, first_windows_col, rolling_lines, min_lines
    )
    # Filter a one-element array and explode it; a row filter would make Spark chunk each text again.
    retained = F.filter(
        array(result),
        lambda x: (x["n_removed_chunks"] == 0) | x["text"].rlike(WORD_PATTERN),
    )
    return (
        joined.withColumn(result_col, explode(retained))
        .withColumn("text", col(result_col)["text"])
        .drop(first_windows_col, result_col)
    )


def _build_dedup_results(
    docs: DataFrame, first_windows_col: str, rolling_lines: int, min_lines: int
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with first-occurrence windows in ``first_windows_col``, and the result struct expression."""

    def deduplicate_lines(lines: Column, nonblank_indices: Column) -> Column:
        def remove_duplicates(duplicate_positions: Column) -> Column:
            boundaries = array_union(
                _content_defined_boundaries(
                    lines, nonblank_indices, rolling_lines, min_lines
                ),
                _run_boundaries(duplicate_positions),
            )
            inner_boundaries = sort_array(
                array_except(boundaries, array(lit(0), size(nonblank_indices)))
            )
            return evaluate_once(
                inner_boundaries,
                lambda split_points: _build_result_struct(
                    lines, nonblank_indices, split_points, duplicate_positions
                ),
            )

        duplicate_starts = array_except(
            _window_starts(nonblank_indices, min_lines),
            coalesce(col(first_windows_col)["numbers"], array()),
        )
        covered_positions = flatten(
            transform(duplicate_starts, lambda n: sequence(n, n + min_lines - 1))
        )
        return evaluate_once(array_distinct(covered_positions), remove_duplicates)

    result = _with_lines(null_to_empty(), deduplicate_lines)
    return (
        join_results(
            docs, _find_first_occurrence_windows(docs, min_lines), first_windows_col
        ),
        result,
    )


def _find_first_occurrence_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return, per document ``key``, the indices (``numbers``) of windows that are the first occurrence of their bytes.

    Each window spans ``window_size`` non-blank lines.
    """

    def build_windows(lines: Column, nonblank_indices: Column) -> Column:
        def build_window(hashes: Column, first: Column) -> Column:
            last = first + window_size - 1
            window_lines = elements(
                lines,
                nonblank_indices[first],
                nonblank_indices[last] - nonblank_indices[first] + 1,
            )
            return struct(
                hashes[last].alias("hash"),
                array_join(window_lines, "\n").alias("bytes"),
            )

        starts = _window_starts(nonblank_indices, window_size)
        return evaluate_once(
            _rolling_hashes(lines, nonblank_indices, window_size),
            lambda hashes: transform(starts, lambda n: build_window(hashes, n)),
        )

    exploded_windows = posexplode(_with_lines(null_to_empty(), build_windows)).alias(
        "number", "window"
    )
    grouped = docs.select(document_key().alias("key"), exploded_windows).groupBy(
        "window.hash", "window.bytes"
    )
    first_occurrences = grouped.agg(F.min(struct("key", "number")).alias("first"))
    return store(
        first_occurrences.groupBy("first.key").agg(
            collect_list("first.number").alias("numbers")
        )
    )


def _window_starts(nonblank_indices: Column, window_size: int) -> Column:
    return index_range(size(nonblank_indices) - window_size + 1)


def _run_boundaries(positions: Column) -> Column:
    """Return the start and exclusive end of each run of consecutive positions."""
    next_positions = transform(positions, lambda n: n + 1)
    return concat(
        array_except(positions, next_positions), array_except(next_positions, positions)
    )


def _build_result_struct(
    lines: Column,
    nonblank_indices: Column,
    boundaries: Column,
    duplicate_positions: Column,
) -> Column:
    """Build a struct of the deduplicated text and counts. ``duplicate_positions`` index into ``nonblank_indices``."""

    def build_struct(retained_chunks: Column) -> Column:
        return struct(
            when(isnotnull("text"), array_join(flatten(retained_chunks), "\n")).alias(
                "text"
            ),
            (size(boundaries) + 1).cast("long").alias("n_chunks"),
            (size(boundaries) + 1 - size(retained_chunks))
            .cast("long")
            .alias("n_removed_chunks"),
            (size(lines) - size(flatten(retained_chunks)))
            .cast("long")
            .alias("n_removed_lines"),
        )

    return evaluate_once(
        _split_at_boundaries(lines, nonblank_indices, boundaries, duplicate_positions),
        build_struct,
    )


def _with_lines(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to the text's lines and the indices of its non-blank lines."""

    def apply_to_lines(lines: Column) -> Column:
        nonblank_indices = F.filter(
            index_range(size(lines)), lambda n: lines[n].rlike(WORD_PATTERN)
        )
        return evaluate_once(nonblank_indices, lambda indices: func(lines, indices))

    return evaluate_once(split(text, "\n"), apply_to_lines)


def _rolling_hashes(
    lines: Column, nonblank_indices: Column, window_size: int
) -> Column:
    """Compute a cyclic polynomial hash (buzhash) at each non-blank line, rotating earlier line hashes by their lag."""

    def combine_line_hashes(hashes: Column) -> Column:
        def hash_window(value: Column, position: Column) -> Column:
            for lag in range(1, window_size):
                lagged_hash = coalesce(get(hashes, position - lag), lit(0))
                value = value.bitwiseXOR(
                    shiftleft(lagged_hash, lag).bitwiseOR(
                        shiftrightunsigned(lagged_hash, 64 - lag)
                    )
                )
            return value

        return transform(hashes, hash_window)

    return evaluate_once(
        transform(nonblank_indices, lambda n: xxhash64(lines[n])), combine_line_hashes
    )


def _content_defined_boundaries(
    lines: Column, nonblank_indices: Column, rolling_lines: int, min_lines: int
) -> Column:
    """Return the positions in ``nonblank_indices`` that follow a local minimum of the rolling hash."""
    if not 1 <= rolling_lines <= 64 or min_lines < 2:
        raise ValueError(
            "rolling_lines must be between 1 and 64, and min_lines at least 2"
        )

    def find_boundaries(hashes: Column) -> Column:
        def follows_local_min(end: Column) -> Column:
            min_before, min_after = (
                array_min(elements(hashes, start, lit(min_lines - 1)))
                for start in (end - min_lines, end)
            )
            return (hashes[end - 1] < min_before) & (hashes[end - 1] <= min_after)

        return F.filter(
            transform(
                index_range(size(hashes) - 2 * min_lines + 1), lambda n: n + min_lines
            ),
            follows_local_min,
        )

    return evaluate_once(
        _rolling_hashes(lines, nonblank_indices, rolling_lines), find_boundaries
    )


def _split_at_boundaries(
    lines: Column,
    nonblank_indices: Column,
    boundaries: Column,
    excluded: Column | None = None,
) -> Column:
    """Split lines into chunks before each of the ``boundaries``, omitting the ``excluded`` chunks.

    Both hold positions in ``nonblank_indices``. ``excluded`` must contain either all of a chunk's positions or none.
    """

    def slice_chunk(start: Column, end: Column) -> Column:
        first_line = when(start > 0, nonblank_indices[start]).otherwise(0)
        return elements(
            lines,
            first_line,
            coalesce(get(nonblank_indices, end), size(lines)) - first_line,
        )

    starts = concat(array(lit(0)), boundaries)
    ends = concat(boundaries, array(size(nonblank_indices)))
    if excluded is not None:
        starts = array_except(starts, excluded)
        ends = array_except(ends, transform(excluded, lambda n: n + 1))
    return zip_with(starts, ends, slice_chunk)
