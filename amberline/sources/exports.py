"""Parse CSV responses from the metrics service into typed records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    try_element_at,
    when,
)

from amberline.functions.csv_text import (
    field_count,
    field_index,
    parse_decimal,
    split_fields,
    split_lines,
    unquote,
)
from amberline.functions.times import parse_utc
from amberline.operators.sizing import is_large, repartition_across_cores
from amberline.sinks.scratch import materialize

# Maps each record column name to its CSV header in a metric export.
EXPORT_HEADERS = {
    "metric_id": "metricId",
    "entity_id": "dt.entity.service_method",
    "api_name": "dt.entity.service_method.name",
    "ts": "time",
    "value": "value",
}

LINE_REJECT_REASONS = ("bad_shape", "bad_key", "bad_value")

_FETCH_COLUMNS = ("fetched_at", "metric", "resolution")
_LINES_PER_BLOCK = 2_000

# Bodies larger than this are parsed across multiple tasks, regardless of the total input size.
LONG_BODY_BYTES = 8 << 20


def fetch_succeeded() -> Column:
    """Return whether the fetch returned HTTP 200. Null-safe, because timeouts have no status."""
    return col("http_status").eqNullSafe(200)


def select_exports(
    exports: DataFrame, resolution: str | None, metrics: Sequence[str] = ()
) -> DataFrame:
    """Filter exports by resolution and metrics, if given. Files with an unknown metric pass the metric filter."""
    if resolution:
        exports = exports.filter(col("resolution") == resolution)
    return (
        exports.filter(isnull("metric") | col("metric").isin(*metrics))
        if metrics
        else exports
    )


def export_key(rows: DataFrame) -> list[str]:
    """Return the key columns of an export: its ID, plus its path if it is a file."""
    return [name for name in ("export_id", "path") if name in rows.columns]


def with_header_layout(exports: DataFrame, header_line: Column) -> DataFrame:
    """Add the header's field count as ``width``, and the index of each export column, such as ``value_index``."""
    indexes = {
        f"{name}_index": field_index("header", header)
        for name, header in EXPORT_HEADERS.items()
    }
    with_header = _with_columns_no_pushdown(
        exports, {"header": split_fields(header_line)}
    )
    return with_header.withColumns({"width": field_count("header"), **indexes}).drop(
        "header"
    )


def complete_export_ids(exports: DataFrame) -> DataFrame:
    """Return the ``export_id`` of each parseable body that was not truncated.

    A body is complete if it has data lines and the last one has the same field count as the header.
    """
    last_width = field_count(split_fields(try_element_at("lines", lit(-1))))
    with_layout = _parse_headers(exports, tuple(EXPORT_HEADERS))
    return with_layout.filter(isnull("problem") & (last_width == col("width"))).select(
        "export_id"
    )


def parse_exports(
    exports: DataFrame,
    needed_columns: Sequence[str] = tuple(EXPORT_HEADERS),
    key: Sequence[str] = ("entity_id", "ts"),
) -> DataFrame:
    """Parse exports into one row per data line, mapping fields to columns by each export's own header.

    ``exports`` holds rows of the exports table, or saved files from ``read_export_lines``. The result has the
    export's key, fetch time, metric and resolution, the typed fields, the line's ``text`` and a ``problem``,
    which is null for valid records. An export with no parseable lines yields a single row, with its body
    or its file's first line as the text, so that no input is silently dropped:

    * ``failed``: the fetch didn't succeed. Files carry the problem from ``list_export_files`` instead.
    * ``bad_header``: the body is empty or its header is missing one of ``needed_columns``.
    * ``no_data``: there are no lines after the header.

    A line's problem is the first of these that applies:

    * ``bad_shape``: malformed quoting, or a field count that differs from the header's.
    * ``bad_key``: a ``key`` field is empty or invalid.
    * ``bad_value``: the value is neither a finite number nor missing (empty or ``NaN``).
    """
    lines = (_explode_body_lines if "body" in exports.columns else _select_file_lines)(
        exports, needed_columns
    )
    fields = _with_columns_no_pushdown(
        lines, {"fields": when(isnull("problem"), split_fields("text"))}
    )
    raw_cols = {
        name: unquote(get("fields", col(f"{name}_index"))) for name in EXPORT_HEADERS
    }
    records = _with_columns_no_pushdown(
        fields, {name: raw_cols.pop(name) for name in (*key, "value")}
    ).withColumns(raw_cols)
    typed_cols = {"value": parse_decimal("value"), "has_value": col("value") != "NaN"}
    records = _with_columns_no_pushdown(
        records.withColumn("ts", parse_utc("ts")),
        typed_cols | {name: col(name) for name in key},
    )
    problem = (
        when(col("problem").isNotNull(), col("problem"))
        .when(~field_count("fields").eqNullSafe(col("width")), "bad_shape")
        .when(reduce(or_, map(isnull, key)), "bad_key")
        .when(col("has_value") & isnull("value"), "bad_value")
    )
    return records.select(
        *export_key(records),
        *_FETCH_COLUMNS,
        *EXPORT_HEADERS,
        "text",
        problem.alias("problem"),
    )


def parse_minute_exports(exports: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Parse minute exports for the band reports, which require only the ``api_name`` and ``value`` columns."""
    return parse_exports(
        select_exports(exports, "1m", metrics), ["api_name", "value"], key=["api_name"]
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_exports``. Their value may be null."""
    return parsed.filter(isnull("problem")).drop("text", "problem")


def split_rejects(parsed: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into valid records (with the given columns) and rejects, materializing to parse only once.

    The rejects have the export's key, ``text`` and ``reason`` for each export or line that produced no record.
    """
    is_rejected = isnotnull("problem")
    selected_cols = dict.fromkeys([*export_key(parsed), "problem", *columns])
    materialized = materialize(
        parsed.select(*selected_cols, when(is_rejected, col("text")).alias("text"))
    )
    rejects = materialized.filter(is_rejected).select(
        *export_key(parsed), "text", col("problem").alias("reason")
    )
    return materialized.filter(~is_rejected).select(*columns), rejects


def _export_reject_reason(
    read_error: Column, has_data: Column, needed_columns: Sequence[str]
) -> Column:
    """Return the export-level reject reason, or null if there is none."""
    required_cols = ["width", *(f"{name}_index" for name in needed_columns)]
    return coalesce(
        read_error,
        when(reduce(or_, map(isnull, required_cols)), "bad_header").when(
            ~has_data, "no_data"
        ),
    )


def _parse_headers(exports: DataFrame, needed_columns: Sequence[str]) -> DataFrame:
    """Split each body into ``lines``, and add its header layout and export-level ``problem``."""
    bodies = _with_columns_no_pushdown(
        exports, {"lines": when(fetch_succeeded(), split_lines("body"))}
    )
    problem = _export_reject_reason(
        when(~fetch_succeeded(), "failed"), array_size("lines") > 1, needed_columns
    )
    return with_header_layout(bodies, get("lines", 0)).withColumn("problem", problem)


def _explode_body_lines(exports: DataFrame, needed_columns: Sequence[str]) -> DataFrame:
    def split_into_blocks(bodies: DataFrame) -> DataFrame:
        last_line = when(isnull("problem"), array_size("lines")).otherwise(2)
        first_line = explode(sequence(lit(2), last_line, lit(_LINES_PER_BLOCK)))
        block_lines = when(
            isnull("problem"), F.slice("lines", "block", _LINES_PER_BLOCK)
        ).otherwise(array("body"))
        with_layout = _parse_headers(bodies, needed_columns)
        return (
            with_layout.withColumn("block", first_line)
            .withColumn("texts", block_lines)
            .drop("body", "lines")
        )

    def split_and_repartition(bodies: DataFrame) -> DataFrame:
        return repartition_across_cores(split_into_blocks(bodies), "export_id", "block")

    if exports.isStreaming:
        blocks = split_into_blocks(exports)
    elif is_large(exports):
        # A large input already has enough parallelism, and scanning it twice is cheaper than shuffling it.
        is_long = (octet_length("body") > LONG_BODY_BYTES).eqNullSafe(True)
        blocks = split_into_blocks(exports.filter(~is_long)).union(
            split_and_repartition(exports.filter(is_long))
        )
    else:
        blocks = split_and_repartition(exports)
    return blocks.withColumn("text", explode_outer("texts")).drop("block", "texts")


def _select_file_lines(lines: DataFrame, needed_columns: Sequence[str]) -> DataFrame:
    """Return the data lines of valid files and the header row of rejected files."""
    validated = lines.withColumn(
        "problem",
        _export_reject_reason(col("problem"), col("has_data"), needed_columns),
    )
    return validated.filter(col("is_header") == isnotnull("problem"))


def _with_columns_no_pushdown(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but stops predicate pushdown from inlining expensive expressions into later filters."""
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(computed)))
