"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from amberline.llm.tables import TABLE_SCHEMAS
from tests.building import make_arrow_table, collect_rows
from tests.comparison import assert_same_rows, table_to_rows

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "words",
    "lines",
    "found",
    "hash",
    "start",
    "group",
    "count",
    "size",
    "id",
    "a.b",
    "`tick`",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ärger\xa0İ \U0001f600 NUL\x00byte\x1c",
    "\n\nline\n\nline\n",
]


def prose(seed: int | str, num_words: int, words_per_line: int = 0) -> str:
    """Generate random words, with a line break every ``words_per_line`` words, or on a single line if that is 0."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with an input table's schema, padding rows with nulls and coalescing to two partitions."""
    padded_rows = [
        (*row, *[None] * (len(TABLE_SCHEMAS[name]) - len(row))) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[name], padded_rows)
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with the extra ``CONFLICTING_COLUMNS``, each set to its own name."""
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect the rows and assert that the ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = collect_records(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_statement(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(query))
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), table_to_rows(expected))
