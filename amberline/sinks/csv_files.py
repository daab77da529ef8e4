"""Spreadsheet-compatible CSV with a header row that round-trips whitespace, quotes and nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is always read as null. With a non-default null marker, a quoted "" stays an empty
# string. This marker consists of Unicode noncharacters, so it never collides with real text.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory. Sort order is preserved when the files are read in name order."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    base_path: str | None = None,
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any schema mismatch."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    if base_path and paths:
        reader = reader.option("basePath", base_path)
    return reader.csv(
        paths,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
