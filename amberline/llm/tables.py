"""Schemas and reader for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from amberline.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns listed in ``TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``, failing if any is missing."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_SCHEMAS[name])
