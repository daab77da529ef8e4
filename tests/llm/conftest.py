"""Fixtures for the corpus tests."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import settings


@pytest.fixture
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
