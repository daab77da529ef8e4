"""Check that each job with a DuckDB reference query returns the same columns and rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from amberline.jobs import discover_all_jobs
from amberline.sql import load_statements
from tests.building import plans_for_huge_data, write_tables
from tests.comparison import assert_matches_sql

JOBS = discover_all_jobs()
STATEMENTS = load_statements()


@pytest.fixture(scope="module", params=["sample", "awkward as if huge", "empty"])
def comparisons(
    request, spark, samples, awkward_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs' comparisons concurrently, since a single small job leaves most cores idle."""
    data_dir, plan_context = {
        "sample": (str(samples / "sf0.01"), nullcontext()),
        "awkward as if huge": (awkward_dir, plans_for_huge_data(spark)),
        "empty": (write_tables(tmp_path_factory.mktemp("empty")), nullcontext()),
    }[request.param]

    def compare_job(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with plan_context, ThreadPoolExecutor(6) as executor:
        yield {
            name: executor.submit(compare_job, name)
            for name in dict.fromkeys(selected_jobs)
        }
        executor.shutdown(cancel_futures=True)


def test_every_sql_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
