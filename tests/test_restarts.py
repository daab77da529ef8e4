"""Test that stateful jobs produce the same result after a restart or rerun as after one uninterrupted run."""

from datetime import date
from pathlib import Path

import pytest

from amberline.jobs import discover_all_jobs
from amberline.plans.ingest.series_upkeep import upsert_points
from amberline.sinks.table import Table
from amberline.sinks.versions import VersionedFolder
from amberline.sources.export_files import read_export_files
from amberline.sources.exports import parse_exports, filter_valid_records
from amberline.sql import load_statements
from tests.building import (
    HEADER,
    at,
    collect_rows,
    read_csv_lines,
    exports,
    make_df,
    make_request_rows,
    stopped_at_publication,
)
from tests.comparison import assert_same_rows

JOBS = discover_all_jobs()
STATEMENTS = load_statements()


def published(output_dir: str) -> int:
    return len(list(Path(output_dir).rglob("_manifest.json")))


def test_restarted_daily_summary_matches_uninterrupted_run(spark, awkward_dir, output):
    job = JOBS["stream_daily_summary"]
    with stopped_at_publication(5):
        job(spark, awkward_dir, output)
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, output)),
        collect_rows(job(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("entity_name_upsert", ""),
        ("daily_export_merge", "points"),
        ("daily_summary_backfill", ""),
    ],
)
def test_rerun_on_changed_input_matches_fresh_run(spark, tables, output, name, kept):
    initial_inputs = {
        "entities": [("E1", "/cart")],
        "daily_series": [("p50", "E1", "/cart", at(), 1000.0, at(days=-2))],
        "metric_exports": exports(
            "1d", p50=[f"E1,/cart,{at()},2000", f"E2,/tied,{at()},3000"]
        ),
    }
    late_rows = [
        ("p50", entity, "/late", at(), 7000.0, at(days=n))
        for entity, n in [("E1", -1), ("E2", 0), ("E3", 0)]
    ]
    changed_inputs = initial_inputs | {
        "entities": [("E1", "/cart"), ("E9", "/new")],
        "daily_series": initial_inputs["daily_series"] + late_rows,
    }
    for subdir, inputs in [
        ("rerun", initial_inputs),
        ("rerun", changed_inputs),
        ("fresh", changed_inputs),
    ]:
        JOBS[name](spark, tables(**inputs), f"{output}/{subdir}")
    rerun_rows, fresh_rows = (
        collect_rows(Table(spark, f"{output}/{subdir}/{kept}").read())
        for subdir in ("rerun", "fresh")
    )
    assert any("/late" in row for row in fresh_rows)
    assert_same_rows(rerun_rows, fresh_rows)


@pytest.mark.parametrize(
    "name", ["minute_series_upsert", "daily_summary_backfill", "stream_minute_metrics"]
)
def test_rerun_skips_completed_work(spark, awkward_dir, output, name):
    first_run_rows = collect_rows(JOBS[name](spark, awkward_dir, output))
    version_count = published(output)
    assert version_count > 1
    assert_same_rows(
        collect_rows(JOBS[name](spark, awkward_dir, output)), first_run_rows
    )
    assert published(output) == version_count


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("scan_metric_csv", ["series", "quarantine"]),
        ("daily_export_merge", ["points", "quarantine"]),
        ("entity_name_upsert", [""]),
    ],
)
def test_reloading_same_input_is_idempotent(spark, awkward_dir, output, name, kept):
    output_tables = [Table(spark, f"{output}/{table}") for table in kept]
    JOBS[name](spark, awkward_dir, output)
    snapshots = [collect_rows(table.read()) for table in output_tables]
    JOBS[name](spark, awkward_dir, output)
    for table, rows in zip(output_tables, snapshots):
        assert rows
        assert_same_rows(collect_rows(table.read()), rows)


def test_interrupted_compaction_leaves_previous_archive_readable(
    spark, awkward_dir, output
):
    rows_before = collect_rows(
        JOBS["minute_series_retention"](spark, awkward_dir, output)
    )
    later_cutoff = "2024-09-08T00:00:00"
    with stopped_at_publication(1):
        JOBS["minute_series_retention"](spark, awkward_dir, output, later_cutoff)
    assert_same_rows(collect_rows(Table(spark, output).read().drop("day")), rows_before)

    rows_after = collect_rows(
        JOBS["minute_series_retention"](spark, awkward_dir, output, later_cutoff)
    )
    assert len(rows_after) < len(rows_before)
    for count_col_index in (4, 8, 9, 10):
        assert sum(row[count_col_index] for row in rows_after) == sum(
            row[count_col_index] for row in rows_before
        )


def test_upsert_does_not_overwrite_newer_fetch_with_older(spark, output):
    table = Table(spark, output)
    newer_row = ("avg", "E1", None, at(), None, at(days=2))
    older_row = ("avg", "E1", "/cart", at(), 5.0, at(days=1))
    for row in (newer_row, older_row, older_row):
        upsert_points(table, make_df(spark, "minute_series", [row]))
    stored_df = table.read().select(
        "api_name", "value", "fetched_at", "first_fetched_at"
    )
    assert collect_rows(stored_df) == [(None, None, at(days=2), at(days=1))]


def test_late_request_rewrites_only_its_day_partition(spark, tables, output):
    requests = make_request_rows(
        (at(days=-2), "E1", 1000, False), (at(days=-1), "E1", 1000, False)
    )
    JOBS["daily_metrics_late_refresh"](spark, tables(requests=requests), output)
    other_day_files = Table(spark, output).read([date(2024, 9, 7)]).inputFiles()

    late_row = (99, at(days=-2), "E1", 3000, True, at(days=20))
    refreshed_df = JOBS["daily_metrics_late_refresh"](
        spark, tables(requests=[*requests, late_row, late_row]), output
    )
    expected = [(date(2024, 9, 6), 2, 1, 2.0), (date(2024, 9, 7), 1, 0, 1.0)]
    assert_same_rows(
        collect_rows(refreshed_df.select("day", "requests", "late_requests", "p50_ms")),
        expected,
    )
    assert Table(spark, output).read([date(2024, 9, 7)]).inputFiles() == other_day_files


def test_load_audit_counts_reconcile_with_request_log(spark, awkward_dir, output):
    audit_pdf = JOBS["request_log_load"](spark, awkward_dir, output).toPandas()
    requests_path = f"{VersionedFolder(spark, output).current().path}/requests"
    is_accepted = audit_pdf.outcome == "accepted"
    assert (
        audit_pdf.requests[is_accepted].sum()
        == spark.read.parquet(f"{requests_path}/target=accepted").count()
    )
    assert (
        audit_pdf.requests[~is_accepted].sum()
        == spark.read.parquet(f"{requests_path}/target=quarantine").count()
    )
    input_count = spark.read.parquet(f"{awkward_dir}/requests.parquet").count()
    assert audit_pdf.requests.sum() + audit_pdf.extra_copies.sum() == input_count


@pytest.mark.usefixtures("as_if_huge")
def test_written_exports_are_sorted_and_round_trip_through_parser(
    spark, tables, output
):
    entities = [(f"E{i}", f"/{9 - i}") for i in range(9)]
    requests = make_request_rows(
        *((at(minute), f"E{i}", 10**i, False) for i in range(10) for minute in (2, 1))
    )
    series_df = JOBS["minute_series_export"](
        spark, tables(requests=requests, entities=entities), output
    )

    p95_dir = f"{VersionedFolder(spark, output).current().path}/metric=p95"
    header, *lines = read_csv_lines(p95_dir)
    expected_order = [
        [*entity, str(at(minute))]
        for entity in [*reversed(entities), ("E9", "")]
        for minute in (1, 2)
    ]
    assert (header, [line.split(",")[1:4] for line in lines]) == (
        HEADER,
        expected_order,
    )
    loaded_df = filter_valid_records(
        parse_exports(read_export_files(spark, p95_dir, "p95", "1m"))
    )
    assert_same_rows(
        collect_rows(loaded_df.select(*series_df.columns)),
        collect_rows(series_df.where("metric = 'p95'")),
    )
