"""Test the query plan properties that jobs rely on to scale."""

import re
from unittest.mock import Mock

import pytest

from amberline.jobs import discover_all_jobs
from amberline.operators.orders import aggregate_orders
from amberline.operators.points import get_latest_points
from amberline.operators.rollups import minute_metrics, traffic_measures
from amberline.operators.selection import TimeRange
from amberline.plans.ingest import series_export
from amberline.plans.reports.by_spec import average_bands_by_spec
from amberline.plans.reports.from_requests import (
    ReportScope,
    average_bands,
    daily_summary,
    percentile_bands,
)
from amberline.sinks.scratch import materialize
from amberline.sinks.table import Table
from amberline.sources.specs import validate_specs
from amberline.sources.tables import read_table, read_tables
from amberline.streaming.live import MicroBatch
from amberline.streaming.request_events import live_distinct_requests
from tests.building import at, collect_rows, make_request_rows, settings

SCOPE = ReportScope(TimeRange("2024-09-08T00:00:00", "2024-09-09T00:00:00"), "main")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def counted(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("report", [average_bands, percentile_bands, daily_summary])
def test_reports_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, awkward_dir, plan_of, report
):
    plan = plan_of(
        report(*read_tables(spark, awkward_dir, "requests", "entities", "zones"), SCOPE)
    )
    (scan,) = re.findall(
        r"requests\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert "GreaterThanOrEqual(ts," in scan[0] and "LessThan(ts," in scan[0]
    assert "request_id" not in scan[1] and "received_at" not in scan[1]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["attach_names", "filter_zone", "slowest_requests_per_api"]
)
def test_catalog_above_threshold_is_not_broadcast(spark, samples, plan_of, name):
    job = discover_all_jobs()[name]
    data_dir = str(samples / "sf0.01")
    assert "Broadcast" in plan_of(job(spark, data_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan_of(job(spark, data_dir))


def test_rolling_percentiles_do_not_recompute_joins_per_pass(spark, tables, plan_of):
    request_rows = make_request_rows(
        *((at(days=day), "E1", 1000 * (day + 1), False) for day in (0, 6, 7))
    )
    rolling_df = discover_all_jobs()["rolling_week_percentiles"](
        spark, tables(requests=request_rows, entities=[("E1", "/cart")])
    )
    assert "Join" not in plan_of(rolling_df)
    assert collect_rows(rolling_df.orderBy("day").select("requests", "p50_ms")) == [
        (1, 1.0),
        (2, 4.0),
        (2, 7.5),
    ]


def test_slowest_requests_apply_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(discover_all_jobs()["slowest_requests_per_api"](spark, awkward_dir))
    plan_nodes = re.findall(
        r"^\(\d+\) (WindowGroupLimit|Exchange)$", plan, re.MULTILINE
    )
    assert plan_nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


@pytest.mark.parametrize("is_huge", [False, True])
@pytest.mark.parametrize(
    "job", ["daily summary", "percentile bands", "ordered days", "ordered bands"]
)
def test_job_scans_requests_once(spark, awkward_dir, request, job, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    source_df, entities_df, zones_df, raw_specs_df = read_tables(
        spark, awkward_dir, "requests", "entities", "zones", "report_specs"
    )
    specs_df = materialize(validate_specs(raw_specs_df))
    requests_df, rows_read = counted(source_df)
    jobs = {
        "daily summary": lambda: daily_summary(
            requests_df, entities_df, zones_df, SCOPE
        ),
        "percentile bands": lambda: percentile_bands(
            requests_df, entities_df, zones_df, SCOPE
        ),
        "ordered days": lambda: aggregate_orders(
            requests_df, zones_df, specs_df, "1d", traffic_measures(), [50]
        ),
        "ordered bands": lambda: average_bands_by_spec(
            requests_df, entities_df, zones_df, specs_df
        ),
    }
    assert collect_rows(jobs[job]())
    assert rows_read.value == source_df.count()


def test_spec_exports_scan_requests_once_for_both_resolutions(
    spark, awkward_dir, output
):
    source_df, entities_df, zones_df, raw_specs_df = read_tables(
        spark, awkward_dir, "requests", "entities", "zones", "report_specs"
    )
    requests_df, rows_read = counted(source_df)
    exported_df = series_export.export_series_by_spec(
        raw_specs_df, requests_df, entities_df, zones_df, output
    )
    assert sorted(collect_rows(exported_df.select("resolution").distinct())) == [
        ("1d",),
        ("1m",),
    ]
    assert rows_read.value == source_df.count()


@pytest.mark.parametrize(
    ("is_huge", "series_cap", "copies"),
    [(True, None, 0), (True, 2, 1), (False, None, 1)],
)
def test_exported_buckets_are_computed_once_and_materialized_only_if_needed(
    spark, awkward_dir, output, request, monkeypatch, is_huge, series_cap, copies
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    requests_df, entities_df = read_tables(spark, awkward_dir, "requests", "entities")
    buckets_df, rows_read = counted(minute_metrics(requests_df))
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(series_export, "materialize", materialize_spy)
    assert collect_rows(
        series_export.export_series(
            buckets_df, entities_df, ["avg"], output, series_cap
        )
    )
    assert (rows_read.value, materialize_spy.call_count) == (
        minute_metrics(requests_df).count(),
        copies,
    )


def test_series_export_pushes_down_time_range_filter(
    spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(
        series_export, "export_series", lambda buckets_df, *_: buckets_df
    )
    for job in (series_export.minute_series_export, series_export.daily_series_export):
        plan = plan_of(
            job(
                spark,
                awkward_dir,
                start=SCOPE.time_range.start,
                end=SCOPE.time_range.end,
            )
        )
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan
        )


@pytest.mark.usefixtures("as_if_huge")
def test_micro_batch_is_scanned_once_for_sizing_and_once_for_deduplication(
    spark, awkward_dir, output
):
    source_df, entities_df = read_tables(spark, awkward_dir, "requests", "entities")
    job = live_distinct_requests(source_df, entities_df)
    for batch_id in range(2):
        batch_df, rows_read = counted(source_df)
        job.apply(MicroBatch(batch_df, batch_id, output))
        assert rows_read.value == 2 * source_df.count()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("endpoints", "is_salted"),
    [(["E1"], True), ([None], True), (["E1", "E2", None], False)],
)
def test_micro_batch_name_join_is_salted_only_for_hot_keys(
    spark, tables, output, plan_of, monkeypatch, endpoints, is_salted
):
    request_rows = make_request_rows(
        *((at(), endpoints[i % len(endpoints)], 5, False) for i in range(60))
    )
    requests_df, entities_df = read_tables(
        spark,
        tables(requests=request_rows, entities=[("E1", "/cart")]),
        "requests",
        "entities",
    )
    appended_dfs = []
    monkeypatch.setattr(
        Table, "append", lambda table, rows, progress: appended_dfs.append(rows)
    )
    live_distinct_requests(requests_df, entities_df).apply(
        MicroBatch(requests_df, 0, output)
    )
    assert ("_salt#" in plan_of(*appended_dfs)) == is_salted


def test_point_deduplication_prunes_unused_name_column(spark, awkward_dir, plan_of):
    plan = plan_of(
        get_latest_points(
            read_table(spark, awkward_dir, "minute_series"), "avg"
        ).select("ts", "value")
    )
    assert "EqualTo(metric,avg)" in plan
    assert "api_name" not in plan and "SortAggregate" not in plan


def test_export_lines_are_split_once_without_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(discover_all_jobs()["normalize_series"](spark, awkward_dir))
    assert plan.count("split(text#") == 1
    assert "Python" not in plan


@pytest.mark.usefixtures("as_if_huge")
def test_report_is_globally_sorted_across_partitions(spark, awkward_dir):
    keys = [
        row[:2]
        for row in collect_rows(discover_all_jobs()["sort_report"](spark, awkward_dir))
    ]
    assert keys == sorted(keys)
