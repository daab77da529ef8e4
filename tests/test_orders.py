"""Test report specs and series exports against hand-computed results."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from amberline.jobs import discover_all_jobs
from amberline.operators.orders import in_passes
from amberline.plans.ingest import series_export
from amberline.sinks.versions import VersionedFolder
from amberline.sql import load_statements
from tests.building import (
    HEADER,
    at,
    collect_rows,
    read_csv_lines,
    make_request_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows

JOBS = discover_all_jobs()
DAY_RANGE = {"start": "2024-09-08T00:00:00", "end": "2024-09-09T00:00:00"}

SHOP_TABLES = {
    "entities": [("E1", "/b"), ("E2", "/c"), ("E3", "/a"), ("E4", "/0")],
    "zones": [("main", "E1"), ("main", "E2"), ("main", "E3")],
    "requests": make_request_rows(
        (at(0.1), "E1", 500_000, False),
        (at(0.9), "E1", 4_500_000, True),
        (at(5), "E2", 9_000_000, False),
        (at(-1), "E3", 100, False),
        (at(5), "E4", 100, False),
    ),
}


def test_mid_minute_bound_truncates_bucket_only_for_its_spec(spark, tables):
    mid_minute = "2024-09-08T00:00:30"
    ranges = [
        (DAY_RANGE["start"], mid_minute),
        (mid_minute, DAY_RANGE["end"]),
        tuple(DAY_RANGE.values()),
    ]
    specs = [
        (spec_id, *bounds, None, "main", 1) for spec_id, bounds in enumerate(ranges)
    ]
    request_rows = make_request_rows(
        (at(0.1), "E1", 500_000, False), (at(0.5), "E1", 2_500_000, False)
    )
    reports_df = JOBS["band_reports_by_spec"](
        spark, tables(**SHOP_TABLES | {"requests": request_rows}, report_specs=specs)
    )
    assert_same_rows(
        collect_rows(reports_df),
        [(0, "/b", 1, 0, 0), (1, "/b", 0, 0, 1), (2, "/b", 0, 1, 0)],
    )


def test_dst_start_day_has_23_hours(spark, tables):
    # In Santiago, 8 September runs from 04:00 UTC to 03:00 UTC the next day.
    times = [(8, 3, 59), (8, 4, 0), (9, 2, 59), (9, 3, 0)]
    request_rows = make_request_rows(
        *(
            (datetime(2024, 9, *time), "E1", 1000 * n, n == 1)
            for n, time in enumerate(times)
        )
    )
    week_range = "2024-09-05T00:00:00", "2024-09-12T00:00:00"
    specs = [
        (1, *week_range, "America/Santiago", None, None),
        (2, *week_range, "UTC", None, None),
    ]
    daily_df = JOBS["daily_metrics_by_spec"](
        spark, tables(requests=request_rows, report_specs=specs)
    )
    expected = [(1, 7, 1, 0.0, 0.0), (1, 8, 2, 50.0, 1.5), (1, 9, 1, 0.0, 3.0)]
    expected += [(2, 8, 2, 50.0, 0.5), (2, 9, 2, 0.0, 2.5)]
    actual = collect_rows(
        daily_df.select("spec_id", "day", "requests", "error_rate", "p50_ms")
    )
    assert_same_rows(
        actual,
        [
            (spec_id, date(2024, 9, day), *metrics)
            for spec_id, day, *metrics in expected
        ],
    )


def test_rerun_picks_up_updated_spec_and_new_requests(spark, tmp_path, output):
    def run_report(**overrides) -> list[tuple]:
        specs_dir = write_tables(
            tmp_path,
            report_specs=[(1, *DAY_RANGE.values(), None, "main", overrides.pop("cap"))],
        )
        if overrides:
            write_tables(data_dir, **SHOP_TABLES | overrides)
        return sorted(
            collect_rows(
                JOBS["band_reports_by_spec"](spark, str(data_dir), output, specs_dir)
            )
        )

    data_dir = tmp_path / "data"
    data_dir.mkdir()
    assert run_report(cap=1, **SHOP_TABLES) == [(1, "/b", 0, 0, 1)]
    assert run_report(cap=None) == [(1, "/b", 0, 0, 1), (1, "/c", 0, 0, 1)]
    assert run_report(cap=None, requests=make_request_rows((at(), "E3", 5, False))) == [
        (1, "/a", 1, 0, 0)
    ]


@pytest.mark.parametrize(
    ("name", "metric"),
    [("minute_series_export", "avg"), ("daily_series_export", "p50")],
)
def test_series_export_combines_time_range_zone_and_cap(spark, tables, name, metric):
    series_df = JOBS[name](
        spark, tables(**SHOP_TABLES), **DAY_RANGE, zone="main", series_cap=1
    )
    assert collect_rows(series_df.filter(series_df.metric == metric)) == [
        (metric, "E1", "/b", at(), 2_500_000.0)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_minute_export_with_large_catalog_counts_duplicates_and_keeps_unnamed_endpoints(
    spark, tables
):
    invalid_requests = [
        (None, "E1", 5, False),
        (at(), None, 5, False),
        (at(1), "E1", None, False),
    ]
    request_rows = make_request_rows(
        (at(), "E1", -3, False),
        (at(0.5), "E1", 9, None),
        (at(), "E2", 4, False),
        (at(), "E3", 6, False),
    )
    entities = [("E1", "/cart"), ("E2", None)]
    series_df = JOBS["minute_series_export"](
        spark,
        tables(
            requests=request_rows
            + request_rows[:1]
            + make_request_rows(*invalid_requests),
            entities=entities,
        ),
    )
    expected = [
        ("E1", "/cart", at(), 1.0),
        ("E2", None, at(), 4.0),
        ("E3", None, at(), 6.0),
    ]
    assert_same_rows(
        collect_rows(series_df.filter("metric = 'avg'").drop("metric")), expected
    )
    assert (
        collect_rows(
            JOBS["minute_series_export"](
                spark,
                tables(
                    requests=make_request_rows(*invalid_requests), entities=entities
                ),
            )
        )
        == []
    )


def test_spec_exports_are_capped_per_metric_and_readable_by_reports(
    spark, tables, output
):
    request_rows = [*SHOP_TABLES["requests"], (9, at(9), "E3", None, True, at(9))]
    specs = [
        (1, *DAY_RANGE.values(), None, "main", 1),
        (2, *DAY_RANGE.values(), None, "main", 0),
        (3, None, None, None, None, 1),
    ]
    series_df = JOBS["series_exports_by_spec"](
        spark,
        tables(**SHOP_TABLES | {"requests": request_rows}, report_specs=specs),
        output,
    )
    latencies = [
        ("1m", "avg", 2.5e6),
        ("1m", "p50", 2.5e6),
        ("1m", "p75", 3.5e6),
        ("1m", "p95", 4.3e6),
    ]
    latencies += [("1d", "p50", 2.5e6), ("1d", "p70", 3.3e6), ("1d", "p90", 4.1e6)]
    expected = [
        (1, resolution, metric, "E1", "/b", at(), value)
        for resolution, metric, value in latencies
    ]
    expected += [
        (1, "1d", "count", "E3", "/a", at(), 1.0),
        (1, "1d", "error_rate", "E3", "/a", at(), 100.0),
    ]
    assert_same_rows(collect_rows(series_df), expected)

    version_dir = Path(
        VersionedFolder(spark, output).current().path.removeprefix("file:")
    )
    assert read_csv_lines(
        version_dir / "exports/spec_id=1/resolution=1d/metric=count"
    ) == [HEADER, f"count,E3,/a,{at()},1.0"]
    assert read_csv_lines(version_dir / "invalid_specs") == [
        "spec_id,reason",
        "3,bad_time",
    ]
    assert collect_rows(
        JOBS["average_band_report"](spark, f"{version_dir}/exports/spec_id=1")
    ) == [("/b", 0, 0, 1)]
    assert (
        collect_rows(
            JOBS["daily_summary_report"](spark, f"{version_dir}/exports/spec_id=2")
        )
        == []
    )


@pytest.mark.parametrize("specs_per_pass", [2, 4])
def test_spec_exports_handle_partial_minutes_duplicates_and_nulls(
    spark, tables, monkeypatch, specs_per_pass
):
    request_rows = make_request_rows(
        *(
            (at(minute), "E1", 1000 * i - 2000, False)
            for i, minute in enumerate([0.1, 0.4, 0.9, 1, 2, 3.1])
        ),
        (at(1), "E1", None, True),
        (at(9), "E1", None, None),
        (at(1), "E2", 7, None),
        (at(1), "E3", None, True),
        (at(0.4), "unlisted", 7, False),
        (at(1), None, 7, False),
        (None, "E1", 7, False),
    )
    specs = [
        (1, *DAY_RANGE.values(), None, "main", 1),
        (2, "2024-09-08T00:00:20", "2024-09-08T00:03:05", None, "main", 2),
        (3, "2024-09-08T00:00:20", "2024-09-08T00:00:40", None, None, 1),
        (4, *DAY_RANGE.values(), None, None, None),
    ]
    data_dir = tables(
        **SHOP_TABLES
        | {
            "requests": request_rows + request_rows[:2],
            "zones": SHOP_TABLES["zones"] * 2,
        },
        report_specs=specs,
    )
    monkeypatch.setattr(
        series_export, "in_passes", partial(in_passes, specs_per_pass=specs_per_pass)
    )
    series_df = JOBS["series_exports_by_spec"](spark, data_dir)
    assert_matches_sql(series_df, load_statements()["series_exports_by_spec"], data_dir)


def test_mid_minute_day_boundary_splits_daily_but_not_minute_buckets(spark, tables):
    # Until 1972, local midnight in Monrovia was at 00:44:30 UTC.
    request_rows = make_request_rows(
        *(
            (datetime(1971, 6, 2, 0, 44, second), "E1", second, False)
            for second in (20, 40)
        )
    )
    specs = [
        (1, "1971-06-01T00:00:00", "1971-06-03T00:00:00", "Africa/Monrovia", None, None)
    ]
    series_df = JOBS["series_exports_by_spec"](
        spark, tables(requests=request_rows, report_specs=specs)
    )
    expected = [("1d", datetime(1971, 6, day, 0, 44, 30), 20.0 * day) for day in (1, 2)]
    expected += [("1m", datetime(1971, 6, 2, 0, 44), 30.0)]
    assert_same_rows(
        collect_rows(
            series_df.filter("metric = 'p50'").select("resolution", "ts", "value")
        ),
        expected,
    )


def test_single_spec_from_arguments_does_not_require_specs_table(spark, tables):
    series_df = JOBS["series_exports_by_spec"](
        spark, tables(**SHOP_TABLES), **DAY_RANGE, series_cap=1
    )
    assert collect_rows(series_df.select("spec_id", "entity_id").distinct()) == [
        (0, "E4")
    ]
