"""Test the three reports, including their output files, on inputs small enough to verify by hand.

All exports in this module are synthetic, including the failed and malformed ones.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from amberline.operators.selection import TimeRange
from amberline.plans.ingest.series_export import (
    daily_series_export,
    minute_series_export,
)
from amberline.plans.reports import by_spec, from_exports, from_requests
from amberline.sinks.reports import PublishedReport
from amberline.sinks.versions import VersionedFolder
from amberline.sources.export_files import read_export_files
from tests.building import (
    HEADER,
    at,
    collect_rows,
    read_csv_lines,
    exports,
    make_request_rows,
)
from tests.comparison import assert_same_rows

DAY_ONE = "2024-08-25 17:00:00"
DAY_TWO = "2024-08-26 17:00:00"

SHOP_TABLES = {
    "entities": [
        ("E1", "/cart"),
        ("E2", "/cart"),
        ("E3", "/login"),
        ("E4", "/admin"),
        ("E0", "/about"),
    ],
    "zones": [
        ("main", "E1"),
        ("main", "E1"),
        ("main", "E2"),
        ("main", "E3"),
        ("Main", "E4"),
        ("main", "E0"),
    ],
    "requests": make_request_rows(
        (at(-0.01), "E1", 9_000_000, True),
        (at(0), "E1", 100_000, False),
        (at(0.3), "E1", 200_000, None),
        (at(0.99), "E1", 300_000, True),
        (at(1), "E1", 400_000, False),
        (at(days=1), "E1", 9_000_000, True),
        (at(1439.99), "E2", 1_500_000, False),
        (at(600), "E3", 2_500_000, True),
        (at(600), "E4", 100_000, False),
    ),
}


def test_average_bands_group_by_api_name_and_exclude_threshold_values(
    spark, tables, output
):
    values_by_series = {
        "E1,/cart": [999_994, 999_996, 1_000_006, 2_000_000, 2_000_006, "", "soon"],
        "E2,/cart": [250_000],
        "E3,/edge": [1_000_000],
        "E4,/login": [1_500_000],
        "E5,": [100_000],
        "E6,NA": [-1],
    }
    lines = [
        f"{series},no time,{value}"
        for series, values in values_by_series.items()
        for value in values
    ]
    failed_export = (9, at(), "main", "avg", "1m", 503, "busy")
    from_exports.average_band_report(
        spark, tables(metric_exports=[*exports("1m", avg=lines), failed_export]), output
    )

    report = PublishedReport(spark, output)
    assert read_csv_lines(f"{report.path}/report") == [
        "api_name,green,yellow,red",
        "/cart,2,1,1",
        "/login,0,1,0",
        "NA,1,0,0",
    ]
    rejected_rows = [
        (0, "m,E1,/cart,no time,soon", "bad_value"),
        (0, "m,E5,,no time,100000", "bad_key"),
    ]
    assert_same_rows(
        collect_rows(report.part("rejects")), [*rejected_rows, (9, "busy", "failed")]
    )


def test_percentile_bands_distinguish_missing_percentile_from_zero_count(
    spark, tables, output
):
    export_rows = exports(
        "1m",
        p50=["E1,/cart,,500000", "E1,/cart,,900000", "E3,/edge,,400000"],
        p75=["E1,/cart,,800000", "E1,/cart,,1200000", "E3,/edge,,1000000"],
        p95=[
            "E1,/cart,,1500000",
            "E1,/cart,,2500000",
            "E3,/edge,,3000000",
            "E4,/login,,700000",
        ],
        avg=["E9,/other,,1"],
    )
    from_exports.percentile_band_report(
        spark, tables(metric_exports=export_rows), output
    )

    report = PublishedReport(spark, output)
    assert report.title == "Date Range: 2024-09-08 - 2024-09-09"
    assert read_csv_lines(f"{report.path}/report") == [
        "api_name,green 50,yellow 50,red 50,green 75,yellow 75,red 75,green 95,yellow 95,red 95",
        "/cart,2,0,0,1,1,0,0,1,1",
        "/edge,1,0,0,,,,0,0,1",
        "/login,,,,,,,1,0,0",
    ]


def test_daily_summary_uses_unweighted_average_across_endpoints(spark, tables, output):
    export_rows = exports(
        "1d",
        p50=[
            f"E1,/cart,{DAY_ONE},999000",
            f"E2,/cart,{DAY_ONE},999250",
            f"E1,/cart,{DAY_TWO},1015",
            f"E7,/idle,{DAY_ONE},",
        ],
        p70=[f"E1,/cart,{DAY_ONE},1000000"],
        p90=[f"E1,/cart,{DAY_ONE},1999500", "E4,/login,2024-08-26 16:59:59,2000000"],
        count=[
            f"E1,/cart,{DAY_ONE},900",
            f"E2,/cart,{DAY_ONE},100",
            f"E1,/cart,{DAY_TWO},",
            f"E8,/lone,{DAY_ONE},7",
        ],
        error_rate=[
            f"E1,/cart,{DAY_ONE},1",
            f"E2,/cart,{DAY_ONE},4",
            f"E1,/cart,{DAY_TWO},99.999",
        ],
    )
    from_exports.daily_summary_report(spark, tables(metric_exports=export_rows), output)

    report = PublishedReport(spark, output)
    assert report.title == "Date Range: 2024-08-26 - 2024-09-11"
    assert read_csv_lines(f"{report.path}/report") == [
        "Timestamp,API Name,Percentile 50,Percentile 70,Percentile 90,Error Rate,Total Request",
        "2024-08-26,/cart,999.125,1000.0,1999.5,2.50 %,1000",
        "2024-08-26,/idle,,,,,",
        "2024-08-26,/login,,,2000.0,,",
        "2024-08-27,/cart,1.01,,,100 %,0",
    ]
    assert read_csv_lines(f"{report.path}/highlights") == [
        "Timestamp,API Name,Percentile 50,Percentile 70,Percentile 90",
        "2024-08-26,/cart,,yellow,red",
        "2024-08-26,/idle,,,",
        "2024-08-26,/login,,,red",
        "2024-08-27,/cart,green,,",
    ]


def test_empty_input_writes_header_only_report(spark, tables, output):
    assert collect_rows(from_exports.average_band_report(spark, tables(), output)) == []
    assert read_csv_lines(f"{PublishedReport(spark, output).path}/report") == [
        "api_name,green,yellow,red"
    ]


def test_report_handles_export_files_with_different_column_orders(
    spark, tmp_path_factory, output
):
    download_dir = tmp_path_factory.mktemp("downloads")
    (download_dir / "first.csv").write_text(
        f'{HEADER}\r\n"m(""e"",up)",E1,/cart,{DAY_ONE},5\r\n'
    )
    (download_dir / "second.csv").write_text(
        "value,dt.entity.service_method.name\n3e6,/cart"
    )
    report = from_exports.publish_average_bands(
        read_export_files(spark, str(download_dir), "avg", "1m"), output
    )
    assert collect_rows(report.rows()) == [("/cart", 1, 0, 1)]


@pytest.mark.parametrize(
    ("export", "via_exports", "direct"),
    [
        (
            minute_series_export,
            from_exports.percentile_band_report,
            from_requests.percentile_band_report_from_requests,
        ),
        (
            daily_series_export,
            from_exports.daily_summary_report,
            from_requests.daily_summary_report_from_requests,
        ),
    ],
)
def test_report_from_exported_files_matches_report_from_request_log(
    spark, samples, output, export, via_exports, direct
):
    data_dir = str(samples / "sf0.01")
    export(spark, data_dir, output)
    report_df = via_exports(spark, VersionedFolder(spark, output).current().path).drop(
        "date_range"
    )
    expected = collect_rows(
        direct(
            spark,
            data_dir,
            start="2000-01-01T00:00:00",
            end="2100-01-01T00:00:00",
            zone=None,
        )
    )
    assert expected
    assert_same_rows(collect_rows(report_df), expected)


def test_daily_summary_from_requests(spark, tables):
    report_df = from_requests.daily_summary_report_from_requests(
        spark,
        tables(**SHOP_TABLES),
        start="2024-09-08T00:00:00",
        end="2024-09-09T00:00:00",
    )
    cart_row = (
        "2024-09-08",
        "/cart",
        (250 + 1500) / 2,
        (310 + 1500) / 2,
        (370 + 1500) / 2,
        "12.50 %",
        5,
    )
    assert_same_rows(
        collect_rows(report_df),
        [cart_row, ("2024-09-08", "/login", 2500.0, 2500.0, 2500.0, "100 %", 1)],
    )


def test_percentiles_and_thresholds_are_configurable(spark, tables, output):
    data_dir = tables(**SHOP_TABLES)
    options = {"percents": [0, 100], "yellow_ms": 150, "red_ms": 350, "series_cap": 1}
    report_df = from_requests.percentile_band_report_from_requests(
        spark, data_dir, **options
    )
    assert report_df.columns[1::3] == ["green_0", "green_100"]
    assert collect_rows(report_df) == [("/cart", 1, 0, 1, 0, 1, 1)]

    from_requests.daily_summary_report_from_requests(spark, data_dir, output, **options)
    assert ("2024-09-08", "/cart", "green", "red") in collect_rows(
        PublishedReport(spark, output).part("highlights")
    )


def test_large_export_counts_each_line_exactly_once(spark, tables):
    export_rows = exports("1m", avg=[f"E1,/{i % 2},,{i * 500}" for i in range(6001)])
    report_df = from_exports.average_band_report(
        spark, f"{tables(metric_exports=export_rows)}/metric_exports.parquet"
    )
    assert_same_rows(
        collect_rows(report_df), [("/0", 1000, 999, 1000), ("/1", 1000, 1000, 1000)]
    )


@pytest.mark.parametrize(
    ("zone", "cap", "expected"),
    [
        ("main", None, [("/cart", 2, 1, 0), ("/login", 0, 0, 1)]),
        ("main", 1, [("/cart", 2, 0, 0)]),
        (None, 1, [("/admin", 1, 0, 0)]),
        ("main", 0, []),
    ],
)
def test_series_cap_keeps_first_non_empty_series_in_zone(
    spark, tables, zone, cap, expected
):
    report_df = from_requests.average_band_report_from_requests(
        spark, tables(**SHOP_TABLES), zone=zone, series_cap=cap
    )
    assert_same_rows(collect_rows(report_df), expected)


@pytest.mark.parametrize(
    "bounds",
    [
        ("2024-09-09T00:00:00", "2024-09-08T00:00:00"),
        ("2024-09-08T00:00:00", "2024-09-08T00:00:00"),
        ("2024-09-08", "2024-09-09T00:00:00"),
        ("2024-9-8T00:00:00", "2024-09-09T00:00:00"),
        ("2024-09-08T00:00:00", "2024-09-31T00:00:00"),
        ("2024-09-08T00:00:00", "2024-09-09T00:00:00", "Asia/Nowhere"),
    ],
)
def test_invalid_time_range_raises(bounds):
    with pytest.raises(ValueError):
        TimeRange(*bounds)


def test_missing_column_raises(spark, tables):
    data_dir = tables(**SHOP_TABLES)
    path = f"{data_dir}/requests.parquet"
    pq.write_table(pq.read_table(path).drop_columns("latency_us"), path)
    with pytest.raises(ValueError, match="latency_us"):
        from_requests.average_band_report_from_requests(spark, data_dir)


def test_only_iana_time_zones_are_valid(spark, tables):
    status_by_tz = {
        "UTC": "ok",
        "EST": "ok",
        "Etc/GMT-7": "ok",
        "PST": "bad_tz",
        "UTC+7": "bad_tz",
        "": "bad_tz",
    }
    specs = [
        (i, "2024-09-08T00:00:00", "2024-09-09T00:00:00", tz, None, None)
        for i, tz in enumerate(status_by_tz)
    ]
    bounds_df = by_spec.report_range_bounds(spark, tables(report_specs=specs))
    assert collect_rows(bounds_df.select("spec_id", "status")) == list(
        enumerate(status_by_tz.values())
    )


def test_reports_by_spec_resume_after_failure(spark, tables, output, monkeypatch):
    day_range = ("2024-09-08T00:00:00", "2024-09-09T00:00:00")
    specs = [
        (1, *day_range, None, "main", None),
        (2, *day_range, None, "nobody", None),
        (3, *day_range, "Asia/Nowhere", None, None),
    ]
    data_dir = tables(**SHOP_TABLES, report_specs=specs)
    original_fn = by_spec.average_bands_by_spec

    def fail_after_first_call(*args):
        monkeypatch.setattr(by_spec, "average_bands_by_spec", lambda *_: 1 / 0)
        return original_fn(*args)

    monkeypatch.setattr(by_spec, "average_bands_by_spec", fail_after_first_call)
    with pytest.raises(ZeroDivisionError):
        by_spec.band_reports_by_spec(spark, data_dir, output, specs_per_pass=1)
    completed_paths = list(Path(output).glob("reports/*/spec_id=1"))
    monkeypatch.undo()

    reports_df = by_spec.band_reports_by_spec(spark, data_dir, output, specs_per_pass=1)
    assert_same_rows(
        collect_rows(reports_df), [(1, "/cart", 2, 1, 0), (1, "/login", 0, 0, 1)]
    )
    assert list(Path(output).glob("reports/*/spec_id=1")) == completed_paths
    assert read_csv_lines(completed_paths[0]) == [
        "api_name,green,yellow,red",
        "/cart,2,1,0",
        "/login,0,0,1",
    ]
    assert read_csv_lines(max(Path(output).glob("reports/*/spec_id=2"))) == [
        "api_name,green,yellow,red"
    ]
    assert read_csv_lines(max(Path(output).glob("invalid_specs/version=*"))) == [
        "spec_id,reason",
        "3,bad_tz",
    ]
