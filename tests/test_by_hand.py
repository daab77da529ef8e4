"""Test jobs on small inputs against hand-computed results. The malformed exports are synthetic."""

import math
from collections.abc import Callable
from datetime import date
from itertools import pairwise

import pytest

from amberline.jobs import discover_all_jobs
from amberline.sinks.reports import PublishedReport
from tests.building import (
    HEADER,
    at,
    collect_rows,
    read_csv_lines,
    exports,
    make_request_rows,
    minutes,
)
from tests.comparison import assert_same_rows

JOBS = discover_all_jobs()
SUNDAY = date(2024, 9, 8)
MONDAY = date(2024, 9, 9)


def point(
    metric: str,
    entity_id: str,
    api_name: str | None,
    value: float | None,
    day: int = 0,
    fetched: int = 1,
) -> tuple:
    return metric, entity_id, api_name, at(days=day), value, at(days=fetched)


DAILY_ROWS = [
    point("p50", "E1", "/cart", 1000.0),
    point("p50", "E2", "/cart", 9000.0),
    point("p50", "E2", "/cart", 2005.0, fetched=5),
    point("p90", "E3", "/idle", None, day=1),
    point("p90", "E1", "/cart", 4000.0),
    point("count", "E1", "/cart", 7.9),
    point("count", "E3", "/idle", math.nan, day=1),
    point("count", "E4", "/lone", 3.0),
    point("error_rate", "E1", "/cart", 1.0),
    point("error_rate", "E2", "/cart", 4.0),
    point("p70", "E5", None, 1.0),
]
MINUTE_ROWS = [
    *minutes("a", {0: 500, 1: 2500, 2: 2600, 3: 1000}),
    *minutes("a", {0: 1500}, "p95"),
]
REQUEST_ROWS = make_request_rows(
    (at(0.1), "E1", 1000, False),
    (at(0.2), "E1", 3000, True),
    (at(0.3), "E1", None, None),
    (at(1), "E1", 5_000_000, False),
    (None, "E1", 1, True),
)
TABLES = {
    "daily_series": DAILY_ROWS,
    "minute_series": MINUTE_ROWS,
    "requests": REQUEST_ROWS,
    "entities": [("E1", "/shop/cart")],
}
TABLES["zones"] = [("main", "E1"), ("main", "E1"), ("edge", "a")]

EXPECTED = {
    "select_metric": [row for row in DAILY_ROWS if row[0] == "error_rate"],
    "filter_time_range": REQUEST_ROWS[:4],
    "bucket_by_minute": [("E1", at(), 3), ("E1", at(1), 1)],
    "bucket_by_day": [("E1", SUNDAY, at(0.1), at(1), at())],
    "latency_avg": [("E1", at(), 2000.0), ("E1", at(1), 5e6)],
    "latency_percentiles": [
        ("E1", at(), 2000.0, 2500.0, 2900.0),
        ("E1", at(1), 5e6, 5e6, 5e6),
    ],
    "request_count": [("E1", SUNDAY, 4)],
    "server_error_rate": [("E1", SUNDAY, 25.0)],
    "count_bands": [
        ("avg", "/a", "green", 1),
        ("avg", "/a", "red", 2),
        ("p95", "/a", "yellow", 1),
    ],
    "pivot_bands": [("avg", "/a", 1, 0, 2), ("p95", "/a", 0, 1, 0)],
    "merge_band_counts": [("/a", *[None] * 6, 0, 1, 0)],
    "write_report_csv": [("/a", 1, 0, 2)],
    "daily_percentile_mean": [(SUNDAY, "/cart", 4.0), (MONDAY, "/idle", None)],
    "daily_request_total": [
        (SUNDAY, "/cart", 7),
        (MONDAY, "/idle", 0),
        (SUNDAY, "/lone", 3),
    ],
    "daily_error_rate_mean": [(SUNDAY, "/cart", 2.5)],
    "merge_daily_percentiles": [
        (SUNDAY, "/cart", 1.5, None, 4.0),
        (MONDAY, "/idle", None, None, None),
    ],
    "attach_daily_traffic": [
        (SUNDAY, "/cart", 1.5, None, 4.0, 2.5, 7),
        (MONDAY, "/idle", *[None] * 4, 0),
    ],
    "project_report": [
        ("2024-09-08", "/cart", 1.5, None, 4.0, "2.50 %", 7),
        ("2024-09-09", "/idle", *[None] * 4, 0),
    ],
    "date_range_label": [
        ("/cart", "Date Range: 2024-09-08 - 2024-09-09"),
        ("/lone", "Date Range: 2024-09-08 - 2024-09-09"),
        ("/idle", "Date Range: 2024-09-09 - 2024-09-10"),
    ],
    "band_threshold_sensitivity": [
        ("/a", 500.0, 1000.0, 0, 0, 2),
        ("/a", 750.0, 1500.0, 1, 1, 2),
        ("/a", 1000.0, 2000.0, 1, 0, 2),
        ("/a", 1500.0, 3000.0, 2, 2, 0),
        ("/a", 2000.0, 4000.0, 2, 2, 0),
    ],
    "traffic_weighted_bands": [(SUNDAY, "/shop/cart", 1, 0, 1, 3, 0, 1)],
    "red_episodes": [("a", at(1), at(3), "/a", 2, 2550.0, 2600.0)],
    "pooled_daily_percentiles": [
        (SUNDAY, "/shop/cart", 3, 1, 3.0, 2001.8, 4000.6, 4000.6)
    ],
    "route_prefix_rollup": [
        (prefix, n, 1, 5, 2, 3500.9)
        for n, prefix in enumerate(["/", "/shop", "/shop/cart"])
    ],
    "zone_daily_summary": [("main", SUNDAY, 4, 1, 25.0, 1668.0, 3.0, 2001.8, 4000.6)],
    "catalog_coverage_audit": [
        ("E1", "ok", 1, 5, at(0.1), at(1)),
        ("a", "unlisted", 1, 0, None, None),
    ],
    "api_identity_groups": [
        *((entity_id, "E1", 2, 2) for entity_id in ("E1", "E2")),
        *((entity_id, entity_id, 1, 1) for entity_id in ("E3", "E4", "a")),
        ("E5", "E5", 1, 0),
    ],
    "multi_resolution_rollup": [
        ("1m", "E1", at(), 3, 1, 2, 1000, 2000.0, 3000),
        ("1m", "E1", at(1), 1, 0, 1, 5_000_000, 5e6, 5_000_000),
        *(
            (resolution, "E1", at(), 4, 1, 3, 1000, 1_668_000.0, 5_000_000)
            for resolution in ("1h", "1d")
        ),
    ],
    "band_heatmap": [("edge", 7, 0, 1, 0, 2, 1, 2 / 3)],
    "band_transitions": [("/a", "green", "red", 1, 1.0), ("/a", "red", "red", 1, 1.0)],
    "daily_band_counts": [
        (SUNDAY, "/a", "avg", 1, 0, 2, 1, 0, 2 / 3),
        (SUNDAY, "/a", "p95", 0, 1, 0, 0, 0, 0.0),
    ],
    "weekly_traffic_summary": [
        ("/cart", date(2024, 9, 2), 7, 1, 1, 1.0),
        ("/lone", date(2024, 9, 2), 3, 1, 1, None),
    ],
    "latency_histogram": [
        (
            "/shop/cart",
            lower,
            upper,
            {0: 3, 4000: 1}.get(lower, 0),
            0.75 if lower < 4000 else 1.0,
        )
        for lower, upper in pairwise(
            [0, 125, 250, 500, 1000, 2000, 4000, 8000, 16000, None]
        )
    ],
    "error_budget_burn": [("/shop/cart", SUNDAY, 4, 2, 50.0, 50.0, 50.0, True)],
    "log_export_reconciliation": [
        ("E1", SUNDAY, 4, 7.9, "log_lower", 4 / 7.9),
        ("E4", SUNDAY, None, 3.0, "series_only", None),
    ],
}

# Jobs that need their own input data, as (input tables, expected rows).
CASES = {
    "latency_trend_model": (
        {
            "daily_series": [
                point("p90", "E1", None, 50_000.0 + 2000 * day, day)
                for day in (-9, *range(-5, 1))
            ]
        },
        [("E1", 7, SUNDAY, 2.0, 50.0, 64.0, 0.0)],
    ),
    "week_over_week_latency": (
        {
            "daily_series": [
                point("p50", "E1", "/old", 5e5, -7),
                point("p50", "E1", "/new", 1.5e6),
            ]
        },
        [
            ("p50", "E1", date(2024, 9, 1), 500.0, None, None, False),
            ("p50", "E1", SUNDAY, 1500.0, 500.0, 3.0, True),
        ],
    ),
    "tail_only_degradation": (
        {
            "minute_series": minutes("a", {0: 500, 1: 3000, 2: 1}, "p50")
            + minutes("a", {0: 600, 1: 2500}, "p75")
            + minutes("a", {0: 2500, 1: 6000, 2: 1}, "p95")
        },
        [(SUNDAY, "/a", 2, 1, 1, 1, 3.5)],
    ),
    "co_degradation_groups": (
        {
            "minute_series": [
                row
                for n in (0, 3, 6, 10)
                for row in minutes(f"{n}", {n + m: 3000 for m in range(9)})
            ]
        },
        [("0", "0", 3, 15), ("3", "0", 3, 15), ("6", "0", 3, 15), ("10", "10", 1, 9)],
    ),
    "load_latency_correlation": (
        {
            "requests": make_request_rows(
                *(
                    (at(load), "E1", 100 - load, None)
                    for load in range(1, 11)
                    for _ in range(load)
                )
            )
        },
        [("E1", 10, -1.0, -1.0)],
    ),
    "latency_change_attribution": (
        {
            "requests": make_request_rows(
                (at(), "E1", 2000, None),
                (at(days=1), "E1", 4000, None),
                (at(days=1), "E2", 8000, None),
            )
        },
        [
            (MONDAY, "E1", 0.5, 1.0, 4.0, 2.0, 1.0, -1.0),
            (MONDAY, "E2", 0.5, 0.0, 8.0, 8.0, 0.0, 4.0),
        ],
    ),
    "slowest_apis_per_day": (
        {
            "entities": [("E1", "/b"), ("E2", "/a")],
            "requests": make_request_rows(
                *[
                    (at(days=n // 2), f"E{n % 2 + 1}", 9000 if n else 9001, None)
                    for n in range(4)
                ]
                * 20
            ),
        },
        [
            (SUNDAY, 1, "/b", 9.001, 20, None),
            (SUNDAY, 2, "/a", 9.0, 20, None),
            (MONDAY, 1, "/a", 9.0, 20, 2),
            (MONDAY, 2, "/b", 9.0, 20, 1),
        ],
    ),
    "arrival_delay_profile": (
        {
            "requests": [
                (delay, at(5), "E1", 1, None, at(5 + delay))
                for delay in (-1, 1, 61, 61)
            ]
        },
        [(at(), 3, 1, 1, 1, 0, 60.0, 3588.0, 3660.0)],
    ),
} | {name: (TABLES, rows) for name, rows in EXPECTED.items()}


@pytest.fixture
def run(spark, tables) -> Callable[..., list[tuple]]:
    return lambda job_name, input_tables, **options: collect_rows(
        JOBS[job_name](spark, tables(**input_tables), **options)
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(run, name):
    input_tables, expected = CASES[name]
    assert_same_rows(run(name, input_tables), expected)


RENAMED_API_ROWS = [
    point("p50", "E1", "/old", 1.0, day=-1),
    point("p50", "E1", "/New", 2.0),
    point("p50", "E1", "/New", 3.0, fetched=2),
    point("p50", "E0", None, 4.0),
    point("p50", "E2", "/old", 5.0),
    point("count", "E0", None, 6.0),
]


@pytest.mark.parametrize(
    ("options", "ranks_by_value"),
    [
        ({"series_cap": 2}, {2: 1, 3: 1, 1: 2, 6: 1}),
        ({"series_cap": 4}, {2: 1, 3: 1, 1: 2, 5: 3, 4: 4, 6: 1}),
        (
            {
                "series_cap": 2,
                "start": "2024-09-08T00:00:00",
                "end": "2024-09-09T00:00:00",
            },
            {2: 1, 3: 1, 5: 2, 6: 1},
        ),
        ({"series_cap": 1, "zone": "main"}, {5: 1, 6: 1}),
    ],
)
def test_series_cap_counts_renamed_endpoint_twice_and_ranks_null_names_last(
    run, options, ranks_by_value
):
    limited_rows = run(
        "limit_series",
        {"daily_series": RENAMED_API_ROWS, "zones": [("main", "E0"), ("main", "E2")]},
        **options,
    )
    assert {value: rank for _, rank, *_, value, _ in limited_rows} == ranks_by_value


def test_sort_series_orders_by_name_endpoint_timestamp_and_fetch_time(run):
    numbered_rows = run("sort_series", {"minute_series": RENAMED_API_ROWS})
    assert {value: row_number for _, row_number, *_, value, _ in numbered_rows} == {
        2: 1,
        3: 2,
        1: 3,
        5: 4,
        4: 5,
        6: 1,
    }


def test_audit_counts_each_line_once_under_its_first_error(run):
    lines = [
        "E1,/a",
        f'E1,"/a,{at()},1',
        f",/a,{at()},soon",
        "E1,/a,noon,1",
        f"E1,/a,{at()},soon",
        f"E1,,{at()},NaN",
    ]
    export_rows = exports(
        "1m", avg=[*lines, f"E1,/a,{at()},1"], p50=[f"E1,/a,{at()},1"] * 2, p75=[]
    )
    export_rows += [
        (3, at(), "main", "avg", "1m", None, HEADER),
        (4, at(), "main", "avg", "1m", 200, "time,value\n1,2"),
    ]
    expected_unparsed = [
        (n, verdict, 0, 0, 0, 0, 0)
        for n, verdict in enumerate(["no_data", "failed", "bad_header"], 2)
    ]
    expected = [
        (0, "damaged", 2, 2, 1, 1, 1),
        (1, "ok", 0, 0, 0, 0, 2),
        *expected_unparsed,
    ]
    assert_same_rows(
        run("export_fetch_audit", {"metric_exports": export_rows}), expected
    )


def test_repeat_inflation_separates_duplicates_from_distinct_minutes_and_null_timestamps(
    run,
):
    lines = [f"E1,/a,{at()},5"] * 3 + [
        f"E1,/a,{at(1)},5",
        "E1,/a,,5",
        f"E1,/a,{at(2)},1000000",
    ]
    assert run(
        "export_repeat_inflation", {"metric_exports": exports("1m", avg=lines)}
    ) == [("avg", "/a", 5, 2, 2, 1)]


def test_clipping_detects_outlier_masked_by_larger_outlier(run):
    requests = make_request_rows(
        *(
            (None, "E1", latency, None)
            for latency in [*[1000, 3000] * 10, 100_000, 50_000_000, -1]
        )
    )
    assert_same_rows(
        run("clipped_latency_baseline", {"requests": requests}),
        [("E1", 22, 20, 2, 2.0, 1.0)],
    )


def test_anomaly_score_uses_hourly_baseline_with_fallback_to_all_hours(run):
    baseline = [(at(n, -1), "E1", 9000 + 2000 * (n % 2), None) for n in range(10)] + [
        (at(300, -1), "E1", 50_000, None)
    ]
    requests = make_request_rows(
        *baseline,
        (at(5), "E1", 20_000, None),
        (at(300), "E1", 12_000, None),
        (at(5), "new", 1, None),
    )
    expected = [("E1", at(5), 20.0, 10.0, 1.0, 10 / 1.4826, True)]
    expected += [("E1", at(300), 12.0, 11.0, 2.0, 0.5 / 1.4826, False)]
    assert_same_rows(
        run("seasonal_latency_anomalies", {"requests": requests}), expected
    )


def test_rolling_week_windows_end_only_on_active_days(run):
    requests = make_request_rows(
        *(
            (at(days=day), "E1", latency, None)
            for day, latency in [(-6, 1000), (0, 3000), (1, 5000)]
        )
    )
    weeks = [
        row[1:5]
        for row in run("rolling_week_percentiles", TABLES | {"requests": requests})
    ]
    assert_same_rows(
        weeks, [(date(2024, 9, 2), 1, 1, 1.0), (SUNDAY, 2, 2, 2.0), (MONDAY, 2, 2, 4.0)]
    )


def test_name_variants_are_locale_independent(spark, run):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        variants = run(
            "api_name_variants",
            {"entities": [("E1", "/API/CAFÉ"), ("E2", "/api/café/?x")]},
        )
    finally:
        locale.setDefault(original_locale)
    assert [row[:3] for row in variants] == [("/api/café", 2, 2)]


def test_late_data_adds_removes_and_changes_report_values(run, output):
    late_rows = [
        point("count", "E4", "/renamed", 3.0, fetched=2),
        point("p90", "E1", "/cart", 4000.004, fetched=9),
    ]
    run(
        "daily_summary_restatements",
        {"daily_series": DAILY_ROWS + late_rows},
        output_dir=output,
    )
    assert read_csv_lines(f"{output}/version=000000001/report") == [
        "day,api_name,metric,change,published_value,current_value",
        "2024-09-08,/cart,p50,changed,5.0,1.5",
        "2024-09-08,/lone,count,removed,3.0,",
        "2024-09-08,/renamed,count,added,,3.0",
    ]


def test_refetch_plan_lists_ranges_not_covered_by_retries_or_responses(
    spark, run, output
):
    responses = {
        1: (500, None),
        2: (200, f"{HEADER}\nm,E1,/a,{at(20)},5\nm,E1"),
        3: (200, f"{HEADER}\nm,E9,/a,{at()},5"),
    }
    export_rows = [
        (n, at(), "main", "avg", "1m", *response)
        for n, response in (responses | {5: (None, None)}).items()
    ]
    requested_ranges = [
        (1, 0, 10),
        (1, 5, 12),
        (2, 12, 30),
        (3, 3, 4),
        (4, 25, 40),
        (4, 9, 9),
    ]
    scopes = [
        (export_id, "avg", "1m", "E1", at(start), at(end))
        for export_id, start, end in requested_ranges
    ]
    plan = run(
        "export_refetch_plan",
        {"metric_exports": export_rows, "export_scopes": scopes},
        output_dir=output,
    )
    assert_same_rows(
        [row[3:] for row in plan],
        [(at(0), at(3), 1), (at(4), at(20), 2), (at(21), at(40), 2)],
    )
    report = PublishedReport(spark, output)
    assert (
        read_csv_lines(f"{report.path}/report")[1]
        == "avg,1m,E1,2024-09-07T17:00:00Z,2024-09-07T17:03:00Z,1"
    )
    reasons = collect_rows(report.part("rejects").select("export_id", "reason"))
    assert_same_rows(reasons, [(4, "empty_range"), (5, "no_usable_scope")])
