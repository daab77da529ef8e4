"""Test edge cases of the analyses on inputs small enough to verify by hand."""

from datetime import date

import pytest

from amberline.plans.catalog.names import api_name_history
from amberline.plans.series.continuity import moving_minute_latency, series_gaps
from amberline.plans.series.episodes import recovery_times, red_episode_impact
from amberline.plans.traffic import distributions
from amberline.plans.traffic.capacity import peak_concurrency
from amberline.plans.traffic.rankings import traffic_concentration
from tests.building import at, collect_rows, make_request_rows, minutes
from tests.comparison import assert_same_rows

SATURDAY = date(2024, 9, 7)
SUNDAY = date(2024, 9, 8)
MINUTE_US = 60_000_000


@pytest.mark.parametrize("too_many_for_bigint", [False, True])
def test_distribution_shift_reports_smallest_latency_with_max_cdf_gap(
    spark, tables, monkeypatch, too_many_for_bigint
):
    if too_many_for_bigint:
        monkeypatch.setattr(distributions, "_SAFE_IN_BIGINT", 0)
    latencies_by_day = {-1: [10, 20, 30], 0: [20, 20, 30, 30, 40, 40]}
    requests = make_request_rows(
        *(
            (at(days=day), "E1", latency, False)
            for day, latencies in latencies_by_day.items()
            for latency in latencies
        )
    )
    shift_df = distributions.latency_distribution_shift(
        spark, tables(requests=requests, entities=[("E1", "/cart")]), 3
    )
    assert_same_rows(collect_rows(shift_df), [("/cart", SUNDAY, 6, 3, 1 / 3, 10, True)])


def test_total_latency_can_exceed_bigint_range(spark, tables):
    names = "abcde"
    data_dir = tables(
        requests=make_request_rows(*((None, name, 2**62, None) for name in names)),
        entities=list(zip(names, names)),
    )
    ranked_df = traffic_concentration(spark, data_dir).select(
        "api_name", "cumulative_share", "in_top_80"
    )
    assert_same_rows(
        collect_rows(ranked_df),
        [(name, rank / 5, rank < 5) for rank, name in enumerate(names, 1)],
    )


def test_concurrency_spans_midnight_and_excludes_back_to_back_requests(spark, tables):
    requests = make_request_rows(
        *(
            (at(start), "E1", duration * MINUTE_US, False)
            for start, duration in [(-1, 9), (1, 1), (2, 1), (8, 1)]
        )
    )
    peaks_df = peak_concurrency(spark, tables(requests=requests + requests))
    assert_same_rows(
        collect_rows(peaks_df),
        [("E1", SATURDAY, 1, 1, at(-1)), ("E1", SUNDAY, 3, 2, at(1))],
    )


def test_trailing_window_excludes_lower_bound(spark, tables):
    smoothed_df = moving_minute_latency(
        spark,
        tables(minute_series=minutes("E1", {-5: 3000, 9: 100, 10: 200, 11: None})),
    )
    expected = [
        (at(-5), 1, 3000.0, 3000.0, 1),
        (at(9), 2, 1550.0, 3000.0, 1),
        (at(10), 2, 150.0, 200.0, 0),
    ]
    assert_same_rows(collect_rows(smoothed_df.drop("metric", "entity_id")), expected)


def test_gaps_count_null_points_only_between_valid_points(spark, tables):
    gaps_df = series_gaps(
        spark,
        tables(
            minute_series=minutes("E1", {0: None, 1: 5, 2: 5, 4: None, 6: 5, 9: None})
        ),
    )
    assert collect_rows(gaps_df) == [("avg", "E1", at(2), at(6), 3, 1)]


def test_outage_continues_through_yellow_points_but_ends_at_long_gap(spark, tables):
    series = minutes(
        "E1", {0: 3000, 1: 1500, 2: 3000, 7: 500, 10: 3000, 16: 500, 17: 3000}
    )
    assert collect_rows(recovery_times(spark, tables(minute_series=series))) == [
        ("/E1", 3, 1, 7.0, 7.0)
    ]


@pytest.mark.parametrize("start", [0, 0.5])
def test_episode_and_lookback_windows_include_start_and_exclude_end(
    spark, tables, start
):
    requests = make_request_rows(
        *(
            (at(start + offset), "E1", n, True)
            for n, offset in enumerate([-30.1, -30, -0.1, 0, 1.9, 2])
        )
    )
    series = minutes("E1", {start: 3000, start + 1: 3000})
    impact_df = red_episode_impact(
        spark, tables(minute_series=series, requests=requests)
    )
    assert collect_rows(impact_df) == [("E1", at(start), at(start + 2), 2, 2, 4, 2, 2)]


def test_reverting_to_previous_name_starts_new_period(spark, tables):
    daily_names = ["/a", None, "/a", "/b", "/a"]
    series = [
        ("p50", "E1", name, at(), 1.0, at(days=day))
        for day, name in enumerate(daily_names)
    ]
    expected = [
        (1, "/a", at(), at(days=3), 2),
        (2, "/b", at(days=3), at(days=4), 1),
        (3, "/a", at(days=4), None, 1),
    ]
    assert_same_rows(
        collect_rows(
            api_name_history(spark, tables(daily_series=series)).drop("entity_id")
        ),
        expected,
    )
