"""Test that estimates stay within their stated error bounds of exact, brute-force results."""

import math
import random
from datetime import timedelta

import pandas as pd
import pytest

from amberline.plans.estimates import counts, percentiles
from amberline.streaming.request_metrics import stream_daily_summary
from tests.building import at, collect_rows, make_request_rows
from tests.comparison import query_to_pandas


def collect_by_key(df, num_key_columns: int = 2) -> dict[tuple, tuple]:
    return {row[:num_key_columns]: row[num_key_columns:] for row in collect_rows(df)}


def assert_within_one_percent(estimates_ms, latencies: pd.Series, percents):
    sorted_latencies = sorted(latencies[latencies > 0])
    for estimate, percent in zip(estimates_ms, percents, strict=True):
        exact = (
            sorted_latencies[math.ceil(percent * len(sorted_latencies) / 100) - 1]
            / 1000
            if sorted_latencies
            else None
        )
        assert estimate == pytest.approx(exact, rel=0.010001)


def assert_ranks_are_close(spark, data_dir):
    estimates = collect_by_key(percentiles.approx_daily_percentiles(spark, data_dir))
    groups = query_to_pandas(
        "SELECT * FROM log WHERE latency_us IS NOT NULL", data_dir
    ).groupby(["entity_id", "day"])
    assert len(estimates) == groups.ngroups
    for key, latencies in groups.latency_us:
        sorted_latencies, (count, *quantiles) = sorted(latencies), estimates[key]
        assert count == len(sorted_latencies)
        for estimate, p in zip(quantiles, (0.5, 0.7, 0.9), strict=True):
            assert (
                estimate
                in sorted_latencies[
                    max(math.floor((p - 0.002) * count) - 1, 0) : math.ceil(
                        (p + 0.002) * count
                    )
                ]
            )


def test_daily_percentiles(spark, data_dir):
    assert_ranks_are_close(spark, data_dir)


def test_daily_percentiles_when_request_count_exceeds_sketch_capacity(spark, tables):
    rng = random.Random(4)
    requests = [
        (at(), "E1", round(rng.lognormvariate(12, 2)), False) for _ in range(120_000)
    ]
    assert_ranks_are_close(spark, tables(requests=make_request_rows(*requests)))


def test_weekly_zone_percentiles(spark, data_dir):
    estimates = collect_by_key(
        percentiles.approx_range_percentiles_from_summaries(spark, data_dir)
    )
    requests_pdf = query_to_pandas(
        "SELECT * FROM log JOIN members USING (entity_id) WHERE latency_us > 0 AND ts IS NOT NULL",
        data_dir,
    )
    groups = requests_pdf.groupby(
        ["zone_id", requests_pdf.day.map(lambda day: day - timedelta(day.weekday()))]
    )
    assert len(estimates) == groups.ngroups
    for key, latencies in groups.latency_us:
        assert estimates[key][0] == len(latencies)
        assert_within_one_percent(estimates[key][1:], latencies, (50, 95, 99))


def test_streaming_daily_summary(spark, data_dir):
    summary = collect_by_key(stream_daily_summary(spark, data_dir))
    groups = query_to_pandas(
        "SELECT *, is_error IS TRUE AS failed FROM named_log", data_dir
    ).groupby(["day", "api_name"])
    assert len(summary) == groups.ngroups
    for key, group_pdf in groups:
        assert summary[key][:2] == (
            len(group_pdf),
            pytest.approx(100 * group_pdf.failed.mean()),
        )
        assert_within_one_percent(summary[key][2:], group_pdf.latency_us, (50, 70, 90))


def test_distinct_counts(spark, data_dir):
    estimates = collect_by_key(counts.approx_active_endpoints(spark, data_dir))
    requests_pdf = query_to_pandas(
        "SELECT * FROM log JOIN members USING (entity_id) WHERE ts IS NOT NULL",
        data_dir,
    )
    assert len(estimates) == requests_pdf.groupby(["zone_id", "day"]).ngroups
    for zone, zone_pdf in requests_pdf.groupby("zone_id"):
        for day, day_pdf in zone_pdf.groupby("day"):
            week_pdf = zone_pdf[zone_pdf.day.between(day - timedelta(6), day)]
            exact = (
                day_pdf.entity_id.nunique(),
                week_pdf.entity_id.nunique(),
                day_pdf.request_id.nunique(),
            )
            assert estimates[zone, day] == pytest.approx(exact, rel=0.03, abs=1)


def test_finds_heavy_hitters_when_endpoint_count_exceeds_sketch_capacity(spark, tables):
    slow_counts = {
        "big": 9000,
        "just enough": 600,
        "too few": 449,
        **{f"E{i}": 1 for i in range(19_951)},
    }
    requests = [
        (at(), entity_id, 2_000_001, None)
        for entity_id, count in slow_counts.items()
        for _ in range(count)
    ]
    requests += [(at(), "fast", 2_000_000, True)] * 900 + [
        (None, "big", 10**7, True),
        (at(), None, 10**7, True),
    ]
    random.Random(5).shuffle(requests)
    heavy_hitters = collect_rows(
        counts.approx_slow_request_leaders(
            spark, tables(requests=make_request_rows(*requests))
        )
    )
    assert {entity_id for _, entity_id, _, _ in heavy_hitters} == {"big", "just enough"}
    for _, entity_id, estimate, total in heavy_hitters:
        assert (estimate, total) == (
            pytest.approx(slow_counts[entity_id], abs=30),
            30_000,
        )
