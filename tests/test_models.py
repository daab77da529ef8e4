"""Test the models against brute-force fits, synthetic data with known structure and held-out data."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from amberline.plans.models import error_risk
from amberline.plans.models.change_points import latency_change_points
from amberline.plans.models.day_effects import latency_day_effects
from amberline.plans.models.early_warning import next_minute_red_model
from amberline.plans.models.error_risk import error_latency_model
from amberline.plans.models.incident_origins import incident_origin_ranking
from amberline.plans.models.latency_modes import latency_mode_mixture
from amberline.plans.models.traffic_profiles import traffic_profile_clusters
from amberline.plans.models.trends import daily_traffic_forecast
from tests.building import at, collect_rows, make_request_rows, minutes, settings
from tests.comparison import assert_same_rows, query_to_pandas

LOG_LATENCY_SQL = "SELECT entity_id, day, ln(value / 1000) AS x FROM daily_points WHERE usable AND value > 0"


def daily(metric, entity_id, values_by_day):
    return [
        (metric, entity_id, None, at(days=day), value, at(days=9))
        for day, value in values_by_day.items()
    ]


def split_at_change_points(levels: pd.Series) -> list[pd.Series]:
    def sum_squared_errors(segment: np.ndarray) -> float:
        return ((segment - segment.mean()) ** 2).sum()

    x = levels.to_numpy()
    gains = {
        split: sum_squared_errors(x)
        - sum_squared_errors(x[:split])
        - sum_squared_errors(x[split:])
        for split in range(3, len(x) - 2)
    }
    best_split = next(
        (split for split, gain in gains.items() if gain >= max(gains.values()) - 1e-9),
        None,
    )
    if best_split is None or gains[best_split] <= 0.5:
        return [levels]
    return split_at_change_points(levels.iloc[:best_split]) + split_at_change_points(
        levels.iloc[best_split:]
    )


def test_change_points_match_binary_segmentation(spark, data_dir):
    expected = []
    for entity_id, points in query_to_pandas(
        f"{LOG_LATENCY_SQL} AND metric = 'p50'", data_dir
    ).groupby("entity_id"):
        segments = split_at_change_points(points.groupby("day").x.mean())
        for before, after in zip(segments, segments[1:]):
            expected.append(
                (
                    entity_id,
                    after.index[0],
                    math.exp(before.mean()),
                    math.exp(after.mean()),
                )
            )
    assert expected
    assert_same_rows(collect_rows(latency_change_points(spark, data_dir)), expected)


def assert_least_squares_effects(spark, data_dir):
    points = query_to_pandas(f"{LOG_LATENCY_SQL} AND metric = 'p90'", data_dir)
    design = pd.get_dummies(points.day, dtype=float).assign(x=points.x)
    centered = (design - design.groupby(points.entity_id).transform("mean")).to_numpy()
    points["by_day"] = (
        design.to_numpy()[:, :-1]
        @ np.linalg.lstsq(centered[:, :-1], centered[:, -1], rcond=1e-9)[0]
    )
    points["by_endpoint"] = (
        (points.x - points.by_day).groupby(points.entity_id).transform("mean")
    )
    points["excess"] = points.x - points.by_day - points.by_endpoint
    expected = np.exp(
        points.groupby(["entity_id", "day"])[["by_endpoint", "by_day", "excess"]].mean()
    )
    assert_same_rows(
        collect_rows(latency_day_effects(spark, data_dir)),
        expected.reset_index().itertuples(index=False),
    )


def test_day_effects_match_least_squares(spark, data_dir):
    assert_least_squares_effects(spark, data_dir)


def test_day_effects_with_disconnected_periods(spark, tables):
    connected_rows = [
        *daily("p90", "a", {0: 1e5, 1: 3e5}),
        *daily("p90", "b", {1: 7e5, 2: 2e5}),
    ]
    disconnected_rows = [
        *daily("p90", "c", {5: 4e6, 6: 1e6}),
        *daily("p90", "alone", {8: 5e5}),
    ]
    assert_least_squares_effects(
        spark, tables(daily_series=connected_rows + disconnected_rows)
    )


def test_day_effects_with_eleven_years_of_history(spark, tables):
    rng = random.Random(8)
    factors = [rng.uniform(0.5, 2) for _ in range(4000)]
    active_ranges = [(start, start + 9) for start in range(0, 3990, 7)] + [
        (100, 1500),
        (1400, 4000),
    ]
    rows = [
        row
        for i, active_range in enumerate(active_ranges, 1)
        for row in daily(
            "p90", str(i), {day: i * factors[day] for day in range(*active_range)}
        )
    ]
    fitted = latency_day_effects(spark, tables(daily_series=rows)).toPandas()
    assert list(fitted.groupby("day").day_factor.first()) == pytest.approx(
        factors / np.exp(np.log(factors).mean())
    )
    assert list(fitted.excess_factor) == pytest.approx([1] * len(rows))


def assert_likelihood_is_at_its_maximum(spark, data_dir):
    fits = {
        name: rest for name, *rest in collect_rows(error_latency_model(spark, data_dir))
    }
    valid_requests = query_to_pandas(
        "SELECT * FROM named_log WHERE latency_us > 0 AND is_error IS NOT NULL",
        data_dir,
    )
    rows_by_api = {
        name: rows
        for name, rows in valid_requests.groupby("api_name")
        if len(rows) >= 50
    }
    assert rows_by_api and fits.keys() == rows_by_api.keys()
    for name, rows in rows_by_api.items():
        request_count, error_count, risk_at_1s, risk_at_2s, odds_ratio = fits[name]
        assert (request_count, error_count) == (len(rows), rows.is_error.sum())
        assert risk_at_2s / (1 - risk_at_2s) == pytest.approx(
            risk_at_1s / (1 - risk_at_1s) * odds_ratio
        )
        coefficients = np.array(
            [math.log(risk_at_1s / (1 - risk_at_1s)), math.log2(odds_ratio)]
        )
        design = np.stack(
            [np.ones(request_count), np.log(rows.latency_us / 1e6)], axis=1
        )
        risk = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (rows.is_error.to_numpy(float) - risk) - coefficients
        hessian = design.T * (risk * (1 - risk)) @ design + np.eye(2)
        assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-7 * max(
            1, np.abs(coefficients).max()
        )


def test_error_risk_maximizes_penalized_likelihood(spark, data_dir):
    assert_likelihood_is_at_its_maximum(spark, data_dir)


def test_error_risk_with_degenerate_and_high_volume_apis(spark, tables):
    rng = random.Random(6)
    high_volume_latencies = [round(rng.lognormvariate(14, 0.3)) for _ in range(40_000)]
    outcomes_by_api = {
        "never fails": [(1000 * n, False) for n in range(1, 60)],
        "always fails": [(n, True) for n in range(1, 60)],
        "one latency": [(30_000_000, n < 9) for n in range(60)],
        "separable": [(10**n, n > 6) for n in range(13)] * 20,
        "crowded": [
            (latency, rng.random() < (latency / 3e6) ** 3)
            for latency in high_volume_latencies
        ],
    }
    request_rows = make_request_rows(
        *(
            (at(), name, *outcome)
            for name, outcomes in outcomes_by_api.items()
            for outcome in outcomes
        )
    )
    assert_likelihood_is_at_its_maximum(
        spark,
        tables(
            requests=request_rows, entities=[(name, name) for name in outcomes_by_api]
        ),
    )


def test_logistic_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(error_risk, "_MAX_STEPS", 2)
    bins = pa.table(
        dict(
            mean=[-3.0, 3.0],
            spread=[0.0, 0.0],
            requests=[50, 50],
            errors=[0, 50],
            error_sum=[0, 150],
        )
    )
    with pytest.raises(ArithmeticError, match="converge"):
        error_risk.fit_logistic(
            pa.ListArray.from_arrays([0, 2], bins.to_struct_array().combine_chunks())
        )


def test_forecast_beats_mean_baseline_on_held_out_days(spark, samples):
    forecasts = (
        daily_traffic_forecast(spark, str(samples / "sf0.01")).toPandas().dropna()
    )
    errors = (
        forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0).abs().sum()
    )
    assert len(forecasts) > 100
    assert errors.forecast < 0.7 * errors.baseline


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, tables
):
    history = {day: 10.0 if day % 7 in (0, 6) else 100.0 for day in range(-27, 1)} | {
        -6: 5000.0
    }
    rows = [
        *daily("count", "steady", history),
        *daily("count", "surprised", history | {1: 1e6, 2: math.nan}),
        *daily("count", "negative", dict.fromkeys(history, -5.0)),
        *daily("count", "too new", dict.fromkeys(range(-12, 3), 7.0)),
    ]
    result = (
        daily_traffic_forecast(spark, tables(daily_series=rows))
        .toPandas()
        .set_index(["entity_id", "day"])
    )
    forecasts = result.forecast.unstack()
    assert list(forecasts.index) == ["negative", "steady", "surprised"]
    assert list(forecasts.columns) == [
        date(2024, 9, 9),
        date(2024, 9, 10),
        date(2024, 9, 11),
    ]
    assert list(forecasts.loc["steady"]) == pytest.approx([100] * 3, rel=0.03)
    assert list(forecasts.loc["surprised"]) == pytest.approx(
        list(forecasts.loc["steady"])
    )
    assert list(forecasts.loc["negative"]) == [0] * 3
    assert result.actual.dropna().to_dict() == {("surprised", date(2024, 9, 9)): 1e6}
    assert result.baseline["surprised"].tolist() == pytest.approx(
        [np.mean(list(history.values()))] * 3
    )


def test_red_minute_model_beats_base_rate_on_held_out_minutes(spark, samples):
    data_dir = str(samples / "sf0.01")
    examples = query_to_pandas(
        """SELECT a.entity_id, a.ts, b.value > 2000005 AS next_red FROM minute_points a JOIN minute_points b
           ON b.entity_id = a.entity_id AND b.metric = a.metric AND b.ts = a.ts + INTERVAL 60 SECOND
           WHERE a.metric = 'avg' AND a.usable AND b.usable""",
        data_dir,
    )
    predictions = collect_rows(next_minute_red_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        examples[examples.ts >= at()].itertuples(index=False),
    )
    labels, probabilities = np.array([row[2:] for row in predictions], float).T
    base_rate = examples.next_red[examples.ts < at()].mean()
    assert np.mean((probabilities - labels) ** 2) < 0.3 * np.mean(
        (base_rate - labels) ** 2
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(collect_rows(next_minute_red_model(spark, data_dir))) == sorted(
            predictions
        )


def test_red_minute_model_does_not_leak_future_data(spark, tables):
    history = {
        minute: 3000 if minute % 20 < 6 else 400 for minute in range(-200, 4)
    } | {-7: None, -8: -1}
    rows = [
        *minutes("calm", history | {4: 100}),
        *minutes("stormy", history | {4: 9000}),
    ]
    predictions_df = next_minute_red_model(spark, tables(minute_series=rows))
    latest = {
        entity_id: (next_red, probability)
        for entity_id, ts, next_red, probability in collect_rows(predictions_df)
        if ts == at(3)
    }
    assert latest == {
        "calm": (False, latest["calm"][1]),
        "stormy": (True, latest["calm"][1]),
    }


def test_traffic_clusters_are_compact_and_deterministic(spark, samples):
    data_dir = str(samples / "sf0.01")
    clusters = (
        traffic_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("entity_id")
        .sort_index()
    )
    requests = query_to_pandas(
        "SELECT entity_id, hour(ts + INTERVAL 7 HOUR) AS hour FROM log WHERE ts IS NOT NULL",
        data_dir,
    )
    hourly_counts = pd.crosstab(requests.entity_id, requests.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 50]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    assert clusters.requests.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert clusters.peak_hour.to_dict() == hourly_counts.idxmax(axis=1).to_dict()

    centroids = profiles.groupby(clusters.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(clusters.cluster_id)
    assert list(clusters.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (
        clusters.distance.sum()
        < 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = traffic_profile_clusters(spark, data_dir).select(
            "entity_id", "cluster_id"
        )
        assert dict(collect_rows(rerun_df)) == clusters.cluster_id.to_dict()


@pytest.mark.parametrize("hours", [[3] * 40 + [9, 15, 21], [3, 3, 9]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tables, hours):
    requests = [
        (at(60 * hour), f"E{i}", None, None) for i, hour in enumerate(hours)
    ] * 50
    clusters = traffic_profile_clusters(
        spark, tables(requests=make_request_rows(*requests, (None, "E0", 1, True)))
    ).toPandas()
    assert (len(clusters), clusters.cluster_id.nunique(), clusters.distance.max()) == (
        len(hours),
        len(set(hours)),
        0,
    )


def test_latency_mixture_recovers_known_modes(spark, tables):
    rng = random.Random(7)
    true_modes = {
        "cached": [(0.3, 20, 0.3), (0.68, 600, 0.5), (0.02, 30_000, 0)],
        "plain": [(1.0, 1500, 0.6)],
        "constant": [(1.0, 5, 0)],
    }
    requests = [
        (
            None,
            entity_id,
            round(rng.lognormvariate(math.log(median_ms * 1000), sigma)),
            None,
        )
        for entity_id, modes in true_modes.items()
        for share, median_ms, sigma in modes
        for _ in range(round(3000 * share))
    ]
    edge_cases = [
        (None, "plain", latency, None) for latency in (0, -1, None, 3_600_000_000)
    ] + [(None, "rare", 5, None)]
    edge_cases += [(None, "few", latency, None) for latency in (1000, 9000) * 10]
    true_modes |= {"rare": [(1.0, 0.005, 0)], "few": [(1.0, 3, math.log(3))]}
    fitted = (
        latency_mode_mixture(
            spark, tables(requests=make_request_rows(*requests, *edge_cases))
        )
        .toPandas()
        .sort_values("mode")
    )
    assert set(fitted.entity_id) == set(true_modes)
    for entity_id, modes in fitted.groupby("entity_id"):
        shares, medians, sigmas = zip(*true_modes[entity_id])
        assert list(modes.share) == pytest.approx(shares, abs=0.01)
        assert list(modes.median_ms) == pytest.approx(medians, rel=0.05)
        assert list(np.log(modes.spread)) == pytest.approx(sigmas, abs=0.06)


def test_incident_origin_ranks_earliest_and_most_severe_endpoint_first(spark, tables):
    def make_red_minutes(entity_id, latency_ms, *spans):
        return minutes(
            entity_id,
            {minute: latency_ms for span in spans for minute in range(*span)}
            | {50: None, 51: 10},
        )

    series = [
        *make_red_minutes("database", 9000, (0, 8), (415, 425)),
        *make_red_minutes("cart", 4000, (2, 9), (417, 426), (900, 905)),
        *make_red_minutes("login", 2500, (10, 12)),
        *make_red_minutes("stranger", 30_000, (-30, 8)),
        *make_red_minutes("homeless", 30_000, (-3, 0)),
    ]
    zone_members = {
        "shop": ["database", "cart", "cart", "login"],
        "search": ["stranger", "index"],
        "own": ["cart"],
    }
    zones = [
        (zone, entity_id)
        for team_zone, members in zone_members.items()
        for entity_id in members
        for zone in (team_zone, "main")
    ]
    request_rows = make_request_rows(
        (at(1), "database", 1, True),
        (at(3), "cart", 1, False),
        (None, "cart", None, None),
    )
    ranking_df = incident_origin_ranking(
        spark, tables(minute_series=series, zones=zones, requests=request_rows)
    )
    columns = [
        "zone_id",
        "incident_started_at",
        "incident_ended_at",
        "place",
        "entity_id",
        "errors",
        "earlier_leads",
    ]
    first_incident = ("shop", at(0), at(12))
    second_incident = ("shop", at(415), at(426))
    expected = [
        (*first_incident, 1, "database", 1, 0),
        (*first_incident, 2, "cart", 0, 0),
        (*first_incident, 3, "login", 0, 0),
    ]
    expected += [
        (*second_incident, 1, "database", 0, 1),
        (*second_incident, 2, "cart", 0, 0),
    ]
    assert_same_rows(
        collect_rows(ranking_df.where("score BETWEEN 0 AND 1").select(*columns)),
        expected,
    )


def test_incident_origin_in_other_zone_or_without_zone_ranks_first(spark, tables):
    onsets = {
        "database": [0],
        "homeless": [500],
        "cart": [2, 503],
        "login": [3, 504],
        "search": [4],
    }
    series = [
        row
        for entity_id, starts in onsets.items()
        for row in minutes(
            entity_id,
            {start + minute: 5000 for start in starts for minute in range(10)},
        )
    ]
    zone_members = {
        "shop": ["cart", "login"],
        "data": ["database", "backup"],
        "find": ["search", "index"],
    }
    zones = [
        (zone, entity_id)
        for zone, members in zone_members.items()
        for entity_id in members
    ]
    ranking_df = incident_origin_ranking(
        spark, tables(minute_series=series, zones=zones)
    )
    expected = [
        (at(0), *ranked)
        for ranked in enumerate(["database", "cart", "login", "search"], 1)
    ]
    expected += [
        (at(500), *ranked) for ranked in enumerate(["homeless", "cart", "login"], 1)
    ]
    assert_same_rows(
        collect_rows(ranking_df.select("incident_started_at", "place", "entity_id")),
        expected,
    )
