"""Test text statistics against brute force, robust estimates on synthetic outliers, and filtering against labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from amberline.llm import queries
from amberline.llm.quality import STATISTICS, drop_low_quality, evaluate_quality
from amberline.llm.robust_covariance import chi_square_quantile, fit_mcd
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
)

WORD_PATTERN = re.compile("[^ \t-\r]+")


def expected_quality_stats(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_statistics_match_brute_force_on_edge_cases(spark):
    repeated_ngram = "a b c d e " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        repeated_ngram + prose(1, 40),
        repeated_ngram + prose(1, 39),
        prose(2, 9),
        prose(2, 10),
    ]
    texts += [
        "<a> & b\r\n<a> & b\n \n \n<a> & b\n" + prose(3, 30),
        prose(4, 60_000, 9) + "\n" + prose(4, 900, 9),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (3, "one")]
    quality_df = evaluate_quality(documents(spark, rows))
    expected = [(doc_id, *expected_quality_stats(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_rows(quality_df.select("doc_id", *STATISTICS, "base_failed")), expected
    )
    assert all(
        row["kept"] is False and row["distance"] is None
        for row in collect_records(quality_df.filter("base_failed"))
    )


def reweighted_mcd(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the reweighted MCD estimate of 2D points, using many random starts and exact subsets."""

    def estimate(
        subset: np.ndarray, support_fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = support_fraction / (
            support_fraction + (1 - support_fraction) * np.log(1 - support_fraction)
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + 1e-4 * np.eye(2)

    def squared_mahalanobis(center: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        return ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(
            axis=1
        )

    fits = [estimate(rng.choice(points, 3), 0.75) for _ in range(20)]
    for _ in range(30):
        fits = [
            estimate(
                points[np.argsort(squared_mahalanobis(*fit))[: len(points) * 3 // 4]],
                0.75,
            )
            for fit in fits
        ]
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    return estimate(points[squared_mahalanobis(*best_fit) <= -2 * np.log(0.025)], 0.975)


@pytest.mark.usefixtures("as_if_huge")
def test_mcd_matches_reference_and_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(4)
    true_params = {
        "a": ([1, -2], [[1, 0.8], [0.8, 1]]),
        "b": ([50, 0], [[4, -1], [-1, 0.5]]),
    }
    points = [("one", [3.0, 4.0])] + [("same", [1.0, 1.0])] * 30
    reference_fits = {}
    for group, (center, covariance) in true_params.items():
        outliers = rng.normal(np.add(center, [9, -9]), 0.2, (1000, 2))
        samples = np.vstack(
            [rng.multivariate_normal(center, covariance, 4000), outliers]
        )
        points += [(group, point) for point in samples.tolist()]
        reference_fits[group] = reweighted_mcd(samples, rng)
    fits_df = fit_mcd(
        spark.createDataFrame(pa.table(list(zip(*points)), ["group", "point"])),
        [0.01, 0.01],
    )
    fits = {
        group: (center, np.linalg.inv(precision))
        for group, center, precision in collect_rows(fits_df)
    }
    for group, (center, covariance) in reference_fits.items():
        assert fits[group][0] == pytest.approx(true_params[group][0], abs=0.1)
        assert fits[group][0] == pytest.approx(center, abs=0.01)
        assert fits[group][1] == pytest.approx(covariance, rel=0.01)
    assert fits["one"][0] == [3, 4]
    assert fits["same"][1] == pytest.approx(np.eye(2) * 1e-4)


def test_outliers_are_detected_per_source(spark):
    # Synthetic low-quality text: every word is separated by a pipe.
    tabular_texts = [prose(seed, 80).replace(" ", " | ") for seed in range(40)]
    rows = [(n, prose(n, 50 + 5 * n, 12), None, None) for n in range(40)]
    rows += [
        (100 + n, text, None, "tables") for n, text in enumerate(tabular_texts)
    ] + rows[:1]
    low_quality_rows = [
        (100 + n, text, None, None) for n, text in enumerate(tabular_texts[:8])
    ] + [(None, None), (7, "too short")]
    filtered_rows = collect_and_check_passthrough(
        drop_low_quality(documents(spark, rows + low_quality_rows))
    )
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["lang"], row["source"])
            for row in filtered_rows
        ],
        rows,
    )


def test_query_matches_brute_force_and_held_out_labels(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_verdicts(spark, sample_dir))
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        expected = dict(
            zip([*STATISTICS, "base_failed"], expected_quality_stats(doc["text"]))
        )
        assert all(
            results_by_id[doc["doc_id"]][name] == value
            for name, value in expected.items()
            if name != "n_lines"
        )
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_sample_rows(sample_dir, "labels")
    ]
    bad_passed, good_passed = (
        [
            row["kept"]
            for label, row in labeled_results
            if label == q and not row["base_failed"]
        ]
        for q in (0, 1)
    )
    assert np.mean(good_passed) > 0.99 and np.mean(bad_passed) < 0.15


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.5, 2, 1.386), (0.75, 5, 6.626), (0.975, 5, 12.833)],
)
def test_chi_square_quantiles(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)


def test_empty_input(spark):
    assert collect_records(evaluate_quality(documents(spark, []))) == []
