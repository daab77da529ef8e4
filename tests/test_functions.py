"""Test column expressions on boundary values."""

import csv
import io
import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, explode, transform

from amberline.functions import bands, csv_text, numbers, times
from amberline.operators.selection import parse_local_time
from amberline.plans.catalog.names import canonical_route
from tests.building import collect_rows, make_df


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that the expression maps each ``(input, *expected)`` case to its expected values."""
    result_df = make_df(spark, f"x {data_type}", [case[:1] for case in cases]).select(
        expression(col("x"))
    )
    assert collect_rows(result_df) == [tuple(case[1:]) for case in cases]


def test_micros_to_millis_rounds_ties_like_numpy(spark):
    rounded_ties = (
        spark.range(5, 3_000_000, 10)
        .select(numbers.micros_to_millis("id"))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.array_equal(rounded_ties, np.round(np.arange(5, 3_000_000, 10) / 1000, 2))


def test_micros_to_millis(spark):
    cases = [
        (125, 0.12),
        (545, 0.55),
        (575, 0.57),
        (1015, 1.01),
        (999_995, 1000.0),
        (2_000_006, 2000.01),
    ]
    null_cases = [(None, None), (math.nan, None), (math.inf, None)]
    assert_expression_results(
        spark, "double", numbers.micros_to_millis, cases + null_cases
    )


def test_latency_band_and_highlight_band_differ_at_thresholds(spark):
    cases = [
        (-1, "green", None),
        (0, "green", "green"),
        (999, "green", "green"),
        (999.5, "green", None),
        (1000, None, "yellow"),
        (1000.01, "yellow", "yellow"),
        (1999, "yellow", "yellow"),
        (1999.5, "yellow", "red"),
        (2000, None, "red"),
        (2000.01, "red", "red"),
        (math.nan, None, None),
        (None, None, None),
    ]
    assert_expression_results(
        spark,
        "double",
        lambda x: [bands.latency_band(x), bands.highlight_band(x)],
        cases,
    )


def test_is_red_applies_threshold_after_rounding(spark):
    cases = [
        (2_000_005, False),
        (2_000_005.001, True),
        (math.inf, False),
        (None, False),
    ]
    assert_expression_results(spark, "double", bands.is_red, cases)


def test_percent_label(spark):
    cases = [
        (0, "0 %"),
        (0.004, "0 %"),
        (-0.004, "0 %"),
        (0.125, "0.12 %"),
        (2.5, "2.50 %"),
        (5, "5 %"),
    ]
    cases += [
        (99.999, "100 %"),
        (1234.5, "1234.50 %"),
        (math.nan, None),
        (math.inf, None),
        (None, None),
    ]
    assert_expression_results(spark, "double", numbers.percent_label, cases)


def test_local_day_and_hour_change_at_local_midnight(spark):
    cases = [
        (datetime(2024, 9, 7, 16, 59, 59, 999_999), date(2024, 9, 7), 23),
        (datetime(2024, 9, 7, 17), date(2024, 9, 8), 0),
        (datetime(1969, 12, 31, 16, 59, 59, 500_000), date(1969, 12, 31), 23),
        (None, None, None),
    ]
    assert_expression_results(
        spark, "timestamp", lambda x: [times.local_day(x), times.local_hour(x)], cases
    )


def test_day_starts_at_dst_transition_when_midnight_is_skipped(spark):
    cases = [
        (date(2024, 9, 8), datetime(2024, 9, 8, 4)),
        (date(2024, 9, 9), datetime(2024, 9, 9, 3)),
    ]
    assert_expression_results(
        spark, "date", lambda x: times.day_start(x, "America/Santiago"), cases
    )


@pytest.mark.parametrize(
    ("wall", "tz", "utc"),
    [
        ("2024-09-08T00:00:00", "Asia/Jakarta", "2024-09-07T17:00:00Z"),
        ("2024-09-08T06:15:00", "Asia/Kathmandu", "2024-09-08T00:30:00Z"),
        ("2024-03-10T01:59:59", "America/New_York", "2024-03-10T06:59:59Z"),
        ("2024-03-10T02:30:00", "America/New_York", "2024-03-10T07:30:00Z"),
        ("2024-03-10T03:00:00", "America/New_York", "2024-03-10T07:00:00Z"),
        ("2024-10-27T01:59:59", "Europe/Berlin", "2024-10-26T23:59:59Z"),
        ("2024-10-27T02:30:00", "Europe/Berlin", "2024-10-27T01:30:00Z"),
        ("2024-04-07T01:45:00", "Australia/Lord_Howe", "2024-04-06T15:15:00Z"),
    ],
)
def test_nonexistent_and_ambiguous_local_times_resolve_to_standard_time(
    spark, wall, tz, utc
):
    assert_expression_results(
        spark,
        "string",
        lambda x: times.format_utc(times.local_to_utc(x, tz)),
        [(wall, utc)],
    )
    assert f"{parse_local_time(wall, tz):%Y-%m-%dT%H:%M:%SZ}" == utc


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-09-07 24:00:00",
        "2024-09-07 23:59:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2024-09-07",
        "2024-09-07 17:00:00\n",
        " 2024-09-07 17:00:00",
        "2024-09-07T17:00:00",
        "",
        None,
    ]
    cases = [
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
        *((text, None) for text in invalid),
    ]
    assert_expression_results(spark, "string", times.parse_utc, cases)


def test_parse_decimal_accepts_only_finite_decimals(spark):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        " 5",
        "5\n",
        "5d",
        "0x1p3",
        "1,5",
        "1e",
        ".",
        "\u0665",
        "",
    ]
    cases = [
        ("1.5E+3", 1500.0),
        ("-.5", -0.5),
        ("+7.", 7.0),
        *((text, None) for text in invalid),
    ]
    assert_expression_results(spark, "string", csv_text.parse_decimal, cases)


def test_field_count_is_null_for_malformed_quoting(spark):
    # These malformed lines are synthetic.
    malformed = [
        '"',
        '"a',
        'a"',
        'a,"b',
        '"a"b,c',
        'a,b"c,d',
        '"a""',
        'a,"b" ,c',
        '"a,',
    ]
    cases = [
        *((line, None) for line in malformed),
        ("a,,", 3),
        ('"",', 2),
        ('"a,"', 1),
        ('"' + 'x""' * 50_000 + '"', 1),
    ]
    assert_expression_results(
        spark, "string", lambda x: csv_text.field_count(csv_text.split_fields(x)), cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a,"\\ é '), min_size=2), min_size=30
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = make_df(spark, "body string", [("\ufeff" + buffer.getvalue(),)]).select(
        explode(csv_text.split_lines("body"))
    )
    fields_df = lines_df.select(
        transform(csv_text.split_fields("col"), csv_text.unquote)
    )
    assert collect_rows(fields_df) == [
        ([field or None for field in record],) for record in records
    ]


def test_canonical_route(spark):
    cases = [
        (" /Shop/Cart// ?a=/", "/shop/cart"),
        ("/CAFÉ", "/café"),
        ("/a /", "/a "),
        ("/", ""),
    ]
    assert_expression_results(
        spark, "string", canonical_route, [*cases, ("\t/ΟΔΟΣ", "\t/οδος")]
    )
