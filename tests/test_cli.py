"""Test the command-line interface."""

import pytest

from amberline.cli import build_parser, main
from amberline.jobs import discover_all_jobs
from amberline.sinks.reports import PublishedReport
from tests.building import at, read_csv_lines, make_request_rows


def test_help_lists_every_job():
    assert set(discover_all_jobs()) <= set(build_parser().format_help().split())


def test_option_types_match_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["series_cap_loss", "--data-dir", "x", "--caps", "5", "50"]).caps == [
        5,
        50,
    ]
    assert (
        parse(
            ["co_degradation_pairs", "--data-dir", "x", "--min-similarity", "0.8"]
        ).min_similarity
        == 0.8
    )
    assert parse(["select_series", "--data-dir", "x"]).zone == "main"
    assert parse(["select_series", "--data-dir", "x", "--no-zone"]).zone is None


def test_report_runs_with_custom_range_and_time_zone(spark, tables, output, tmp_path):
    data_dir = tables(
        requests=make_request_rows((at(), "E1", 1500, True)), entities=[("E1", "/cart")]
    )
    args = [
        "daily_summary_report_from_requests",
        "--data-dir",
        data_dir,
        "--output-dir",
        output,
        "--no-zone",
    ]
    args += [
        "--start",
        "2024-09-07T00:00:00",
        "--end",
        "2024-09-08T00:00:00",
        "--tz",
        "Europe/Berlin",
    ]
    main([*args, "--save", str(tmp_path / "copy"), "--save-format", "csv"])
    assert PublishedReport(spark, output).title == "Date Range: 2024-09-07 - 2024-09-08"
    assert read_csv_lines(tmp_path / "copy")[1:] == [
        "2024-09-07,/cart,1.5,1.5,1.5,100 %,1"
    ]


def test_invalid_range_exits_with_error_message(spark, tables, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["select_series", "--data-dir", tables(), "--end", "2020-01-01T00:00:00"])
    assert "is empty" in capsys.readouterr().err
