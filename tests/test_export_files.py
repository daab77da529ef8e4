"""Test that every file in an export folder is read or accounted for. All responses, valid or malformed, are synthetic."""

import gzip
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    unix_millis,
)

from amberline.jobs import discover_all_jobs
from amberline.plans.ingest import export_load
from amberline.plans.ingest.folder_load import export_folder_load
from amberline.sinks.reports import PublishedReport
from amberline.sinks.table import Table
from amberline.sources import export_files
from amberline.sources import exports as export_source
from tests.building import (
    HEADER,
    at,
    calls_to_jvm,
    collect_rows,
    exports,
    make_df,
    settings,
    stopped_at_publication,
)
from tests.comparison import assert_same_rows

JOBS = discover_all_jobs()


def make_csv_response(*values: object, day: int = 0) -> str:
    return "\n".join(
        [
            HEADER,
            *(f"m,E{n},/cart,{at(days=day)},{value}" for n, value in enumerate(values)),
        ]
    )


def save(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode())
            if name.lower().endswith(".gz")
            else text.encode()
        )
    return str(folder)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "saved answers é"


def test_reads_nested_uppercase_and_gzipped_files_and_lists_rejects_by_path(
    spark, inbox, output
):
    valid_files = [
        "metric=avg/a.csv",
        "metric=avg/b.CSV",
        "metric=avg/c.csv.gz",
        "1m/avg/2024 09/d+%20[1].CSV.GZ",
    ]
    reject_reasons = {
        "avg/notes.txt": "not_csv",
        "avg/_old/e.csv": "hidden",
        "f.csv": "no_metric",
    }
    files = dict.fromkeys(
        [*valid_files, *reject_reasons, "p95/g.csv", "1d/avg/h.csv"],
        make_csv_response(5),
    )
    files |= {
        "avg/_SUCCESS": "",
        "avg/empty.csv": "",
        "avg/bad.csv": make_csv_response(3e6, "soon"),
        "avg/none.csv": make_csv_response(),
    }
    assert collect_rows(
        JOBS["average_band_report"](spark, save(inbox, files), output)
    ) == [("/cart", 4, 0, 1)]
    reject_reasons |= {
        "avg/empty.csv": "bad_header",
        "avg/bad.csv": "bad_value",
        "avg/none.csv": "no_data",
    }
    rejects_df = PublishedReport(spark, output).part("rejects").select("path", "reason")
    assert_same_rows(
        collect_rows(rejects_df),
        [(f"file:{inbox}/{name}", reason) for name, reason in reject_reasons.items()],
    )


def test_large_file_is_split_across_tasks_and_parsed_with_its_own_header(spark, inbox):
    lines = [f"{i},{at()},/a\rb,E1,m" for i in range(3000)]
    header = ",".join(reversed(HEADER.split(",")))
    text = "﻿" + "\r\n" * 9000 + "\r\n".join([header, *lines, header, ""])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        audit_df = JOBS["export_fetch_audit"](
            spark,
            save(
                inbox, {"p50/big.csv": text, "p50/small.csv": make_csv_response(1, "")}
            ),
        )
    assert_same_rows(
        collect_rows(audit_df.drop("export_id", "path")),
        [("damaged", 0, 1, 0, 0, 3000), ("ok", 0, 0, 0, 1, 1)],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_long_body_is_split_across_partitions_even_in_large_table(spark, monkeypatch):
    monkeypatch.setattr(export_source, "LONG_BODY_BYTES", 1000)
    exports_df = make_df(
        spark,
        "metric_exports",
        exports("1m", avg=["E1,/cart,,5"] * 20_000, p50=["E1,/cart,,5"]),
    )
    lines_df = export_source.parse_exports(exports_df).select(
        "metric", spark_partition_id().alias("task")
    )
    partition_stats_df = lines_df.groupBy("metric").agg(
        count("*"), count_distinct("task") > 1
    )
    assert_same_rows(
        collect_rows(partition_stats_df), [("avg", 20_000, True), ("p50", 1, False)]
    )


@pytest.mark.parametrize(
    "name", ["scan_metric_csv", "daily_export_merge", "normalize_series"]
)
def test_load_jobs_accept_folder_input(spark, inbox, name):
    points_df = JOBS[name](
        spark,
        save(
            inbox,
            {
                "metric=p50/a.csv.gz": make_csv_response(5, "soon"),
                "count/x/b.CSV": make_csv_response(7),
            },
        ),
    )
    assert_same_rows(
        collect_rows(points_df.select("metric", "ts", "value")),
        [("p50", at(), 5.0), ("count", at(), 7.0)],
    )


def test_folder_without_exports_raises(spark, inbox):
    with pytest.raises(ValueError, match="neither"):
        JOBS["average_band_report"](
            spark, save(inbox, {"requests.parquet/part-0.parquet": ""})
        )


@pytest.mark.parametrize("publication", [None, 2, 3])
def test_incremental_folder_load_matches_full_load_and_reads_only_changed_files(
    spark, inbox, output, publication
):
    files = {
        "1m/avg/same.csv": make_csv_response(1, "soon"),
        "1m/avg/old.csv": make_csv_response(2, "x"),
        "1d/p50/far.csv": make_csv_response(3, day=5),
    }
    export_folder_load(spark, save(inbox, files), output)
    original_daily_files = (
        Table(spark, f"{output}/series").read([{"resolution": "1d"}]).inputFiles()
    )
    save(
        inbox,
        {
            "1m/avg/old.csv": make_csv_response(20, 30, "", day=1),
            "1m/avg/new.csv": make_csv_response(4),
            "1m/avg/9.err": "busy",
        },
    )
    full_load_rows = collect_rows(
        export_folder_load(spark, str(inbox), f"{output}/fresh")
    )

    # Change the content but keep the size and mtime, so the change shows up only if the file is re-read.
    original_stat = os.stat(inbox / "1m/avg/same.csv")
    os.utime(
        Path(
            save(inbox, {"1m/avg/same.csv": make_csv_response(9, "soon")}),
            "1m/avg/same.csv",
        ),
        ns=(0, original_stat.st_mtime_ns),
    )
    if publication:
        with stopped_at_publication(publication):
            export_folder_load(spark, str(inbox), output)
    assert_same_rows(
        collect_rows(export_folder_load(spark, str(inbox), output)), full_load_rows
    )
    assert (
        "old.csv",
        "1m",
        "avg",
        "loaded",
        3,
        0,
        3,
        at(days=1),
        at(days=1),
        30.0,
    ) in full_load_rows
    assert (
        "9.err",
        "1m",
        "avg",
        "not_csv",
        0,
        0,
        0,
        None,
        None,
        None,
    ) in full_load_rows
    for table in ("series", "quarantine"):
        assert_same_rows(
            *(
                collect_rows(Table(spark, f"{output_dir}/{table}").read())
                for output_dir in (output, f"{output}/fresh")
            )
        )
    assert (
        Table(spark, f"{output}/series").read([{"resolution": "1d"}]).inputFiles()
        == original_daily_files
    )


def test_second_load_of_exports_table_lands_and_lists_only_new_files(
    spark, tables, output, monkeypatch
):
    export_rows = exports("1m", avg=[f"E1,/cart,{at()},5"], p50=[f"E1,/cart,{at()},6"])
    export_load.scan_metric_csv(spark, tables(metric_exports=export_rows[:1]), output)
    listed_files = []
    original_read_lines = export_load.read_export_lines

    def spy_read_lines(files, location):
        listed_files.extend(path.name for path in Path(location).rglob("*.csv"))
        return original_read_lines(files, location)

    monkeypatch.setattr(export_load, "read_export_lines", spy_read_lines)
    series_df = export_load.scan_metric_csv(
        spark, tables(metric_exports=export_rows), output
    )
    assert listed_files == ["1.csv"]
    assert_same_rows(
        collect_rows(series_df.select("export_id", "metric", "value")),
        [(0, "avg", 5.0), (1, "p50", 6.0)],
    )


def test_folder_load_avoids_per_file_jvm_calls_on_driver(spark, inbox):
    def count_jvm_calls(num_files: int) -> int:
        folder = save(
            inbox / str(num_files),
            {f"1m/avg/{i}.csv": make_csv_response(i) for i in range(num_files)},
        )
        with calls_to_jvm(spark) as calls:
            ledger_df = export_folder_load(spark, folder)
        expected = [(f"{i}.csv", 1, float(i)) for i in range(num_files)]
        assert_same_rows(
            collect_rows(ledger_df.select("file_name", "stored", "max_value")), expected
        )
        return len(calls)

    assert count_jvm_calls(2) + 100 > count_jvm_calls(500)


def test_landing_exports_avoids_per_export_jvm_calls_on_driver(spark, tables):
    def count_jvm_calls(num_exports: int) -> int:
        export_rows = [
            (i, at(), "main", "avg", "1m", 200, make_csv_response(i))
            for i in range(num_exports)
        ]
        with calls_to_jvm(spark) as calls:
            series_df = export_load.scan_metric_csv(
                spark, tables(metric_exports=export_rows)
            )
        expected = [(i, float(i)) for i in range(num_exports)]
        assert_same_rows(collect_rows(series_df.select("export_id", "value")), expected)
        return len(calls)

    assert count_jvm_calls(2) + 100 > count_jvm_calls(500)


@pytest.mark.parametrize("way", ["whole", "in splits", "without Arrow"])
def test_all_read_modes_return_same_lines(spark, inbox, monkeypatch, way):
    header = HEADER.encode()
    data_lines = [b"%040d" % i for i in range(120_000)]
    contents = {
        "a+%20[1] é.CSV": b"\xef\xbb\xbf\r\n\n"
        + header
        + b"\r\nx\ry\r\r\n\n\xef\xbb\xbf\xff",
        "b.csv.GZ": gzip.compress(header + b"\n")
        + gzip.compress(b"\r\n".join(data_lines)),
        "bare.csv": header,
        "empty.csv.gz": b"",
        "9.err": b"busy",
    }
    (inbox / "avg").mkdir(parents=True)
    for name, content in contents.items():
        (inbox / "avg" / name).write_bytes(content)
        os.utime(inbox / "avg" / name, ns=(0, 1_234_999_999))
    if way == "without Arrow":
        monkeypatch.setattr(
            export_files, "_arrow_uri", lambda folder: "unknown://answers"
        )
    with settings(
        spark, {"spark.sql.files.openCostInBytes": "1" if way == "in splits" else "4m"}
    ):
        lines_df = export_files.read_exports(spark, str(inbox))
    assert collect_rows(lines_df.select(unix_millis("fetched_at")).distinct()) == [
        (1234,)
    ]
    expected = {
        "a+%20[1] é.CSV": [header, b"x\ry\r", b"\xef\xbb\xbf\xff"],
        "b.csv.GZ": [header, *data_lines],
        "bare.csv": [header],
        "empty.csv.gz": [None],
        "9.err": [None],
    }
    assert Counter(
        collect_rows(lines_df.select("path", "is_header", col("text").cast("binary")))
    ) == Counter(
        (f"file:{inbox}/avg/{name}", line_index == 0, text)
        for name, texts in expected.items()
        for line_index, text in enumerate(texts)
    )


@pytest.mark.parametrize(("name", "verdict"), [("a.csv", "ok"), ("a.err", "not_csv")])
def test_accepts_single_file_path_instead_of_folder(spark, inbox, name, verdict):
    lines_df = export_files.read_export_files(
        spark, f"{save(inbox, {name: make_csv_response(5)})}/{name}", "avg", "1m"
    )
    assert collect_rows(export_load.audit_exports(lines_df).select("verdict")) == [
        (verdict,)
    ]
