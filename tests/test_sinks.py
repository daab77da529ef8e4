"""Test that sinks publish atomically and that written data round-trips unchanged."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from amberline.sinks.csv_files import read_csv, write_csv
from amberline.sinks.reports import AVERAGE_BAND_LAYOUT, PublishedReport, publish_report
from amberline.sinks.scratch import checkpoint_root, materialize, short_lived_steps
from amberline.sinks.table import Table
from amberline.sinks.versions import VersionedFolder
from tests.building import collect_rows, make_df
from tests.comparison import assert_same_rows

REPORT_SCHEMA = "api_name string, green bigint, yellow bigint, red bigint"
MONDAY = date(2024, 9, 2)
TUESDAY = date(2024, 9, 3)


def test_csv_round_trip_preserves_edge_case_strings(spark, output):
    names = [
        "",
        None,
        " ",
        " padded ",
        "NA",
        "null",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "#first",
    ]
    names += [
        "line\nbreak",
        "crlf\r\nbreak",
        "return\r",
        "\ttab",
        "\ufeffmarked",
        "\U0001f6d2",
        "x" * 5000,
    ]
    df = make_df(
        spark, "name string, number bigint", [(name, i) for i, name in enumerate(names)]
    )
    write_csv(df, output)
    assert_same_rows(collect_rows(read_csv(spark, output, df.schema)), collect_rows(df))


def test_rerun_replaces_report_only_on_success(spark, output):
    publish_report(
        make_df(spark, REPORT_SCHEMA, [("/old", 1, 0, 0)]),
        AVERAGE_BAND_LAYOUT,
        output,
        "old",
    )
    new_df = make_df(spark, REPORT_SCHEMA, [("/new", 0, 0, 1)])
    failing_df = spark.range(1).select(
        raise_error("executor lost").cast("string").alias("reason")
    )
    with pytest.raises(Exception, match="executor lost"):
        publish_report(new_df, AVERAGE_BAND_LAYOUT, output, "new", rejects=failing_df)
    report = PublishedReport(spark, output)
    assert (report.title, collect_rows(report.rows())) == ("old", [("/old", 1, 0, 0)])

    report = publish_report(new_df, AVERAGE_BAND_LAYOUT, output, "new")
    assert (report.title, collect_rows(report.rows())) == ("new", [("/new", 0, 0, 1)])


def test_version_without_manifest_is_skipped(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.new_version() as staged_version:
        staged_version.manifest["run"] = "first"
    Path(output, "version=000000002").mkdir()
    assert folder.current().manifest == {"run": "first"}
    with folder.new_version():
        pass
    assert folder.current().name == "version=000000003"


def test_current_version_resolves_without_directory_listing_even_with_stale_hint(
    spark, output, monkeypatch
):
    folder = VersionedFolder(spark, output)
    for _ in range(3):
        with folder.new_version():
            pass
        monkeypatch.setattr(VersionedFolder, "version_names", lambda _: 1 / 0)
    read_text = VersionedFolder.read_text
    for hint in ("version=000000001", "version=000000003"):
        monkeypatch.setattr(
            folder,
            "read_text",
            lambda name: hint if name == "_latest" else read_text(folder, name),
        )
        assert folder.current().name == "version=000000003"


def test_truncated_version_hint_is_ignored(spark, output):
    with VersionedFolder(spark, output).new_version():
        pass
    Path(output, "_latest").write_text("vers")
    assert VersionedFolder(spark, output).current().name == "version=000000001"


def test_concurrent_write_conflict_fails_slower_writer(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(
        FileExistsError
    ), folder.new_version(), folder.new_version() as first_commit:
        first_commit.manifest["writer"] = "faster"
    assert folder.current().manifest == {"writer": "faster"}


def test_table_replaces_only_specified_day_partitions(spark, output):
    table = Table(spark, output)
    table.overwrite(
        make_df(spark, "day date, n int", [(MONDAY, 1), (TUESDAY, 2)]),
        {"load": 1, "seeded": True},
    )
    snapshot_df = table.read()
    monday_files = table.read([MONDAY]).inputFiles()

    table.replace(
        make_df(spark, "day date, n int", [(TUESDAY, 3)]), [TUESDAY], {"load": 2}
    )
    assert_same_rows(collect_rows(table.read()), [(MONDAY, 1), (TUESDAY, 3)])
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert table.progress == {"load": 2, "seeded": True}
    assert table.superseded() == []

    table.replace(make_df(spark, "day date, n int", []), [MONDAY])
    assert (table.days, collect_rows(table.read([MONDAY]))) == ([TUESDAY], [])
    assert [Path(path).name for path in table.superseded()] == ["version=000000001"]
    assert_same_rows(collect_rows(snapshot_df), [(MONDAY, 1), (TUESDAY, 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = checkpoint_root(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scoped_cleanup_deletes_only_files_materialized_inside_block(spark):
    files_before = materialize(spark.range(3)).inputFiles()
    with short_lived_steps(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    files_after = materialize(spark.range(3)).inputFiles()
    assert all(
        Path(urlparse(file).path).exists() for file in files_before + files_after
    )
    assert not any(Path(urlparse(file).path).exists() for file in scoped_files)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
