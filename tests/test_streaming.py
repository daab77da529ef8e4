"""Test how late and duplicate rows update streaming results after each micro-batch.

The `live` fixture restarts the query for every batch.
"""

import inspect
import os
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from amberline.sinks.table import Table
from amberline.sources.tables import COLUMNS, table_schema
from amberline.streaming import alerts, request_events, request_metrics, series_status
from amberline.streaming.live import DEFAULT_PARTS, RESULT_TABLE, MicroBatch
from tests.building import (
    make_arrow_table,
    at,
    collect_rows,
    make_df,
    make_request_rows,
    minutes,
)


@pytest.fixture
def live(spark, tmp_path_factory, output) -> Callable:
    """Return a factory for functions that run rows as a job's next micro-batch and return the sorted result."""
    input_dir = tmp_path_factory.mktemp("inbox")

    def run_batch(table, job, rows):
        pq.write_table(
            make_arrow_table(COLUMNS[table], rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream_df = spark.readStream.schema(table_schema(table)).parquet(str(input_dir))
        return sorted(collect_rows(job(stream_df).catch_up(output)))

    return lambda table, job, **options: partial(
        run_batch, table, partial(job, **options)
    )


@pytest.fixture
def entities(spark):
    return make_df(spark, "entities", [("E1", "/cart")])


def with_later_fetch_time(rows):
    return [(*row[:-1], at(days=10)) for row in rows]


def test_late_request_changes_or_clears_minute_band(live, entities):
    run_batch = live(
        "requests", request_metrics.live_daily_band_counts, entities=entities
    )
    assert run_batch(make_request_rows((at(), "E1", 500_000, False))) == [
        (date(2024, 9, 8), "/cart", 1, 0, 0)
    ]
    assert run_batch(make_request_rows((at(0.5), "E1", 1_500_000, False))) == []
    assert run_batch(make_request_rows((at(0.2), "E1", 7_000_000, False))) == [
        (date(2024, 9, 8), "/cart", 0, 0, 1)
    ]


def test_batch_does_not_rewrite_other_day_partitions(spark, live, output):
    run_batch = live("requests", request_metrics.live_minute_metrics)
    run_batch(make_request_rows((at(), "E1", 10, False), (at(days=1), "E1", 10, False)))
    other_day_files = (
        Table(spark, f"{output}/{RESULT_TABLE}").read([date(2024, 9, 9)]).inputFiles()
    )
    assert run_batch(make_request_rows((at(), "E1", 30, True)))[0] == (
        "E1",
        at(),
        2,
        1,
        20.0,
        30,
        "green",
    )
    assert (
        Table(spark, f"{output}/{RESULT_TABLE}").read([date(2024, 9, 9)]).inputFiles()
        == other_day_files
    )


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (request_metrics.live_minute_metrics, RESULT_TABLE),
        (request_metrics.live_daily_band_counts, "minutes"),
        (request_metrics.live_daily_summary, "buckets"),
        (request_metrics.live_error_breaches, "windows"),
        (request_events.live_error_bursts, "bursts"),
        (series_status.live_latest_status, RESULT_TABLE),
        (series_status.live_aligned_percentiles, RESULT_TABLE),
        (alerts.live_red_alerts, "points"),
    ],
)
def test_single_late_row_rewrites_one_subpartition_of_its_day(
    spark, live, output, job, state
):
    minute_by_entity = {f"E{hour}": 60 * hour + 30 for hour in range(24)}
    job_params = inspect.signature(job).parameters
    options = (
        {
            "entities": make_df(
                spark, "entities", list(zip(minute_by_entity, minute_by_entity))
            )
        }
        if "entities" in job_params
        else {}
    )
    if "requests" in job_params:
        table = "requests"
        rows = make_request_rows(
            *(
                (at(minute), entity_id, 10, True)
                for entity_id, minute in minute_by_entity.items()
            )
        )
    else:
        table = "minute_series"
        rows = [
            minutes(entity_id, {minute: 10}, "p95")[0]
            for entity_id, minute in minute_by_entity.items()
        ]
    run_batch = live(table, job, **options)
    file_sets = []
    for batch in (rows, rows[:1]):
        run_batch(batch)
        file_sets.append(set(Table(spark, f"{output}/{state}").read().inputFiles()))
    assert (len(file_sets[0]), len(file_sets[1]), len(file_sets[0] - file_sets[1])) == (
        DEFAULT_PARTS,
        DEFAULT_PARTS,
        1,
    )


def test_later_successful_requests_retract_error_breach(live, entities):
    run_batch = live("requests", request_metrics.live_error_breaches, entities=entities)
    breaches = run_batch(
        make_request_rows((at(), "E1", 1, True), *[(at(), "E1", 1, False)] * 19)
    )
    assert breaches == [
        ("/cart", at(window_start), 20, 1, 5.0) for window_start in (-10, -5, 0)
    ]
    assert run_batch(make_request_rows((at(5), "E1", 1, None))) == breaches[:1]


def test_deduplicates_requests_across_restarts(live, entities):
    run_batch = live(
        "requests", request_events.live_distinct_requests, entities=entities
    )
    first_row, second_row = make_request_rows(
        (None, None, None, None), (at(days=30), "E1", 5, False)
    )
    assert len(run_batch([first_row, first_row])) == 1
    assert [(row[0], row[4]) for row in run_batch([second_row, first_row])] == [
        (0, None),
        (1, "/cart"),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_deduplicates_large_batches_with_skewed_keys_nulls_and_reused_ids(
    live, entities
):
    run_batch = live(
        "requests", request_events.live_distinct_requests, entities=entities
    )
    requests = make_request_rows(
        *[(at(), "E1", 5, False)] * 30,
        *[(None, None, None, None)] * 30,
        (at(days=3), "E2", 5, False),
    )
    expected = [
        (request_id, "/cart" if request_id < 30 else None) for request_id in range(61)
    ]
    assert [(row[0], row[4]) for row in run_batch(requests[:60] * 2)] == expected[:60]
    assert [(row[0], row[4]) for row in run_batch([])] == expected[:60]
    assert [(row[0], row[4]) for row in run_batch(requests)] == expected

    reused_id_rows = [
        (request_id, at(), "E1", latency, False, at())
        for request_id in (0, 99)
        for latency in (6, 7)
    ]
    assert [
        (row[0], row[5]) for row in run_batch(reused_id_rows) if row[0] in (0, 99)
    ] == [(0, 5), (99, 6), (99, 7)]


def test_late_error_merges_bursts_that_started_days_apart(live):
    run_batch = live("requests", request_events.live_error_bursts)
    long_burst = range(-4320, -5, 5)
    later_burst = [0, 1]
    bursts = run_batch(
        make_request_rows(
            *((at(minute), "E1", None, True) for minute in [*long_burst, *later_burst])
        )
    )
    assert bursts == [("E1", at(-4320), at(-10), len(long_burst), None)]
    assert run_batch(make_request_rows((at(-5), "E1", 9, True))) == [
        ("E1", at(-4320), at(1), len(long_burst) + 3, 9)
    ]


def test_late_and_refetched_points_update_alerts(live):
    run_batch = live("minute_series", alerts.live_red_alerts)
    make_p95_rows = partial(minutes, "E1", metric="p95")
    assert run_batch(
        make_p95_rows({-2: 3000, -1: 3000, 0: 3000, 4000: 500, 4002: 500})
    ) == [("E1", at(0), None, 1)]
    assert run_batch(make_p95_rows({5000: 3000, 5001: 3000, 5002: 3000})) == [
        ("E1", at(0), None, 4)
    ]
    assert run_batch(make_p95_rows({4001: 500})) == [
        ("E1", at(0), at(4002), 1),
        ("E1", at(5002), None, 1),
    ]
    assert run_batch(with_later_fetch_time(make_p95_rows({-2: None}))) == [
        ("E1", at(5002), None, 1)
    ]


def test_late_and_null_points_do_not_overwrite_latest_status(live):
    run_batch = live("minute_series", series_status.live_latest_status)
    latest_status = run_batch(minutes("E1", {5: 2500}))
    assert latest_status == [("avg", "E1", "/E1", at(5), at(days=9), 2500.0, "red")]
    assert (
        run_batch(with_later_fetch_time(minutes("E1", {4: 100, 5: None, 6: None})))
        == latest_status
    )


def test_result_is_readable_while_non_file_stream_is_running(spark, output):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 10).load()
    )
    requests_df = rate_df.selectExpr(
        "'E1' AS entity_id",
        "timestamp AS ts",
        "value AS latency_us",
        "false AS is_error",
    )
    metrics = request_metrics.live_minute_metrics(requests_df)
    query = metrics.start(output, interval="1 second")
    try:
        while len(query.recentProgress) < 2:
            assert not query.awaitTermination(1)
        ((request_count, max_latency_us),) = collect_rows(
            metrics.read(output).select("requests", "max_us")
        )
    finally:
        query.stop()
    assert request_count == max_latency_us + 1 >= 20


def test_merge_raises_on_lost_checkpoint(spark, output):
    df = make_df(spark, "day date, requests int", [(date(2024, 9, 8), 1)])
    MicroBatch(df, 4, output).merge(RESULT_TABLE, df, lambda combined_df: combined_df)
    with pytest.raises(RuntimeError, match="checkpoint"):
        MicroBatch(df, 0, output).merge(
            RESULT_TABLE, df, lambda combined_df: combined_df
        )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_source_table_must_be_append_only_for_any_file_count(
    spark, tmp_path_factory, output, files
):
    data_dir = tmp_path_factory.mktemp("growing")
    (data_dir / "requests.parquet").mkdir()

    def write_and_run(num_files: int, latency_us: int) -> list[tuple]:
        for i in range(num_files):
            arrow_table = make_arrow_table(
                COLUMNS["requests"], make_request_rows((at(), "E1", latency_us, False))
            )
            pq.write_table(arrow_table, data_dir / "requests.parquet" / f"{i}.parquet")
        return collect_rows(
            request_metrics.stream_minute_metrics(spark, str(data_dir), output).select(
                "requests"
            )
        )

    assert write_and_run(files, 10) == [(files,)]
    assert write_and_run(files + 1, 10) == [(files + 1,)]
    with pytest.raises(ValueError, match="have changed"):
        write_and_run(files, 11)


def test_single_file_is_split_into_multiple_micro_batches(spark, tables, output):
    request_metrics.stream_minute_metrics(
        spark,
        tables(requests=make_request_rows(*[(at(), "E1", 10, False)] * 9)),
        output,
    )
    assert Table(spark, f"{output}/{RESULT_TABLE}").progress["batch"] == 2


def test_batch_retention_deletes_superseded_versions(spark, tmp_path_factory, output):
    input_dir = tmp_path_factory.mktemp("inbox")
    stream_df = (
        spark.readStream.schema(table_schema("requests"))
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    metrics = request_metrics.live_minute_metrics(stream_df)
    for day_by_file in ({0: 0}, {1: 0, 2: 1, 3: 0, 4: 0, 5: 0}):
        for file_id, day in day_by_file.items():
            pq.write_table(
                make_arrow_table(
                    COLUMNS["requests"],
                    make_request_rows((at(days=day), "E1", 1, False)),
                ),
                input_dir / f"{file_id}",
            )
            os.utime(input_dir / f"{file_id}", (file_id, file_id))
        metrics.start(output, keep_batches=2).awaitTermination()
    # Also retained: version 1 (from an earlier run) and version 3 (holds a day partition no later batch rewrote).
    assert sorted(
        int(path.name[-2:]) for path in Path(output, RESULT_TABLE).glob("version=*")
    ) == [1, 3, 5, 6]
    assert sorted(collect_rows(metrics.read(output).select("requests"))) == [(1,), (5,)]
