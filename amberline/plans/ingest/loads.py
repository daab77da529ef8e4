"""Split an append-only input into incremental loads by arrival time, and find the pending ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from amberline.functions.times import DAY, period_index
from amberline.sinks.table import Progress, Table

DAYS_PER_LOAD = 7


@dataclass(frozen=True)
class IncrementalLoad:
    """The rows that arrived in one period, and the progress to commit once they are applied.

    ``known_rows`` holds all rows the table must reflect at that point: this load and every completed one.
    """

    rows: DataFrame
    known_rows: DataFrame
    progress: Progress


def pending_loads(
    df: DataFrame, arrival_col: str, table: Table, days_per_load: int = DAYS_PER_LOAD
) -> list[IncrementalLoad]:
    """Return the loads not yet applied to the table, oldest first.

    Periods have fixed calendar boundaries and are checkpointed with their row count. A restart therefore
    produces the same loads, and a period that has received late-arriving rows becomes pending again.
    """
    period_micros = days_per_load * DAY
    row_counts = dict(
        df.groupBy(period_index(arrival_col, period_micros)).count().collect()
    )
    progress = table.progress

    def progress_key(span: int) -> str:
        return f"rows of {days_per_load}-day span {span}"

    def arrived_before(span: int) -> Column:
        return col(arrival_col) < timestamp_micros(lit(span * period_micros))

    applied_spans = [span for span in row_counts if progress_key(span) in progress]
    return [
        IncrementalLoad(
            df.filter(~arrived_before(span) & arrived_before(span + 1)),
            df.filter(arrived_before(max([span, *applied_spans]) + 1)),
            {progress_key(span): row_count},
        )
        for span, row_count in sorted(row_counts.items())
        if progress.get(progress_key(span)) != row_count
    ]
