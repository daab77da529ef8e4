"""Apply micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, from_utc_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from amberline.functions.columns import (
    ColumnOrName,
    Measures,
    select_measure_inputs,
    merge_measures,
)
from amberline.functions.times import DAY, MINUTE, period_index
from amberline.sinks.files import Folder
from amberline.sinks.scratch import short_lived_steps
from amberline.sinks.table import Partitions, Progress, Table, distinct_partitions

RESULT_TABLE = "result"
DAY_PARTITION_COLUMNS = ("day", "part")

# Number of partitions per day, or per table if it has no day column. Fixed for an output folder on its first run.
PARTS_SETTING = "spark.amberline.streamParts"
DEFAULT_PARTS = 4


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch, with access to the tables in its job's output folder.

    Writes are idempotent because each one commits the batch ID with the rows. When Spark replays a batch
    after a restart, tables that already committed it are skipped and the rest are updated.
    """

    rows: DataFrame
    number: int
    output_dir: str
    parts: int = DEFAULT_PARTS
    keep_versions: int | None = None
    tables: dict[str, Table] = field(default_factory=dict)

    @property
    def progress(self) -> Progress:
        return {"batch": self.number}

    def time_part(self, ts: ColumnOrName, tz: str) -> Column:
        """Return the ``part`` for a timestamp by local time of day, for state that grows throughout the day."""
        minute_of_day = pmod(
            period_index(from_utc_timestamp(ts, tz), MINUTE), lit(DAY // MINUTE)
        )
        return floor(minute_of_day * self.parts / (DAY // MINUTE)).cast("int")

    def key_part(self, *keys: str) -> Column:
        """Return the ``part`` for a key by hash partitioning, for state that is bounded per key."""
        return pmod(xxhash64(*keys), lit(self.parts)).cast("int")

    def table(
        self, name: str, partition_by: Sequence[str] = DAY_PARTITION_COLUMNS
    ) -> Table:
        if name not in self.tables:
            path = f"{self.output_dir}/{name}"
            self.tables[name] = Table(
                self.rows.sparkSession, path, partition_by, self.keep_versions
            )
        return self.tables[name]

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.progress.get("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"The checkpoint in {self.output_dir} is older than the tables beside it"
            )
        return last_batch_id < self.number

    def merge(
        self,
        name: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
    ) -> None:
        """Merge changes into a table partitioned by ``day`` (if any) and ``part``; record the affected partitions."""
        table = self.table(
            name,
            [column for column in DAY_PARTITION_COLUMNS if column in changes.columns],
        )
        if self.is_new_to(table):
            partitions = (
                distinct_partitions(changes, table.partition_by)
                if partitions is None
                else partitions
            )
            table.merge(
                changes, merge_fn, {**self.progress, "touched": partitions}, partitions
            )

    def accumulate(
        self, name: str, df: DataFrame, keys: Sequence[str], measures: Measures
    ) -> None:
        """Merge rows into running aggregates per group, in a table partitioned by the keys ``day`` and ``part``."""
        changes = df.select(*keys, *select_measure_inputs(measures))
        self.merge(
            name,
            changes,
            lambda combined: combined.groupBy(*keys).agg(*merge_measures(measures)),
        )

    def derive(
        self,
        name: str,
        source: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = DAY_PARTITION_COLUMNS,
    ) -> None:
        """Rebuild the partitions of a derived table that are affected by this batch's changes to ``source``."""
        source_table = self.table(source)
        target_table = self.table(name, partition_by)
        if self.is_new_to(target_table):
            partitions = [
                {column: partition[column] for column in partition_by}
                for partition in source_table.progress["touched"]
            ]
            target_table.replace(
                transform(source_table.read(partitions)),
                partitions,
                {**self.progress, "touched": partitions},
            )


@dataclass(frozen=True)
class StreamingJob:
    """An input stream, the batch handler that updates the ``result`` table, and that table's public columns."""

    stream: DataFrame
    apply: Callable[[MicroBatch], None]
    columns: Sequence[str]
    output_mode: str = "append"

    def start(
        self,
        output_dir: str,
        interval: str | None = None,
        keep_batches: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (such as ``1 minute``), or stopping once caught up if unset.

        With ``keep_batches``, data written by this run is deleted once it has gone unreferenced for that many
        consecutive batches. This bounds storage and gives readers the same retention window to finish.
        """
        num_parts, tables = self._parts(output_dir), {}

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_steps(batch_df.sparkSession):
                self.apply(
                    MicroBatch(
                        batch_df, batch_id, output_dir, num_parts, keep_batches, tables
                    )
                )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .foreachBatch(apply_batch)
            .trigger(**trigger)
            .start()
        )

    def read(self, output_dir: str) -> DataFrame:
        """Read the result as of the last committed batch."""
        return (
            Table(self.stream.sparkSession, f"{output_dir}/{RESULT_TABLE}")
            .read()
            .select(*self.columns)
        )

    def catch_up(self, output_dir: str) -> DataFrame:
        """Process all available input and return the result."""
        self.start(output_dir).awaitTermination()
        return self.read(output_dir)

    def _parts(self, output_dir: str) -> int:
        spark = self.stream.sparkSession
        folder = Folder(spark, output_dir)
        if not folder.exists("_parts"):
            folder.write_text(
                "_parts",
                str(max(1, int(spark.conf.get(PARTS_SETTING, str(DEFAULT_PARTS))))),
            )
        return int(folder.read_text("_parts"))
