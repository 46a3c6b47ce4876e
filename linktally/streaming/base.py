"""Base class and helpers for streaming jobs: checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linktally.months import MonthRange
from linktally.session import settings
from linktally.sinks.snapshot_table import SnapshotTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class LogStream(ABC):
    """A streaming job that stores its checkpoint and tables under `base_dir` and resumes from them on restart.

    Spark replays the uncommitted batch after a restart, so `store` must either be idempotent, or
    check `is_batch_pending` first and commit the batch ID with its write.
    The tables reject a restart with different `months` or `pinned_settings`.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        **pinned_settings: Any,
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.months = months
        self._pinned = pinned_settings
        self._tables: list[SnapshotTable] = []

    @abstractmethod
    def transform(self, lines: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def partitions(self) -> int:
        """Return the shuffle partition count. For stateful queries, it cannot change after the first start."""
        return int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))

    def start(self, lines: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query on `lines`; `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(lines)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with settings(self.spark, {_SHUFFLE_PARTITIONS_KEY: str(self.partitions())}):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def drain(self, lines: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(lines, availableNow=True).awaitTermination()

    def open_table(
        self, name: str, schema: str, date_column: str | None = None
    ) -> SnapshotTable:
        """Open a table, pin the job's settings to it and register it for compaction."""
        table = SnapshotTable(self.spark, f"{self.folder}/{name}", schema, date_column)
        table.pin(months=str(self.months), **self._pinned)
        self._tables.append(table)
        return table

    def compact(self) -> None:
        """Compact each month into one directory; a running job only compacts partially. Stop the job first."""
        for table in self._tables:
            table.compact()


def is_batch_pending(table: SnapshotTable, batch_id: int) -> bool:
    """Return True if the batch has not been committed to the table yet."""
    latest = table.notes.get("batch_id", -1)
    if batch_id < latest:
        raise RuntimeError(
            f"batch {batch_id} follows batch {latest}: the stream's saved progress has been lost"
        )
    return batch_id > latest


def append_idempotent(table: SnapshotTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless the batch has already been committed."""
    if is_batch_pending(table, batch_id):
        table.append(df, batch_id=batch_id)
