"""Publish each daily total once and record late-arriving data as corrections."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.months import MonthRange
from linktally.operators.counts import count_by
from linktally.operators.parsing import resolutions
from linktally.sinks.scratch import cached
from linktally.sinks.snapshot_table import SnapshotTable
from linktally.streaming.base import LogStream, append_idempotent, is_batch_pending

ALLOWED_LATENESS_DAYS = 31

_COUNT_SCHEMA = "event_date DATE, n BIGINT"
_CORRECTION_SCHEMA = "line_id BIGINT, file_name STRING, event_date DATE, doi STRING"


class DailyCloseStream(LogStream):
    """Closes a day once it is more than `settling_days` older than the latest event date.

    The ledger stores each day's count until it closes, along with the watermark (the first open day).
    Corrections, the ledger and published totals are written in that order, each exactly once, so a
    failure at any point neither loses a line nor changes a published total.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        settling_days: int = ALLOWED_LATENESS_DAYS,
    ) -> None:
        super().__init__(spark, base_dir, months, settling_days=settling_days)
        self.settling_days = settling_days
        self.ledger = self.open_table("ledger", _COUNT_SCHEMA)
        self.published = self.open_table("published", _COUNT_SCHEMA)
        self.corrections = self.open_table("corrections", _CORRECTION_SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        return resolutions(lines, self.months).select(*self.corrections.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.ledger, batch_id):
            with cached(batch) as cached_batch:
                self._book(cached_batch, batch_id)
        self._publish()

    def close_all(self) -> None:
        """Close and publish all open days. Call this when no more input is expected."""
        (max_date,) = self.ledger.read().agg(F.max("event_date")).first()
        if max_date is not None and max_date >= _get_first_open_day(self.ledger):
            self.ledger.note(first_open_day=str(max_date + timedelta(1)))
        self._publish()

    def result(self) -> DataFrame:
        late_counts = count_by(self.corrections.read(), "event_date").withColumnRenamed(
            "n", "n_late"
        )
        daily_counts = (
            self.published.read()
            .withColumnRenamed("n", "n_published")
            .join(late_counts, "event_date", "full")
        )
        return daily_counts.fillna(0).withColumn(
            "n", F.col("n_published") + F.col("n_late")
        )

    def _book(self, batch: DataFrame, batch_id: int) -> None:
        min_date, max_date = batch.agg(F.min("event_date"), F.max("event_date")).first()
        if max_date is None:
            return
        watermark = _get_first_open_day(self.ledger)
        if min_date < watermark:
            append_idempotent(
                self.corrections, batch.filter(_is_before(watermark)), batch_id
            )
        on_time_counts = count_by(batch.filter(~_is_before(watermark)), "event_date")
        watermark = max(watermark, max_date - timedelta(self.settling_days))
        self.ledger.upsert(
            on_time_counts,
            {"n": "sum"},
            batch_id=batch_id,
            first_open_day=str(watermark),
        )

    def _publish(self) -> None:
        start = _get_first_open_day(self.published)
        end = _get_first_open_day(self.ledger)
        if start < end:
            closed_days = self.ledger.read().filter(
                _is_before(end) & ~_is_before(start)
            )
            self.published.append(closed_days, first_open_day=str(end))


def _is_before(day: date) -> Column:
    return F.col("event_date") < F.lit(day.isoformat()).cast("date")


def _get_first_open_day(table: SnapshotTable) -> date:
    return date.fromisoformat(table.notes.get("first_open_day", str(date.min)))
