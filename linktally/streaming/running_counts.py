"""Streaming aggregations that update reports incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.functions.periods import period_start
from linktally.functions.statuses import status_class
from linktally.months import MonthRange
from linktally.operators.counts import count_by
from linktally.operators.parsing import resolutions
from linktally.operators.ranking import TOP_LIMIT, TOP_THRESHOLD, top_per_group
from linktally.operators.suffixes import SuffixList
from linktally.sinks.scratch import cached
from linktally.streaming.base import LogStream, is_batch_pending


class DailyStatusCounts(LogStream):
    """Counts resolutions per day and status class.

    Spark keeps the running counts in its state store and emits those that changed. Counts never
    decrease, so upserting the maximum of the stored and new values is idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str, months: MonthRange) -> None:
        super().__init__(spark, base_dir, months)
        self.counts = self.open_table(
            "counts", "event_date DATE, status_class STRING, n BIGINT"
        )

    def partitions(self) -> int:
        """Use few partitions: each commits a state file per batch, and the state has only a few rows per day."""
        return 4

    def transform(self, lines: DataFrame) -> DataFrame:
        return count_by(resolutions(lines, self.months), "event_date", status_class())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, {"n": "max"})

    def result(self) -> DataFrame:
        return self.counts.read()


class MonthlyDoiDomainCounts(LogStream):
    """Tracks the referral count and latest referral time per DOI, domain and month.

    Key cardinality is too high for Spark's state store, so the state is kept in the table itself.
    """

    _SCHEMA = (
        "doi STRING, domain STRING, period_start DATE, n BIGINT, last_seen TIMESTAMP"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        suffixes: SuffixList,
    ) -> None:
        super().__init__(spark, base_dir, months, **suffixes.identity)
        self.suffixes = suffixes
        self.counts = self.open_table("counts", self._SCHEMA, "period_start")

    def transform(self, lines: DataFrame) -> DataFrame:
        referrals = self.suffixes.with_sites(resolutions(lines, self.months))
        return referrals.select("doi", "domain", period_start(), "event_time")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.counts, batch_id):
            batch_counts = batch.groupBy("doi", "domain", "period_start").agg(
                F.count("*").alias("n"), F.max("event_time").alias("last_seen")
            )
            self.counts.upsert(
                batch_counts, {"n": "sum", "last_seen": "max"}, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class MonthlyTopDomains(LogStream):
    """Maintains each month's top N domains among those with counts above a threshold.

    Running counts for all domains are stored in a table, so no state accumulates in memory. Counts never
    decrease, so only the previous top N and the domains in the batch can be in a month's new top N.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        suffixes: SuffixList,
        threshold: int = TOP_THRESHOLD,
        limit: int = TOP_LIMIT,
    ) -> None:
        super().__init__(
            spark,
            base_dir,
            months,
            threshold=threshold,
            limit=limit,
            **suffixes.identity
        )
        self.suffixes = suffixes
        self.threshold = threshold
        self.limit = limit
        self.counts = self.open_table(
            "counts", "period_start DATE, domain STRING, n BIGINT", "period_start"
        )
        self.lists = self.open_table(
            "lists",
            "period_start DATE, place INT, domain STRING, n BIGINT",
            "period_start",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return self.suffixes.with_sites(resolutions(lines, self.months)).select(
            period_start(), "domain"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.lists, batch_id):
            return
        with cached(count_by(batch, *batch.columns)) as batch_counts:
            if is_batch_pending(self.counts, batch_id):
                self.counts.upsert(batch_counts, {"n": "sum"}, batch_id=batch_id)
            months = self.lists.months_of(batch_counts)
            updated_counts = self.counts.read_around(
                batch_counts, batch.columns
            ).filter(F.col("n") > self.threshold)
            candidates = (
                self.lists.read(months).drop("place").unionByName(updated_counts)
            )
            latest = candidates.groupBy("period_start", "domain").agg(
                F.max("n").alias("n")
            )
            self.lists.replace(
                months,
                top_per_group(latest, "period_start", "domain", self.limit),
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.lists.read()
