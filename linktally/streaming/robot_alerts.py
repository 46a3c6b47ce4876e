"""Alert on clients with high request rates, using sliding windows with a one-minute slide."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.functions.log_dates import HOUR, MINUTE, time_bucket, utc_date
from linktally.functions.statuses import is_not_found
from linktally.months import MonthRange
from linktally.operators.counts import sum_by, sums
from linktally.operators.parsing import resolutions
from linktally.sinks.scratch import cached
from linktally.streaming.base import LogStream, append_idempotent, is_batch_pending

WINDOW_MINUTES = 5
ALERT_THRESHOLD = 30

_CLIENT_HOUR_KEYS = ["client", "hour"]
_MINUTE_SCHEMA = (
    "client STRING, day DATE, hour BIGINT, minute BIGINT, n BIGINT, n_not_found BIGINT"
)
_ALERT_SCHEMA = (
    "client STRING, day DATE, window_start TIMESTAMP, n BIGINT, n_not_found BIGINT"
)


class RobotAlerts(LogStream):
    """Raises an alert for every window in which a client has more than `threshold` resolutions.

    Keeping every window open for late data would multiply the state size by the window length. Instead,
    per-client, per-minute counts are stored under each hour in which a window containing that minute
    starts. A batch recomputes windows only for its (client, hour) keys whose total exceeds the threshold.
    Minutes and hours are counted from the Unix epoch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        window_minutes: int = WINDOW_MINUTES,
        threshold: int = ALERT_THRESHOLD,
    ) -> None:
        super().__init__(
            spark, base_dir, months, window_minutes=window_minutes, threshold=threshold
        )
        self.threshold = threshold
        self.window_minutes = window_minutes
        self.minutes = self.open_table("minutes", _MINUTE_SCHEMA, "day")
        self.alerts = self.open_table("alerts", _ALERT_SCHEMA, "day")

    def transform(self, lines: DataFrame) -> DataFrame:
        minute = time_bucket("event_time", MINUTE).alias("minute")
        return resolutions(lines, self.months).select(
            "client", minute, is_not_found().alias("missing")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        window_start_hours = F.sequence(
            F.floor(self._earliest_start() / 60), F.floor(F.col("minute") / 60)
        )
        counts = (
            batch.groupBy("client", "minute")
            .agg(F.count("*").alias("n"), F.count_if("missing").alias("n_not_found"))
            .withColumn("hour", F.explode(window_start_hours))
            .withColumn("day", utc_date(F.timestamp_seconds(F.col("hour") * HOUR)))
        )
        with cached(counts) as batch_counts:
            affected_counts = self._minutes_around(batch_counts, batch_id)
            append_idempotent(self.minutes, batch_counts, batch_id)
            # The aggregation and join share one shuffle. Each (client, hour) has at most one row per minute and batch.
            with cached(
                affected_counts.repartition(*_CLIENT_HOUR_KEYS)
            ) as minute_counts:
                candidate_hours = sum_by(minute_counts, *_CLIENT_HOUR_KEYS).filter(
                    F.col("n") > self.threshold
                )
                alerts = self._alerts(
                    minute_counts.join(candidate_hours, _CLIENT_HOUR_KEYS, "left_semi")
                )
                # Counts never decrease, so upserting the maximum is idempotent.
                self.alerts.upsert(alerts, {"n": "max", "n_not_found": "max"})

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def _minutes_around(self, batch_counts: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's counts, flagged `is_new`, plus the stored counts for the same (client, hour) keys.

        A replayed batch may already be stored, in which case every row is flagged as new.
        """
        if is_batch_pending(self.minutes, batch_id):
            return self.minutes.read_around(
                batch_counts,
                _CLIENT_HOUR_KEYS,
                batch_counts.withColumn("is_new", F.lit(True)),
            )
        return self.minutes.read_around(batch_counts, _CLIENT_HOUR_KEYS).withColumn(
            "is_new", F.lit(True)
        )

    def _earliest_start(self) -> Column:
        """Return the start minute of the earliest window containing the row's minute."""
        return F.col("minute") - self.window_minutes + 1

    def _alerts(self, minute_counts: DataFrame) -> DataFrame:
        """Return the windows that exceed the threshold and contain a new count."""
        hour_start = F.col("hour") * 60
        window_starts = F.sequence(
            F.greatest(self._earliest_start(), hour_start),
            F.least("minute", hour_start + 59),
        )
        return (
            minute_counts.withColumn("start", F.explode(window_starts))
            .groupBy(
                "client",
                "day",
                F.timestamp_seconds(F.col("start") * MINUTE).alias("window_start"),
            )
            .agg(*sums("n", "n_not_found"), F.bool_or("is_new").alias("has_grown"))
            .filter(F.col("has_grown") & (F.col("n") > self.threshold))
        )
