"""Monthly domain counts that can be corrected when entire log files are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.functions.periods import period_start
from linktally.months import MonthRange
from linktally.operators.counts import sum_by
from linktally.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    estimate_table_bytes,
)
from linktally.operators.parsing import resolutions
from linktally.operators.suffixes import SuffixList
from linktally.sinks.scratch import checkpoint_dataframe
from linktally.sinks.snapshot_table import SnapshotTable

_SCHEMA = "file_name STRING, domain STRING, period_start DATE, n BIGINT"
_KEY_COLUMNS = ("file_name", "domain", "period_start")


class CorrectableCounts:
    """The monthly domain count table at `path`.

    Counts are stored per source file, so a file can be replaced any number of times without its
    original lines, which the redelivery has usually overwritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, months: MonthRange, suffixes: SuffixList
    ) -> None:
        self.table = SnapshotTable(spark, path, _SCHEMA, "period_start")
        self.table.pin(months=str(months), **suffixes.identity)
        self._months = months
        self._suffixes = suffixes

    def counts(self) -> DataFrame:
        """Return the stored counts aggregated by domain and period_start."""
        return sum_by(self.table.read(), "domain", "period_start")

    def deliver(self, lines: DataFrame) -> None:
        """Insert or replace the counts for every file in `lines`, even if the file has no valid lines.

        Only months whose per-file counts changed are rewritten, so repeating a delivery is a no-op.
        """
        hosts_df = self._suffixes.host_sightings(
            resolutions(lines, self._months), "file_name", period_start()
        )
        incoming_df = sum_by(hosts_df, *_KEY_COLUMNS)
        if self.table.is_empty():
            self.table.append(incoming_df)
        else:
            self._replace_files(
                checkpoint_dataframe(lines.select("file_name").distinct()),
                checkpoint_dataframe(incoming_df),
            )

    def _replace_files(self, files_df: DataFrame, incoming_df: DataFrame) -> None:
        can_broadcast = estimate_table_bytes(files_df) <= MAX_BROADCAST_BYTES
        existing_df = join_lookup(
            self.table.read(), files_df, ["file_name"], "left_semi", can_broadcast
        )
        deltas_df = sum_by(
            incoming_df.unionByName(existing_df.withColumn("n", -F.col("n"))),
            *_KEY_COLUMNS
        )
        months = self.table.months_of(deltas_df.filter(F.col("n") != 0))
        if months:
            retained_df = join_lookup(
                self.table.read(months),
                files_df,
                ["file_name"],
                "left_anti",
                can_broadcast,
            )
            self.table.replace(
                months,
                retained_df.unionByName(
                    incoming_df.filter(self.table.month().isin(months))
                ),
            )


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join the counts on domain and month, labelling each row as insert, delete, keep or update."""
    old, new = F.col("n_before"), F.col("n_after")
    action = (
        F.when(old == 0, "insert")
        .when(new == 0, "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
    return (
        before.withColumnRenamed("n", "n_before")
        .join(
            after.withColumnRenamed("n", "n_after"), ["domain", "period_start"], "full"
        )
        .fillna(0)
        .withColumn("action", action)
    )
