"""Line-level tables: accepted lines partitioned by month, and rejected lines partitioned by reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.months import MonthRange
from linktally.operators.suffixes import SuffixList
from linktally.sinks.filesystem import Folder
from linktally.sinks.snapshot_table import SnapshotTable

RESOLUTION_SCHEMA = (
    "line_id BIGINT, event_time TIMESTAMP, event_date DATE, client STRING, doi STRING, status STRING, kind STRING, "
    "subdomain STRING, domain_name STRING, etld STRING, domain STRING, full_domain STRING"
)
REJECT_SCHEMA = "line_id BIGINT, file_name STRING, reason STRING, raw_line STRING"


def open_resolution_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the typed table of resolutions, partitioned by event month."""
    return SnapshotTable(spark, path, RESOLUTION_SCHEMA, "event_date")


def store_resolutions(
    resolutions: DataFrame, suffixes: SuffixList, months: MonthRange, path: str
) -> DataFrame:
    """Overwrite the partitions for `months` with that range's referrals, and return the whole table.

    Other partitions are unchanged. A month in the range that no longer has any referrals is emptied.
    Raises an error if the table was built with a different suffix list.
    """
    table = open_resolution_table(resolutions.sparkSession, path)
    table.pin(**suffixes.identity)
    table.replace(months.stamps(), suffixes.with_sites(resolutions))
    return table.read()


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Append the rejected lines that are not already in the table at `path`, and return the whole table."""
    spark = rejects.sparkSession

    def read_table() -> DataFrame:
        return (
            spark.read.schema(REJECT_SCHEMA)
            .parquet(path)
            .select("line_id", "file_name", "reason", "raw_line")
        )

    if Folder(spark, path).exists():
        rejects = rejects.join(read_table(), ["line_id", "file_name"], "left_anti")
    rejects.hint("rebalance", F.col("reason")).write.mode("append").partitionBy(
        "reason"
    ).parquet(path)
    return read_table()
