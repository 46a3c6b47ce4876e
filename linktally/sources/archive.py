"""Reader for the archive: a folder of Parquet tables containing raw log lines and supporting data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from linktally.months import MonthRange
from linktally.operators import parsing
from linktally.operators.suffixes import SuffixList
from linktally.sinks.filesystem import Folder

LINE_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING"
_RULE_SCHEMA = "line_no BIGINT, raw_line STRING"

TABLE_SCHEMAS = {
    "access_log": LINE_SCHEMA,
    "resent_log": LINE_SCHEMA,
    "log_files": "file_name STRING, arrived_at TIMESTAMP_NTZ",
    "suffix_rules": _RULE_SCHEMA,
    "suffix_rules_next": _RULE_SCHEMA,
    "run_options": (
        "run_id BIGINT, input_dir STRING, output_dir STRING, start_month STRING, end_month STRING, "
        "period_unit STRING, tasks STRING"
    ),
    "robot_labels": "client STRING, is_robot BOOLEAN, reviewed_at TIMESTAMP_NTZ",
    "referrer_labels": "domain STRING, traffic_month STRING, is_spam BOOLEAN, reviewed_at TIMESTAMP_NTZ",
}


@dataclass(frozen=True)
class Archive:
    """Reader for the tables in `TABLE_SCHEMAS`, each stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def has_table(self, name: str) -> bool:
        """Return whether the named table exists. A query only requires the tables it reads."""
        return Folder(self.spark, self.path(name)).exists()

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def optional_table(self, name: str) -> DataFrame:
        """Read the named table, or return an empty DataFrame if it does not exist."""
        if self.has_table(name):
            return self.table(name)
        return self.spark.range(0).to(StructType.fromDDL(TABLE_SCHEMAS[name]))

    def lines(self) -> DataFrame:
        """Read the raw lines of all log files."""
        return self.table("access_log")

    def suffixes(self, table_name: str = "suffix_rules") -> SuffixList:
        """Load the suffix list version stored in the given table."""
        return SuffixList.of(self.table(table_name))

    def resolutions(self, months: MonthRange) -> DataFrame:
        """Return the resolutions in a month range, for queries that do not need referrers."""
        return parsing.resolutions(self.lines(), months)

    def referrals(self, months: MonthRange) -> DataFrame:
        """Return the resolutions in a month range, enriched with their referring sites."""
        return self.suffixes().with_sites(self.resolutions(months))

    def host_sightings(self, months: MonthRange, *keys: Column | str) -> DataFrame:
        """Count the referrals in a month range by host and `keys`, for site-level queries."""
        return self.suffixes().host_sightings(self.resolutions(months), *keys)
