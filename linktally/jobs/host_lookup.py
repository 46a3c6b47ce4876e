"""Persistent lookup table of all referring hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.operators.counts import occurrence_rollup_aggregates
from linktally.operators.suffixes import HOST_KEY, SuffixList
from linktally.sinks.snapshot_table import SnapshotTable

_SCHEMA = "full_domain STRING, domain STRING, domain_name STRING, first_seen DATE, last_seen DATE, n BIGINT, action STRING"


class HostLookup:
    """Lookup table at `path` with each host's first and last seen dates, count and latest merge action."""

    def __init__(self, spark: SparkSession, path: str, suffixes: SuffixList) -> None:
        self.table = SnapshotTable(spark, path, _SCHEMA)
        self.table.pin(**suffixes.identity)

    def merge(self, host_occurrences: DataFrame, run_name: str) -> None:
        """Upsert a run's host occurrences, unless `run_name` has already been merged. Rows are never deleted."""
        merged_runs = self.table.notes.get("merged_runs", [])
        if run_name in merged_runs:
            return
        columns = (*HOST_KEY, "first_seen", "last_seen", "n")
        existing = self.table.read().select(*columns, F.lit(False).alias("is_new"))
        updates = host_occurrences.select(*columns, F.lit(True).alias("is_new"))
        action = (
            F.when(F.bool_and("is_new"), "insert")
            .when(F.bool_or("is_new"), "update")
            .otherwise("keep")
        )
        merged = (
            existing.unionByName(updates)
            .groupBy(*HOST_KEY)
            .agg(*occurrence_rollup_aggregates(), action.alias("action"))
        )
        self.table.overwrite(merged, merged_runs=[*merged_runs, run_name])
