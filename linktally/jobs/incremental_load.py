"""Incrementally update the monthly counts per DOI and domain by loading only new files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.functions.periods import period_start
from linktally.months import MonthRange
from linktally.operators.counts import count_by
from linktally.operators.parsing import resolutions
from linktally.operators.suffixes import SuffixList
from linktally.sinks.snapshot_table import SnapshotTable

_SCHEMA = "doi STRING, domain STRING, period_start DATE, n BIGINT, first_round INT, last_round INT"
_MERGE_AGGREGATES = {"n": "sum", "first_round": "min", "last_round": "max"}

logger = logging.getLogger(__name__)


class IncrementalCounts:
    """Incrementally loaded count table at `path`.

    Loads are idempotent: file names are committed together with the counts, so a file is counted exactly
    once even if a load is repeated or interrupted. Each row also records the numbers of the first
    and last load that contributed to it.
    """

    def __init__(
        self, spark: SparkSession, path: str, months: MonthRange, suffixes: SuffixList
    ) -> None:
        self.table = SnapshotTable(spark, path, _SCHEMA, "period_start")
        self.table.pin(months=str(months), **suffixes.identity)
        self._months = months
        self._suffixes = suffixes

    def loaded_files(self) -> set[str]:
        """Return the names of the files already loaded into the table."""
        return set(self.table.notes.get("loaded_files", []))

    def load(self, lines: DataFrame, file_names: list[str], load_number: int) -> None:
        """Upsert counts from the given files, skipping those already loaded, and tag the rows with `load_number`."""
        new_files = sorted(set(file_names) - self.loaded_files())
        if not new_files:
            return
        # Unlike a join, an IN filter is pushed down to the scan, which can then prune the other files.
        new_lines = lines.filter(F.col("file_name").isin(new_files))
        referrals = self._suffixes.with_sites(resolutions(new_lines, self._months))
        counts = count_by(referrals, "doi", "domain", period_start())
        counts = counts.withColumns(
            {"first_round": F.lit(load_number), "last_round": F.lit(load_number)}
        )
        self.table.upsert(
            counts,
            _MERGE_AGGREGATES,
            loaded_files=sorted(self.loaded_files().union(new_files)),
        )
        logger.info("load %d added %d files", load_number, len(new_files))

    def catch_up(self, lines: DataFrame, listing: DataFrame) -> None:
        """Backfill the files in a folder listing, one load per calendar year of arrival, oldest first."""
        # Safe to collect: the listing has one row per file, no more than Spark itself holds to plan a scan.
        arrival_years = dict(
            listing.select("file_name", F.year("arrived_at")).collect()
        )
        for year in sorted(set(arrival_years.values())):
            self.load(
                lines,
                [
                    name
                    for name, arrival_year in arrival_years.items()
                    if arrival_year == year
                ],
                year,
            )
