"""Table maintenance for new files, resent files and suffix list changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.jobs.host_lookup import HostLookup
from linktally.jobs.incremental_load import IncrementalCounts
from linktally.jobs.resent_files import CorrectableCounts, compare_counts
from linktally.jobs.suffix_restatement import restate
from linktally.months import MonthRange
from linktally.operators.counts import count_by
from linktally.operators.parsing import with_hosts
from linktally.operators.suffixes import count_domain_changes
from linktally.plans import REPORTING_RANGE
from linktally.sinks.scratch import checkpoint_dataframe, new_scratch_path
from linktally.sources.archive import Archive


def incremental_count_load(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load new files from log_files into the monthly DOI-by-domain counts, and return the counts.

    Files are batched by arrival year and loaded exactly once. Columns: doi, domain, period_start, n, and
    first_round and last_round (the years of the first and last batches that contributed to the row).
    """
    archive = Archive(spark, archive_dir)
    counts = IncrementalCounts(
        spark,
        output_dir or new_scratch_path(spark, "counts"),
        months,
        archive.suffixes(),
    )
    counts.catch_up(archive.lines(), archive.table("log_files"))
    return counts.table.read()


def merge_resent_files(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge resent files into the stored monthly domain counts, and return the counts before and after.

    A file in resent_log fully replaces the file with the same name. Columns: domain, period_start, n_before,
    n_after and action (insert, update, delete or keep).
    """
    archive = Archive(spark, archive_dir)
    stored_counts = CorrectableCounts(
        spark,
        output_dir or new_scratch_path(spark, "counts"),
        months,
        archive.suffixes(),
    )
    if stored_counts.table.is_empty():
        stored_counts.deliver(archive.lines())
    counts_before = stored_counts.counts()
    stored_counts.deliver(archive.table("resent_log"))
    return compare_counts(counts_before, stored_counts.counts())


def upsert_domain_lookup(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
    new_from: str = "2015-01-01",
) -> DataFrame:
    """Build the host lookup table from referrals dated before `new_from`, then upsert the remaining referrals.

    Columns: full_domain, domain, domain_name, first_seen, last_seen, n, and the action of the latest merge
    (insert, update or keep).
    """
    archive = Archive(spark, archive_dir)
    suffixes = archive.suffixes()
    lookup = HostLookup(spark, output_dir or new_scratch_path(spark, "hosts"), suffixes)
    is_later = (F.col("event_date") >= F.lit(new_from).cast("date")).alias("is_later")
    host_stats = checkpoint_dataframe(
        suffixes.host_sightings(archive.resolutions(months), is_later)
    )
    lookup.merge(host_stats.filter(~F.col("is_later")), f"before {new_from}")
    lookup.merge(host_stats.filter("is_later"), f"from {new_from}")
    return lookup.table.read()


def restate_for_new_suffixes(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write monthly domain counts using the next suffix list, and return counts of referrals that change domain.

    Fails if any month's total changes. Columns: period_start, old_domain, new_domain and n.
    """
    archive = Archive(spark, archive_dir)
    old_suffixes = archive.suffixes()
    new_suffixes = archive.suffixes("suffix_rules_next")
    return restate(
        archive.resolutions(months),
        old_suffixes,
        new_suffixes,
        output_dir or new_scratch_path(spark, "restated"),
    )


def clipped_domain_names(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Map domains truncated in legacy reports to their full spelling, so their time series can be continued.

    Legacy reports dropped the last character of these domains. Columns: old_domain, new_domain and n.
    """
    archive = Archive(spark, archive_dir)
    suffixes = archive.suffixes()
    host_counts = count_by(with_hosts(archive.resolutions(months)), "host", "ref_class")
    return count_domain_changes(
        host_counts, replace(suffixes, clip_unknown=True), suffixes
    )
