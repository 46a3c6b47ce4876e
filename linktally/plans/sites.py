"""Analyses of the referring sites."""

from pyspark.sql import DataFrame, SparkSession

from linktally.functions.periods import period_start
from linktally.months import MonthRange
from linktally.operators import sites, trends
from linktally.plans import REPORTING_RANGE
from linktally.sources.archive import Archive


def referrer_class_share(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Compute monthly traffic share by referrer kind: web, none, local file, IP address or malformed.

    Returns five rows for each month with traffic. Columns: period_start, kind, n and share.
    """
    return sites.compute_kind_shares(
        Archive(spark, archive_dir).host_sightings(months, period_start())
    )


def referrer_drilldown(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Build a yearly drilldown from domain name to domain to host, with each row's share of its parent.

    Web referrals only. Columns: event_year, depth (1 to 3), domain_name, domain, full_domain, n and share.
    Levels below a row's depth are empty.
    """
    return sites.build_drilldown(
        Archive(spark, archive_dir).host_sightings(months, period_start())
    )


def unknown_suffix_report(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Find host suffixes missing from the suffix list, to show when it needs updating.

    Columns: ending, n, n_hosts, first_seen, last_seen and top_host (the host with the most referrals).
    """
    return sites.find_unknown_suffixes(
        Archive(spark, archive_dir).host_sightings(months)
    )


def domain_counts_all_periods(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Count referrals and distinct DOIs per domain by day, month, year and whole range.

    Columns: domain, period_unit (day, month, year or all), period, n and n_dois. Unlike n, n_dois is not
    additive across periods.
    """
    return sites.count_for_all_periods(Archive(spark, archive_dir).referrals(months))


def doi_prefix_domain_by_month(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Count referrals by DOI prefix (which identifies the publisher), domain and month.

    Columns: prefix (e.g. 10.5555, or "invalid"), domain, period_start, n and n_dois.
    """
    return sites.count_by_doi_prefix(Archive(spark, archive_dir).referrals(months))


def broken_link_sources(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Find domains that link to nonexistent DOIs, so their owners can be notified.

    Columns: domain, n, n_not_found, rate, n_bad_dois and worst_doi (the domain's most frequent not-found DOI).
    """
    return sites.find_broken_links(Archive(spark, archive_dir).referrals(months))


def top_domain_rank_moves(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Compute month-over-month rank changes for each month's top 100 domains.

    Web referrals only. Columns: period_start, domain, n, place, previous_place (null if it had no referrals),
    places_gained and is_entrant (true if the domain was not in the previous month's top 100).
    """
    return trends.compute_rank_changes(
        Archive(spark, archive_dir).host_sightings(months, period_start())
    )


def domain_monthly_series(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Build a gap-filled monthly series per domain for charts, with change, prior-year value and running total.

    Each series runs from the domain's first month to the end of the range. Columns: domain, period_start, n,
    n_change, n_year_before and n_to_date.
    """
    return trends.build_monthly_series(
        Archive(spark, archive_dir).host_sightings(months, period_start()), months
    )


def domain_turnover(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Count new, retained, reactivated and churned referring domains per month.

    Returns one row per month in the range. Columns: period_start, n_active, its breakdown into n_new, n_kept and
    n_back, and n_lost (churned since the previous month).
    """
    return trends.compute_churn(
        Archive(spark, archive_dir).host_sightings(months, period_start()), months
    )
