"""Analyses of DOI usage and client activity."""

from pyspark.sql import DataFrame, SparkSession

from linktally.months import MonthRange
from linktally.operators import clients, doi_usage, trends
from linktally.plans import REPORTING_RANGE
from linktally.sinks.scratch import (
    materialized,
    new_scratch_path,
    materialize_to_parquet,
)
from linktally.sources.archive import Archive


def top_dois_by_month(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Return the top 100 DOIs per month by resolution count.

    Columns: period_start, place, doi, n, n_clients and share (of the month's total resolutions).
    """
    return doi_usage.rank_top_dois(Archive(spark, archive_dir).resolutions(months))


def doi_referral_profile(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Build one lookup record per DOI with its total usage, first and last use, domain count and top referrers.

    Columns: doi, n, first_seen, last_seen, n_web (web referrals), n_domains and top_domains (the top three
    domains with their counts).
    """
    return doi_usage.build_referral_profiles(
        Archive(spark, archive_dir).referrals(months)
    )


def doi_traffic_spikes(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Detect daily traffic spikes per DOI and identify the top referring domain for each.

    A spike has at least 20 requests and ten times the daily mean of the preceding 28 days. Columns: doi,
    event_date, n, n_before (requests in those 28 days), top_domain and its count n_top.
    """
    return doi_usage.detect_traffic_spikes(
        Archive(spark, archive_dir).referrals(months), months
    )


def doi_spelling_variants(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Find DOIs logged under multiple spellings and return their combined counts.

    Spellings may differ in case, surrounding spaces, a "doi:" prefix and encoded slashes. Columns: normal_doi,
    n_spellings, n, top_spelling and its count n_top.
    """
    return doi_usage.find_spelling_variants(
        Archive(spark, archive_dir).resolutions(months)
    )


def never_resolved_dois(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Find requested DOIs that never resolved and suggest the valid DOI that was probably intended.

    Columns: doi, n, n_clients, first_seen, last_seen and likely_doi (null unless stripping trailing
    punctuation gives a DOI that did resolve).
    """
    return doi_usage.find_never_resolved(
        Archive(spark, archive_dir).resolutions(months)
    )


def not_found_rate_by_day(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Compute the daily and seven-day rolling share of requests for nonexistent DOIs.

    Returns one row per day in the range. Columns: event_date, n, n_not_found, rate and rate_week. A rate is null
    when its period has no requests.
    """
    return trends.compute_not_found_rates(
        Archive(spark, archive_dir).resolutions(months), months
    )


def client_visits(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Sessionize each client's requests into visits, attributing each visit to its entry domain.

    A visit ends after more than 30 minutes of inactivity. Columns: client, started_at, ended_at, n, n_dois and
    entry_domain.
    """
    return clients.sessionize_visits(Archive(spark, archive_dir).referrals(months))


def counts_without_robots(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
    per_minute: int = clients.ROBOT_REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Split monthly DOI counts into human and robot traffic, writing the flagged client-days to `robot_days`.

    A client that exceeds `per_minute` requests in a minute is treated as a robot for that whole UTC day.
    Columns: doi, period_start, n_human and n_robot.
    """
    resolutions = Archive(spark, archive_dir).resolutions(months)
    requests = materialized(
        resolutions.select("client", "event_time", "event_date", "doi")
    )
    output_dir = output_dir or new_scratch_path(spark, "robots")
    robot_days = materialize_to_parquet(
        clients.find_robot_days(requests, per_minute), f"{output_dir}/robot_days"
    )
    return clients.count_with_robot_split(requests, robot_days)
