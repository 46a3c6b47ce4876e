"""Plans for the standard reports. Each writes a JSON Lines folder and returns the rows read back from it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.jobs.line_tables import open_resolution_table, store_resolutions
from linktally.jobs.table_reports import publish_from_table
from linktally.months import MonthRange
from linktally.operators.counts import count_by
from linktally.operators.ranking import TOP_LIMIT, TOP_THRESHOLD
from linktally.plans import REPORTING_RANGE
from linktally.reports import (
    LIST_TASK,
    TASKS,
    PeriodCounts,
    RangeTotals,
    Report,
    TopDomains,
    requires_suffix_list,
    get_reports_for_tasks,
    summarize,
)
from linktally.session import map_concurrently
from linktally.sinks.report_folders import ReportFolders
from linktally.sinks.scratch import checkpoint_dataframe, new_scratch_path
from linktally.sources.archive import Archive


def _summary(archive: Archive, reports: list[Report], months: MonthRange) -> DataFrame:
    return summarize(
        archive.resolutions(months),
        reports,
        archive.suffixes() if requires_suffix_list(reports) else None,
    )


def _publish(
    archive: Archive, report: Report, months: MonthRange, output_dir: str | None
) -> DataFrame:
    folders = ReportFolders(
        archive.spark, output_dir or new_scratch_path(archive.spark, "reports")
    )
    folders.write(report, report.compute(_summary(archive, [report], months)))
    return folders.read(report)


def status_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Count resolutions by status class and period; class 400 means the requested DOI does not exist.

    Writes the folder `status-<period>`. Columns: status_class, period (label), period_start and n.
    """
    return _publish(
        Archive(spark, archive_dir), PeriodCounts("status", period), months, output_dir
    )


def full_domain_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Count referrals by host (e.g. www.example.org) and period.

    Writes the folder `fullDomain-<period>`. Columns: full_domain, period (label), period_start and n.
    """
    return _publish(
        Archive(spark, archive_dir),
        PeriodCounts("fullDomain", period),
        months,
        output_dir,
    )


def domain_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Count referrals by registered domain (e.g. example.org) and period.

    Writes the folder `domain-<period>`. Columns: domain, period (label), period_start and n.
    """
    return _publish(
        Archive(spark, archive_dir), PeriodCounts("domain", period), months, output_dir
    )


def domain_name_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Count referrals by domain name (without suffix) and period, combining a site's country variants.

    Writes the folder `domainName-<period>`. Columns: domain_name, period (label), period_start and n.
    """
    return _publish(
        Archive(spark, archive_dir),
        PeriodCounts("domainName", period),
        months,
        output_dir,
    )


def doi_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Count resolutions by DOI (as logged) and period.

    Writes the folder `doi-<period>`. Columns: doi, period (label), period_start and n.
    """
    return _publish(
        Archive(spark, archive_dir), PeriodCounts("doi", period), months, output_dir
    )


def doi_domain_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Count referrals by DOI, registered domain and period.

    Writes the folder `doiDomain-<period>`. Columns: doi, domain, period (label), period_start and n.
    """
    return _publish(
        Archive(spark, archive_dir),
        PeriodCounts("doiDomain", period),
        months,
        output_dir,
    )


def top_domains_by_month(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
    threshold: int = TOP_THRESHOLD,
    limit: int = TOP_LIMIT,
) -> DataFrame:
    """Return the top domains per period among those with more than `threshold` referrals.

    Writes the folder `topDomains-<period>`. Columns: period, period_start and top_domains, an array of at most
    `limit` (domain, n) entries sorted by n descending. The array is empty if no domain exceeds the threshold.
    """
    return _publish(
        Archive(spark, archive_dir),
        TopDomains(period, threshold, limit),
        months,
        output_dir,
    )


def full_domain_totals(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Referrals per host over the whole range.

    Writes the folder `fullDomainCount`. Columns: full_domain and n.
    """
    return _publish(
        Archive(spark, archive_dir), RangeTotals("fullDomain"), months, output_dir
    )


def domain_totals(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Referrals per registered domain over the whole range.

    Writes the folder `domainCount`. Columns: domain and n.
    """
    return _publish(
        Archive(spark, archive_dir), RangeTotals("domain"), months, output_dir
    )


def domain_name_totals(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Referrals per bare name over the whole range.

    Writes the folder `domainNameCount`. Columns: domain_name and n.
    """
    return _publish(
        Archive(spark, archive_dir), RangeTotals("domainName"), months, output_dir
    )


def doi_totals(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Resolutions per DOI over the whole range.

    Writes the folder `doiCount`. Columns: doi and n.
    """
    return _publish(Archive(spark, archive_dir), RangeTotals("doi"), months, output_dir)


def doi_domain_totals(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Referrals per DOI and registered domain over the whole range.

    Writes the folder `doiDomainCount`. Columns: doi, domain and n.
    """
    return _publish(
        Archive(spark, archive_dir), RangeTotals("doiDomain"), months, output_dir
    )


def domain_lists(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the three lookup lists: domain names, domain to domain name, and host to domain name.

    Writes the folders `domainList`, `domainNameList` and `fullDomainList`. Columns: list_name, entry and
    domain_name.
    """
    reports = get_reports_for_tasks([LIST_TASK])
    hosts = checkpoint_dataframe(_summary(Archive(spark, archive_dir), reports, months))
    folders = ReportFolders(spark, output_dir or new_scratch_path(spark, "reports"))

    def publish(report: Report) -> DataFrame:
        folders.write(report, report.compute(hosts))
        entry = F.col(report.keys[0]).alias("entry")
        return folders.read(report).select(
            F.lit(report.folder).alias("list_name"), entry, "domain_name"
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, publish, reports))


def identical_record_counts(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Count identical records, producing the smallest aggregate from which every report can be rebuilt.

    Columns: event_date, doi, subdomain, domain_name, etld, status (full value, as logged) and n.
    """
    referrals = Archive(spark, archive_dir).referrals(months)
    return count_by(
        referrals, "event_date", "doi", "subdomain", "domain_name", "etld", "status"
    )


def reports_from_resolution_table(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    period: str = "month",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `resolutions` table, publish all reports from that table alone, and return their lines.

    Columns: folder and line (JSON text).
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")
    table_path = f"{output_dir}/resolutions"
    archive = Archive(spark, archive_dir)
    store_resolutions(
        archive.resolutions(months), archive.suffixes(), months, table_path
    )
    reports = get_reports_for_tasks(TASKS, period)
    folders = ReportFolders(spark, output_dir)
    publish_from_table(
        open_resolution_table(spark, table_path), months, reports, folders
    )
    return folders.lines(reports)
