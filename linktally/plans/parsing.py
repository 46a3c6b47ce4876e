"""Plans for the individual parsing stages and the tables they populate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.jobs.line_tables import quarantine, store_resolutions
from linktally.months import MonthRange
from linktally.operators import parsing, suffixes
from linktally.operators.counts import count_by
from linktally.plans import REPORTING_RANGE
from linktally.sinks.scratch import new_scratch_path
from linktally.sources.archive import Archive
from linktally.sources.text_files import read_rule_file


def split_log_fields(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the five relevant fields from every well-formed (nine-field) log line.

    Columns: line_id, client, date_text, doi, status and referrer. Quotes are stripped, but values are otherwise
    unchanged. Lines are not filtered by file or date.
    """
    fields = parsing.parse_well_formed_lines(Archive(spark, archive_dir).lines())
    return fields.select("line_id", "client", "date_text", "doi", "status", "referrer")


def parse_log_dates(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the date format, UTC timestamp and UTC date of every well-formed line, or nulls if unparseable.

    Columns: line_id, date_form (see `linktally.functions.log_dates`), event_time and event_date.
    """
    parsed_lines = parsing.with_event_time(
        parsing.parse_well_formed_lines(Archive(spark, archive_dir).lines())
    )
    return parsed_lines.select("line_id", "date_form", "event_time", "event_date")


def referrer_hosts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each distinct referrer with its class, host and line count.

    Columns: referrer, ref_class (url, no-reffer, local-file or malformed), host and n. Only the url class has a
    host, which may be empty (e.g. for mailto).
    """
    referrers = count_by(
        parsing.parse_well_formed_lines(Archive(spark, archive_dir).lines()), "referrer"
    )
    return parsing.with_hosts(referrers).select("referrer", "ref_class", "host", "n")


def suffix_set(
    spark: SparkSession, archive_dir: str, rule_file: str | None = None
) -> DataFrame:
    """Build the suffix set used to match hosts, from the archive's rules or from a text file.

    The rule a.b.c expands to the suffixes c, b.c and a.b.c. Columns: suffix, n_labels and is_rule (false if the
    suffix only occurs as part of a longer rule).
    """
    rule_lines = (
        read_rule_file(spark, rule_file)
        if rule_file
        else Archive(spark, archive_dir).table("suffix_rules")
    )
    return suffixes.build_suffix_set(suffixes.parse_rules(rule_lines))


def split_hosts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split each distinct referring host into subdomain, domain name and public suffix.

    Columns: host, kind (web, ip-address or malformed), subdomain, domain_name, etld, and the report grouping
    keys domain and full_domain.
    """
    archive = Archive(spark, archive_dir)
    return (
        archive.suffixes()
        .split(parsing.distinct_hosts(archive.lines()))
        .select("host", *suffixes.SITE_COLUMNS)
    )


def wildcard_suffix_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find hosts whose domain would change if wildcard and exception rules were applied.

    Columns: host, domain (current value) and strict_domain (null if the host would itself be a suffix).
    """
    archive = Archive(spark, archive_dir)
    suffix_list = archive.suffixes()
    parsed_hosts = suffix_list.split(parsing.distinct_hosts(archive.lines()))
    return suffix_list.strict_domains(parsed_hosts).filter(
        ~F.equal_null("strict_domain", "domain")
    )


def resolution_table(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the range's resolutions to a typed table partitioned by month, and read the table back.

    One row per resolution: line_id, event_time, event_date, client, doi, status, and the referrer columns from
    `split_hosts`. Rerunning with the same `output_dir` overwrites only the partitions in the range.
    """
    archive = Archive(spark, archive_dir)
    path = output_dir or new_scratch_path(spark, "resolutions")
    return store_resolutions(
        archive.resolutions(months), archive.suffixes(), months, path
    )


def quarantine_bad_lines(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write unparseable lines from the range's files to a quarantine table by reason, and read it back.

    Columns: line_id, file_name, reason (no_match if the line does not have nine fields, otherwise bad_date) and
    raw_line. Rerunning with the same `output_dir` appends only lines that are not already quarantined.
    """
    rejected_lines = parsing.filter_rejected(
        parsing.parse_selected_files(Archive(spark, archive_dir).lines(), months)
    )
    return quarantine(
        rejected_lines, output_dir or new_scratch_path(spark, "quarantine")
    )
