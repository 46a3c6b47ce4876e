"""Operational checks on run requests and log file quality."""

from pyspark.sql import DataFrame, SparkSession

from linktally.jobs.requested_runs import run_requests
from linktally.months import MonthRange
from linktally.operators import log_quality
from linktally.operators.run_requests import validate_requests, check_month_coverage
from linktally.plans import REPORTING_RANGE
from linktally.sinks.scratch import new_scratch_path
from linktally.sources.archive import Archive


def check_run_options(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Validate each run request and return either its first error or its resolved options.

    Columns: run_id, problem (the invalid option, or "range"), first_month, last_month, period_unit, run_tasks
    and ignored_tasks. When problem is set, the columns after it are null.
    """
    return validate_requests(Archive(spark, archive_dir).table("run_options"))


def run_requested_reports(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every valid request with its own range, period and tasks, and return the lines written.

    Each request writes to the folder `run-<run_id>`; rejected requests go to the `refused` table. Columns:
    run_id, folder and line.
    """
    archive = Archive(spark, archive_dir)
    output_dir = output_dir or new_scratch_path(spark, "requested-runs")
    return run_requests(
        archive.table("run_options"), archive.lines(), archive.suffixes(), output_dir
    )


def log_month_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check the months each valid request reads, flagging those with no log files or only blank ones.

    Columns: run_id, file_month, n_files, n_blank_files, n_lines and coverage (missing, blank or ok).
    """
    archive = Archive(spark, archive_dir)
    validated_requests = validate_requests(archive.table("run_options"))
    return check_month_coverage(
        validated_requests, archive.table("log_files"), archive.lines()
    )


def select_log_files(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """List the files in the log folder, flagging those that a run over the range would read.

    Columns: file_name, file_month (null unless the name is a valid log file name), selected and margin (true for
    files read only because their month is adjacent to the range).
    """
    return log_quality.classify_log_files(
        Archive(spark, archive_dir).table("log_files"), months
    )


def line_accounting(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Count each file's lines by outcome: skipped, rejected, out of range or accepted.

    Columns: file_name, n_lines, and its breakdown into n_unselected, n_no_match, n_bad_date, n_out_of_range and
    n_resolutions.
    """
    return log_quality.count_line_outcomes(Archive(spark, archive_dir).lines(), months)


def strict_date_gate(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Check which single-month runs of the report job would fail in strict mode, and on which line.

    A run also reads the adjacent months' files, so one bad line can fail up to three runs. Columns: run_month,
    n_bad_dates, first_bad_line_id, first_bad_date_text and passes.
    """
    return log_quality.check_strict_runs(Archive(spark, archive_dir).lines(), months)


def month_spillover(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count lines logged in another month's file and check whether the one-month margin covers them.

    Columns: file_month, event_month, months_late (negative if early), n and missed (true if a run for the event
    month alone would not read the file).
    """
    return log_quality.count_month_spillover(Archive(spark, archive_dir).lines())


def month_completeness(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Compute each month's data completeness by arrival date, to show how long to wait before publishing.

    Columns: period_start, arrived_on, days_after (days since month end), n and share_arrived (cumulative).
    """
    archive = Archive(spark, archive_dir)
    return log_quality.compute_completeness(
        archive.lines(), archive.table("log_files"), months
    )


def overlapping_log_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find files with overlapping lines, such as backup copies, that would be double-counted.

    Returns one row per pair with a shared line. Columns: file_a, file_b, n_a and n_b (distinct well-formed lines
    in each), n_shared and containment (the fraction of the smaller file that is shared).
    """
    return log_quality.find_overlapping_files(Archive(spark, archive_dir).lines())


def counts_without_repeats(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Compute monthly domain counts, deduplicating lines that were logged or delivered more than once.

    Lines with identical text are treated as the same request. Columns: domain, period_start, n, n_requests and
    n_repeats.
    """
    return log_quality.count_duplicate_requests(
        Archive(spark, archive_dir).referrals(months)
    )


def local_zone_daily_counts(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    zone: str = "America/New_York",
) -> DataFrame:
    """Count resolutions by status class and local date in the given time zone.

    The range applies to local dates. Columns: local_date, status_class, n and n_shifted (resolutions whose UTC
    date differs from the local date).
    """
    return log_quality.count_by_local_day(
        Archive(spark, archive_dir).lines(), months, zone
    )
