"""Data quality checks for log files: file selection, parse outcomes, duplicates and completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.functions.file_names import file_month, is_selected
from linktally.functions.log_dates import utc_date
from linktally.functions.log_fields import line_digest
from linktally.functions.periods import explode_month_range, period_start
from linktally.functions.statuses import status_class
from linktally.months import MonthRange
from linktally.operators.counts import count_by, sum_by
from linktally.operators.parsing import (
    BAD_DATE,
    NO_MATCH,
    parse_lines,
    parse_selected_files,
    resolutions,
    parse_well_formed_lines,
)
from linktally.sinks.scratch import checkpoint_dataframe


def classify_log_files(listing: DataFrame, months: MonthRange) -> DataFrame:
    """Return each listed file's month, whether a run selects it, and whether it is in the margin around the range."""
    files = listing.select(
        "file_name", file_month(), is_selected(months).alias("selected")
    )
    return files.withColumn(
        "margin", F.col("selected") & ~months.contains("file_month")
    )


def count_line_outcomes(lines: DataFrame, months: MonthRange) -> DataFrame:
    """Count skipped, rejected, out-of-range and accepted lines per file. Skipped lines are not parsed."""
    selected = F.col("selected")
    reason = F.col("reason")
    in_range = months.contains("event_date")
    return (
        lines.withColumn("selected", is_selected(months))
        .withColumn("raw_line", F.when(selected, F.col("raw_line")))
        .transform(parse_lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~selected).alias("n_unselected"),
            F.count_if(selected & (reason == NO_MATCH)).alias("n_no_match"),
            F.count_if(reason == BAD_DATE).alias("n_bad_date"),
            F.count_if(~in_range).alias("n_out_of_range"),
            F.count_if(in_range).alias("n_resolutions"),
        )
    )


def check_strict_runs(lines: DataFrame, months: MonthRange) -> DataFrame:
    """Report whether a strict run of each month alone would pass, and its first failing line."""
    affected_run_months = explode_month_range(
        F.add_months(file_month(), -1), F.add_months(file_month(), 1)
    )
    failures = (
        parse_selected_files(lines, months)
        .filter(F.col("reason") == BAD_DATE)
        .withColumn("run_month", affected_run_months)
        .groupBy("run_month")
        .agg(
            F.count("*").alias("n_bad_dates"),
            F.min("line_id").alias("first_bad_line_id"),
            F.min_by("date_text", "line_id").alias("first_bad_date_text"),
        )
    )
    return (
        months.every_month(lines.sparkSession, "run_month")
        .join(failures, "run_month", "left")
        .fillna(0, "n_bad_dates")
        .withColumn("passes", F.col("n_bad_dates") == 0)
    )


def count_month_spillover(lines: DataFrame) -> DataFrame:
    """Count lines per file month and event month; `missed` flags those outside the one-month margin."""
    log_lines = lines.withColumn("file_month", file_month()).filter(
        F.isnotnull("file_month")
    )
    dated_lines = parse_lines(log_lines).filter(F.isnotnull("event_date"))
    months_late = F.months_between("file_month", "event_month").cast("int")
    return count_by(
        dated_lines, "file_month", period_start().alias("event_month")
    ).select(
        "file_month",
        "event_month",
        months_late.alias("months_late"),
        "n",
        (F.abs(months_late) > 1).alias("missed"),
    )


def count_by_local_day(lines: DataFrame, months: MonthRange, zone: str) -> DataFrame:
    """Count resolutions per local date in `zone` and status class, and how many fall on a different UTC date."""
    is_shifted = F.col("event_date") != utc_date("event_time")
    return (
        resolutions(lines, months, zone)
        .groupBy(F.col("event_date").alias("local_date"), status_class())
        .agg(F.count("*").alias("n"), F.count_if(is_shifted).alias("n_shifted"))
    )


def count_duplicate_requests(referrals: DataFrame) -> DataFrame:
    """Count total referrals, distinct requests and duplicates per domain and month."""
    return (
        count_by(referrals, "domain", period_start(), line_digest())
        .groupBy("domain", "period_start")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_requests"))
        .withColumn("n_repeats", F.col("n") - F.col("n_requests"))
    )


def find_overlapping_files(lines: DataFrame) -> DataFrame:
    """Find file pairs with well-formed lines in common, and the fraction of the smaller file that overlaps.

    To avoid a self-join on lines, they are first counted by the exact set of files containing them. Only
    those few distinct sets, each no larger than the directory listing, are exploded into file pairs,
    one file at a time.
    """
    file_sets = (
        parse_well_formed_lines(lines)
        .groupBy(line_digest())
        .agg(F.sort_array(F.collect_set("file_name")).alias("files"))
    )
    set_members = checkpoint_dataframe(count_by(file_sets, "files")).select(
        F.posexplode("files").alias("index", "file_a"), "*"
    )
    line_counts = sum_by(set_members, "file_a")
    later_files = F.slice("files", F.col("index") + 2, F.size("files"))
    return (
        set_members.select("file_a", later_files.alias("later_files"), "n")
        .repartition("file_a")
        .withColumn("file_b", F.explode("later_files"))
        .groupBy("file_a", "file_b")
        .agg(F.sum("n").alias("n_shared"))
        .join(line_counts.toDF("file_a", "n_a"), "file_a")
        .join(line_counts.toDF("file_b", "n_b"), "file_b")
        .select("file_a", "file_b", "n_a", "n_b", "n_shared")
        .withColumn("containment", F.col("n_shared") / F.least("n_a", "n_b"))
    )


def compute_completeness(
    lines: DataFrame, listing: DataFrame, months: MonthRange
) -> DataFrame:
    """Count resolutions per month and arrival date, with the cumulative share of the month's total.

    days_after is measured from the last day of the month. Lines from files missing from the listing are excluded.
    """
    arrivals = listing.select("file_name", F.to_date("arrived_at").alias("arrived_on"))
    file_counts = count_by(resolutions(lines, months), "file_name", period_start())
    month_window = Window.partitionBy("period_start")
    return sum_by(
        file_counts.join(arrivals, "file_name"), "period_start", "arrived_on"
    ).select(
        "period_start",
        "arrived_on",
        F.date_diff("arrived_on", F.last_day("period_start")).alias("days_after"),
        "n",
        (
            F.sum("n").over(month_window.orderBy("arrived_on"))
            / F.sum("n").over(month_window)
        ).alias("share_arrived"),
    )
