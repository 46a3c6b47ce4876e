"""Traffic trends over time.

`monthly_hosts` holds monthly host occurrences; see `SuffixList.host_sightings`. Windows run over aggregated
counts, so window partition size is bounded by the number of calendar periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.functions.periods import explode_month_range
from linktally.functions.referrers import is_web
from linktally.functions.statuses import is_not_found
from linktally.months import MonthRange
from linktally.operators.counts import sum_by, sum_if
from linktally.operators.ranking import TOP_LIMIT, with_ranks
from linktally.sinks.scratch import checkpoint_dataframe

_TREND_DAYS = 7


def compute_rank_changes(monthly_hosts: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return each month's top sites with their previous month's rank, even if it was outside `limit`."""
    counts = checkpoint_dataframe(
        sum_by(monthly_hosts.filter(is_web()), "period_start", "domain")
    )
    ranks = with_ranks(counts, "period_start", "domain")
    previous_month_ranks = ranks.select(
        F.add_months("period_start", 1).alias("period_start"),
        "domain",
        F.col("place").alias("previous_place"),
    )
    previous_rank = F.col("previous_place")
    return (
        ranks.filter(F.col("place") <= limit)
        .join(previous_month_ranks, ["period_start", "domain"], "left")
        .withColumns(
            {
                "places_gained": previous_rank - F.col("place"),
                "is_entrant": previous_rank.isNull() | (previous_rank > limit),
            }
        )
    )


def build_monthly_series(monthly_hosts: DataFrame, months: MonthRange) -> DataFrame:
    """Build a zero-filled monthly time series for each domain, from its first month to the end of the range."""
    domain_window = Window.partitionBy("domain").orderBy("period_start")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("period_start").over(domain_window), -1),
        months.last_month(),
    )
    n_or_zero = F.when(F.col("month") == F.col("period_start"), F.col("n")).otherwise(0)
    trend_columns = {
        "n_change": F.col("n") - F.lag("n").over(domain_window),
        "n_year_before": F.lag("n", 12).over(domain_window),
        "n_to_date": F.sum("n").over(domain_window),
    }
    return (
        sum_by(monthly_hosts, "domain", "period_start")
        .withColumn("quiet_until", fill_end_month)
        .withColumn("month", explode_month_range("period_start", "quiet_until"))
        .select("domain", F.col("month").alias("period_start"), n_or_zero.alias("n"))
        .withColumns(trend_columns)
    )


def compute_churn(monthly_hosts: DataFrame, months: MonthRange) -> DataFrame:
    """Count active, new, retained, reactivated and churned sites per month."""
    previous_month = F.lag("period_start").over(
        Window.partitionBy("domain").orderBy("period_start")
    )
    gap = F.col("gap")
    activity_counts = (
        monthly_hosts.filter(is_web())
        .select("domain", "period_start")
        .distinct()
        .withColumn("gap", F.months_between("period_start", previous_month))
        .groupBy("period_start")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(gap.isNull()).alias("n_new"),
            F.count_if(gap == 1).alias("n_kept"),
            F.count_if(gap > 1).alias("n_back"),
        )
    )
    monthly_totals_window = Window.orderBy("period_start")
    return (
        months.every_month(monthly_hosts.sparkSession, "period_start")
        .join(activity_counts, "period_start", "left")
        .fillna(0)
        .withColumn(
            "n_lost",
            F.lag("n_active", 1, 0).over(monthly_totals_window) - F.col("n_kept"),
        )
    )


def compute_not_found_rates(resolutions: DataFrame, months: MonthRange) -> DataFrame:
    """Compute the daily and rolling seven-day rates of requests for nonexistent DOIs.

    Each day's counts are replicated to the next six days, so a single aggregation yields both rates.
    """
    is_same_day = F.col("days_ago") == 0
    rates = (
        resolutions.groupBy("event_date")
        .agg(F.count("*").alias("n"), F.count_if(is_not_found()).alias("n_not_found"))
        .withColumn("days_ago", F.explode(F.lit(list(range(_TREND_DAYS)))))
        .withColumn("event_date", F.date_add("event_date", "days_ago"))
        .groupBy("event_date")
        .agg(
            sum_if(is_same_day).alias("n"),
            sum_if(is_same_day, "n_not_found").alias("n_not_found"),
            (F.sum("n_not_found") / F.sum("n")).alias("rate_week"),
        )
    )
    return (
        months.every_day(resolutions.sparkSession, "event_date")
        .join(rates, "event_date", "left")
        .fillna(0, ["n", "n_not_found"])
        .select(
            "event_date",
            "n",
            "n_not_found",
            F.try_divide("n_not_found", "n").alias("rate"),
            "rate_week",
        )
    )
