"""Forecast one month of daily referrals for each site with enough history.

A forecast is the site's level times a weekday factor. The level is its exponentially weighted daily
mean. The weekday factors are pooled over all sites, since most have too few referrals to estimate their own.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.functions.referrers import is_web
from linktally.months import MonthRange
from linktally.operators.counts import count_by, sum_by
from linktally.sinks.scratch import checkpoint_dataframe

MIN_HISTORY = 100
HALF_LIFE_DAYS = 90


def forecast_last_month(
    referrals: DataFrame,
    months: MonthRange,
    min_history: int = MIN_HISTORY,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast the last month of the range from the preceding months.

    Returns `domain`, `event_date`, `actual`, `forecast` and `last_week` for every site with more than `min_history`
    earlier referrals. `last_week` is the count on the same weekday in the week before the forecast month.
    """
    first_day, cutoff = months.start_dates()
    daily_counts = checkpoint_dataframe(
        count_by(referrals.filter(is_web()), "domain", "event_date")
    )
    age_days = F.date_diff(months.last_month(), "event_date")
    history = daily_counts.filter(age_days > 0)

    history_dates = [
        first_day + timedelta(offset) for offset in range((cutoff - first_day).days)
    ]
    weekday_factors = _compute_weekday_means(history, history_dates)
    decay = 0.5 ** (1 / half_life_days)
    exposure = sum(
        decay ** (cutoff - day).days * weekday_factors[day.weekday()]
        for day in history_dates
    )
    level = F.sum(F.col("n") * F.pow(decay, age_days)) / (exposure or 1)

    weekday = F.weekday("event_date").alias("weekday")
    actuals = daily_counts.filter(age_days <= 0).withColumnRenamed("n", "actual")
    last_week = history.filter(age_days <= 7).select(
        "domain", weekday, F.col("n").alias("last_week")
    )
    return (
        history.groupBy("domain")
        .agg(F.sum("n").alias("n"), level.alias("level"))
        .filter(F.col("n") > min_history)
        .withColumn(
            "event_date",
            F.explode(F.sequence(months.last_month(), F.last_day(months.last_month()))),
        )
        .withColumn("weekday", weekday)
        .withColumn(
            "forecast", F.col("level") * F.get(F.lit(weekday_factors), "weekday")
        )
        .join(actuals, ["domain", "event_date"], "left")
        .join(last_week, ["domain", "weekday"], "left")
        .select("domain", "event_date", "actual", "forecast", "last_week")
        .fillna(0)
    )


def _compute_weekday_means(history: DataFrame, dates: list[date]) -> list[float]:
    """Return the mean daily referral total across all sites for each weekday, starting with Monday."""
    totals = dict(sum_by(history, F.weekday("event_date")).collect())
    occurrences = Counter(day.weekday() for day in dates)
    return [
        totals.get(weekday, 0) / max(occurrences[weekday], 1) for weekday in range(7)
    ]


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of squared errors for the model, a zero baseline and a seasonal naive (last week) baseline."""
    predictions = {
        "model": F.col("forecast"),
        "zero": F.lit(0),
        "last_week": F.col("last_week"),
    }
    errors = (
        F.sum((F.col("actual") - prediction) ** 2).alias(method)
        for method, prediction in predictions.items()
    )
    return forecasts.agg(*errors).unpivot(
        [], list(predictions), "method", "squared_error"
    )
