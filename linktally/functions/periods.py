"""Start dates and labels for reporting periods."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktally.functions.reuse import built_once

# The date parts in each period's label. Labels are not zero-padded: 2013, 2013-1, 2013-1-5.
_LABEL_PARTS = {
    "year": (F.year,),
    "month": (F.year, F.month),
    "day": (F.year, F.month, F.day),
}
PERIODS = tuple(_LABEL_PARTS)

# Unit and label of the period that spans a run's whole range.
FULL_RANGE = "all"


def validate_period(period: str) -> None:
    """Raise ValueError unless `period` is year, month or day."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")


def period_start(period: str = "month", date: str = "event_date") -> Column:
    """Truncate the date to the first day of its period, aliased as period_start."""
    validate_period(period)
    return (F.col(date) if period == "day" else F.trunc(date, period)).alias(
        "period_start"
    )


@built_once
def period_label(period: str, date: str = "period_start") -> Column:
    """Format the date as a period label, aliased as period."""
    return F.concat_ws(
        "-", *(part(date).cast("string") for part in _LABEL_PARTS[period])
    ).alias("period")


@built_once
def start_of_label(period: str, label: str = "period") -> Column:
    """Parse a period label into its start date, aliased as period_start; null if the label is invalid for `period`."""
    text = F.col(label)
    pattern = r"^\d{1,4}" + r"-\d\d?" * (len(_LABEL_PARTS[period]) - 1) + r"\z"
    zero_padding = F.repeat(F.lit("0"), 4 - F.length(F.substring_index(text, "-", 1)))
    return F.when(
        text.rlike(pattern), F.concat(zero_padding, text).try_cast("date")
    ).alias("period_start")


def explode_month_range(start_month: Column | str, end_month: Column | str) -> Column:
    """Generate a row for the first day of each month between two month start dates, inclusive."""
    return F.explode(F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")))


def explode_periods(periods: Iterable[str], date: str) -> Column:
    """Explode a date into (period_unit, unit_start) rows: one per period and one for the full range."""
    starts = {period: period_start(period, date) for period in periods} | {
        FULL_RANGE: F.lit(None).cast("date")
    }
    structs = [
        F.struct(F.lit(unit).alias("period_unit"), start.alias("unit_start"))
        for unit, start in starts.items()
    ]
    return F.inline(F.array(*structs))


def mixed_period_label() -> Column:
    """Return the label for a row generated by `explode_periods`, aliased as period."""
    labels = (
        F.when(F.col("period_unit") == period, period_label(period, "unit_start"))
        for period in PERIODS
    )
    return F.coalesce(*labels, F.lit(FULL_RANGE)).alias("period")
