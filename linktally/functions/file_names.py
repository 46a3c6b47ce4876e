"""Identify log files by name and extract their month.

A log file name is "access", any character, "log", any character, the month as YYYYMM and an optional suffix,
as in access_log_201403_n1. Servers have used "_", "." and "-" as separators.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktally.functions.reuse import built_once
from linktally.months import MonthRange

_GLOB_PREFIX = "access?log?"

# Longer ranges select most of an archive, so predicate pushdown has little benefit.
_MAX_PUSHDOWN_MONTHS = 14
# An IN list of months is the fastest filter, but an open-ended range is too long to enumerate.
_MAX_LISTED_MONTHS = 240


def has_log_prefix(name: Column) -> Column:
    """Check whether the file name starts with the access log prefix."""
    return name.startswith("access") & (
        name.substr(_GLOB_PREFIX.index("log") + 1, 3) == "log"
    )


def extract_year_month(name: Column) -> Column:
    """Extract the YYYYMM part of a log file name."""
    return name.substr(len(_GLOB_PREFIX) + 1, len("YYYYMM"))


@built_once
def file_month(file_name: str = "file_name") -> Column:
    """Return the first day of the month in a log file name as file_month, or null for any other name."""
    name = F.col(file_name)
    yyyymm = extract_year_month(name)
    is_log_name = has_log_prefix(name) & yyyymm.rlike("[0-9]{4}(0[1-9]|1[0-2])")
    year = yyyymm.substr(1, 4).try_cast("int")
    month = yyyymm.substr(5, 2).try_cast("int")
    return F.when(is_log_name, F.make_date(year, month, F.lit(1))).alias("file_month")


@built_once
def is_selected(*ranges: MonthRange, file_name: str = "file_name") -> Column:
    """Check whether the log file's month is in any of the ranges, with a one-month margin on each side."""
    name = F.col(file_name)
    padded_ranges = [months.with_margin() for months in ranges]
    year_months = sorted(
        {yyyymm for months in padded_ranges for yyyymm in months.stamps()}
    )
    if len(year_months) > _MAX_LISTED_MONTHS:
        month = file_month(file_name)
        return month.isNotNull() & reduce(
            or_, (months.contains(month) for months in padded_ranges)
        )
    predicate = has_log_prefix(name) & extract_year_month(name).isin(year_months)
    if len(year_months) > _MAX_PUSHDOWN_MONTHS:
        return predicate
    # The extra filter is logically redundant, but can be pushed down so that Parquet skips whole row groups.
    return predicate & reduce(or_, map(name.contains, year_months))


def selection_glob(months: MonthRange) -> str:
    """Build a Hadoop glob that matches the same file names as `is_selected`."""
    return _GLOB_PREFIX + "{" + ",".join(months.with_margin().stamps()) + "}*"
