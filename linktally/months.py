"""The inclusive range of calendar months that a run covers."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.functions.periods import explode_month_range
from linktally.functions.reuse import built_once

# Month format in run options: 2013-01 or 2013-1. Anything after a second hyphen is ignored.
MONTH_PATTERN = r"([0-9]{4})-(0?[1-9]|1[0-2])(?s:-.*)?"

_LAST_WRITABLE_MONTH = 9999 * 12 + 11


def _parse_month_number(text: str) -> int:
    match = re.fullmatch(MONTH_PATTERN, text or "")
    if match is None:
        raise ValueError(f"{text!r} is not a month such as 2013-01")
    return int(match[1]) * 12 + int(match[2]) - 1


@built_once
def _first_day(month_number: int) -> Column:
    year, month = divmod(month_number, 12)
    return F.make_date(F.lit(year), F.lit(month + 1), F.lit(1))


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from `first` to `last`, each encoded as `year * 12 + (month - 1)`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError("the start month lies after the end month")

    def __str__(self) -> str:
        return " to ".join(
            f"{number // 12:04d}-{number % 12 + 1:02d}"
            for number in (self.first, self.last)
        )

    @classmethod
    def parse(cls, start: str, end: str) -> "MonthRange":
        """Parse a range from two month strings such as 2013-01."""
        return cls(_parse_month_number(start), _parse_month_number(end))

    def with_margin(self) -> "MonthRange":
        """Return the range padded by one month on each side, for selecting input files.

        Servers in different time zones rotate their monthly files at different times, so a month's
        first and last lines may be in the files of adjacent months.
        """
        return MonthRange(
            max(self.first - 1, 0), min(self.last + 1, _LAST_WRITABLE_MONTH)
        )

    def stamps(self) -> list[str]:
        """Return each month in the YYYYMM format used in file names."""
        return [
            f"{number // 12:04d}{number % 12 + 1:02d}"
            for number in range(self.first, self.last + 1)
        ]

    def start_dates(self) -> tuple[date, date]:
        """Return the start dates of the first and last months."""
        return date(self.first // 12, self.first % 12 + 1, 1), date(
            self.last // 12, self.last % 12 + 1, 1
        )

    def first_day(self) -> Column:
        """Return the start date of the range."""
        return _first_day(self.first)

    def last_month(self) -> Column:
        """Return the start date of the last month in the range."""
        return _first_day(self.last)

    def contains(self, date_col: Column | str) -> Column:
        """Check whether the date is within the range."""
        return F.to_date(date_col).between(
            self.first_day(), F.last_day(self.last_month())
        )

    def every_month(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return one row per month, containing its start date."""
        return spark.range(1, numPartitions=1).select(
            explode_month_range(self.first_day(), self.last_month()).alias(col_name)
        )

    def every_day(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return one row per calendar day."""
        return spark.tvf.explode(
            F.sequence(self.first_day(), F.last_day(self.last_month()))
        ).toDF(col_name)
