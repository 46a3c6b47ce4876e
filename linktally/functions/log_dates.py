"""Parse server log timestamps independently of the session time zone.

======  ================================
format  example
======  ================================
1       ``Tue Oct 02 12:34:56 EDT 2012``
2       ``2013-09-20 21:26:54.252-0400``
3       ``2014-03-04 04:45:49.375Z``
======  ================================

Trailing text is ignored. Invalid dates and times fail to parse instead of rolling over.
"""

from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktally.functions.reuse import built_once

UTC = "UTC"
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Time zone abbreviations found in server logs and their fixed UTC offsets in hours, grouped by region.
# Ambiguous abbreviations, such as CST and IST, are treated as unparseable rather than guessed.
ZONE_OFFSET_HOURS = {
    **{"UTC": 0, "GMT": 0},
    **{
        "EST": -5,
        "EDT": -4,
        "MST": -7,
        "MDT": -6,
        "PST": -8,
        "PDT": -7,
        "AKST": -9,
        "AKDT": -8,
        "HST": -10,
    },
    **{"WET": 0, "WEST": 1, "BST": 1, "CET": 1, "CEST": 2, "EET": 2, "EEST": 3},
    **{"WAT": 1, "SAST": 2, "EAT": 3},
    **{"PKT": 5, "HKT": 8, "SGT": 8, "JST": 9, "KST": 9},
    **{
        "AWST": 8,
        "ACST": 9.5,
        "ACDT": 10.5,
        "AEST": 10,
        "AEDT": 11,
        "NZST": 12,
        "NZDT": 13,
    },
}
_MONTH_NAMES = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]
_WEEKDAY_NAMES = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]

_ZONE_PATTERN = rf"[+-](?:[01]\d|2[0-3])[0-5]\d|(?i:{'|'.join(ZONE_OFFSET_HOURS)})"
_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TEXT_DATE_PATTERN = (
    rf"^\w\w\w \w\w\w \d\d? {_TIME_PATTERN} ({_ZONE_PATTERN}) {_YEAR_PATTERN}"
)
_NUMERIC_DATE_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d\d?-\d\d? {_TIME_PATTERN}\.\d+(Z|{_ZONE_PATTERN})"
)


def _is_numeric(text: Column) -> Column:
    # Digits and signs sort before letters.
    return text < "A"


@built_once
def zone_text(date_text: str) -> Column:
    """Extract the time zone from a date string, or return an empty string if no supported format matches."""
    text = F.col(date_text)
    numeric = F.regexp_extract(text, _NUMERIC_DATE_PATTERN, 1)
    textual = F.regexp_extract(text, _TEXT_DATE_PATTERN, 1)
    return F.when(_is_numeric(text), numeric).otherwise(textual)


@built_once
def date_words(date_text: str) -> Column:
    """Split a format 1 date into weekday, month, day, time, zone and year. Return null for the other formats."""
    return F.when(~_is_numeric(F.col(date_text)), F.split(F.upper(date_text), " "))


@built_once
def instant(date_text: str, words: str, zone: str) -> Column:
    """Parse a date to a second-precision timestamp using its `date_words` and `zone_text`; null if unparseable."""
    local_seconds = F.unix_timestamp(_parse_local_time(F.col(date_text), F.col(words)))
    return F.when(
        F.col(zone) != "",
        F.timestamp_seconds(local_seconds - _offset_seconds(F.col(zone))),
    )


def _parse_local_time(text: Column, words: Column) -> Column:
    """Parse the local time. A cast is several times faster than a datetime pattern and validates dates as strictly."""
    weekday, month_name, day, time_of_day, _, year = (
        F.get(words, index) for index in range(6)
    )
    month = F.array_position(F.lit(_MONTH_NAMES), month_name).cast("string")
    reordered = F.concat_ws(
        " ", F.concat_ws("-", year.substr(1, 4), month, day), time_of_day
    )
    normalized = F.when(words.isNull(), F.substring_index(text, ".", 1)).when(
        weekday.isin(_WEEKDAY_NAMES), reordered
    )
    return normalized.try_cast("timestamp_ntz")


def _offset_seconds(zone: Column) -> Column:
    signed_hhmm = zone.try_cast("int")
    minutes = signed_hhmm % 100
    numeric_offset = (signed_hhmm - minutes) * (HOUR // 100) + minutes * MINUTE
    seconds = [round(hours * HOUR) for hours in ZONE_OFFSET_HOURS.values()]
    named_offset = F.map_from_arrays(F.lit(list(ZONE_OFFSET_HOURS)), F.lit(seconds))[
        F.upper(zone)
    ]
    return (
        F.when(zone == "Z", 0)
        .when(_is_numeric(zone), numeric_offset)
        .otherwise(named_offset)
    )


@built_once
def date_form(its_instant: str, date_text: str, zone: str) -> Column:
    """Identify a date's format (1 to 3) using its `instant` and `zone_text`; null if unparseable."""
    format_id = (
        F.when(F.col(zone) == "Z", 3)
        .when(_is_numeric(F.col(date_text)), 2)
        .otherwise(1)
    )
    return F.when(F.isnotnull(its_instant), format_id)


@built_once
def calendar_date(its_instant: str, zone: str, local_zone: str) -> Column:
    """Return the calendar date in `local_zone`, given a logged date's `instant` and `zone_text`.

    In format 3, servers appended a hardcoded "Z" to their local time, so those timestamps are not converted.
    """
    if local_zone == UTC:
        return utc_date(its_instant)
    validate_time_zone(local_zone)
    local_timestamp = F.from_utc_timestamp(its_instant, local_zone)
    return utc_date(
        F.when(F.col(zone) == "Z", F.col(its_instant)).otherwise(local_timestamp)
    )


def validate_time_zone(name: str) -> None:
    """Refuse anything but the name of a time zone, such as America/New_York."""
    try:
        ZoneInfo(name)
    except ZoneInfoNotFoundError:
        raise ValueError(f"unknown time zone {name!r}") from None


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))
