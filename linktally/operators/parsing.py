"""Parse raw log lines into resolutions.

Every step is a projection or a filter, so parsing needs no shuffle and also works on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions import log_dates, log_fields, referrers
from linktally.functions.file_names import is_selected
from linktally.functions.log_dates import UTC
from linktally.months import MonthRange

# Rejection reasons.
NO_MATCH = "no_match"
BAD_DATE = "bad_date"


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-evaluate it for every predicate. Wrapping it in a generator blocks this predicate pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add client, date_text, doi, status and referrer; all are null unless raw_line has nine fields."""
    return (
        lines.withColumn("pieces", log_fields.split_on_quotes("raw_line"))
        .withColumn("outline", log_fields.outline("pieces"))
        .transform(
            with_column_once,
            "fields",
            log_fields.kept_fields("raw_line", "pieces", "outline"),
        )
        .withColumns(
            {
                name: F.get("fields", index)
                for index, name in enumerate(log_fields.FIELD_NAMES)
            }
        )
        .drop("pieces", "outline", "fields")
    )


def parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have nine fields, with the columns added by `with_fields`."""
    return with_fields(lines).filter(F.isnotnull("date_text"))


def with_event_time(fields: DataFrame, zone: str = UTC) -> DataFrame:
    """Add date_form, event_time and the event_date in `zone`; all are null if date_text cannot be parsed."""
    temp_columns = {
        "date_words": log_dates.date_words("date_text"),
        "zone_text": log_dates.zone_text("date_text"),
    }
    derived_columns = {
        "date_form": log_dates.date_form("event_time", "date_text", "zone_text"),
        "event_date": log_dates.calendar_date("event_time", "zone_text", zone),
    }
    return (
        fields.withColumns(temp_columns)
        .transform(
            with_column_once,
            "event_time",
            log_dates.instant("date_text", "date_words", "zone_text"),
        )
        .withColumns(derived_columns)
        .drop(*temp_columns)
    )


def with_hosts(fields: DataFrame) -> DataFrame:
    """Add the referrer's host and its ref_class; host is null unless the referrer is a URL."""
    return (
        fields.withColumn("host", referrers.extract_simple_host("referrer"))
        .transform(with_column_once, "host", referrers.host("referrer", "host"))
        .withColumn("ref_class", referrers.referrer_class("referrer", "host"))
    )


def distinct_hosts(lines: DataFrame) -> DataFrame:
    """Return the distinct (host, ref_class) pairs of URL referrers in well-formed lines."""
    return (
        with_hosts(parse_well_formed_lines(lines))
        .filter(F.isnotnull("host"))
        .select("host", "ref_class")
        .distinct()
    )


def parse_lines(lines: DataFrame, zone: str = UTC) -> DataFrame:
    """Add the parsed fields, event time and rejection reason (if any) to every line."""
    reason = F.when(F.isnull("date_text"), NO_MATCH).when(
        F.isnull("event_time"), BAD_DATE
    )
    return with_event_time(with_fields(lines), zone).withColumn("reason", reason)


def parse_selected_files(
    lines: DataFrame, months: MonthRange, zone: str = UTC
) -> DataFrame:
    """Apply `parse_lines` to the files selected for a run over `months`."""
    return parse_lines(lines.filter(is_selected(months)), zone)


def is_resolution(months: MonthRange, strict: bool = False) -> Column:
    """Return a predicate for parsed lines dated within `months`. With `strict`, an unparseable date fails the action."""
    in_range = months.contains("event_date")
    if not strict:
        return in_range
    error_message = F.format_string(
        'unreadable date "%s" in %s', "date_text", "file_name"
    )
    return F.when(F.col("reason") == BAD_DATE, F.raise_error(error_message)).otherwise(
        in_range
    )


def filter_accepted(parsed: DataFrame, months: MonthRange) -> DataFrame:
    """Return the parsed lines that qualify as resolutions."""
    return parsed.filter(is_resolution(months))


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed.filter(F.isnotnull("reason")).select(
        "line_id", "file_name", "reason", "raw_line"
    )


def resolutions(lines: DataFrame, months: MonthRange, zone: str = UTC) -> DataFrame:
    """Parse the selected files and return valid lines dated within `months`, without deduplicating."""
    return filter_accepted(parse_selected_files(lines, months, zone), months)
