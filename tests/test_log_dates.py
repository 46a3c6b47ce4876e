"""Tests for parsing the three log date formats."""

import random
import re
from datetime import UTC, date, datetime, timedelta, timezone

from linktally.functions.log_dates import ZONE_OFFSET_HOURS
from linktally.operators.parsing import with_event_time
from tests.support import generate_corrupted_texts, rows, table

UNPARSEABLE = (None, None, None)


def read(spark, date_strings, zone="UTC"):
    parsed_df = with_event_time(
        table(spark, enumerate(date_strings), "line_id BIGINT, date_text STRING"), zone
    )
    return [
        row[1:]
        for row in rows(parsed_df, "line_id", "date_form", "event_time", "event_date")
    ]


def reference_parse_date(text):
    zone_pattern = rf"(?P<zone>[+-]\d{{4}}|(?i:{'|'.join(ZONE_OFFSET_HOURS)}))"
    time_pattern = r"\d{1,2}:\d{1,2}:\d{1,2}"
    textual_match = re.match(
        rf"(\w{{3}} \w{{3}} \d{{1,2}} {time_pattern}) {zone_pattern} (\d{{4}})",
        text,
        re.ASCII,
    )
    numeric_match = re.match(
        rf"(\d{{4}}-\d{{1,2}}-\d{{1,2}} {time_pattern})\.\d+(?:Z|{zone_pattern})",
        text,
        re.ASCII,
    )
    if not (textual_match or numeric_match):
        return UNPARSEABLE
    zone = (textual_match or numeric_match)["zone"]
    offset_hours = ZONE_OFFSET_HOURS.get((zone or "").upper())
    offset = (
        zone or "Z"
        if offset_hours is None
        else f"{int(offset_hours):+03}{int(offset_hours % 1 * 60):02}"
    )
    try:
        if textual_match:
            format_id, local_time = 1, datetime.strptime(
                f"{textual_match[1]} {textual_match[3]} {offset}",
                "%a %b %d %H:%M:%S %Y %z",
            )
        else:
            format_id, local_time = 2 if zone else 3, datetime.strptime(
                f"{numeric_match[1]} {offset}", "%Y-%m-%d %H:%M:%S %z"
            )
    except ValueError:
        return UNPARSEABLE
    utc_time = local_time.astimezone(UTC).replace(tzinfo=None)
    return format_id, utc_time, utc_time.date()


def test_parses_valid_dates(spark):
    cases = {
        "Tue Oct 02 12:34:56 EDT 2012": (1, "2012-10-02 16:34:56"),
        "Tue Oct 02 12:34:56 -0430 2012": (1, "2012-10-02 17:04:56"),
        "mon OCT 2 1:2:3 bst 2012 (local)": (1, "2012-10-02 00:02:03"),
        "2013-05-31 23:30:00.000-0400": (2, "2013-06-01 03:30:00"),
        "2013-05-14 00:10:00.000-0030": (2, "2013-05-14 00:40:00"),
        "2013-01-01 00:30:00.9CESTx": (2, "2012-12-31 22:30:00"),
        "1970-01-01 00:30:00.000+0100": (2, "1969-12-31 23:30:00"),
        "2013-05-14 23:33:32.999999999999Zjunk": (3, "2013-05-14 23:33:32"),
        "2012-2-29 3:3:2.0Z": (3, "2012-02-29 03:03:02"),
        "Mon Dec 31 20:00:00 MDT 2012": (1, "2013-01-01 02:00:00"),
        "Tue Jan 01 08:00:00 jst 2013": (1, "2012-12-31 23:00:00"),
        "2013-07-01 09:00:00.0ACST": (2, "2013-06-30 23:30:00"),
        "2013-09-29 03:00:00.0Z": (3, "2013-09-29 03:00:00"),
    }
    expected_times = [
        (format_id, datetime.fromisoformat(text)) for format_id, text in cases.values()
    ]
    assert read(spark, cases) == [
        (format_id, utc_time, utc_time.date()) for format_id, utc_time in expected_times
    ]


def test_invalid_dates_return_null_without_rollover(spark):
    date_strings = [
        "",
        "-",
        "x",
        "2013-13-41 23:33:32.000Z",
        "2013-02-29 10:00:00.000Z",
        "2013-05-14 24:00:00.000Z",
        "2013-05-14 23:59:60.000Z",
        "0000-01-01 10:00:00.000Z",
        "2013-05-14T23:33:32.000Z",
        "2013-05-14 23:33:32Z",
        "2013-05-14 23:33:32.000",
        "2013-05-14 23:33:32.000z",
        "2013-05-14 23:33:32.000+2500",
        " 2013-05-14 23:33:32.000Z",
        "Sun May 24 04:03:22 2015",
        "Sun May 24 04:03:22 Z 2015",
        "Sun Mai 24 04:03:22 UTC 2015",
        "Son May 24 04:03:22 UTC 2015",
        "ſun May 24 04:03:22 UTC 2015",
        "Sun May 24 04:03:22 UTC 0000",
        "Sun May 24 04:03:22 QQT 2015",
        "Sun May 24 04:03:22 IST 2015",
        "Sun May",
        "Sun Apr 31 04:03:22 UTC 2015",
        "14/Mar/2014:01:26:36 +0000",
    ]
    assert read(spark, date_strings) == [UNPARSEABLE] * len(date_strings)


def test_random_timestamps_round_trip_in_all_formats_and_time_zones(spark):
    rng = random.Random(2)
    date_strings, expected = [], []
    for _ in range(2_000):
        utc_time = datetime(1969, 1, 1) + timedelta(
            seconds=rng.randrange(70 * 365 * 86_400)
        )
        zone, offset_hours = rng.choice(
            [*ZONE_OFFSET_HOURS.items(), ("%z", rng.randrange(-48, 57) / 4)]
        )
        local_time = utc_time.replace(tzinfo=UTC).astimezone(
            timezone(timedelta(hours=offset_hours))
        )
        date_strings += [
            local_time.strftime(f"%a %b %d %T {zone} %Y"),
            local_time.strftime(f"%F %T.123{zone}"),
            f"{utc_time}.5Z",
        ]
        expected += [(format_id, utc_time, utc_time.date()) for format_id in (1, 2, 3)]
    assert read(spark, date_strings) == expected


def test_corrupted_dates_match_reference_parser(spark):
    valid_dates = [
        "Tue Oct 02 12:34:56 EDT 2012",
        "sun feb 9 1:2:3 +0530 2014",
        "2013-09-20 21:26:54.252-0400",
    ]
    valid_dates += ["2014-03-04 04:45:49.375Z", "2012-2-29 3:3:2.0cest"]
    date_strings = generate_corrupted_texts(
        valid_dates, ["", *"01239 :.-+ZTzx\t٣"], 30_000, seed=12
    )
    expected = [reference_parse_date(text) for text in date_strings]
    assert 5_000 < expected.count(UNPARSEABLE) < 25_000
    assert read(spark, date_strings) == expected


def test_local_dates_respect_dst_except_in_utc_format(spark):
    date_strings = [
        "2013-01-15 04:30:00.0+0000",
        "2013-07-15 04:30:00.0+0000",
        "2013-01-15 04:30:00.0Z",
    ]
    dates = [
        local_date for _, _, local_date in read(spark, date_strings, "America/New_York")
    ]
    assert dates == [date(2013, 1, 14), date(2013, 7, 15), date(2013, 1, 15)]
