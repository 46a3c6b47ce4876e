"""Small archives with hand-computed expected results: ties, empty months, and year and range boundaries.

The malformed lines are synthetic test data.
"""

from datetime import date, datetime

import pytest

from linktally import MonthRange
from linktally.plans import counts, operations, sites, upkeep, usage
from tests.support import RULES, log_line, assign_line_ids, rows, write_archive

WINTER = MonthRange.parse("2012-12", "2013-02")
DECEMBER = date(2012, 12, 1)
JANUARY = date(2013, 1, 1)
FEBRUARY = date(2013, 2, 1)
NEW_YEARS_EVE = "2012-12-31 23:59:59"
NEW_YEAR = "2013-01-01 00:00:00"


@pytest.fixture
def archive_of(tmp_path):
    def make_archive(logs, **tables):
        files = logs if isinstance(logs, dict) else {"access_log_201301": logs}
        return write_archive(
            tmp_path,
            access_log=assign_line_ids(files),
            suffix_rules=enumerate(RULES),
            **tables,
        )

    return make_archive


def make_host_log_line(event_time, host, **fields):
    return log_line(event_time, referrer=f"http://{host}/", **fields)


def test_run_options_validation_reports_first_error_or_applies_defaults(
    spark, archive_of
):
    run_options = [
        (
            1,
            "in",
            "out",
            "2012-12-31",
            "2013-1",
            None,
            "doi,status,,doi, status,Zoo,Zoo",
        ),
        (2, "in", "out", "2013-01", "2013-01", "day", None),
        (3, "", None, "x", "x", "x", None),
        (4, "in", None, "x", "x", "x", None),
        (5, "in", "out", "2013-13", None, "x", None),
        (6, "in", "out", "2013-01", "2013-01 ", "x", None),
        (7, "in", "out", "2013-01", "2012-12", "x", None),
        (8, "in", "out", "2013-01", "2013-01", "Month", "doi"),
    ]
    expected_errors = (
        "input_dir",
        "output_dir",
        "start_month",
        "end_month",
        "range",
        "period_unit",
    )
    assert rows(
        operations.check_run_options(spark, archive_of([], run_options=run_options))
    ) == [
        (1, None, DECEMBER, JANUARY, "month", ("status", "doi"), (" status", "Zoo")),
        (2, None, JANUARY, JANUARY, "day", (), ()),
        *(
            (run_id, error, None, None, None, None, None)
            for run_id, error in enumerate(expected_errors, 3)
        ),
    ]


def test_each_line_is_counted_under_first_matching_reason(spark, archive_of):
    boundary_times = [
        "2012-11-30 23:59:59",
        "2012-12-01 00:00:00",
        "2013-02-28 23:59:59",
        "2013-03-01 00:00:00",
    ]
    logs = {
        "access_log_201211": [
            None,
            "",
            "cut off",
            log_line("2013-02-29 10:00:00"),
            *map(log_line, boundary_times),
        ],
        "access_log_201303": [log_line(NEW_YEAR)] * 2,
        "access_log_201304": [log_line(NEW_YEAR), "cut off"],
        "notes": [log_line(NEW_YEAR)],
    }
    assert rows(operations.line_accounting(spark, archive_of(logs), WINTER)) == [
        ("access_log_201211", 8, 0, 3, 1, 2, 2),
        ("access_log_201303", 2, 0, 0, 0, 0, 2),
        ("access_log_201304", 2, 2, 0, 0, 0, 0),
        ("notes", 1, 1, 0, 0, 0, 0),
    ]


def test_invalid_date_blocks_runs_for_file_month_and_adjacent_months(spark, archive_of):
    logs = {
        "access_log_201211": [log_line("soon", zone="")],
        "access_log_201212": [log_line("never", zone="")] * 2,
        "access_log_201302": ["cut off", log_line()],
    }
    assert rows(operations.strict_date_gate(spark, archive_of(logs), WINTER)) == [
        (DECEMBER, 3, 1, "soon", False),
        (JANUARY, 2, 2, "never", False),
        (FEBRUARY, 0, None, None, True),
    ]


def test_month_completeness_increases_as_listed_files_arrive(spark, archive_of):
    logs = {
        "access_log_201212_a": [log_line(NEW_YEARS_EVE)] * 2,
        "access_log_201212_b": [log_line(NEW_YEARS_EVE), log_line(NEW_YEAR)],
        "access_log_201301": [log_line(NEW_YEARS_EVE)],
        "access_log_201301_unlisted": [log_line(NEW_YEAR)],
    }
    file_arrivals = zip(
        logs, [datetime(2013, 1, 1), datetime(2013, 1, 1, 23, 59), datetime(2013, 2, 2)]
    )
    assert rows(
        operations.month_completeness(
            spark, archive_of(logs, log_files=file_arrivals), WINTER
        )
    ) == [
        (DECEMBER, date(2013, 1, 1), 1, 3, 0.75),
        (DECEMBER, date(2013, 2, 2), 33, 1, 1),
        (JANUARY, date(2013, 1, 1), -30, 1, 1),
    ]


def test_every_referrer_class_has_a_share_in_each_month_with_traffic(spark, archive_of):
    referrers = ["", " ", "file:///a", "about:blank", "http://10.0.0.1/"]
    lines = [
        *(log_line(NEW_YEARS_EVE, referrer=referrer) for referrer in referrers),
        make_host_log_line(NEW_YEAR, "malformed.test"),
    ]
    assert rows(sites.referrer_class_share(spark, archive_of(lines), WINTER)) == [
        (DECEMBER, "ip-address", 1, 0.2),
        (DECEMBER, "local-file", 1, 0.2),
        (DECEMBER, "malformed", 1, 0.2),
        (DECEMBER, "no-reffer", 2, 0.4),
        (DECEMBER, "web", 0, 0),
        *(
            (JANUARY, ref_class, 0, 0)
            for ref_class in ("ip-address", "local-file", "malformed", "no-reffer")
        ),
        (JANUARY, "web", 1, 1),
    ]


def test_drilldown_reports_share_of_parent_at_each_level(spark, archive_of):
    lines = [
        make_host_log_line(NEW_YEAR, host)
        for host in ("www.a.test", "WWW.A.TEST", "a.test", "a.co.xa", "b.test")
    ]
    lines += [
        make_host_log_line(NEW_YEARS_EVE, "a.test"),
        log_line(NEW_YEAR, referrer=""),
    ]
    assert rows(sites.referrer_drilldown(spark, archive_of(lines), WINTER)) == [
        (2012, 1, "a", "", "", 1, 1),
        (2012, 2, "a", "a.test", "", 1, 1),
        (2012, 3, "a", "a.test", "a.test", 1, 1),
        (2013, 1, "a", "", "", 4, 0.8),
        (2013, 1, "b", "", "", 1, 0.2),
        (2013, 2, "a", "a.co.xa", "", 1, 0.25),
        (2013, 2, "a", "a.test", "", 3, 0.75),
        (2013, 2, "b", "b.test", "", 1, 1),
        (2013, 3, "a", "a.co.xa", "a.co.xa", 1, 1),
        (2013, 3, "a", "a.test", "a.test", 1, pytest.approx(1 / 3)),
        (2013, 3, "a", "a.test", "www.a.test", 2, pytest.approx(2 / 3)),
        (2013, 3, "b", "b.test", "b.test", 1, 1),
    ]


def test_doi_requested_on_multiple_days_is_counted_once_per_period(spark, archive_of):
    requests = [
        (NEW_YEARS_EVE, "a"),
        (NEW_YEAR, "a"),
        (NEW_YEAR, "a"),
        ("2013-01-31 10:00:00", "a"),
    ]
    requests += [("2013-01-31 10:00:00", "A"), ("2013-02-01 10:00:00", "a")]
    archive_dir = archive_of(
        [log_line(event_time, doi) for event_time, doi in requests]
    )
    assert rows(
        sites.domain_counts_all_periods(spark, archive_dir, WINTER).drop("domain")
    ) == [
        ("all", "all", 6, 2),
        ("day", "2012-12-31", 1, 1),
        ("day", "2013-1-1", 2, 1),
        ("day", "2013-1-31", 2, 2),
        ("day", "2013-2-1", 1, 1),
        ("month", "2012-12", 1, 1),
        ("month", "2013-1", 4, 2),
        ("month", "2013-2", 1, 1),
        ("year", "2012", 1, 1),
        ("year", "2013", 5, 2),
    ]


def test_monthly_series_starts_at_first_active_month_and_zero_fills_gaps(
    spark, archive_of
):
    lines = [
        *[make_host_log_line(NEW_YEARS_EVE, "a.test")] * 3,
        make_host_log_line("2013-12-05 10:00:00", "a.test"),
    ]
    lines += [log_line("2014-01-05 10:00:00", referrer="")]
    assert rows(
        sites.domain_monthly_series(
            spark, archive_of(lines), MonthRange.parse("2012-10", "2014-01")
        )
    ) == [
        ("a.test", DECEMBER, 3, None, None, 3),
        ("a.test", JANUARY, 0, -3, None, 3),
        *(("a.test", date(2013, month, 1), 0, 0, None, 3) for month in range(2, 12)),
        ("a.test", date(2013, 12, 1), 1, 1, 3, 4),
        ("a.test", date(2014, 1, 1), 0, -1, 0, 4),
        ("no-reffer.", date(2014, 1, 1), 1, None, None, 1),
    ]


def test_weekly_not_found_rate_uses_seven_day_rolling_window(spark, archive_of):
    lines = [
        log_line(NEW_YEARS_EVE, status="400"),
        log_line(NEW_YEAR, status="400/ERR"),
        log_line(NEW_YEAR),
    ]
    lines += [log_line("2013-01-07 10:00:00", status="4000")] * 2
    rates_df = usage.not_found_rate_by_day(
        spark, archive_of(lines), MonthRange.parse("2013-01", "2013-01")
    )
    assert [(event_date.day, *metrics) for event_date, *metrics in rows(rates_df)] == [
        (1, 2, 1, 0.5, 0.5),
        *((day, 0, 0, None, 0.5) for day in range(2, 7)),
        (7, 2, 0, 0, 0.25),
        *((day, 0, 0, None, 0) for day in range(8, 14)),
        *((day, 0, 0, None, None) for day in range(14, 32)),
    ]


def test_identical_record_counts_ignore_client_time_of_day_and_path(spark, archive_of):
    lines = [
        log_line(NEW_YEAR),
        log_line(
            "2013-01-01 23:59:59", client="240.9.9.9", referrer="ftp://www.site.test/x"
        ),
    ]
    lines += [
        log_line(NEW_YEAR, status="200/ok"),
        log_line(NEW_YEAR, "10.1/A"),
        log_line(NEW_YEARS_EVE, referrer=""),
    ]
    assert rows(counts.identical_record_counts(spark, archive_of(lines), WINTER)) == [
        (date(2012, 12, 31), "10.1/a", "", "no-reffer", "", "200/OK", 1),
        (JANUARY, "10.1/A", "www", "site", "test", "200/OK", 1),
        (JANUARY, "10.1/a", "www", "site", "test", "200/OK", 2),
        (JANUARY, "10.1/a", "www", "site", "test", "200/ok", 1),
    ]


def test_only_hosts_with_unknown_suffix_and_no_trailing_dot_are_truncated(
    spark, archive_of
):
    hosts = [
        "localhost",
        "localhost",
        "localhost.",
        "wiki.intranet",
        "site.test",
        "10.0.0.1",
    ]
    assert rows(
        upkeep.clipped_domain_names(
            spark, archive_of([make_host_log_line(NEW_YEAR, host) for host in hosts])
        )
    ) == [
        ("intrane.", "intranet.", 1),
        ("localhos.", "localhost.", 2),
    ]
