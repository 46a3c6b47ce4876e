"""Tests for report rows and their JSON Lines serialization."""

import json
from datetime import date

import pytest

from linktally.functions.json_lines import matches_json_pattern
from linktally.reports import (
    TASKS,
    LookupList,
    PeriodCounts,
    RangeTotals,
    TopDomains,
    as_summary,
    get_reports_for_tasks,
)
from tests.support import rows

EDGE_CASE_KEYS = ["", " a ", "123", 'q"r', "b\\s", "t\tb", "[x]", "]", "null", "ö😀 /<"]
DAY = date(2013, 1, 5)


def make_summary_df(spark, counts):
    records = [(key, key, key, day, n) for key, day, n in counts]
    return spark.createDataFrame(
        records,
        "doi STRING, domain STRING, domain_name STRING, period_start DATE, n BIGINT",
    )


def lines(report, summary):
    return [line for (line,) in rows(report.to_lines(report.compute(summary)))]


@pytest.mark.parametrize(
    ("report", "values"),
    [
        (
            PeriodCounts("doi", "day"),
            [[key, "2013-1-5", 2**40] for key in EDGE_CASE_KEYS],
        ),
        (
            PeriodCounts("doiDomain", "day"),
            [[key, key, "2013-1-5", 2**40] for key in EDGE_CASE_KEYS],
        ),
        (RangeTotals("doiDomain"), [[key, key, 2**40] for key in EDGE_CASE_KEYS]),
        (
            TopDomains("day"),
            [["2013-1-5", [[key, 2**40] for key in sorted(EDGE_CASE_KEYS)]]],
        ),
        (TopDomains("day", threshold=2**40), [["2013-1-5", []]]),
        (LookupList("domainList"), EDGE_CASE_KEYS),
        (LookupList("domainNameList"), [[key, key] for key in EDGE_CASE_KEYS]),
    ],
)
def test_report_rows_round_trip_through_compact_json(spark, report, values):
    summary = make_summary_df(spark, [(key, DAY, 2**39) for key in EDGE_CASE_KEYS * 2])
    expected = [
        json.dumps(value, ensure_ascii=False, separators=(",", ":")) for value in values
    ]
    assert lines(report, summary) == sorted(expected)

    serialized = report.to_lines(report.compute(summary)).toDF("line")
    assert serialized.filter(~matches_json_pattern("line", report.shape)).isEmpty()
    assert rows(report.from_lines(serialized)) == rows(report.compute(summary))


@pytest.mark.parametrize(
    ("period", "label"), [("year", "2013"), ("month", "2013-1"), ("day", "2013-1-5")]
)
def test_period_labels_are_not_zero_padded(spark, period, label):
    resolutions = spark.createDataFrame(
        [("x", "200", DAY)] * 2, "doi STRING, status STRING, event_date DATE"
    )
    assert rows(
        PeriodCounts("doi", period).compute(as_summary(resolutions, period)),
        "period",
        "n",
    ) == [(label, 2)]


def test_top_domains_use_exclusive_threshold_and_truncate_ties_at_limit(spark):
    over_limit = [
        (f"d{index:03}", date(2013, 1, 1), 500 if index == 149 else 200)
        for index in range(150)
    ]
    boundary = [
        ("out", date(2013, 2, 1), 100),
        ("in", date(2013, 2, 1), 101),
        ("small", date(2013, 3, 1), 1),
    ]
    assert [
        json.loads(line)
        for line in lines(
            TopDomains("month"), make_summary_df(spark, over_limit + boundary)
        )
    ] == [
        ["2013-1", [["d149", 500]] + [[f"d{index:03}", 200] for index in range(99)]],
        ["2013-2", [["in", 101]]],
        ["2013-3", []],
    ]


def test_reports_for_tasks_are_deduplicated_and_deterministically_ordered():
    assert get_reports_for_tasks(reversed(TASKS)) == get_reports_for_tasks(TASKS)
    folders = [
        report.folder
        for report in get_reports_for_tasks(["doi", "domainList", "doi"], "year")
    ]
    assert folders == ["domainList", "domainNameList", "fullDomainList", "doi-year"]
