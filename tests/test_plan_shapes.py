"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from linktally import MonthRange
from linktally.jobs.line_tables import open_resolution_table, store_resolutions
from linktally.plans import REPORTING_RANGE
from linktally.reports import (
    TASKS,
    PeriodCounts,
    TopDomains,
    as_summary,
    get_reports_for_tasks,
    summarize,
)
from linktally.session import settings
from linktally.sources.archive import Archive
from tests.support import get_query_plan

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8_000


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


@pytest.fixture(scope="module")
def archive(spark, odd_archive):
    return Archive(spark, odd_archive)


def summarize_archive(archive, reports):
    return summarize(archive.resolutions(REPORTING_RANGE), reports, archive.suffixes())


def test_summary_parses_each_line_once_without_shuffles_or_python_udfs(archive):
    summary = summarize_archive(archive, get_reports_for_tasks(TASKS))
    assert count_shuffles(summary) == 0
    assert "Python" not in get_query_plan(summary)
    assert (
        get_query_plan(summary).count("access_log.parquet")
        == get_query_plan(summary).count("split(raw_line")
        == 1
    )


def test_parser_codegen_stays_below_jit_method_size_limit(spark, archive):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(
            archive.referrals(REPORTING_RANGE)
            .filter("kind = 'web'")
            .groupBy("full_domain")
            .count(),
            "codegen",
        )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < HUGE_METHOD_BYTES
    )


@pytest.mark.parametrize("task", ["status", "doi", "doiDomain"])
def test_period_counts_use_one_shuffle_with_partial_aggregation(archive, task):
    report = PeriodCounts(task, "month")
    counts = report.compute(summarize_archive(archive, [report]))
    assert count_shuffles(counts) == 1
    assert "partial_" in get_query_plan(counts).partition("Exchange ")[2]


def test_top_domains_apply_partial_window_limit_before_shuffle(archive):
    report = TopDomains("year")
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(report.compute(summarize_archive(archive, [report]))),
    )


def test_month_filter_is_pushed_down_to_scan(archive):
    plan = get_query_plan(
        archive.resolutions(MonthRange.parse("2013-01", "2013-01")).select("doi")
    )
    assert re.findall(r"StringContains\(file_name,(\d+)\)", plan) == [
        "201212",
        "201301",
        "201302",
    ]
    assert "ReadSchema: struct<file_name:string,raw_line:string>" in plan


def test_report_from_stored_table_prunes_unused_columns(spark, archive, tmp_path):
    store_resolutions(
        archive.resolutions(REPORTING_RANGE),
        archive.suffixes(),
        REPORTING_RANGE,
        str(tmp_path),
    )
    resolutions = open_resolution_table(spark, str(tmp_path)).read()
    counts = PeriodCounts("domain", "day").compute(as_summary(resolutions, "day"))
    assert "ReadSchema: struct<event_date:date,domain:string>" in get_query_plan(counts)
