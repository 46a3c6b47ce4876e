"""Tests for month ranges and log file selection."""

from datetime import date

import pytest

from linktally import MonthRange
from linktally.operators.log_quality import classify_log_files
from linktally.plans.operations import log_month_coverage, run_requested_reports
from linktally.sources.text_files import read_log_folder
from tests.support import (
    log_line,
    assign_line_ids,
    rows,
    table,
    write_archive,
    write_text_files,
)

JANUARY = MonthRange.parse("2013-01", "2013-01")
SELECTED_FILES = [
    "access log 201301 a+b%",
    "access-log-201302-n5",
    "access.log.201212.n1",
    "access_log_201301",
]
SELECTED_FILES += ["accessölogö201301.bak"]
EXCLUDED_FILES = [
    "access_log_201211_n1",
    "access_log_201303_n1",
    "access_log_201213",
    "access_log_201300",
    "ACCESS_LOG_201301",
]
EXCLUDED_FILES += ["old_access_log_201301", "accesslog201301", "notes.txt"]


def test_margin_crosses_year_boundary():
    assert MonthRange.parse("2012-12", "2013-1-31").with_margin().stamps() == [
        "201211",
        "201212",
        "201301",
        "201302",
    ]


@pytest.mark.parametrize(
    "start",
    ["2013-13", "2013-0", "201301", " 2013-01", "2013-01\n", "", None, "2013-07"],
)
def test_invalid_ranges_are_rejected(start):
    with pytest.raises(ValueError):
        MonthRange.parse(start, "2013-06")


def test_listed_files_are_selected_by_name(spark):
    classified_df = classify_log_files(
        table(
            spark,
            [(name,) for name in SELECTED_FILES + EXCLUDED_FILES],
            "file_name STRING",
        ),
        JANUARY,
    )
    assert rows(classified_df.filter("selected"), "file_name") == [
        (name,) for name in SELECTED_FILES
    ]
    assert rows(classified_df.filter("margin"), "file_month") == [
        (date(2012, 12, 1),),
        (date(2013, 2, 1),),
    ]


def test_read_log_folder_selects_files_by_name(spark, tmp_path):
    folder = write_text_files(
        tmp_path, {name: [name] for name in SELECTED_FILES + EXCLUDED_FILES}
    )
    assert rows(read_log_folder(spark, folder, JANUARY)) == [
        (name, name) for name in SELECTED_FILES
    ]
    assert read_log_folder(
        spark, folder, MonthRange.parse("1999-01", "1999-01")
    ).isEmpty()


def test_open_ended_range_selects_all_later_log_files(spark):
    files_df = table(
        spark, [(name,) for name in SELECTED_FILES + EXCLUDED_FILES], "file_name STRING"
    )
    selected_by_name = dict(
        rows(
            classify_log_files(files_df, MonthRange.parse("2013-01", "9999-12")),
            "file_name",
            "selected",
        )
    )
    assert selected_by_name == {
        name: name in (*SELECTED_FILES, "access_log_201303_n1")
        for name in SELECTED_FILES + EXCLUDED_FILES
    }


def test_report_request_supports_maximum_date_range(spark, tmp_path):
    request = (1, "logs", "out", "0001-01", "9999-12", "year", "status")
    archive_dir = write_archive(
        tmp_path,
        run_options=[request],
        access_log=assign_line_ids({"access_log_201303": [log_line()]}),
    )
    assert rows(run_requested_reports(spark, archive_dir)) == [
        (1, "status-year", '["200","2013",1]')
    ]
    bounds_df = log_month_coverage(spark, archive_dir).selectExpr(
        "string(min(file_month))", "string(max(file_month))"
    )
    assert rows(bounds_df) == [("0000-12-01", "+10000-01-01")]


def test_folder_matching_log_pattern_is_read_as_single_log(spark, tmp_path):
    log_name = "access_log_201301 [a+b%]"
    write_text_files(tmp_path, {"access_log_201302": ["plain"]})
    write_text_files(
        tmp_path / log_name,
        {"a.txt": ["a"], "access_log_201301*": ["b"], ".x": ["no"], "_x": ["no"]},
    )
    for ignored_dir in (f"{log_name}/deeper", "access_log_201306", "backup"):
        write_text_files(tmp_path / ignored_dir, {"access_log_201301": ["no"]})
    actual = rows(read_log_folder(spark, str(tmp_path), JANUARY))
    assert actual == [(log_name, "a"), (log_name, "b"), ("access_log_201302", "plain")]
