"""End-to-end report job tests, from text logs to output folders. Malformed lines and corrupt files are synthetic."""

import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from linktally.jobs.report_loading import (
    ReportTotalsMismatchError,
    build_folder_inventory,
    load_reports,
)
from linktally.jobs.report_run import ReportOptions, ReportRun
from linktally.reports import PERIOD_TASKS
from tests.support import RULES, get_file_mtimes, log_line, rows, write_text_files

LOGS = {
    "access.log.201302.n1": [
        log_line("2013-02-28 23:00:00", zone=".0-0400", referrer=""),
        log_line("2013-02-10 10:00:00"),
    ],
    "access_log_201303_n1": [
        log_line(),
        log_line(),
        "",
        "cut off",
        log_line(when="2013-03-32 10:00:00"),
    ],
    "access_log_201303_blank": [],
    "access_log_201305_n1": [log_line(doi="10.1/too-late")],
}
MARCH_LINES = [
    ("doi-month", '["10.1/a","2013-3",3]'),
    ("doiDomain-month", '["10.1/a","no-reffer.","2013-3",1]'),
    ("doiDomain-month", '["10.1/a","site.test","2013-3",2]'),
    ("domain-month", '["no-reffer.","2013-3",1]'),
    ("domain-month", '["site.test","2013-3",2]'),
    ("domainList", '"no-reffer"'),
    ("domainList", '"site"'),
    ("domainName-month", '["no-reffer","2013-3",1]'),
    ("domainName-month", '["site","2013-3",2]'),
    ("domainNameList", '["no-reffer.","no-reffer"]'),
    ("domainNameList", '["site.test","site"]'),
    ("fullDomain-month", '["no-reffer.","2013-3",1]'),
    ("fullDomain-month", '["www.site.test","2013-3",2]'),
    ("fullDomainList", '["no-reffer.","no-reffer"]'),
    ("fullDomainList", '["www.site.test","site"]'),
    ("status-month", '["200","2013-3",3]'),
    ("topDomains-month", '["2013-3",[["site.test",2]]]'),
]


@pytest.fixture
def options(tmp_path):
    write_text_files(tmp_path, {"rules.txt": RULES})
    log_dir = write_text_files(tmp_path / "logs", LOGS)
    output_dir = str(tmp_path / "out")
    rules_path = str(tmp_path / "rules.txt")
    return ReportOptions(
        log_dir, output_dir, "2013-03", "2013-03", suffix_file=rules_path, threshold=1
    )


def run(spark, options, **overrides):
    job = ReportRun(spark, replace(options, **overrides))
    job.run()
    return job


def test_single_month_run_of_all_tasks_skips_out_of_range_files(spark, options):
    Path(options.input_dir, "access_log_201306_n1.gz").write_bytes(
        b"reading this as gzip would fail"
    )
    assert rows(run(spark, options).lines()) == MARCH_LINES


@pytest.mark.parametrize(
    "changes", [{}, {"tasks": ["status"], "period": "year"}, {"tasks": ["domainList"]}]
)
def test_run_audits_and_warns_about_rejected_lines_and_missing_months(
    spark, options, caplog, changes
):
    assert rows(run(spark, options, **changes).audit.latest()) == [
        (date(2013, 2, 1), 2, 0, 0, 1, 1, False, 0),
        (date(2013, 3, 1), 5, 2, 1, 0, 2, False, 3),
        (date(2013, 4, 1), 0, 0, 0, 0, 0, True, 0),
    ]
    assert [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ] == [
        "rejected 2 lines without nine fields and 1 with an unreadable date",
        "there are no log lines for 2013-04",
    ]


def test_log_directories_produce_same_reports_as_log_files(spark, options, tmp_path):
    for name, lines in LOGS.items():
        write_text_files(
            tmp_path / "folders" / name, {"a.txt": lines[::2], "b.txt": lines[1::2]}
        )
    assert (
        rows(run(spark, options, input_dir=f"{tmp_path}/folders").lines())
        == MARCH_LINES
    )


def test_compressed_log_files_are_read(spark, options):
    Path(options.input_dir, "access_log_201304_n1.gz").write_bytes(
        gzip.compress(log_line().encode())
    )
    assert rows(run(spark, options, tasks=["status"]).lines(), "line") == [
        ('["200","2013-3",4]',)
    ]


def test_months_without_files_produce_empty_reports(spark, options):
    job = run(spark, options, start="2010-04", end="2010-05")
    assert job.lines().isEmpty()
    assert [Path(path).read_text() for path in job.merge()] == [""] * 8


@pytest.mark.parametrize(
    "change",
    [
        {"input_dir": ""},
        {"output_dir": None},
        {"start": "March"},
        {"end": "2013-02"},
        {"period": "week"},
        {"tasks": ["status", " doi"]},
        {"suffix_file": None},
        {"zone": "Mars/Olympus"},
        {"limit": 0},
    ],
)
def test_invalid_options_are_rejected_before_reading_input(options, change):
    with pytest.raises(ValueError):
        replace(options, **change)


def test_existing_output_folder_fails_run_unless_overwrite_is_set(spark, options):
    run(spark, options, tasks=["doi"], start="2013-02")
    mtimes_before = get_file_mtimes(options.output_dir)
    doi_mtimes = get_file_mtimes(f"{options.output_dir}/doi-month")
    with pytest.raises(FileExistsError, match="doi-month"):
        run(spark, options)
    assert get_file_mtimes(options.output_dir) == mtimes_before

    job = ReportRun(spark, options)
    job.run(overwrite=True)
    assert rows(job.lines()) == MARCH_LINES
    (backup_dir,) = Path(options.output_dir, "_replaced").iterdir()
    assert sorted(get_file_mtimes(backup_dir).values()) == sorted(doi_mtimes.values())


def test_merge_is_idempotent_and_overwrite_removes_stale_merged_file(spark, options):
    job = run(spark, options, tasks=["status"], start="2013-02")
    (merged_path,) = job.merge()
    mtimes_before = get_file_mtimes(options.output_dir)
    assert (job.merge(), get_file_mtimes(options.output_dir)) == (
        [merged_path],
        mtimes_before,
    )

    march_job = ReportRun(spark, replace(options, tasks=["status"]))
    march_job.run(overwrite=True)
    assert not Path(merged_path).exists()
    march_job.merge()
    assert Path(merged_path).read_text() == '["200","2013-3",3]\n'


def test_strict_mode_reports_invalid_date_and_writes_no_output(spark, options):
    with pytest.raises(
        PySparkException, match='"2013-03-32 10:00:00.000Z" in access_log_201303_n1'
    ):
        run(spark, options, strict=True)
    assert not Path(options.output_dir).exists()

    write_text_files(
        Path(options.input_dir),
        {"access_log_201303_n1": [log_line(), log_line(), "cut off"]},
    )
    assert rows(run(spark, options, strict=True).lines()) == MARCH_LINES


def test_daily_counts_use_configured_time_zone(spark, options):
    status_only = replace(options, tasks=["status"], suffix_file=None)
    job = run(
        spark, status_only, period="day", start="2013-02", zone="America/New_York"
    )
    lines = [line for _, line in rows(job.lines())]
    assert lines == [
        '["200","2013-2-10",1]',
        '["200","2013-2-28",1]',
        '["200","2013-3-5",2]',
    ]


def test_writes_totals_as_parquet(spark, options):
    job = run(
        spark,
        options,
        tasks=["doi", "doiDomain"],
        start="2013-02",
        totals=True,
        file_format="parquet",
    )
    totals = {
        report.folder: rows(job.folders.read(report))
        for report in job.options.reports
        if not report.period
    }
    assert totals == {
        "doiCount": [("10.1/a", 4)],
        "doiDomainCount": [("10.1/a", "no-reffer.", 1), ("10.1/a", "site.test", 3)],
    }


class CrashingRun(ReportRun):
    def publish(self, report, summary, overwrite):
        if report.task == "domain":
            write_text_files(
                Path(self.folders.path(report)),
                {"part-99999.txt": ['["half a li'], "_SUCCESS": []},
            )
            raise KeyboardInterrupt
        super().publish(report, summary, overwrite)


def test_resume_skips_completed_reports_and_discards_partial_output(spark, options):
    with pytest.raises(KeyboardInterrupt):
        CrashingRun(spark, options, workers=1).resume()
    completed_report_mtimes = get_file_mtimes(f"{options.output_dir}/status-month")
    write_text_files(
        Path(options.input_dir), {"access_log_201303_came_meanwhile": [log_line()]}
    )

    with pytest.raises(ValueError, match="different end"):
        ReportRun(spark, replace(options, end="2013-04")).resume()

    job = ReportRun(spark, replace(options, start="2013-3", tasks=options.tasks[::-1]))
    job.resume()
    assert rows(job.lines()) == MARCH_LINES
    assert (
        get_file_mtimes(f"{options.output_dir}/status-month") == completed_report_mtimes
    )
    inventory = {
        folder: stats
        for folder, *stats in rows(build_folder_inventory(job.folders, options.reports))
    }
    assert inventory["domainList"] == [1, 2, 0]
    assert inventory["fullDomain-month"] == [1, 2, 3]
    assert inventory["domain-month"] == [2, 2, 3]
    assert inventory["topDomains-month"] == [2, 1, 2]

    output_mtimes = get_file_mtimes(options.output_dir)
    ReportRun(spark, options).resume()
    assert get_file_mtimes(options.output_dir) == output_mtimes


def test_resume_rejects_output_from_another_run(spark, options):
    run(spark, options, tasks=["status"])
    with pytest.raises(FileExistsError):
        ReportRun(spark, options).resume()


def test_load_reports_quarantines_malformed_lines(spark, options, tmp_path):
    job = run(spark, options, tasks=PERIOD_TASKS)
    bad_counts = ["", "{", '["x","2013-3"]', '["x","2013-3","1"]', '[7,"2013-3",1]']
    bad_counts += ['["x","2013-13",1]', '["x","2013",1]']
    bad_lists = ['["2013-3",[["x"]]]', '["2013-3",7]', '["March",[]]']
    write_text_files(tmp_path / "out/doi-month", {"extra.txt": bad_counts})
    write_text_files(
        tmp_path / "out/topDomains-month",
        {"extra.txt": [*bad_lists, '[ "2013-4", [ ] ]']},
    )

    counts = load_reports(job.folders, job.options.reports, str(tmp_path / "loaded"))
    assert counts.count() == 11
    assert rows(counts.filter("place IS NOT NULL")) == [
        ("topDomains", "site.test", "", date(2013, 3, 1), 2, 1)
    ]
    malformed = rows(spark.read.parquet(str(tmp_path / "loaded/misshapen")))
    assert malformed == sorted(
        [("doi", line) for line in bad_counts]
        + [("topDomains", line) for line in bad_lists]
    )


@pytest.mark.parametrize("line", ['["x","2013-3",1]', '["x","2013-4",1]'])
def test_load_reports_rejects_mismatched_totals(spark, options, tmp_path, line):
    job = run(spark, options, tasks=["status", "doi"])
    write_text_files(tmp_path / "out/doi-month", {"extra.txt": [line]})
    with pytest.raises(ReportTotalsMismatchError):
        load_reports(job.folders, job.options.reports, str(tmp_path / "loaded"))
    assert not (tmp_path / "loaded/counts").exists()


def get_compression_codecs(folder):
    footers = (pq.read_metadata(path) for path in folder.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_loaded_table_uses_zstd_compression(spark, options, tmp_path):
    job = run(spark, options, tasks=["doi"])
    assert rows(
        load_reports(job.folders, job.options.reports, str(tmp_path / "loaded")), "n"
    ) == [(3,)]
    assert get_compression_codecs(tmp_path / "loaded/counts") == {"ZSTD"}


def test_summary_is_sorted_by_doi(spark, options, tmp_path):
    dois = [f"10.1/{index * 7 % 10}" for index in range(30)]
    stored_order = []

    class SpyRun(ReportRun):
        def publish(self, report, summary, overwrite):
            stored_order.extend(row.doi for row in summary.collect())

    log_dir = write_text_files(
        tmp_path / "mixed",
        {"access_log_201303_n1": [log_line(doi=doi) for doi in dois]},
    )
    SpyRun(spark, replace(options, input_dir=log_dir, tasks=["doi"])).run()
    assert stored_order == sorted(dois)


def test_resumable_run_summary_uses_zstd_compression(spark, options, tmp_path):
    ReportRun(spark, replace(options, tasks=["doi"])).resume()
    assert get_compression_codecs(tmp_path / "out/_progress") == {"ZSTD"}


def test_yearly_run_materializes_only_the_summary(spark, options, monkeypatch):
    original_write = DataFrameWriter.parquet
    stored_columns = []

    def spy_write(writer, *args, **kwargs):
        stored_columns.append(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    expected = [
        (folder.replace("-month", "-year"), line.replace("2013-3", "2013"))
        for folder, line in MARCH_LINES
    ]
    assert rows(run(spark, options, period="year").lines()) == expected
    assert ["doi" in columns for columns in stored_columns] == [True]


def test_each_daily_report_file_is_sorted_by_key(spark, options, tmp_path):
    lines = [
        log_line(f"2013-03-0{day} 10:00:00", doi=f"10.1/{name}")
        for day in (3, 1, 2)
        for name in "cab"
    ]
    log_dir = write_text_files(tmp_path / "mixed", {"access_log_201303_n1": lines})
    run(spark, options, input_dir=log_dir, tasks=["doi"], period="day")
    files = [
        path.read_text().splitlines()
        for path in (tmp_path / "out/doi-day").glob("part-*")
    ]
    assert sorted(sum(files, [])) == [
        f'["10.1/{name}","2013-3-{day}",1]' for name in "abc" for day in (1, 2, 3)
    ]
    assert files == [sorted(file) for file in files]


def test_audit_counts_are_computed_directly_from_parsed_lines(
    spark, options, monkeypatch
):
    job = ReportRun(spark, replace(options, tasks=["doi"]))
    row_counts = []
    original_write = job.audit.write

    def spy_write(summary, months):
        row_counts.append(summary.count())
        original_write(summary, months)

    monkeypatch.setattr(job.audit, "write", spy_write)
    job.run()
    assert row_counts == [7]
    assert rows(job.audit.latest(), "n_lines", "n_reported") == [(0, 0), (2, 0), (5, 3)]
