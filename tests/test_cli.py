"""End-to-end tests for the CLI commands, from input text files to output."""

import itertools
from datetime import date

import pytest

from linktally.cli import main
from linktally.jobs.ingest import ingest_logs
from linktally.jobs.line_tables import open_resolution_table
from linktally.sinks.filesystem import Folder
from linktally.sources.archive import Archive
from tests.support import RULES, SimulatedCrash, log_line, rows, write_text_files

MARCH_ARGS = ["--start", "2013-03", "--end", "2013-03"]
DUMMY_FOLDER_ARGS = ["--input-dir", "x", "--output-dir", "y"]


@pytest.fixture
def inputs(spark, tmp_path):
    write_text_files(tmp_path, {"rules.txt": RULES})
    files = {"access_log_201303_n1": [log_line()] * 2, "access_log_201304[blank]": []}
    log_dir = write_text_files(tmp_path / "logs", files)
    return ["--input-dir", log_dir, "--suffix-file", str(tmp_path / "rules.txt")]


def test_report_writes_merged_files_and_can_be_reloaded(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    main(
        [
            "report",
            *inputs,
            "--output-dir",
            str(output_dir),
            *MARCH_ARGS,
            "--period",
            "day",
            "--merge",
        ]
    )
    assert (output_dir / "domain-day.txt").read_text() == '["site.test","2013-3-5",2]\n'
    assert not (output_dir / "doi-day.txt").exists()

    main(
        [
            "load-reports",
            "--input-dir",
            str(output_dir),
            "--output-dir",
            str(tmp_path / "table"),
            "--period",
            "day",
        ]
    )
    assert (
        rows(spark.read.parquet(str(tmp_path / "table/counts")), "period_start", "n")
        == [(date(2013, 3, 5), 2)] * 6
    )


def test_ingest_appends_only_new_files_and_queries_include_them(
    spark, inputs, tmp_path
):
    archive = Archive(spark, str(tmp_path / "archive"))
    main(["ingest", *inputs, "--archive", archive.folder])
    write_text_files(
        tmp_path / "logs", {"access_log_201303_{n2}*": [log_line(referrer="")]}
    )
    for _ in range(2):
        main(["ingest", *inputs[:2], "--archive", archive.folder])
    assert (
        archive.lines().select("line_id").distinct().count()
        == archive.lines().count()
        == 3
    )
    assert archive.table("log_files").count() == 3
    assert rows(archive.table("suffix_rules")) == list(enumerate(RULES, 1))

    main(
        [
            "query",
            "domain_totals",
            "--archive",
            archive.folder,
            "--output-dir",
            str(tmp_path / "out"),
            *MARCH_ARGS,
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/result"))) == [
        ("no-reffer.", 1),
        ("site.test", 2),
    ]
    assert (tmp_path / "out/kept/domainCount/_SUCCESS").exists()


@pytest.mark.parametrize("last_step", [1, 3, 5])
def test_ingest_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, last_step
):
    log_dir = write_text_files(tmp_path / "logs", {"one": ["a", "b"], "two": ["c"]})
    write_text_files(tmp_path / "logs/three", {"part": ["d"]})
    archive = Archive(spark, str(tmp_path / "archive"))
    original_rename = Folder.rename
    call_counter = itertools.count(1)

    def rename_or_crash(folder, source, target):
        if next(call_counter) == last_step:
            raise SimulatedCrash
        original_rename(folder, source, target)

    monkeypatch.setattr(Folder, "rename", rename_or_crash)
    with pytest.raises(SimulatedCrash):
        ingest_logs(archive, log_dir)
    assert archive.optional_table("log_files").isEmpty()
    ingest_logs(archive, log_dir)
    assert rows(archive.lines(), "file_name", "raw_line") == [
        ("one", "a"),
        ("one", "b"),
        ("three", "d"),
        ("two", "c"),
    ]
    assert archive.table("log_files").count() == 3


def test_follow_streams_folder_and_exports_results(spark, inputs, tmp_path):
    main(
        [
            "follow",
            "new-hosts",
            *inputs,
            "--output-dir",
            f"{tmp_path}/job",
            *MARCH_ARGS,
            "--export",
            f"{tmp_path}/now",
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "now")), "full_domain") == [
        ("www.site.test",)
    ]


def test_republish_builds_reports_from_streaming_output_table(
    spark, inputs, tmp_path, capsys
):
    write_text_files(tmp_path / "logs", {"access_log_201303_n2": [log_line()]})
    job_args = [
        "--output-dir",
        f"{tmp_path}/job",
        "--files-per-batch",
        "1",
        "--compact",
    ]
    main(["follow", "resolutions", *inputs, *MARCH_ARGS, *job_args])
    assert (
        len(
            open_resolution_table(spark, f"{tmp_path}/job/resolutions")
            .read()
            .inputFiles()
        )
        == 1
    )
    main(["superseded", "--table", f"{tmp_path}/job/resolutions"])
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 3

    main(
        [
            "republish",
            "--table",
            f"{tmp_path}/job/resolutions",
            "--output-dir",
            f"{tmp_path}/out",
            *MARCH_ARGS,
        ]
    )
    assert rows(spark.read.text(f"{tmp_path}/out/domain-month")) == [
        ('["site.test","2013-3",3]',)
    ]


def test_open_days_are_published_only_with_close_all(spark, inputs, tmp_path):
    follow_args = [
        "follow",
        "daily-close",
        *inputs,
        "--output-dir",
        f"{tmp_path}/job",
        *MARCH_ARGS,
    ]
    main([*follow_args, "--export", f"{tmp_path}/open"])
    main([*follow_args, "--export", f"{tmp_path}/closed", "--close-all"])
    assert rows(spark.read.parquet(f"{tmp_path}/open")) == []
    assert rows(spark.read.parquet(f"{tmp_path}/closed")) == [
        (date(2013, 3, 5), 2, 0, 2)
    ]


def test_resent_logs_overwrite_previous_delivery(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    for name, lines in {
        "access_log_201303_n1": [log_line()],
        "access_log_201304_n1": [],
    }.items():
        resent_dir = write_text_files(tmp_path / f"delivery of {name}", {name: lines})
        main(["ingest", "--archive", archive.folder, "--resent-dir", resent_dir])
    with pytest.raises(SystemExit):
        main(
            [
                "ingest",
                "--archive",
                archive.folder,
                "--resent-dir",
                f"{tmp_path}/misspelt",
            ]
        )
    assert rows(archive.table("resent_log"), "file_name") == [("access_log_201304_n1",)]


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert (
        "Referrals per registered domain over the whole range."
        in capsys.readouterr().out
    )
    main(["queries", "domain_totals"])
    assert "Columns: domain and n." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["report", *DUMMY_FOLDER_ARGS, *MARCH_ARGS, "--tasks", "status,robots"],
            "unknown tasks",
        ),
        (
            [
                "report",
                *DUMMY_FOLDER_ARGS,
                *MARCH_ARGS,
                "--tasks",
                "status",
                "--format",
                "parquet",
                "--merge",
            ],
            "only JSON",
        ),
        (
            [
                "query",
                "month_spillover",
                "--archive",
                "x",
                "--output-dir",
                "y",
                *MARCH_ARGS,
            ],
            "takes no months",
        ),
        (
            ["follow", "top-domains", *DUMMY_FOLDER_ARGS, *MARCH_ARGS],
            "needs a suffix file",
        ),
        (
            ["follow", "daily-status", *DUMMY_FOLDER_ARGS, *MARCH_ARGS, "--close-all"],
            "no days",
        ),
        (
            [
                "follow",
                "daily-close",
                *DUMMY_FOLDER_ARGS,
                *MARCH_ARGS,
                "--every",
                "1 hour",
                "--compact",
            ],
            "a job that stops",
        ),
        (["ingest", "--archive", "x"], "at least one"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
