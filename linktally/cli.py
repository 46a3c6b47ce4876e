"""Command-line interface. See `python -m linktally <command> --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from linktally.functions.log_dates import UTC
from linktally.functions.periods import PERIODS
from linktally.jobs.ingest import ingest_logs, ingest_resent_logs, ingest_rules
from linktally.jobs.line_tables import open_resolution_table
from linktally.jobs.report_loading import load_reports
from linktally.jobs.report_run import ReportOptions, ReportRun
from linktally.jobs.table_reports import publish_from_table
from linktally.months import MonthRange
from linktally.operators.ranking import TOP_LIMIT, TOP_THRESHOLD
from linktally.operators.suffixes import SuffixList
from linktally.plans.catalog import named_queries
from linktally.reports import PERIOD_TASKS, TASKS, get_reports_for_tasks
from linktally.session import build_session
from linktally.sinks.report_folders import FORMATS, ReportFolders
from linktally.sinks.snapshot_table import list_superseded_folders
from linktally.sources.archive import Archive
from linktally.sources.arrivals import arriving_lines, arriving_log_files
from linktally.sources.text_files import read_rule_file
from linktally.streaming.daily_close import DailyCloseStream
from linktally.streaming.line_feeds import (
    DistinctRequestStream,
    NewHostStream,
    ResolutionStream,
)
from linktally.streaming.robot_alerts import RobotAlerts
from linktally.streaming.running_counts import (
    DailyStatusCounts,
    MonthlyDoiDomainCounts,
    MonthlyTopDomains,
)

_STREAMING_JOBS = {
    "resolutions": ResolutionStream,
    "distinct-requests": DistinctRequestStream,
    "new-hosts": NewHostStream,
    "daily-status": DailyStatusCounts,
    "doi-domain": MonthlyDoiDomainCounts,
    "top-domains": MonthlyTopDomains,
    "daily-close": DailyCloseStream,
    "robot-alerts": RobotAlerts,
}
_STREAM_SOURCES = {"text": arriving_log_files, "parquet": arriving_lines}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid options cause an exit with an error message before any data is read."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linktally").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        parser.error(str(exc))


def _run_report(options: argparse.Namespace) -> None:
    """Turn a folder of log files into report folders."""
    settings = ReportOptions(
        **{field.name: getattr(options, field.name) for field in fields(ReportOptions)}
    )
    if options.merge and options.file_format != "json":
        raise ValueError("only JSON lines can be merged")
    job = ReportRun(build_session(), settings)
    if options.resume:
        job.resume()
    else:
        job.run(options.overwrite)
    if options.merge:
        print(*job.merge(), sep="\n")


def _republish(options: argparse.Namespace) -> None:
    """Write report folders from a stored table of resolutions, without parsing logs."""
    months = MonthRange.parse(options.start, options.end)
    reports = get_reports_for_tasks(options.tasks, options.period)
    spark = build_session()
    table = open_resolution_table(spark, options.table)
    if table.is_empty():
        raise FileNotFoundError(f"{options.table} holds no resolutions")
    publish_from_table(
        table,
        months,
        reports,
        ReportFolders(spark, options.output_dir, options.file_format),
    )


def _load_reports(options: argparse.Namespace) -> None:
    """Load published JSON Lines reports into one validated Parquet table."""
    reports = [
        report
        for report in get_reports_for_tasks(options.tasks, options.period)
        if report.period
    ]
    load_reports(
        ReportFolders(build_session(), options.input_dir), reports, options.output_dir
    )


def _ingest(options: argparse.Namespace) -> None:
    """Add log files and suffix lists to an archive."""
    if not any(
        (
            options.input_dir,
            options.resent_dir,
            options.suffix_file,
            options.next_suffix_file,
        )
    ):
        raise ValueError("name at least one folder or suffix list to ingest")
    archive = Archive(build_session(), options.archive)
    if options.input_dir:
        print(f"{len(ingest_logs(archive, options.input_dir))} new files")
    if options.resent_dir:
        print(
            f"{len(ingest_resent_logs(archive, options.resent_dir))} files sent again"
        )
    if options.suffix_file:
        ingest_rules(archive, options.suffix_file)
    if options.next_suffix_file:
        ingest_rules(archive, options.next_suffix_file, "suffix_rules_next")


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries, or describe one."""
    if options.name:
        print(inspect.getdoc(named_queries()[options.name]))
        return
    for name, query in named_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on an archive, writing its rows to `result` and any data it persists to `kept`."""
    query = named_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = (
        {"output_dir": options.kept_dir or f"{options.output_dir}/kept"}
        if "output_dir" in query_params
        else {}
    )
    if options.start or options.end:
        kwargs["months"] = MonthRange.parse(options.start, options.end)
    if options.period:
        kwargs["period"] = options.period
    unsupported = [name for name in kwargs if name not in query_params]
    if unsupported:
        raise ValueError(f"{options.name} takes no {' or '.join(unsupported)}")
    query(build_session(), options.archive, **kwargs).write.parquet(
        f"{options.output_dir}/result"
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in a folder."""
    job_class = _STREAMING_JOBS[options.job]
    months = MonthRange.parse(options.start, options.end)
    needs_suffixes = "suffixes" in inspect.signature(job_class).parameters
    if needs_suffixes and not options.suffix_file:
        raise ValueError(f"{options.job} needs a suffix file")
    if options.close_all and job_class is not DailyCloseStream:
        raise ValueError(f"{options.job} has no days to close")
    if options.every and (options.close_all or options.compact or options.export):
        raise ValueError(
            "--close-all, --compact and --export need a job that stops; leave out --every"
        )
    spark = build_session()
    suffixes = (
        [SuffixList.of(read_rule_file(spark, options.suffix_file))]
        if needs_suffixes
        else []
    )
    job = job_class(spark, options.output_dir, months, *suffixes)
    lines = _STREAM_SOURCES[options.input_format](
        spark, options.input_dir, options.files_per_batch
    )
    if options.every:
        job.start(lines, processingTime=options.every).awaitTermination()
    else:
        job.drain(lines)
    if options.close_all:
        job.close_all()
    if options.compact:
        job.compact()
    if options.export:
        job.result().write.parquet(options.export)


def _list_superseded_dirs(options: argparse.Namespace) -> None:
    """List the folders that a stored table no longer uses, one per line, so that you can remove them."""
    for folder in list_superseded_folders(build_session(), options.table):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linktally", description="Referral analytics for a DOI resolver's access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *dir_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in dir_flags:
            subparser.add_argument(flag, required=True, metavar="FOLDER")
        return subparser

    _add_report_options(
        add_command("report", _run_report, "--input-dir", "--output-dir")
    )
    _add_output_options(add_command("republish", _republish, "--table", "--output-dir"))
    _add_tasks_option(
        add_command("load-reports", _load_reports, "--input-dir", "--output-dir"),
        PERIOD_TASKS,
    )
    _add_ingest_options(add_command("ingest", _ingest, "--archive"))
    add_command("queries", _list_queries).add_argument(
        "name", nargs="?", choices=named_queries(), metavar="NAME"
    )
    _add_query_options(add_command("query", _run_query, "--archive", "--output-dir"))
    _add_stream_options(
        add_command("follow", _run_stream, "--input-dir", "--output-dir")
    )
    add_command("superseded", _list_superseded_dirs, "--table")
    return parser


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    _add_output_options(parser)
    parser.add_argument(
        "--suffix-file", help="public suffix list; not needed for status and doi"
    )
    parser.add_argument(
        "--zone", default=UTC, help="time zone whose days are counted (default: UTC)"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at an unreadable date"
    )
    parser.add_argument(
        "--totals", action="store_true", help="also write totals over the whole range"
    )
    parser.add_argument(
        "--threshold",
        type=int,
        default=TOP_THRESHOLD,
        help="a top domain needs more referrals",
    )
    parser.add_argument(
        "--limit", type=int, default=TOP_LIMIT, help="length of a top list"
    )
    parser.add_argument(
        "--clip-unknown",
        action="store_true",
        help="spell unknown endings as older reports did",
    )
    parser.add_argument(
        "--merge", action="store_true", help="also publish one sorted file per report"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--overwrite", action="store_true", help="move existing result folders aside"
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="record progress, and continue a stopped run",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    _add_month_range_options(parser, required=True)
    _add_tasks_option(parser, TASKS)
    parser.add_argument("--format", dest="file_format", choices=FORMATS, default="json")


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input-dir",
        metavar="FOLDER",
        help="log folder, of which only new files are read",
    )
    parser.add_argument(
        "--resent-dir", metavar="FOLDER", help="whole log files that were sent again"
    )
    parser.add_argument("--suffix-file", help="suffix list to store in a new archive")
    parser.add_argument(
        "--next-suffix-file", help="a newer suffix list to compare it with"
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=named_queries(), metavar="NAME")
    _add_month_range_options(parser, required=False)
    parser.add_argument("--period", choices=PERIODS)
    parser.add_argument(
        "--kept-dir",
        metavar="FOLDER",
        help="another place for `kept`, such as a standing table",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=_STREAMING_JOBS)
    _add_month_range_options(parser, required=True)
    parser.add_argument(
        "--suffix-file", help="public suffix list, for jobs that look at referrers"
    )
    parser.add_argument("--input-format", choices=_STREAM_SOURCES, default="text")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, as in "5 minutes"; default: catch up, stop',
    )
    parser.add_argument(
        "--close-all",
        action="store_true",
        help="daily-close: publish the open days afterwards",
    )
    parser.add_argument(
        "--compact", action="store_true", help="join the tables' small files afterwards"
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the job's answer there as Parquet afterwards",
    )


def _add_month_range_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--start", required=required, metavar="YYYY-MM", help="first month to count"
    )
    parser.add_argument(
        "--end", required=required, metavar="YYYY-MM", help="last month to count"
    )


def _add_tasks_option(parser: argparse.ArgumentParser, tasks: Sequence[str]) -> None:
    parser.add_argument("--period", choices=PERIODS, default="month")
    parser.add_argument(
        "--tasks",
        type=lambda text: text.split(","),
        default=tasks,
        help=f"default: {','.join(tasks)}",
    )
