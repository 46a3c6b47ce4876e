"""The main job: read a folder of log files and write a folder of reports."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from linktally.functions.log_dates import UTC, validate_time_zone
from linktally.jobs.run_audit import AUDIT_KEYS, RunAudit, filter_counted, with_outcomes
from linktally.jobs.run_progress import RunProgress
from linktally.months import MonthRange
from linktally.operators.long_tails import aggregate_per_key
from linktally.operators.parsing import parse_lines
from linktally.operators.ranking import TOP_LIMIT, TOP_THRESHOLD
from linktally.operators.suffixes import SuffixList
from linktally.reports import (
    COUNT_KEYS,
    TASKS,
    RangeTotals,
    Report,
    requires_suffix_list,
    get_reports_for_tasks,
    summarize,
)
from linktally.session import CONCURRENT_ACTIONS, map_concurrently
from linktally.sinks.filesystem import Folder
from linktally.sinks.merged_files import merge_folders, merged_file_name
from linktally.sinks.report_folders import ReportFolders
from linktally.sinks.scratch import materialized_for_a_while
from linktally.sources.text_files import read_log_folder, read_rule_file

# Reports to write sequentially, and an optional completion callback.
_Step = tuple[list[Report], Callable[[], None] | None]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for a report run, validated on construction before any data is read.

    Attributes:
        input_dir: folder of plain-text log files.
        output_dir: output folder, with one subfolder per report.
        start, end: first and last month to count, e.g. 2013-01.
        period: year, month or day.
        tasks: names from `linktally.reports.TASKS`, in any order.
        suffix_file: the public suffix list; required unless only status and doi are requested.
        zone: the time zone that defines calendar days.
        strict: fail on an unparseable date, publishing nothing, instead of skipping the line.
        totals: also write each counting task's totals over the whole range.
        threshold, limit: a top domain needs more than `threshold` referrals; at most `limit` are listed.
        clip_unknown: see `SuffixList`.
        file_format: json (JSON Lines) or parquet.
    """

    input_dir: str
    output_dir: str
    start: str
    end: str
    period: str = "month"
    tasks: Sequence[str] = TASKS
    suffix_file: str | None = None
    zone: str = UTC
    strict: bool = False
    totals: bool = False
    threshold: int = TOP_THRESHOLD
    limit: int = TOP_LIMIT
    clip_unknown: bool = False
    file_format: str = "json"

    def __post_init__(self) -> None:
        if not self.input_dir or not self.output_dir:
            raise ValueError("a run needs an input folder and an output folder")
        MonthRange.parse(self.start, self.end)
        if requires_suffix_list(self.reports) and not self.suffix_file:
            raise ValueError("tasks that count referrers need a suffix file")
        if self.limit < 1:
            raise ValueError("the limit of a top list must be at least 1")
        validate_time_zone(self.zone)

    @property
    def months(self) -> MonthRange:
        """The range of months to count."""
        return MonthRange.parse(self.start, self.end)

    @property
    def reports(self) -> list[Report]:
        """The reports to write."""
        totals = [
            RangeTotals(task)
            for task in COUNT_KEYS
            if self.totals and task in self.tasks
        ]
        return [
            *get_reports_for_tasks(self.tasks, self.period, self.threshold, self.limit),
            *totals,
        ]

    def identity(self) -> dict[str, object]:
        """Return the options that affect the results, in canonical form."""
        month_keys = self.months.stamps()
        normalized = asdict(self) | {
            "start": month_keys[0],
            "end": month_keys[-1],
            "tasks": sorted(set(self.tasks)),
        }
        del normalized["output_dir"]
        return normalized


class ReportRun:
    """One run of the report job. The logs are parsed once; up to `workers` tasks are then written concurrently.

    Every run warns about rejected lines and months with no lines, and writes a `RunAudit` record.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: ReportOptions,
        workers: int = CONCURRENT_ACTIONS,
    ) -> None:
        self.spark = spark
        self.options = options
        self.workers = workers
        self.folders = ReportFolders(spark, options.output_dir, options.file_format)
        self.audit = RunAudit(spark, options.output_dir)

    def run(self, overwrite: bool = False) -> None:
        """Write all reports. Fails fast if a result folder already exists, unless `overwrite` is set."""
        reports = self.options.reports
        if not overwrite:
            self.folders.refuse_existing(reports)
        if not reports:
            return
        with materialized_for_a_while(self._summary()) as summary:
            self._write(summary, [([report], None) for report in reports], overwrite)

    def resume(self) -> None:
        """Start or resume a restartable run, writing only the tasks that are not recorded as finished.

        Partial output from an interrupted task is overwritten. Resuming with different options is an error.
        The parsed logs are persisted with the run's progress, so a later attempt neither parses them again nor
        counts files that have arrived since.
        """
        progress = RunProgress(self.spark, self.options.output_dir)
        if not progress.attempts():
            self.folders.refuse_existing(self.options.reports)
        progress.check_options(self.options.identity())
        finished = progress.finished_tasks()
        pending = [
            report for report in self.options.reports if report.task not in finished
        ]
        if not pending:
            return
        tasks = list(dict.fromkeys(report.task for report in pending))
        attempt = progress.begin_attempt(self.options.identity())
        logger.info("attempt %d has these tasks left: %s", attempt, ", ".join(tasks))
        steps = [
            (
                [report for report in pending if report.task == task],
                partial(progress.finish_task, task, attempt),
            )
            for task in tasks
        ]
        self._write(progress.summary(self._summary), steps, overwrite=True)

    def publish(self, report: Report, summary: DataFrame, overwrite: bool) -> None:
        """Compute one report from the summary and write its folder."""
        df = (
            aggregate_per_key(summary, "doi", report.compute)
            if "doi" in report.keys
            else report.compute(summary)
        )
        # Sorted lines compress far better in any downstream table or archive.
        self.folders.write(report, df.sortWithinPartitions(*df.columns), overwrite)

    def merge(self) -> list[str]:
        """Merge each written report into one sorted file, except the per-DOI reports, which are too large.

        Files already merged by an interrupted attempt are kept. Returns the paths of all merged files.
        """
        if self.options.file_format != "json":
            raise ValueError("only JSON lines can be merged")
        folders = [
            report.folder for report in self.options.reports if "doi" not in report.keys
        ]
        output = Folder(self.spark, self.options.output_dir)
        unmerged = [
            folder for folder in folders if not output.exists(merged_file_name(folder))
        ]
        merge_folders(self.spark, self.options.output_dir, unmerged)
        return [output.path(merged_file_name(folder)) for folder in folders]

    def lines(self) -> DataFrame:
        """Read back all of the run's reports as (folder, line) rows."""
        return self.folders.lines(self.options.reports)

    def _summary(self) -> DataFrame:
        options = self.options
        parsed = parse_lines(
            read_log_folder(self.spark, options.input_dir, options.months), options.zone
        )
        suffixes = None
        if requires_suffix_list(options.reports):
            suffixes = SuffixList.of(
                read_rule_file(self.spark, options.suffix_file), options.clip_unknown
            )
        lines = with_outcomes(parsed, options.months, options.strict)
        summary = summarize(lines, options.reports, suffixes, *AUDIT_KEYS)
        # Sorted DOIs compress far better, both in the stored summary and in downstream shuffles.
        return (
            summary.sortWithinPartitions("doi") if "doi" in summary.columns else summary
        )

    def _write(self, summary: DataFrame, steps: list[_Step], overwrite: bool) -> None:
        """Write the audit record and each step's reports. Each reads and shuffles only the summary columns it needs."""

        def run_step(
            reports: list[Report], on_complete: Callable[[], None] | None
        ) -> None:
            for report in reports:
                self.publish(report, filter_counted(summary), overwrite)
            if on_complete:
                on_complete()

        write_audit = partial(self.audit.write, summary, self.options.months)
        map_concurrently(
            self.spark,
            call,
            [write_audit, *(partial(run_step, *step) for step in steps)],
            self.workers,
        )
