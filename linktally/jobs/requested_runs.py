"""Run a batch of report requests against a shared set of logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.functions.file_names import file_month, is_selected
from linktally.functions.periods import period_start
from linktally.months import MonthRange
from linktally.operators.parsing import parse_lines
from linktally.operators.run_requests import validate_requests
from linktally.operators.suffixes import SuffixList
from linktally.reports import Report, get_reports_for_tasks, summarize
from linktally.session import map_concurrently
from linktally.sinks.report_folders import ReportFolders, read_lines
from linktally.sinks.scratch import materialized_for_a_while

REJECTED_FOLDER = "refused"
_RUN_PREFIX = "run-"


@dataclass(frozen=True)
class _FolderRequest:
    """A single report folder to write for a run request."""

    report: Report
    months: MonthRange
    folders: ReportFolders

    def fill(self, summary: DataFrame) -> None:
        run_df = summary.filter(
            self.months.with_margin().contains("file_month")
            & self.months.contains("event_month")
        )
        if self.report.period:
            run_df = run_df.withColumn(
                "period_start", period_start(self.report.period, "period_start")
            )
        self.folders.write(self.report, self.report.compute(run_df))


def run_requests(
    requests: DataFrame, lines: DataFrame, suffixes: SuffixList, output_dir: str
) -> DataFrame:
    """Write each valid request's reports to `run-<run_id>` and return them as run_id, folder and line.

    Rejected requests are written to the `refused` table with their validation error. The logs are parsed
    once into a shared summary that retains the file month and event month, so each run can still apply
    its own file selection and month range.
    """
    spark = lines.sparkSession
    validated_df = validate_requests(requests)
    validated_df.filter(F.isnotnull("problem")).select(
        "run_id", "problem"
    ).write.parquet(f"{output_dir}/{REJECTED_FOLDER}")
    folder_requests = _collect_folder_requests(validated_df, output_dir)
    if folder_requests:
        parsed_df = (
            parse_lines(
                lines.filter(is_selected(*{req.months for req in folder_requests}))
            )
            .filter(F.isnotnull("event_date"))
            .withColumns({"file_month": file_month(), "event_month": period_start()})
        )
        shared_df = summarize(
            parsed_df,
            [req.report for req in folder_requests],
            suffixes,
            "file_month",
            "event_month",
        )
        with materialized_for_a_while(shared_df) as summary:
            map_concurrently(spark, lambda req: req.fill(summary), folder_requests)
    run_id = F.substring_index("parent", _RUN_PREFIX, -1).cast("bigint").alias("run_id")
    return read_lines(
        spark, [req.folders.path(req.report) for req in folder_requests]
    ).select(run_id, "folder", "line")


def _collect_folder_requests(
    validated_df: DataFrame, output_dir: str
) -> list[_FolderRequest]:
    """Expand each valid request into one folder request per report.

    Requests are entered manually and each launches Spark jobs, so there are few enough to collect to the driver.
    """
    bounds = (F.col(month).cast("string") for month in ("first_month", "last_month"))
    valid_df = validated_df.filter(F.isnull("problem")).select(
        "run_id", *bounds, "period_unit", "run_tasks"
    )
    folder_requests = []
    for run_id, start, end, period, tasks in valid_df.collect():
        folders = ReportFolders(
            validated_df.sparkSession, f"{output_dir}/{_RUN_PREFIX}{run_id}"
        )
        folder_requests += [
            _FolderRequest(report, MonthRange.parse(start, end), folders)
            for report in get_reports_for_tasks(tasks, period)
        ]
    return folder_requests
