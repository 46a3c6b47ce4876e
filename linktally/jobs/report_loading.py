"""Load published JSON Lines reports into one typed table, and build an inventory of result folders."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions.json_lines import matches_json_pattern
from linktally.jobs.run_progress import RunProgress
from linktally.operators.counts import count_by, sum_if
from linktally.operators.parsing import with_column_once
from linktally.reports import LookupList, PeriodCounts, Report, TopDomains
from linktally.sinks.filesystem import Folder
from linktally.sinks.report_folders import ReportFolders
from linktally.sinks.scratch import materialize_to_parquet

COUNTS_FOLDER = "counts"
MALFORMED_FOLDER = "misshapen"
_COUNT_COLUMNS = ("task", "item", "second_item", "period_start", "n", "place")


class ReportTotalsMismatchError(Exception):
    """Raised when reports that count the same resolutions have different totals."""


def load_reports(
    folders: ReportFolders, reports: Sequence[PeriodCounts | TopDomains], table_dir: str
) -> DataFrame:
    """Write every count in the reports to the table `counts` under `table_dir`, and return it.

    Malformed lines are written to the table `misshapen`. Every count report covers all resolutions,
    so their totals must match in each period; otherwise the counts are not published.
    """
    tables = Folder(folders.spark, table_dir)
    entries = reduce(
        DataFrame.unionByName,
        (_read_report_entries(folders, report) for report in reports),
    )
    with tables.draft() as staging_dir:
        staged_path = f"{staging_dir}/{COUNTS_FOLDER}"
        counts = materialize_to_parquet(
            entries.filter("is_sound").select(*_COUNT_COLUMNS), tables.path(staged_path)
        )
        is_malformed = F.col("task").isin(
            _find_tasks_with_count_mismatch(folders, reports, counts)
        ) & ~F.col("is_sound")
        entries.filter(is_malformed).select("task", "line").write.parquet(
            tables.path(MALFORMED_FOLDER)
        )
        _check_totals(
            counts,
            [report.task for report in reports if isinstance(report, PeriodCounts)],
        )
        tables.rename(staged_path, COUNTS_FOLDER)
    return folders.spark.read.schema(counts.schema).parquet(tables.path(COUNTS_FOLDER))


def _read_report_entries(
    folders: ReportFolders, report: PeriodCounts | TopDomains
) -> DataFrame:
    """Parse a report into one row per count in its valid lines, plus one row per malformed line."""
    is_valid = matches_json_pattern("line", report.shape) & F.isnotnull("period_start")
    df = report.from_lines(folders.text(report), "line").transform(
        with_column_once, "is_sound", is_valid
    )
    if isinstance(report, TopDomains):
        top_domains = F.when(F.col("is_sound"), F.col("top_domains")).otherwise(
            F.array(F.lit(None))
        )
        df = df.select("*", F.posexplode(top_domains).alias("position", "entry"))
        df = df.select("*", "entry.*", (F.col("position") + 1).alias("place"))
    else:
        df = df.withColumn("place", F.lit(None).cast("int"))
    item, second_item = (*report.keys, F.lit(""))[:2]
    entries = df.select(
        F.lit(report.task),
        item,
        second_item,
        "period_start",
        "n",
        "place",
        "is_sound",
        "line",
    )
    return entries.toDF(*_COUNT_COLUMNS, "is_sound", "line")


def _find_tasks_with_count_mismatch(
    folders: ReportFolders, reports: Sequence[Report], counts: DataFrame
) -> list[str]:
    """Return the tasks whose lines did not each yield one count. Only these need to be parsed a second time."""
    n_lines = dict(count_by(folders.lines(reports), "folder").collect())
    n_counts = dict(count_by(counts.filter(F.isnull("place")), "task").collect())
    return [
        report.task
        for report in reports
        if n_lines.get(report.folder) != n_counts.get(report.task)
    ]


def _check_totals(counts: DataFrame, tasks: list[str]) -> None:
    totals = F.array(*(sum_if(F.col("task") == task) for task in tasks))
    period_totals = counts.groupBy("period_start").agg(totals.alias("totals"))
    mismatch = (
        period_totals.filter(F.size(F.array_distinct("totals")) > 1)
        .orderBy("period_start")
        .first()
    )
    if mismatch is not None:
        totals_by_task = dict(zip(tasks, mismatch.totals))
        raise ReportTotalsMismatchError(
            f"totals differ in the period from {mismatch.period_start}: {totals_by_task}"
        )


def build_folder_inventory(
    folders: ReportFolders, reports: Sequence[Report]
) -> DataFrame:
    """Return the attempt number, line count and sum of counts for each finished folder of a restartable run."""
    finished_tasks = RunProgress(folders.spark, folders.output_dir).finished_tasks()
    folder_stats = [
        folders.read(report).agg(
            F.lit(report.folder).alias("folder"),
            F.lit(finished_tasks[report.task]).alias("attempt"),
            F.count("*").alias("n_lines"),
            F.zeroifnull(F.sum(_line_total(report))).alias("total"),
        )
        for report in reports
        if report.task in finished_tasks
    ]
    if not folder_stats:
        raise FileNotFoundError(
            f"{folders.output_dir} holds no finished task of a restartable run"
        )
    return reduce(DataFrame.unionByName, folder_stats)


def _line_total(report: Report) -> Column:
    if isinstance(report, TopDomains):
        return F.aggregate(
            "top_domains.n", F.lit(0).cast("bigint"), lambda total, n: total + n
        )
    return F.lit(0) if isinstance(report, LookupList) else F.col("n")
