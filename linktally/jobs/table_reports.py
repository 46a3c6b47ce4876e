"""Publish reports from the stored resolutions table without reparsing the logs."""

from collections.abc import Sequence

from linktally.months import MonthRange
from linktally.reports import Report, as_summary
from linktally.session import map_concurrently
from linktally.sinks.report_folders import ReportFolders
from linktally.sinks.snapshot_table import SnapshotTable


def publish_from_table(
    resolutions: SnapshotTable,
    months: MonthRange,
    reports: Sequence[Report],
    folders: ReportFolders,
) -> None:
    """Write each report to its output folder, which must not already exist.

    Each report reads only the columns it needs for the months in range. All reports read the same table
    snapshot, even while a stream is appending to the table.
    """
    folders.refuse_existing(reports)
    referrals = resolutions.read(months.stamps())

    def publish(report: Report) -> None:
        folders.write(report, report.compute(as_summary(referrals, report.period)))

    map_concurrently(folders.spark, publish, reports)
