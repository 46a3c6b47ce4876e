"""Read and write report folders, one per report, as JSON lines or Parquet."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.reports import Report
from linktally.sinks.filesystem import Folder
from linktally.sinks.merged_files import merged_file_name

FORMATS = ("json", "parquet")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportFolders:
    """Reader and writer for the report folders under one output directory."""

    spark: SparkSession
    output_dir: str
    file_format: str = "json"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"unknown format {self.file_format!r}; choose from {', '.join(FORMATS)}"
            )

    def path(self, report: Report) -> str:
        """Return the path of the report's folder."""
        return f"{self.output_dir}/{report.folder}"

    def refuse_existing(self, reports: Sequence[Report]) -> None:
        """Raise `FileExistsError` if a folder or merged file already exists for any of the reports."""
        existing = set(Folder(self.spark, self.output_dir).names())
        conflicts = [
            name
            for report in reports
            for name in _published_names(report)
            if name in existing
        ]
        if conflicts:
            raise FileExistsError(
                f"{self.output_dir} already holds {', '.join(conflicts)}"
            )

    def write(self, report: Report, df: DataFrame, overwrite: bool = False) -> None:
        """Write the report's rows. Fail if the folder exists, unless `overwrite` is set.

        Overwriting first moves the existing folder and merged file to a backup, so a failed run loses no data.
        """
        if overwrite:
            output = Folder(self.spark, self.output_dir)
            for name in _published_names(report):
                output.set_aside(name)
        if self.file_format == "parquet":
            df.write.parquet(self.path(report))
        else:
            report.to_lines(df).write.text(self.path(report))
        logger.info("wrote %s", self.path(report))

    def read(self, report: Report) -> DataFrame:
        """Read the report's typed rows from its folder."""
        if self.file_format == "parquet":
            return self.spark.read.parquet(self.path(report))
        return report.from_lines(self.text(report))

    def text(self, report: Report) -> DataFrame:
        """Read one report's raw JSON lines into a `line` column."""
        return self.spark.read.text(self.path(report)).toDF("line")

    def lines(self, reports: Sequence[Report]) -> DataFrame:
        """Read the reports' raw JSON lines into `folder` and `line` columns."""
        return read_lines(self.spark, [self.path(report) for report in reports]).select(
            "folder", "line"
        )


def read_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the folders' data files, tagging each line with its folder and parent folder names."""
    return spark.read.text(folders).select(
        _ancestor_folder_name(2).alias("parent"),
        _ancestor_folder_name(1).alias("folder"),
        F.col("value").alias("line"),
    )


def _published_names(report: Report) -> tuple[str, str]:
    return report.folder, merged_file_name(report.folder)


def _ancestor_folder_name(levels: int) -> Column:
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -levels - 1), "/", 1
    )
