"""Readers for plain-text inputs on any Hadoop-compatible file system."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktally.functions.file_names import selection_glob, has_log_prefix
from linktally.months import MonthRange
from linktally.sinks.filesystem import Folder


def _url_decode_file_name(name: Column) -> Column:
    # Spark percent-encodes file names but leaves "+" as is. Escape it so it is not decoded as a space.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def _file_name_column() -> Column:
    return _url_decode_file_name(F.col("_metadata.file_name"))


def _folder_name_column() -> Column:
    return _url_decode_file_name(
        F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(_file_name_column(), F.col("value").alias("raw_line"))


def to_log_lines(text_df: DataFrame) -> DataFrame:
    """Map text source rows to file_name and raw_line, using the folder name if only the folder has a log prefix."""
    is_log_part = ~has_log_prefix(_file_name_column()) & has_log_prefix(
        _folder_name_column()
    )
    log_name = F.when(is_log_part, _folder_name_column()).otherwise(_file_name_column())
    return text_df.select(log_name.alias("file_name"), F.col("value").alias("raw_line"))


def read_log_folder(spark: SparkSession, folder: str, months: MonthRange) -> DataFrame:
    """Read the logs for a month range, padded by one month on each side, as file_name and raw_line.

    A log is either a file or a subfolder of files (not recursive). Months without logs yield no rows.
    """
    top_level_df = _select_raw_lines(
        spark.read.text(folder, pathGlobFilter=selection_glob(months))
    )
    return _union_subfolder_lines(
        top_level_df,
        folder,
        _list_subfolder_files(spark, folder, selection_glob(months)),
    )


def read_logs(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read only the named logs in a folder as file_name and raw_line, regardless of naming convention."""
    requested = set(names)
    existing_files = Folder(spark, folder).matches("*", only_files=True)
    paths = [
        _escape_glob(f"{folder}/{name}") for name in existing_files if name in requested
    ]
    nested_files = [
        name
        for name in _list_subfolder_files(spark, folder, "*")
        if name.partition("/")[0] in requested
    ]
    return _union_subfolder_lines(
        _select_raw_lines(spark.read.text(paths)), folder, nested_files
    )


def _list_subfolder_files(
    spark: SparkSession, folder: str, subfolder_glob: str
) -> list[str]:
    return Folder(spark, folder).matches(f"{subfolder_glob}/[!._]*", only_files=True)


def _union_subfolder_lines(
    lines: DataFrame, folder: str, nested_files: list[str]
) -> DataFrame:
    """Union `lines` with the lines of `nested_files`, using each subfolder's name as file_name."""
    if not nested_files:
        return lines
    text_df = lines.sparkSession.read.text(
        [_escape_glob(f"{folder}/{name}") for name in nested_files]
    )
    return lines.union(text_df.select(_folder_name_column(), "value"))


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 suffix list into a raw_line column."""
    return spark.read.text(path).toDF("raw_line")


def read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files as file_name, line_no (1-based, in file order) and line.

    Lines are numbered within each input split and offset by the line counts of the preceding splits, so
    no task has to process an entire file.
    """
    split_start = F.col("_metadata.file_block_start").alias("split")
    lines = spark.read.text(paths).select(
        _file_name_column(), split_start, F.col("value").alias("line")
    )
    line_offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("count")
    offsets = (
        lines.groupBy("file_name", "split")
        .count()
        .withColumn("lines_before", line_offset)
    )
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("file_name", "split").orderBy("read_order")
            ),
        )
        .join(offsets, ["file_name", "split"])
        .select(
            "file_name",
            (F.col("lines_before") + F.col("place")).alias("line_no"),
            "line",
        )
    )
