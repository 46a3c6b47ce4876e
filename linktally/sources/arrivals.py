"""Streaming sources for log files in a folder and its subfolders. Files must be complete when they appear."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from linktally.sources.archive import LINE_SCHEMA
from linktally.sources.text_files import to_log_lines

# By default, Spark skips late files whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"
# Caps the micro-batch size when processing a backlog, unless the caller sets a file limit.
_MAX_BATCH_BYTES = 256 * 1024**3


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Without recursiveFileLookup, a bracket or asterisk in one file name makes Spark read the rest of the batch twice.
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)


def arriving_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files that have the archive's access_log schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(LINE_SCHEMA)
        .parquet(folder)
    )


def arriving_log_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream plain-text log files. Their lines are not numbered, so line_id is null."""
    lines = to_log_lines(_create_stream_reader(spark, files_per_batch).text(folder))
    return lines.select(F.lit(None).cast("bigint").alias("line_id"), "*")
