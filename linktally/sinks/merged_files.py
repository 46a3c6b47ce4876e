"""Merge a report folder into a single sorted text file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.session import map_concurrently
from linktally.sinks.filesystem import Folder


def merged_file_name(folder: str) -> str:
    """Return the name of a report folder's merged file."""
    return f"{folder}.txt"


def merge_folders(
    spark: SparkSession, output_dir: str, folders: Sequence[str]
) -> list[str]:
    """Write `<folder>.txt` next to each folder, with lines sorted in byte order, and return the paths.

    The sort is range-partitioned. Part files are concatenated natively if the file system supports it; otherwise
    a single task writes all lines. Each merged file is published atomically and never overwrites an existing one.
    """
    output = Folder(spark, output_dir)
    existing = [
        output.path(merged_file_name(folder))
        for folder in folders
        if output.exists(merged_file_name(folder))
    ]
    if existing:
        raise FileExistsError(f"merged files exist already: {', '.join(existing)}")

    def merge_folder(folder: str) -> str:
        sorted_df = spark.read.text(output.path(folder)).orderBy("value")
        with output.draft() as staging_dir:
            lines = (
                sorted_df
                if output.can_join_files()
                else _to_single_sorted_partition(sorted_df)
            )
            lines.write.option("maxRecordsPerFile", 0).text(
                output.path(staging_dir), compression="none"
            )
            output.join_files(staging_dir, merged_file_name(folder))
        return output.path(merged_file_name(folder))

    return map_concurrently(spark, merge_folder, folders)


def _to_single_sorted_partition(sorted_df: DataFrame) -> DataFrame:
    """Repartition to one partition and re-sort by row ID, since a shuffle does not preserve order."""
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    return indexed_df.repartition(1).sortWithinPartitions("place").drop("place")
