"""Ingest plain-text files into an archive, so that the named queries can run on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.sinks.filesystem import Folder
from linktally.sources.archive import TABLE_SCHEMAS, Archive
from linktally.sources.text_files import read_logs, read_numbered_lines

_INCOMING, _COMPLETE = "_incoming", "complete"


def ingest_logs(archive: Archive, log_dir: str) -> list[str]:
    """Append the new logs in `log_dir` to access_log and log_files, and return their names.

    New files for both tables are staged in `_incoming` and marked complete before being moved into place, log_files
    last, so a log is listed only once all its lines are committed. After an interruption, the next call finishes
    committing a fully staged batch and ignores an incomplete one.
    """
    logs = _require_folder(archive, log_dir)
    tables = Folder(archive.spark, archive.folder)
    for marker in tables.matches(f"{_INCOMING}-*/{_COMPLETE}"):
        _commit_staged_files(tables, marker.removesuffix(f"/{_COMPLETE}"))
    new_files = sorted(set(logs.names()) - _get_ingested_file_names(archive))
    if not new_files:
        return []

    staging_dir = tables.new_name(_INCOMING)
    lines = _assign_line_ids(
        read_logs(archive.spark, log_dir, new_files), _max_line_id(archive)
    )
    lines.write.parquet(tables.path(f"{staging_dir}/access_log.parquet"))
    arrival_times = [
        (name, logs.modified_at(name).replace(tzinfo=None)) for name in new_files
    ]
    listing = archive.spark.createDataFrame(arrival_times, TABLE_SCHEMAS["log_files"])
    listing.write.parquet(tables.path(f"{staging_dir}/log_files.parquet"))
    tables.create_json(f"{staging_dir}/{_COMPLETE}", True)
    _commit_staged_files(tables, staging_dir)
    tables.discard(staging_dir)
    return new_files


def ingest_resent_logs(archive: Archive, log_dir: str) -> list[str]:
    """Write a folder of resent log files to resent_log, and return their names.

    The previous batch is moved aside, so merge it into the stored counts first. Every file gets an
    extra, unparseable sentinel line, so that even an empty file replaces its earlier version.
    """
    logs = _require_folder(archive, log_dir)
    file_names = logs.names()
    lines = read_logs(archive.spark, log_dir, file_names)
    sentinels = archive.spark.createDataFrame(
        [(name, None) for name in file_names], lines.schema
    )
    Folder(archive.spark, archive.folder).set_aside("resent_log.parquet")
    _assign_line_ids(lines.union(sentinels), 0).write.parquet(
        archive.path("resent_log")
    )
    return file_names


def ingest_rules(
    archive: Archive, rule_file: str, edition: str = "suffix_rules"
) -> None:
    """Write a suffix list to the archive table named by `edition`, which must not exist yet."""
    lines = read_numbered_lines(archive.spark, [rule_file])
    lines.select("line_no", F.col("line").alias("raw_line")).write.parquet(
        archive.path(edition)
    )


def _require_folder(archive: Archive, path: str) -> Folder:
    folder = Folder(archive.spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {path}")
    return folder


def _commit_staged_files(tables: Folder, staging_dir: str) -> None:
    for table in ("access_log.parquet", "log_files.parquet"):
        for name in tables.names(f"{staging_dir}/{table}"):
            tables.rename(f"{staging_dir}/{table}/{name}", f"{table}/{name}")


def _assign_line_ids(lines: DataFrame, last_id: int) -> DataFrame:
    return lines.select(
        (F.monotonically_increasing_id() + last_id + 1).alias("line_id"), "*"
    )


def _max_line_id(archive: Archive) -> int:
    return archive.optional_table("access_log").agg(F.max("line_id")).first()[0] or 0


def _get_ingested_file_names(archive: Archive) -> set[str]:
    """Collect the names of the ingested files to the driver.

    The result is no larger than the log folder's listing, which Spark holds in memory anyway to plan a scan.
    """
    return {
        name
        for (name,) in archive.optional_table("log_files").select("file_name").collect()
    }
