"""A Parquet table with atomic commits, safe to update from a job that may fail at any point.

Incrementing stored counts is only safe if the new counts and the record of processed input become
visible atomically, which overwriting Parquet partitions in place cannot guarantee. Instead, each change
writes its rows to a new folder and then adds a small JSON file to `_commits`, which lists the active
folders for each month and stores the job's progress metadata (`notes`). A failure before the commit file
appears leaves the table unchanged. Only one writer at a time is supported.

An append or upsert writes only the incoming rows. Similarly sized folders are compacted as they accumulate, so
both write amplification and the number of folders per month grow logarithmically with the month's size.
"""

import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linktally.operators.joins import MAX_BROADCAST_BYTES, estimate_row_bytes
from linktally.sinks.filesystem import Folder
from linktally.sinks.scratch import HIGH_COMPRESSION_CODEC

# A snapshot stays readable for at least this many subsequent commits.
RETAINED_VERSIONS = 20
# Minimum number of folders for automatic compaction.
MERGED_AT_ONCE = 8

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "event_month"
_UNPARTITIONED = "all"

logger = logging.getLogger(__name__)


class SnapshotTable:
    """A versioned table at `path`, partitioned by the month (YYYYMM) of `date_column` if one is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._date_column = date_column
        self._kept_versions = kept_versions
        self._size_of = cache(self._folder.size)
        self._last_use_of_own_folders: dict[str, int] = {}
        self._version, commit = _find_latest_commit(self._folder)
        self._folders: dict[str, list[str]] = commit.get("folders", {})
        self._combine: dict[str, str] = commit.get("combine", {})
        self.notes: dict[str, Any] = commit.get("notes", {})

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return self._schema.names

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._folders

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given month partitions."""
        return self._read(self._folders if months is None else months, lambda df: df)

    def read_around(
        self,
        df: DataFrame,
        keys: list[str],
        pending_df: DataFrame | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Read the stored rows matching the dates and keys in `df`, possibly with other rows from those dates.

        Late-arriving data is spread sparsely across many days. Keys from the smallest days are broadcast, up to
        `max_broadcast_bytes`, to filter stored rows before any shuffle. Only the larger days in `df` are read in full.

        `pending_df` holds rows about to be appended. They are included in the result to avoid reading them back.
        Any extra columns in `pending_df` are null for the stored rows.
        """
        stored_df = (
            self.read()
            if self.is_empty()
            else self._read_days_of(df, keys, max_broadcast_bytes)
        )
        return (
            stored_df
            if pending_df is None
            else stored_df.unionByName(pending_df, allowMissingColumns=True)
        )

    def month(self) -> Column:
        """Return an expression for a row's month partition value."""
        if self._date_column is None:
            return F.lit(_UNPARTITIONED)
        return F.lpad(
            F.year(self._date_column) * 100 + F.month(self._date_column), 6, "0"
        )

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the distinct month partition values in `df`."""
        return [month for (month,) in df.select(self.month()).distinct().collect()]

    def pin(self, **settings: Any) -> None:
        """Record settings the data depends on in the next commit. Raise if they conflict with recorded values."""
        for name, value in settings.items():
            if self.notes.setdefault(name, value) != value:
                raise ValueError(
                    f"{self._folder.path('')} was built with {name} {self.notes[name]}, not {value}"
                )

    def note(self, **notes: Any) -> None:
        """Commit progress metadata without changing any rows."""
        self._commit(self._folders, notes)

    def append(
        self, df: DataFrame, *, in_date_ranges: bool = False, **notes: Any
    ) -> None:
        """Append rows. Set `in_date_ranges` to skip the shuffle if `df` is already range-partitioned by date."""
        self._swap([], df, notes, in_date_ranges)
        self._merge(
            [
                name
                for names in self._folders.values()
                for name in self._due_for_merging(names)
            ]
        )

    def upsert(self, df: DataFrame, combine: Mapping[str, str], **notes: Any) -> None:
        """Upsert rows with unique keys. Rows are stored as is and merged on read into one row per key.

        `combine` maps each value column to the aggregate that merges its stored and new values: sum, min or max.
        All other columns form the key.
        """
        self._combine = dict(combine)
        self.append(df, **notes)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Replace all rows."""
        self.replace(self._folders, df, **notes)

    def replace(self, months: Iterable[str], df: DataFrame, **notes: Any) -> None:
        """Atomically drop the `months` partitions and append `df`. Existing files of other months are untouched."""
        self._swap(
            [name for month in months for name in self._folders.get(month, [])],
            df,
            notes,
        )

    def compact(self) -> None:
        """Compact each month partition that spans multiple folders."""
        self._merge(
            [
                name
                for names in self._folders.values()
                if len(names) > 1
                for name in names
            ]
        )

    def _read(
        self, months: Iterable[str], apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read and filter months. Only multi-folder months can have duplicate keys, so the rest skip the shuffle."""
        merged_folders, unmerged_folders = [], []
        for names in (self._folders.get(month, []) for month in months):
            (
                unmerged_folders if self._combine and len(names) > 1 else merged_folders
            ).extend(names)
        dfs = [apply_filter(self._scan(merged_folders))] if merged_folders else []
        if unmerged_folders:
            dfs.append(self._folded(apply_filter(self._scan(unmerged_folders))))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self._spark.range(0).to(self._schema).limit(0)
        )

    def _read_days_of(
        self, df: DataFrame, keys: list[str], max_broadcast_bytes: int
    ) -> DataFrame:
        """Read stored rows for the days in `df`, filtering sparse days by key and reading dense days in full.

        A file spans many days, so a month with both sparse and dense days is scanned only once.
        """
        day = F.col(self._date_column).cast("string").alias("day")
        size = F.sum(estimate_row_bytes(df.select(*keys)))
        daily_sizes = (
            df.groupBy(day, self.month().alias("month"))
            .agg(size.alias("bytes"))
            .collect()
        )
        days = sorted(daily_sizes, key=lambda row: row.bytes)
        num_sparse = sum(
            total <= max_broadcast_bytes
            for total in accumulate(row.bytes for row in days)
        )
        sparse_days = [row for row in days[:num_sparse] if row.month in self._folders]
        is_sparse = self._is_on(sparse_days)
        is_dense = self._is_on(days[num_sparse:])
        sparse_keys = F.broadcast(df.filter(is_sparse).select(*keys))

        def filter_by_day_and_key(stored: DataFrame) -> DataFrame:
            return stored.filter(is_dense | is_sparse).filter(
                is_dense | F.struct(*keys).isin(sparse_keys)
            )

        sparse_months = {row.month for row in sparse_days}
        dense_df = self._read(
            {row.month for row in days} - sparse_months,
            lambda stored: stored.filter(is_dense),
        )
        return self._read(sparse_months, filter_by_day_and_key).union(dense_df)

    def _scan(self, names: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder.path, names)
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        if not self._combine:
            return df
        key_cols = [name for name in self.columns if name not in self._combine]
        agg_exprs = (
            F.call_function(aggregate, name).alias(name)
            for name, aggregate in self._combine.items()
        )
        return df.groupBy(*key_cols).agg(*agg_exprs).select(*self.columns)

    def _is_on(self, days: list[Row]) -> Column:
        date_literals = ", ".join(f"DATE '{row.day}'" for row in days)
        return (
            F.expr(f"{self._date_column} IN ({date_literals})")
            if days
            else F.lit(False)
        )

    def _due_for_merging(self, names: list[str]) -> list[str]:
        """Select a month's folders to compact, starting at the oldest that is no larger than all newer ones combined.

        Return an empty list if fewer than `MERGED_AT_ONCE` folders qualify.
        """
        for start in range(len(names) - MERGED_AT_ONCE + 1):
            if self._size_of(names[start]) <= sum(
                map(self._size_of, names[start + 1 :])
            ):
                return names[start:]
        return []

    def _merge(self, names: list[str]) -> None:
        if names:
            self._swap(names, self._folded(self._scan(names)), {})

    def _swap(
        self,
        old_folders: list[str],
        df: DataFrame,
        notes: dict[str, Any],
        in_date_ranges: bool = False,
    ) -> None:
        new_dir = self._folder.new_name(_change_prefix(self._version + 1))
        df = (
            df.select(*self.columns)
            .to(self._schema)
            .withColumn(_PARTITION_COLUMN, self.month())
        )
        if self._date_column is not None:
            # Rebalancing coalesces small months and splits large ones. Sorting by date enables data skipping on read.
            df = df if in_date_ranges else df.hint("rebalance", _PARTITION_COLUMN)
            df = df.sortWithinPartitions(_PARTITION_COLUMN, self._date_column)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.path(new_dir), compression=HIGH_COMPRESSION_CODEC
        )

        dropped = set(old_folders)
        folders = {
            month: [name for name in names if name not in dropped]
            for month, names in self._folders.items()
        }
        new_partitions = self._folder.names(new_dir)
        if not new_partitions:
            self._folder.discard(new_dir)
        for name in new_partitions:
            folders.setdefault(name.removeprefix(f"{_PARTITION_COLUMN}="), []).append(
                f"{new_dir}/{name}"
            )
            self._last_use_of_own_folders[f"{new_dir}/{name}"] = self._version
        self._commit({month: names for month, names in folders.items() if names}, notes)

    def _commit(self, folders: dict[str, list[str]], new_notes: dict[str, Any]) -> None:
        notes = self.notes | new_notes
        name = _commit_name(self._version + 1)
        self._folder.create_json(
            name, {"folders": folders, "combine": self._combine, "notes": notes}
        )
        self._version, self._folders, self.notes = self._version + 1, folders, notes
        logger.info("committed %s", self._folder.path(name))
        self._discard_expired_folders()

    def _discard_expired_folders(self) -> None:
        """Delete this writer's superseded folders past retention, so streaming jobs do not fill the disk."""
        active_folders = {name for names in self._folders.values() for name in names}
        for name, last_active_version in list(self._last_use_of_own_folders.items()):
            if name in active_folders:
                self._last_use_of_own_folders[name] = self._version
            elif self._version - last_active_version > self._kept_versions:
                change_dir = name.partition("/")[0]
                self._folder.discard(
                    name if len(self._folder.names(change_dir)) > 1 else change_dir
                )
                del self._last_use_of_own_folders[name]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders the table at `path` no longer references, for its owner to delete. Excludes in-progress writes."""
    folder = Folder(spark, path)
    version, commit = _find_latest_commit(folder)
    active_folders = {
        name for names in commit.get("folders", {}).values() for name in names
    }
    written = (
        name
        for name in folder.matches(f"change-*/{_PARTITION_COLUMN}=*")
        if name < _change_prefix(version + 1)
    )
    return [folder.path(name) for name in written if name not in active_folders]


def _find_latest_commit(folder: Folder) -> tuple[int, dict[str, Any]]:
    """Return the latest version and its commit. Versions are contiguous, so binary search avoids a file listing."""
    upper_bound = 1
    while folder.exists(_commit_name(upper_bound)):
        upper_bound *= 2
    version = bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not folder.exists(_commit_name(number)),
    )
    return version, folder.read_json(_commit_name(version)) if version else {}


def _commit_name(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010d}.json"


def _change_prefix(version: int) -> str:
    return f"change-{version:010d}"
