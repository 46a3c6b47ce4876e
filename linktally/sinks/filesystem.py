"""File system operations not covered by Spark's readers and writers."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self._path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the folder itself by default."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, excluding markers, checksums and other hidden files."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str, only_files: bool = False) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob such as `*/part-*`."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        paths = (
            status.getPath().toString()
            for status in statuses
            if not only_files or status.isFile()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def modified_at(self, name: str) -> datetime:
        """Return the entry's modification time in UTC."""
        return datetime.fromtimestamp(
            self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000, UTC
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def rename(self, source: str, target: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target exists."""
        destination = self._at(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.path(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def set_aside(self, name: str) -> None:
        """Move the entry, if it exists, to a timestamped backup under `_replaced`."""
        if self.exists(name):
            self.rename(name, f"_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, value: Any) -> None:
        """Atomically write a value to a small JSON file using `create_file`."""
        self.create_file(name, json.dumps(value, sort_keys=True).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically write a small file. The file must not already exist."""
        with self.draft() as staging_file:
            with closing(self._fs.create(self._at(staging_file))) as stream:
                stream.write(content)
            self.rename(staging_file, name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Only paths at or under a `new_name` from this instance can be deleted."""
        root, *subpath_parts = name.split("/")
        if root not in self._own_names or ".." in subpath_parts:
            raise PermissionError(f"{self.path(name)} was not made by this run")
        self._fs.delete(self._at(name), True)
        self._own_names.discard(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name and delete anything left there on exit."""
        name = self.new_name("_draft")
        try:
            yield name
        finally:
            self.discard(name)

    def can_join_files(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does by relinking blocks."""
        return self._fs.hasPathCapability(self._at(""), "fs.capability.paths.concat")

    def join_files(self, staging_dir: str, target: str) -> None:
        """Concatenate the part files in `staging_dir` into `target`, in part number order.

        No data is copied, so multiple parts require native concatenation support (see `can_join_files`).
        """
        # Part numbers are only padded to five digits, so longer names must sort last.
        names = [
            f"{staging_dir}/{name}" for name in sorted(self.names(staging_dir), key=len)
        ]
        parts = [name for name in names if self.size(name)]
        merged_file = parts[0] if len(parts) == 1 else f"{staging_dir}/joined"
        self._fs.createNewFile(self._at(merged_file))
        if len(parts) > 1:
            sources = self._gateway.new_array(self._hadoop_path, len(parts))
            sources[:] = [self._at(part) for part in parts]
            self._fs.concat(self._at(merged_file), sources)
        self.rename(merged_file, target)

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self.path(name))
