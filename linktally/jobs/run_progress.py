"""Checkpoint state for a resumable run: attempts, their options, parsed logs and completed tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linktally.sinks.filesystem import Folder
from linktally.sinks.scratch import HIGH_COMPRESSION_CODEC


class RunProgress:
    """Append-only run state stored in `<output_dir>/_progress`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{output_dir}/_progress")

    def attempts(self) -> int:
        """Return the number of attempts started."""
        return len(self._folder.names("attempts"))

    def check_options(self, options: dict[str, object]) -> None:
        """Reject options that differ from the first attempt's, to keep completed and remaining tasks consistent."""
        original = self._folder.read_json("attempts/1") if self.attempts() else options
        changed = sorted(
            name
            for name in original.keys() | options.keys()
            if original.get(name) != options.get(name)
        )
        if changed:
            raise ValueError(f"cannot resume with a different {', '.join(changed)}")

    def begin_attempt(self, options: dict[str, object]) -> int:
        """Record a new attempt and return its 1-based number."""
        attempt = self.attempts() + 1
        self._folder.create_json(f"attempts/{attempt}", options)
        return attempt

    def summary(self, parse_logs: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpointed summary, calling `parse_logs` only if no attempt has finished writing one."""
        if not self._folder.exists("parsed"):
            name = self._folder.new_name("summary")
            parse_logs().write.parquet(
                self._folder.path(name), compression=HIGH_COMPRESSION_CODEC
            )
            self._folder.create_json("parsed", name)
        return self._spark.read.parquet(
            self._folder.path(self._folder.read_json("parsed"))
        )

    def finish_task(self, task: str, attempt: int) -> None:
        """Record that all of the task's output folders are complete."""
        self._folder.create_json(f"finished/{task}", attempt)

    def finished_tasks(self) -> dict[str, int]:
        """Map each completed task to the attempt that committed its output."""
        return {
            task: self._folder.read_json(f"finished/{task}")
            for task in self._folder.names("finished")
        }
