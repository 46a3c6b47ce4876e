"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

_STARTUP_SETTINGS = {
    "spark.app.name": "linktally",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parsing costs far more than reading, so even small inputs are worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if that adds a shuffle before the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for log parsing. `overrides` and spark-submit SQL settings take precedence.

    These defaults do not affect results: every job also runs on a caller-provided session.
    """
    spark = SparkSession.builder.config(
        map=_STARTUP_SETTINGS | (overrides or {})
    ).getOrCreate()
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item in a thread pool so that small jobs share the cluster.

    With a single worker, items run sequentially and a failure skips the remaining items.
    """
    if max_workers == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
