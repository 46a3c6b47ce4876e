"""Helpers for materializing the text operators' intermediate tables and selecting bounded subsets of large tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktally.operators.joins import MAX_BROADCAST_BYTES, estimate_table_bytes
from linktally.session import settings
from linktally.sinks.scratch import materialized_for_a_while

Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Each step is materialized, so its shuffle files, which may be as large as the corpus, can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory, with one copy in the JVM and one in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared folder. The tables are deleted on exit."""
    with settings(spark, _STEP_SETTINGS), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized_for_a_while(df))
    pa.default_memory_pool().release_unused()


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a "semi" or "anti" join against `keys`, a materialized single-column table.

    The keys are broadcast if their estimated size allows, which avoids shuffling `df` and its text.
    """
    key_name = unique_column_name()
    renamed_keys = keys.toDF(key_name)
    can_broadcast = estimate_table_bytes(renamed_keys) <= MAX_BROADCAST_BYTES
    return df.join(
        F.broadcast(renamed_keys) if can_broadcast else renamed_keys,
        key == F.col(key_name),
        how,
    )


def top_k_by_count(counts: DataFrame, limit: int, *groups: str) -> DataFrame:
    """Return up to `limit` top rows by n per group of a materialized table. Ties spanning the cutoff are all excluded.

    The cutoff is computed over the distinct values of n; counts that sum to N have fewer than sqrt(2N) such values.
    """
    window = Window.partitionBy(*groups).orderBy(F.desc("n"))
    histogram = (
        counts.groupBy(*groups, "n")
        .count()
        .withColumn("rows", F.sum("count").over(window))
    )
    cutoffs = (
        histogram.filter(F.col("rows") <= limit)
        .groupBy(*groups)
        .agg(F.min("n").alias("least"))
    )
    if groups:
        return (
            counts.join(F.broadcast(cutoffs), list(groups))
            .filter("n >= least")
            .drop("least")
        )
    return counts.filter(F.col("n") >= F.lit(cutoffs.first().least))


def about(df: DataFrame, fraction: float, *key: str) -> DataFrame:
    """Deterministically sample about `fraction` of the rows by hashing the key columns."""
    n_buckets = 1 << 52
    return df.filter(
        F.pmod(F.xxhash64(*key), F.lit(n_buckets)) < int(min(fraction, 1) * n_buckets)
    )
