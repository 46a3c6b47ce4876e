"""Aggregation by long-tailed keys, such as the DOI, where a few values are very frequent and most are rare."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.sinks.scratch import checkpoint_dataframe

_HOT_KEY_SHARE = 0.001
_ROWS_PER_TASK = 500_000


def aggregate_per_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `aggregate(df)`, where `aggregate` groups by at least `key`. `df` should be materialized.

    Map-side aggregation only benefits hot keys. All rows of a rare key are shuffled to one partition, where the key
    compresses well, instead of being serialized to a different partition for each of its groups. A rare key has at
    most 0.1% of the rows, and the partition count scales with the row count.

    Range partitioning preserves the locality of rows stored in sorted order. Hash partitioning would scatter them
    further, and compress them worse, as the partition count grows.
    """
    frequent_items = (
        df.freqItems([key], _HOT_KEY_SHARE)
        .toDF("values")
        .select(F.explode("values").alias(key))
    )
    hot_keys = F.broadcast(checkpoint_dataframe(frequent_items))
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-df.count() // _ROWS_PER_TASK),
    )
    long_tail = df.join(hot_keys, key, "anti").repartitionByRange(n_partitions, key)
    return aggregate(long_tail).union(aggregate(df.join(hot_keys, key, "semi")))
