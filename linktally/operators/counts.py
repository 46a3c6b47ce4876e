"""Count aggregations. Counts are combined map-side, so a hot key shuffles only one row per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count `n` for each distinct key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the counts in `n` to a coarser key."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def sum_if(condition: Column, count_col: str = "n") -> Column:
    """Sum `count_col` over the rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def summarize_occurrences(resolutions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the count `n` and the `first_seen` and `last_seen` dates for each key."""
    return resolutions.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
    )


def occurrence_rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up `summarize_occurrences` output to a coarser key."""
    return [
        F.sum("n").alias("n"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
