"""Rank by count descending, then by name in code-point order, without shuffling a whole group to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktally.sinks.scratch import checkpoint_dataframe

TOP_LIMIT = 100
TOP_THRESHOLD = 100

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256


def most_frequent(name_col: str, count_col: str = "n") -> Column:
    """Return an aggregate that selects the name with the highest count, breaking ties by name."""
    return F.min_by(name_col, F.struct(-F.col(count_col), name_col))


def _top_n_by_window(
    counts: DataFrame, group_cols: list[Column | str], name_col: str, limit: int
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("n"), name_col)
    return counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= limit
    )


def top_per_group(
    counts: DataFrame, group_col: str, name_col: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with their rank in `place`.

    Spark applies the window group limit before the shuffle, but only for small limits. For larger
    limits, each group is salted and the top rows from all salts are ranked again.
    """
    if limit > int(counts.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        counts = _top_n_by_window(
            counts,
            [group_col, F.pmod(F.xxhash64(name_col), F.lit(_NUM_SALTS))],
            name_col,
            limit,
        )
    return _top_n_by_window(counts, [group_col], name_col, limit)


def with_ranks(counts: DataFrame, group_col: str, name_col: str) -> DataFrame:
    """Add every row's rank within its group as `place`, with no limit.

    Rows are range-partitioned and sorted. A row's rank is its position within its partition plus the
    group's row count in earlier partitions, which requires only one offset per partition and group.
    """
    sort_cols = [F.col(group_col), F.desc("n"), F.col(name_col)]
    positions = {
        "range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_counts = checkpoint_dataframe(
        counts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(positions)
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("range")
    offsets = (
        sorted_counts.groupBy(group_col, "range")
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .select(
            group_col,
            "range",
            (F.sum("size").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        )
    )
    rank = F.col("position") + F.col("shift")
    return sorted_counts.join(offsets, [group_col, "range"]).select(
        *counts.columns, rank.alias("place")
    )


def ranked_domains() -> Column:
    """Return an aggregate that collects a small `top_per_group` group into (domain, n) structs, ordered by rank."""
    entries = F.sort_array(F.collect_list(F.struct("place", "domain", "n")))
    return F.transform(entries, lambda entry: entry.dropFields("place"))


def top_domain_lists(
    counts: DataFrame, threshold: int = TOP_THRESHOLD, limit: int = TOP_LIMIT
) -> DataFrame:
    """List the top domains whose count exceeds `threshold` for each period_start.

    The threshold is applied after the limit, so a period with no qualifying domains still has a row.
    """
    above_threshold = F.filter(ranked_domains(), lambda entry: entry.n > threshold)
    top_domains = top_per_group(counts, "period_start", "domain", limit)
    return top_domains.groupBy("period_start").agg(above_threshold.alias("top_domains"))
