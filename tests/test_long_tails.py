"""Tests for aggregating skewed data with one hot key and a long tail. The DOIs are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from linktally.operators.counts import count_by
from linktally.operators.long_tails import aggregate_per_key


def test_rare_keys_are_colocated_and_hot_key_is_aggregated_separately(spark):
    records = [(f"10.1/{index}", day) for index in range(5_000) for day in (1, 2, 2, 3)]
    records += [
        (None, 1),
        (None, 1),
        *(("10.1/hot", day % 500) for day in range(10_000)),
    ]
    input_df = spark.createDataFrame(records, "doi STRING, day INT")
    hot_row_counts = []

    def count_per_day(subset_df):
        hot_row_counts.append(subset_df.filter("doi = '10.1/hot'").count())
        return count_by(subset_df, "doi", "day")

    counts = (
        aggregate_per_key(input_df, "doi", count_per_day)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in counts) == Counter(
        (*key, n) for key, n in Counter(records).items()
    )
    assert hot_row_counts == [0, 10_000]
    partitions_per_doi = Counter(
        doi for doi, _ in {(row.doi, row.task) for row in counts}
    )
    assert sum(n == 1 for n in partitions_per_doi.values()) >= 4_000


def test_rare_keys_are_range_partitioned_evenly(spark):
    input_df = spark.range(40_000).select(
        F.format_string("10.1/%05d", "id").alias("doi")
    )
    collected_subsets = []

    def count_per_doi(subset_df):
        collected_subsets.append(
            subset_df.withColumn("task", F.spark_partition_id()).collect()
        )
        return count_by(subset_df, "doi")

    assert (
        aggregate_per_key(input_df, "doi", count_per_doi).filter("n = 1").count()
        == 40_000
    )
    partition_ids = [partition_id for _, partition_id in sorted(collected_subsets[0])]
    assert partition_ids == sorted(partition_ids)
    assert (
        max(Counter(partition_ids).values())
        < 2 * len(partition_ids) / spark.sparkContext.defaultParallelism
    )
