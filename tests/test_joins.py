"""Tests that skew joins match a plain join and keep tasks balanced when one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from linktally.operators.joins import (
    BYTES_PER_ROW,
    HotKeys,
    join_many_to_many,
    join_lookup,
    join_skewed,
    estimate_table_bytes,
)
from linktally.session import settings
from tests.support import get_query_plan, rows, table

N_ROWS = 90_000
FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def join_large_lookup(left, right, keys, how):
    return join_lookup(left, right, keys, how, is_small=False)


@pytest.fixture(scope="module")
def skewed(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 10, F.col("id"))
    return spark.range(N_ROWS, numPartitions=64).select(join_key.alias("key"), "id")


@pytest.fixture(scope="module")
def lookup(spark):
    records = [
        (0, "hot"),
        (0, "hot again"),
        (11, "rare"),
        (None, "no key"),
        (-1, "unused"),
    ]
    return table(spark, records, "key BIGINT, value STRING")


@pytest.mark.parametrize("join", [join_skewed, join_large_lookup])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, join, how):
    assert rows(join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("join", [join_skewed, join_large_lookup])
def test_hot_key_is_spread_across_partitions(spark, skewed, lookup, join):
    with settings(spark, FIXED_PARTITIONS_CONF):
        partition_counts_df = (
            join(skewed, lookup, ["key"], "left_semi")
            .groupBy(F.spark_partition_id())
            .count()
        )
        (max_partition_rows,) = max(rows(partition_counts_df, "count"))
    assert max_partition_rows < N_ROWS / 3 / 5


def test_many_to_many_join_spreads_any_number_of_hot_keys(spark):
    hot_keys_df = spark.range(1_500 * 60).select(
        (F.col("id") % 1_500).alias("key"), "id"
    )
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = join_many_to_many(
            hot_keys_df, spark.range(-5, 1_500).toDF("key"), ["key"], rows_per_salt=5
        )
        grouped_by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "key"
        )
        actual = rows(grouped_by_key.agg(F.count("*"), F.count_distinct("task") > 2))
    assert actual == [(key, 60, True) for key in range(1_500)]


def test_lookup_is_broadcast_only_when_small(skewed, lookup):
    assert "Broadcast" in get_query_plan(
        join_lookup(skewed, lookup, ["key"], "left", is_small=True)
    )
    assert "Broadcast" not in get_query_plan(
        join_lookup(skewed, lookup, ["key"], "left", is_small=False)
    )


def test_only_frequent_keys_are_detected_as_hot(skewed):
    assert [len(HotKeys.of(skewed, key).salts_by_hash) for key in ("key", "id")] == [
        1,
        0,
    ]


def test_table_size_estimate_includes_string_bytes(spark):
    strings_df = table(spark, [(1, "ö" * 500), (2, None)], "key BIGINT, value STRING")
    assert (
        estimate_table_bytes(strings_df),
        estimate_table_bytes(strings_df.limit(0)),
    ) == (1_000 + 2 * BYTES_PER_ROW, 0)
