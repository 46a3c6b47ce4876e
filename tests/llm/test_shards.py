"""Test block shuffles, scratch tables, top-k selection and broadcast size limits."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktally.llm import tables
from linktally.llm.arrays import merge_sums
from linktally.llm.shards import BLOCK_SCHEMA, Shards, pack, reduce_shards, unpack
from linktally.llm.tables import filter_by_keys, top_k_by_count, scratch_tables
from linktally.llm.tasks import map_batches
from linktally.session import settings
from tests.llm.support import create_df
from tests.support import get_query_plan, rows


@pytest.mark.parametrize("size", [0, 1, 1_000])
def test_pack_unpack_round_trip(size):
    rng = np.random.default_rng(1)
    columns = [
        rng.integers(2**64, size=size, dtype=np.uint64),
        rng.random(size, np.float32),
        -np.arange(size),
    ]
    for actual, expected in zip(unpack(pack(*columns)), columns, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_packing_mixed_hashes_and_small_ids_has_low_size_overhead():
    rng = np.random.default_rng(2)
    small_ids, hashes = (
        rng.integers(high, size=size, dtype=np.uint64)
        for high, size in ((256, 90_000), (2**64, 10_000))
    )
    mixed = rng.permutation(np.concatenate([small_ids, hashes]))
    np.testing.assert_array_equal(*unpack(pack(mixed)), mixed, strict=True)
    assert len(pack(mixed)) < 1.1 * (len(pack(small_ids)) + len(pack(hashes)))


def test_sums_are_correct_across_multiple_merges():
    keys, sums = merge_sums(
        (np.arange(700_000) % 5, np.ones(700_000, np.int8)) for _ in range(5)
    )
    assert (keys.tolist(), sums.tolist()) == ([0, 1, 2, 3, 4], [700_000] * 5)


@pytest.mark.parametrize("fan_out", [3, 2048])
def test_single_and_multi_stage_shuffles_route_entries_to_correct_shard(spark, fan_out):
    shards = Shards(23, fan_out)

    def partition_batches(batches):
        return (
            shards.deal(batch["id"].to_numpy() % 23, batch["id"].to_numpy())
            for batch in batches
        )

    def tag_with_shard(shard, blocks):
        return ((ids, np.full(len(ids), shard)) for (ids,) in blocks)

    blocks_df = map_batches(
        spark.range(500, numPartitions=2), partition_batches, BLOCK_SCHEMA
    )
    assert blocks_df.count() == 2 * min(fan_out, 23)
    actual = reduce_shards(
        shards.deliver(blocks_df), tag_with_shard, "number BIGINT, shard BIGINT"
    )
    assert rows(actual) == [(row_id, row_id % 23) for row_id in range(500)]


def test_top_k_by_count_never_exceeds_limit(spark):
    counts = create_df(
        spark,
        [("a", 9), ("a", 5), ("a", 5), ("b", 2), ("b", 1)],
        "kind STRING, n BIGINT",
    )
    assert rows(top_k_by_count(counts, 2, "kind")) == [("a", 9), ("b", 1), ("b", 2)]
    assert rows(top_k_by_count(counts, 3)) == [("a", 5), ("a", 5), ("a", 9)]


def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    df, keys = spark.range(4), spark.range(2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_query_plan(
            filter_by_keys(df, F.col("id"), keys, "anti")
        )
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1)
        shuffled = filter_by_keys(df, F.col("id"), keys, "anti")
        assert "Broadcast" not in get_query_plan(shuffled)
        assert rows(shuffled) == [(2,), (3,)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
