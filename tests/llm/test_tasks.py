"""Test that Python workers release memory after a task finishes. Assumes the workers run locally."""

import os
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktally.llm.tasks import map_batches, map_cogroups, map_groups

SCHEMA = "pid BIGINT, pages BIGINT"
HELPERS = {
    "batches": lambda make_df, func: map_batches(make_df(), func, SCHEMA),
    "groups": lambda make_df, func: map_groups(make_df(), "key", func, SCHEMA),
    "cogroups": lambda make_df, func: map_cogroups(
        make_df(), make_df(), "key", func, SCHEMA
    ),
}


@pytest.mark.parametrize("helper", HELPERS)
def test_worker_releases_freed_memory_despite_heap_fragmentation(spark, helper):
    def get_resident_pages(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1])

    def fragment_heap(rows, *_):
        list(rows)
        arrays = [np.ones(100_000, np.uint8) for _ in range(2_001)]
        sys.lasting_arrays = arrays[::100]
        yield [os.getpid()], [get_resident_pages(os.getpid())]

    def make_single_group_df():
        return spark.range(200_000, numPartitions=1).withColumn("key", F.col("id") >= 0)

    ((pid, pages),) = HELPERS[helper](make_single_group_df, fragment_heap).collect()
    assert (pages - get_resident_pages(pid)) * os.sysconf("SC_PAGE_SIZE") > 150_000_000
