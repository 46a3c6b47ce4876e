"""Compare the ranking operators with a plain Python sort."""

import random

import pytest

from linktally.operators.ranking import top_per_group, with_ranks
from linktally.session import settings
from tests.support import rows, table

RNG = random.Random(4)
COUNTS = [
    (group, f"{prefix}{index}", RNG.choice([1, 1, 1, 2, 3, RNG.randrange(1, 500)]))
    for group, size in (("hot", 900), ("small", 2))
    for index in range(size)
    for prefix in ("", "～", "😀")
]
EXPECTED_RANKS = {
    (group, name): rank
    for group in ("hot", "small")
    for rank, (_, name) in enumerate(
        sorted((-n, name) for row_group, name, n in COUNTS if row_group == group),
        start=1,
    )
}
SCHEMA = "period STRING, name STRING, n BIGINT"


@pytest.mark.parametrize("limit", [1, 100, 1500])
def test_returns_top_n_rows_per_group(spark, limit):
    result = rows(
        top_per_group(table(spark, COUNTS, SCHEMA), "period", "name", limit),
        "period",
        "name",
        "place",
    )
    assert result == sorted(
        (*key, rank) for key, rank in EXPECTED_RANKS.items() if rank <= limit
    )


@pytest.mark.parametrize("ranges", ["1", "13"])
def test_ranks_are_independent_of_shuffle_partition_count(spark, ranges):
    conf = {
        "spark.sql.shuffle.partitions": ranges,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        result = rows(
            with_ranks(table(spark, COUNTS, SCHEMA), "period", "name"),
            "period",
            "name",
            "place",
        )
    assert result == sorted((*key, rank) for key, rank in EXPECTED_RANKS.items())
