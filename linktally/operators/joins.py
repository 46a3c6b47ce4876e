"""Join helpers for skewed keys. Only inner, left, semi and anti joins are supported.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which
is not the case for a side that was just aggregated. Hot keys are therefore salted explicitly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.operators.counts import count_by
from linktally.sinks.scratch import checkpoint_dataframe

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Size of a row with a few numeric columns in a join hash table, excluding string and binary data.
BYTES_PER_ROW = 48

MIN_HOT_ROWS = 20_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# A key at the hot threshold gets the minimum number of salts; larger keys get proportionally more.
_MIN_SALTS, _MAX_SALTS = 32, 4_096
_LOOKUP_SALTS = 64

ROWS_PER_SALT = 250


def estimate_row_bytes(lookup: DataFrame) -> Column:
    """Return an expression estimating each row's size in a join, in bytes."""
    column_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    )
    return sum(column_sizes, F.lit(BYTES_PER_ROW))


def estimate_table_bytes(lookup: DataFrame) -> int:
    """Estimate the table's size in a join, in bytes. Triggers a job, so `lookup` should be materialized."""
    (total_bytes,) = lookup.agg(F.sum(estimate_row_bytes(lookup))).first()
    return total_bytes or 0


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, is_small: bool
) -> DataFrame:
    """Join a single-pass input, such as a stream, to a much smaller lookup table.

    The lookup is broadcast if the caller has measured it as small. Otherwise it is replicated once per salt,
    and the input rows are salted by partition ID.
    """
    if is_small:
        return rows.join(F.broadcast(lookup), keys, how)
    return _salted_join(
        rows,
        lookup.hint("merge"),
        keys,
        how,
        F.spark_partition_id(),
        F.lit(_LOOKUP_SALTS),
    )


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for a table's most frequent keys. They affect only partitioning, never the join result."""

    salts_by_hash: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "HotKeys":
        """Find keys with at least `MIN_HOT_ROWS` rows. Triggers a job, so `rows` should be materialized."""
        hot_keys = count_by(rows, F.xxhash64(*keys).alias("hash")).filter(
            F.col("n") >= MIN_HOT_ROWS
        )
        top_keys = hot_keys.orderBy(F.desc("n")).take(_MAX_HOT_KEYS)
        return cls(
            {
                key.hash: min(_MIN_SALTS * key.n // MIN_HOT_ROWS, _MAX_SALTS)
                for key in top_keys
            }
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, *keys: str) -> "HotKeys":
        """Like `of`, but use materialized per-key counts (column n) to avoid rescanning the rows."""
        hot_keys = counts.filter(F.col("n") >= MIN_HOT_ROWS).select(
            F.xxhash64(*keys).alias("hash"), "n"
        )
        top_keys = hot_keys.orderBy(F.desc("n")).take(_MAX_HOT_KEYS)
        return cls(
            {
                key.hash: min(_MIN_SALTS * key.n // MIN_HOT_ROWS, _MAX_SALTS)
                for key in top_keys
            }
        )

    def join(
        self, rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join with hot keys salted across tasks; only their matching rows in `other` are replicated."""
        if not self.salts_by_hash:
            return rows.join(other, keys, how)
        key_hash = F.xxhash64(*keys)
        hot_hashes = list(self.salts_by_hash)
        salt_counts = F.map_from_arrays(
            F.lit(hot_hashes), F.lit(list(self.salts_by_hash.values()))
        )
        n_salts = F.when(key_hash.isin(hot_hashes), salt_counts[key_hash]).otherwise(1)
        return _salted_join(rows, other, keys, how, F.xxhash64(*rows.columns), n_salts)


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and apply `HotKeys.join`, for a materialized table joined on these keys only once."""
    return HotKeys.of(rows, *keys).join(rows, other, keys, how)


def join_many_to_many(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted many-to-many inner join. `rows` should be materialized.

    A key's cost is the product of its row counts on both sides, so even one with a tiny share of the rows can cause
    a straggler. Every key therefore gets one salt per `rows_per_salt` rows, with no cap on the number of salted keys.
    """
    n_salts = F.ceil(F.col("n") / rows_per_salt).cast("int").alias("n_salts")
    salt_counts = checkpoint_dataframe(
        count_by(rows, *keys).filter(F.col("n") > rows_per_salt).select(*keys, n_salts)
    )
    lookup_bytes = estimate_table_bytes(salt_counts)
    if not lookup_bytes:
        return rows.join(other, keys)
    sides = (
        join_lookup(
            side, salt_counts, keys, "left", lookup_bytes <= MAX_BROADCAST_BYTES
        )
        for side in (rows, other)
    )
    joined = _salted_join(
        *sides,
        keys,
        "inner",
        F.xxhash64(*rows.columns),
        F.coalesce("n_salts", F.lit(1)),
    )
    return joined.drop("n_salts")


def _salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    salt_source: Column,
    n_salts: Column,
) -> DataFrame:
    salted = rows.withColumn("salt", F.pmod(salt_source, n_salts).cast("int"))
    replicated = other.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
