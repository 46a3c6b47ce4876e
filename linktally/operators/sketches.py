"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions.periods import (
    explode_periods,
    mixed_period_label,
    period_start,
)
from linktally.operators.counts import count_by

# 2**13 registers: at most 8 kB per sketch, with a standard error of about 1.2%. Small sets use less space.
_HLL_BITS = 13
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
_QUANTILE_ACCURACY = 20_000

# The error of a frequent-items sketch with m slots is bounded by this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCHES_PER_MERGE = 256
# Safe as a delimiter because log fields cannot contain a newline.
_PAIR_SEPARATOR = "\n"


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(col_name), _HLL_BITS).alias("sketch")


def _distinct_estimate() -> Column:
    """Return the sketch's cardinality estimate, clamped between 1 and the row's exact count n."""
    return F.least(F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)), "n")


def estimate_distinct_dois(referrals: DataFrame) -> DataFrame:
    """Return the exact referral count and approximate distinct DOI count per domain and month."""
    sketches = referrals.groupBy("domain", period_start()).agg(
        F.count("*").alias("n"), _distinct_sketch("doi")
    )
    return sketches.select(
        "domain", "period_start", "n", _distinct_estimate().alias("est_dois")
    )


def build_audience_sketches(resolutions: DataFrame) -> DataFrame:
    """Return the exact count and an HLL sketch of clients per DOI and month. Sketches contain no client addresses."""
    return resolutions.groupBy("doi", period_start()).agg(
        F.count("*").alias("n"), _distinct_sketch("client")
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each DOI's distinct clients per month, year and full range from `build_audience_sketches` output alone."""
    monthly = sketches.withColumnRenamed("period_start", "unit_start").withColumn(
        "period_unit", F.lit("month")
    )
    rollups = (
        sketches.select("doi", explode_periods(["year"], "period_start"), "n", "sketch")
        .groupBy("doi", "period_unit", "unit_start")
        .agg(F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch"))
    )
    return monthly.unionByName(rollups).select(
        "doi",
        "period_unit",
        mixed_period_label(),
        "n",
        _distinct_estimate().alias("est_clients"),
    )


def find_heavy_hitter_pairs(referrals: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all (DOI, domain) pairs with at least `share` of referrals; pairs below half of that are never returned.

    The sketch is sized for an error below 0.25 * `share`, and the reporting threshold is 0.75 * `share`.
    Partial sketches are merged in two levels so that no single task has to merge them all.
    """
    sketch_size = F.lit(2 ** math.ceil(math.log2(4 * _FREQUENT_ITEMS_ERROR / share)))
    max_results = F.lit(math.ceil(2 / share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate",
        F.concat_ws(_PAIR_SEPARATOR, "doi", "domain"),
        sketch_size,
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    top_pairs = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    )
    return (
        referrals.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant so that empty input yields no rows; Spark fails when merging zero sketches.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(top_pairs.alias("pair", "est_n"), "n_total")
        .filter(F.col("est_n") >= 0.75 * share * F.col("n_total"))
        .select(
            F.substring_index("pair", _PAIR_SEPARATOR, 1).alias("doi"),
            F.substring_index("pair", _PAIR_SEPARATOR, -1).alias("domain"),
            "est_n",
            "n_total",
        )
    )


def estimate_popularity_quantiles(resolutions: DataFrame) -> DataFrame:
    """Return each month's distinct DOI count, and the maximum and approximate quantiles of resolutions per DOI."""
    quantiles = F.percentile_approx("n", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        count_by(resolutions, period_start(), "doi")
        .groupBy("period_start")
        .agg(
            F.count("*").alias("n_dois"),
            F.max("n").alias("n_max"),
            quantiles.alias("quantiles"),
        )
        .select("period_start", "n_dois", "n_max", *quantile_columns)
    )
