"""Approximate aggregations for metrics that would otherwise need a count for every distinct value."""

from pyspark.sql import DataFrame, SparkSession

from linktally.months import MonthRange
from linktally.operators import sketches
from linktally.plans import REPORTING_RANGE
from linktally.sinks.scratch import new_scratch_path, materialize_to_parquet
from linktally.sources.archive import Archive


def approx_distinct_dois(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Estimate the number of distinct DOIs per referring domain and month.

    Columns: domain, period_start, n (exact count) and est_dois (usually within 3%).
    """
    return sketches.estimate_distinct_dois(
        Archive(spark, archive_dir).referrals(months)
    )


def approx_audience_rollup(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct clients per DOI by month, year and whole range from sketches saved to `summaries`.

    Columns: doi, period_unit (month, year or all), period, n (exact count) and est_clients (usually within
    3%). The sketches contain no client addresses.
    """
    audience_sketches = sketches.build_audience_sketches(
        Archive(spark, archive_dir).resolutions(months)
    )
    output_dir = output_dir or new_scratch_path(spark, "audiences")
    return sketches.estimate_audiences(
        materialize_to_parquet(audience_sketches, f"{output_dir}/summaries")
    )


def approx_heavy_pairs(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Find heavy hitters: (DOI, domain) pairs that account for roughly 0.1% or more of all referrals.

    Every pair above 0.1% is returned, and none below 0.05%. Columns: doi, domain, est_n and n_total (exact
    count of all referrals).
    """
    return sketches.find_heavy_hitter_pairs(
        Archive(spark, archive_dir).referrals(months)
    )


def approx_popularity_quantiles(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Estimate monthly quantiles of the number of resolutions per DOI.

    Columns: period_start, the exact n_dois and n_max, and the estimated quantiles p50, p90, p99 and p999.
    """
    return sketches.estimate_popularity_quantiles(
        Archive(spark, archive_dir).resolutions(months)
    )
