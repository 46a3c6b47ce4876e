"""Breakdowns by referring site. `monthly_hosts` holds monthly host occurrences; see `SuffixList.host_sightings`."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.functions.dois import publisher_prefix
from linktally.functions.periods import (
    PERIODS,
    FULL_RANGE,
    explode_periods,
    mixed_period_label,
    period_start,
)
from linktally.functions.referrers import KINDS, is_web
from linktally.functions.statuses import is_not_found
from linktally.operators.counts import (
    count_by,
    occurrence_rollup_aggregates,
    sum_by,
    sum_if,
)
from linktally.operators.joins import join_skewed
from linktally.operators.ranking import most_frequent
from linktally.sinks.scratch import checkpoint_dataframe

_DRILLDOWN_LEVELS = ["domain_name", "domain", "full_domain"]


def compute_kind_shares(monthly_hosts: DataFrame) -> DataFrame:
    """Compute the monthly count and share of each referrer kind, including kinds with no referrals."""
    kind_totals = (sum_if(F.col("kind") == kind).alias(kind) for kind in KINDS)
    return (
        monthly_hosts.groupBy("period_start")
        .agg(F.sum("n").alias("total"), *kind_totals)
        .unpivot(["period_start", "total"], list(KINDS), "kind", "n")
        .select(
            "period_start", "kind", "n", (F.col("n") / F.col("total")).alias("share")
        )
    )


def find_unknown_suffixes(host_occurrences: DataFrame) -> DataFrame:
    """Group web hosts with no known suffix by their last label, with occurrence statistics and the top host."""
    return (
        host_occurrences.filter(is_web() & (F.col("etld") == ""))
        .groupBy(F.col("domain_name").alias("ending"), "full_domain")
        .agg(*occurrence_rollup_aggregates())
        .groupBy("ending")
        .agg(
            *occurrence_rollup_aggregates(),
            F.count("*").alias("n_hosts"),
            most_frequent("full_domain").alias("top_host"),
        )
        .select("ending", "n", "n_hosts", "first_seen", "last_seen", "top_host")
    )


def build_drilldown(monthly_hosts: DataFrame) -> DataFrame:
    """Roll up yearly web referrals by domain name, domain and host, each with its share of the parent total.

    Parent totals use a join rather than a window because of skew: one domain name may have most of the hosts.
    """
    year = F.year("period_start").alias("event_year")
    nodes = checkpoint_dataframe(
        sum_by(monthly_hosts.filter(is_web()), year, *_DRILLDOWN_LEVELS)
    )
    levels = []
    for depth in (3, 2, 1):
        parent_key = ["event_year", *_DRILLDOWN_LEVELS[: depth - 1]]
        parents = sum_by(nodes, *parent_key)
        level = join_skewed(
            nodes, parents.withColumnRenamed("n", "parent_n"), parent_key
        ).select(
            "event_year",
            F.lit(depth).alias("depth"),
            *_DRILLDOWN_LEVELS[:depth],
            *(F.lit("").alias(name) for name in _DRILLDOWN_LEVELS[depth:]),
            "n",
            (F.col("n") / F.col("parent_n")).alias("share"),
        )
        levels.append(level)
        nodes = parents
    return reduce(DataFrame.unionByName, levels)


def count_for_all_periods(referrals: DataFrame) -> DataFrame:
    """Count each domain's referrals and distinct DOIs per day, month, year and full range.

    A DOI is counted only on the first day the domain refers to it in a period. This makes the counts additive, so
    periods are rolled up from one row per domain and day. Each window partition has at most one row per day.
    """
    previous_date = F.lag("event_date").over(
        Window.partitionBy("domain", "doi").orderBy("event_date")
    )
    is_repeat = {
        period: F.col("day_before") >= period_start(period) for period in PERIODS
    }
    is_repeat[FULL_RANGE] = F.isnotnull("day_before")
    new_doi_counts = (
        (F.count("*") - F.count_if(condition)).alias(f"new_{unit}")
        for unit, condition in is_repeat.items()
    )
    unit_doi_count = F.coalesce(
        *(
            F.when(F.col("period_unit") == unit, F.col(f"new_{unit}"))
            for unit in is_repeat
        )
    )
    return (
        count_by(referrals, "domain", "doi", "event_date")
        .withColumn("day_before", previous_date)
        .groupBy("domain", "event_date")
        .agg(F.sum("n").alias("n"), *new_doi_counts)
        .select("*", explode_periods(PERIODS, "event_date"))
        .groupBy("domain", "period_unit", "unit_start")
        .agg(F.sum("n").alias("n"), F.sum(unit_doi_count).alias("n_dois"))
        .select("domain", "period_unit", mixed_period_label(), "n", "n_dois")
    )


def count_by_doi_prefix(referrals: DataFrame) -> DataFrame:
    """Count referrals and distinct DOIs per publisher prefix, domain and month."""
    doi_counts = count_by(referrals, "doi", "domain", period_start()).withColumn(
        "prefix", publisher_prefix()
    )
    return doi_counts.groupBy("prefix", "domain", "period_start").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_dois")
    )


def find_broken_links(referrals: DataFrame) -> DataFrame:
    """Find sites that link to nonexistent DOIs, with each site's most frequent not-found DOI."""
    # A site's working links are grouped into a single row with a null DOI.
    bad_doi = F.when(is_not_found(), F.col("doi")).alias("bad_doi")
    return (
        count_by(referrals.filter(is_web()), "domain", bad_doi)
        .withColumn("n_bad", F.when(F.isnull("bad_doi"), 0).otherwise(F.col("n")))
        .groupBy("domain")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_bad").alias("n_not_found"),
            (F.sum("n_bad") / F.sum("n")).alias("rate"),
            F.count("bad_doi").alias("n_bad_dois"),
            most_frequent("bad_doi", "n_bad").alias("worst_doi"),
        )
        .filter(F.col("n_not_found") > 0)
    )
