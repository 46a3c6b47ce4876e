"""Per-DOI usage metrics. DOIs are compared exactly as logged unless a function says otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.functions.dois import normalize_doi, strip_trailing_punctuation
from linktally.functions.periods import period_start
from linktally.functions.referrers import is_web
from linktally.functions.statuses import is_found, is_not_found
from linktally.months import MonthRange
from linktally.operators.counts import (
    count_by,
    occurrence_rollup_aggregates,
    summarize_occurrences,
    sum_if,
)
from linktally.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    estimate_table_bytes,
)
from linktally.operators.ranking import (
    TOP_LIMIT,
    most_frequent,
    ranked_domains,
    top_per_group,
)
from linktally.sinks.scratch import checkpoint_dataframe, materialized_for_a_while


def find_spelling_variants(resolutions: DataFrame) -> DataFrame:
    """Find DOIs logged under multiple spellings, with their total count and most frequent spelling."""
    return (
        count_by(resolutions, "doi")
        .groupBy(normalize_doi().alias("normal_doi"))
        .agg(
            F.count("*").alias("n_spellings"),
            F.sum("n").alias("n"),
            most_frequent("doi").alias("top_spelling"),
            F.max("n").alias("n_top"),
        )
        .filter(F.col("n_spellings") > 1)
    )


def find_never_resolved(resolutions: DataFrame) -> DataFrame:
    """Find DOIs that never resolved, each with any resolved DOI it matches after stripping trailing punctuation."""
    # Count distinct clients only for failed requests, so a popular valid DOI still shuffles one row per task.
    failing_client = F.when(is_not_found(), F.col("client"))
    doi_stats = checkpoint_dataframe(
        resolutions.groupBy("doi").agg(
            F.count("*").alias("n"),
            F.count_distinct(failing_client).alias("n_clients"),
            F.min("event_date").alias("first_seen"),
            F.max("event_date").alias("last_seen"),
            F.bool_and(is_not_found()).alias("always_missing"),
            F.bool_or(is_found()).alias("ever_found"),
        )
    )
    resolved_dois = doi_stats.filter("ever_found").select(
        F.col("doi").alias("likely_doi")
    )
    return (
        doi_stats.filter("always_missing")
        .join(
            resolved_dois, strip_trailing_punctuation() == F.col("likely_doi"), "left"
        )
        .select("doi", "n", "n_clients", "first_seen", "last_seen", "likely_doi")
    )


def rank_top_dois(resolutions: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Rank each month's most resolved DOIs, with their distinct client count and share of the monthly total.

    Ranking comes first, so distinct clients are counted only for the top DOIs.
    """
    keys = ["period_start", "doi"]
    with materialized_for_a_while(
        resolutions.select(period_start(), "doi", "client")
    ) as requests:
        top_dois = checkpoint_dataframe(
            top_per_group(count_by(requests, *keys), "period_start", "doi", limit)
        )
        top_doi_requests = join_lookup(
            requests,
            top_dois,
            keys,
            "inner",
            estimate_table_bytes(top_dois) <= MAX_BROADCAST_BYTES,
        )
        monthly_totals = F.broadcast(
            count_by(requests, "period_start").withColumnRenamed("n", "total")
        )
        return checkpoint_dataframe(
            top_doi_requests.groupBy(*top_dois.columns)
            .agg(F.count_distinct("client").alias("n_clients"))
            .join(monthly_totals, "period_start")
            .select(
                "period_start",
                "place",
                "doi",
                "n",
                "n_clients",
                (F.col("n") / F.col("total")).alias("share"),
            )
        )


def build_referral_profiles(referrals: DataFrame, limit: int = 3) -> DataFrame:
    """Build one row per DOI with total and web referral counts, first and last dates, domain count and top domains."""
    doi_domains = checkpoint_dataframe(
        summarize_occurrences(
            referrals, "doi", F.when(is_web(), F.col("domain")).alias("domain")
        )
    )
    has_domain = F.isnotnull("domain")
    totals = doi_domains.groupBy("doi").agg(
        *occurrence_rollup_aggregates(),
        sum_if(has_domain).alias("n_web"),
        F.count("domain").alias("n_domains")
    )
    top_domains = top_per_group(doi_domains.filter(has_domain), "doi", "domain", limit)
    profiles = totals.join(
        top_domains.groupBy("doi").agg(ranked_domains().alias("top_domains")),
        "doi",
        "left",
    )
    return profiles.withColumn("top_domains", F.coalesce("top_domains", F.array()))


def detect_traffic_spikes(
    referrals: DataFrame,
    months: MonthRange,
    min_requests: int = 20,
    spike_factor: int = 10,
    history_days: int = 28,
) -> DataFrame:
    """Find days on which a DOI had at least `min_requests` requests and `spike_factor` times its trailing daily mean.

    Days at the start of the range without a full lookback window are excluded. The window runs over daily
    counts, so even a hot DOI has at most one row per day in the range.
    """
    lookback_window = (
        Window.partitionBy("doi")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-history_days, -1)
    )
    is_spike = (F.col("n") >= min_requests) & (
        F.col("n") * history_days >= F.col("n_before") * spike_factor
    )
    has_full_history = F.date_diff("event_date", months.first_day()) >= history_days
    return (
        count_by(referrals, "doi", "event_date", "domain")
        .groupBy("doi", "event_date")
        .agg(
            F.sum("n").alias("n"),
            most_frequent("domain").alias("top_domain"),
            F.max("n").alias("n_top"),
        )
        .withColumn("n_before", F.zeroifnull(F.sum("n").over(lookback_window)))
        .filter(is_spike & has_full_history)
        .select("doi", "event_date", "n", "n_before", "top_domain", "n_top")
    )
