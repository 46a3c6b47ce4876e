"""Analyses of the domain-DOI and visit-DOI bipartite graphs."""

from pyspark.sql import DataFrame, SparkSession

from linktally.graph.influence import compute_influence
from linktally.graph.links import ReferralGraph
from linktally.graph.related import find_nearest_dois
from linktally.graph.similarity import find_mirror_groups, find_similar_pairs
from linktally.months import MonthRange
from linktally.operators.clients import distinct_dois_per_visit
from linktally.plans import REPORTING_RANGE
from linktally.sources.archive import Archive


def similar_domains(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Find pairs of domains that link to largely the same DOIs, such as mirrors and scrapers.

    Returns every pair with at least three shared DOIs and a Jaccard similarity of at least 0.5. Columns:
    domain_a, domain_b, their DOI counts n_a and n_b, n_shared and similarity.
    """
    return find_similar_pairs(
        ReferralGraph.of(Archive(spark, archive_dir).referrals(months)).links
    )


def mirror_domain_groups(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Group domains that mirror each other's links so they can be counted as one source.

    Each group is a connected component of the `similar_domains` pairs. Columns: domain, group_domain (the
    group's first member), group_size, n (the domain's referral count) and group_n.
    """
    graph = ReferralGraph.of(Archive(spark, archive_dir).referrals(months))
    return find_mirror_groups(graph.links, graph.totals)


def doi_domain_influence(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Compute PageRank for every DOI and domain in the referral graph; repeated clicks cannot inflate it.

    Columns: side (domain or doi), node, degree and score (sums to 1 on each side).
    """
    return compute_influence(
        ReferralGraph.of(Archive(spark, archive_dir).referrals(months)).links
    )


def related_dois(
    spark: SparkSession, archive_dir: str, months: MonthRange = REPORTING_RANGE
) -> DataFrame:
    """Recommend the ten most similar DOIs for each DOI, based on co-occurrence within visits.

    Excludes robot requests and DOIs that were not found. A pair must share at least two visits. Columns: doi,
    place, related_doi, n_shared and similarity (Jaccard similarity of the two DOIs' visits).
    """
    return find_nearest_dois(
        distinct_dois_per_visit(Archive(spark, archive_dir).resolutions(months))
    )
