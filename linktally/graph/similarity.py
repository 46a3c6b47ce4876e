"""Find sites that refer largely the same DOIs, using an exact Jaccard self-join without an all-pairs comparison.

Three optimizations avoid pairing the many sites that share a popular DOI; none causes false negatives.

* Deduplication: sites with identical DOI sets are represented by a single site.
* Prefix filtering: DOIs are ordered by ascending frequency. Two similar sets must share several DOIs early
  in that order, so only the prefix of each set is joined (Bayardo, Ma and Srikant 2007).
* Pair signatures: sets are joined on pairs of DOIs, which are far more selective than single DOIs. DOIs are
  hashed into g groups; of the first g + 1 common DOIs, two fall in the same group, so only pairs within a group
  are needed, about as many as the set has DOIs (Wang, Xiao, Qin, Wang, Zhang and Ishikawa 2016).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktally.graph.components import connected_components
from linktally.operators.counts import count_by
from linktally.operators.joins import HotKeys, join_many_to_many, join_skewed
from linktally.sinks.scratch import checkpoint_dataframe

# DOIs with the same frequency are hashed into this many tiers of the global ordering.
_TIERS_PER_POPULARITY = 512
# Bounds are relaxed by this factor, so that floating-point error cannot exclude a pair.
_ROUNDING_FACTOR = 1 - 1e-9

# A pair of DOI sets, each identified by its representative site, with the smaller set first.
_PAIR_COLUMNS = ["small", "large", "small_size", "large_size"]


@dataclass(frozen=True)
class SimilarityThresholds:
    """The minimum Jaccard similarity and number of shared DOIs for two sites to be considered similar."""

    min_similarity: float = 0.5
    min_shared: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def smallest_partner(self, size: str) -> Column:
        """Return the lower bound on both the size and the overlap of any set similar to one of the given size."""
        return F.greatest(
            F.lit(self.min_shared), self.min_similarity * _ROUNDING_FACTOR * F.col(size)
        )

    def needed_overlap(self, size: str, other_size: str) -> Column:
        """Return the minimum overlap for sets of the given sizes to be similar."""
        overlap_ratio = (
            self.min_similarity / (1 + self.min_similarity) * _ROUNDING_FACTOR
        )
        return F.greatest(
            F.lit(self.min_shared), overlap_ratio * (F.col(size) + F.col(other_size))
        )


MIRROR_THRESHOLDS = SimilarityThresholds()


def find_similar_pairs(
    links: DataFrame, likeness: SimilarityThresholds = MIRROR_THRESHOLDS
) -> DataFrame:
    """Return every pair of similar sites with their set sizes, overlap and Jaccard similarity."""
    sites = _group_identical_sites(links, likeness)
    duplicate_sets = (
        sites.filter(F.col("domain") != F.col("twin")).select("twin", "size").distinct()
    )
    identical_pairs = duplicate_sets.select(
        "twin", "twin", "size", "size", "size"
    ).toDF(*_PAIR_COLUMNS, "n_shared")
    set_pairs = _find_similar_sets(links, sites, likeness).unionByName(identical_pairs)

    sites_by_set = sites.select("twin", "domain")
    with_small_sites = join_many_to_many(
        sites_by_set.toDF("small", "small_site"), set_pairs, ["small"]
    )
    small_sorts_first = F.col("small_site") < F.col("large_site")
    return (
        join_many_to_many(
            sites_by_set.toDF("large", "large_site"), with_small_sites, ["large"]
        )
        .filter((F.col("small") != F.col("large")) | small_sorts_first)
        .select(
            F.least("small_site", "large_site").alias("domain_a"),
            F.greatest("small_site", "large_site").alias("domain_b"),
            F.when(small_sorts_first, F.col("small_size"))
            .otherwise(F.col("large_size"))
            .alias("n_a"),
            F.when(small_sorts_first, F.col("large_size"))
            .otherwise(F.col("small_size"))
            .alias("n_b"),
            "n_shared",
            _jaccard_similarity().alias("similarity"),
        )
    )


def find_mirror_groups(
    links: DataFrame,
    totals: DataFrame,
    likeness: SimilarityThresholds = MIRROR_THRESHOLDS,
) -> DataFrame:
    """Return the connected components of similar sites, labelled by their first site, with their `totals`.

    Identical sites are linked to a representative rather than pairwise, so the edge count stays linear
    even for a large mirror farm.
    """
    sites = _group_identical_sites(links, likeness)
    edges = (
        _find_similar_sets(links, sites, likeness)
        .select("small", "large")
        .union(sites.select("domain", "twin"))
    )
    members = checkpoint_dataframe(
        connected_components(edges)
        .toDF("domain", "group_domain")
        .join(totals, "domain")
    )
    groups = members.groupBy("group_domain").agg(
        F.count("*").alias("group_size"), F.sum("n").alias("group_n")
    )
    return join_skewed(members, groups, ["group_domain"]).select(
        "domain", "group_domain", "group_size", "n", "group_n"
    )


def _jaccard_similarity() -> Column:
    return F.col("n_shared") / (
        F.col("small_size") + F.col("large_size") - F.col("n_shared")
    )


def _group_identical_sites(
    links: DataFrame, likeness: SimilarityThresholds
) -> DataFrame:
    """Return domain, size and twin (the representative site) for each site with enough DOIs to match.

    The representative is the first site, in sort order, with the same DOI set. A set is identified by its
    size and a 128-bit digest that is aggregated without collecting its DOIs.
    """
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "doi")) for seed in (0, 1)))
    digests = checkpoint_dataframe(
        links.groupBy("domain")
        .agg(F.count("*").alias("size"), digest.alias("digest"))
        .filter(F.col("size") >= likeness.min_shared)
    )
    representatives = digests.groupBy("size", "digest").agg(
        F.min("domain").alias("twin")
    )
    return checkpoint_dataframe(
        join_skewed(digests, representatives, ["size", "digest"]).select(
            "domain", "size", "twin"
        )
    )


def _find_similar_sets(
    links: DataFrame, sites: DataFrame, likeness: SimilarityThresholds
) -> DataFrame:
    """Return the similar pairs among the distinct sets, with their exact overlap as n_shared."""
    hot_domains = HotKeys.of(links, "domain")
    distinct_sets = sites.filter(F.col("domain") == F.col("twin")).select(
        "domain", "size"
    )
    dois = checkpoint_dataframe(
        hot_domains.join(_shared_links(links), distinct_sets, ["domain"])
    )
    members = dois.select("domain", "doi")
    return (
        hot_domains.join(
            members.toDF("small", "doi"),
            _candidates(_with_suffix_counts(dois), likeness),
            ["small"],
        )
        .join(members.toDF("large", "doi"), ["large", "doi"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .filter(
            (F.col("n_shared") >= likeness.min_shared)
            & (_jaccard_similarity() >= likeness.min_similarity)
        )
    )


def _shared_links(links: DataFrame) -> DataFrame:
    """Return the links to DOIs referred by multiple sites, with each DOI's tier in ascending frequency order."""
    tier = F.col("n") * _TIERS_PER_POPULARITY + F.pmod(
        F.xxhash64("doi"), F.lit(_TIERS_PER_POPULARITY)
    )
    tiers = (
        count_by(links, "doi").filter(F.col("n") > 1).select("doi", tier.alias("tier"))
    )
    return join_skewed(links, tiers, ["doi"])


def _with_suffix_counts(dois: DataFrame) -> DataFrame:
    """Add from_here, the number of the set's DOIs in the current and later tiers.

    The window is ordered by tier rather than by individual DOI, so no task sorts a large site's whole set.
    """
    suffix_count = F.sum("n").over(Window.partitionBy("domain").orderBy(F.desc("tier")))
    suffix_counts = count_by(dois, "domain", "tier").select(
        "domain", "tier", suffix_count.alias("from_here")
    )
    return dois.join(suffix_counts, ["domain", "tier"])


def _signatures(dois: DataFrame, likeness: SimilarityThresholds) -> DataFrame:
    """Generate each set's signatures (hashed DOI pairs) for every size_band that could hold a smaller match.

    A signature's reach is the largest overlap for which it could be among the first common DOIs. In a band where one
    common DOI may be enough, there are no groups and each DOI is its own signature.
    """
    min_match_size = likeness.smallest_partner("size")
    bands = F.explode(F.sequence(_size_band(min_match_size), _size_band("size")))
    n_groups = F.col("n_groups")
    max_overlap = F.col("from_here") + F.col("n_groups")
    groups = (
        dois.withColumns(
            {"size_band": bands, "hash": F.xxhash64("doi", F.lit("signature"))}
        )
        .withColumn("least_size", F.pow(2, "size_band"))
        .withColumn(
            "n_groups",
            F.floor(F.ceil(likeness.needed_overlap("least_size", "least_size")) / 2),
        )
        .filter(max_overlap >= min_match_size)
        .groupBy(
            "domain",
            "size",
            "size_band",
            "n_groups",
            F.coalesce(F.pmod("hash", F.nullifzero(n_groups)), "hash"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hash", max_overlap.alias("reach")))
            ).alias("members")
        )
    )
    remaining = F.slice(
        "members",
        F.col("index") + F.when(n_groups > 0, 2).otherwise(1),
        F.size("members"),
    )
    pairs = groups.select(
        "*", F.posexplode("members").alias("index", "one")
    ).withColumn("other", F.explode(remaining))
    signature = F.xxhash64("size_band", "one.hash", "other.hash").alias("signature")
    return pairs.select(
        "domain",
        "size",
        "size_band",
        signature,
        F.least("one.reach", "other.reach").alias("reach"),
    )


def _size_band(size: Column | str) -> Column:
    return F.floor(F.log2(size))


def _candidates(dois: DataFrame, likeness: SimilarityThresholds) -> DataFrame:
    """Return the candidate set pairs that share a signature and pass the size and positional filters."""
    signatures = checkpoint_dataframe(_signatures(dois, likeness))
    is_own_band = F.col("size_band") == _size_band("size")
    small_signatures = signatures.filter(
        is_own_band & (F.col("reach") >= likeness.needed_overlap("size", "size"))
    )
    small_df, large_df = (
        df.select("signature", "domain", "size", "reach").toDF(
            "signature", side, f"{side}_size", f"{side}_reach"
        )
        for side, df in (("small", small_signatures), ("large", signatures))
    )
    size_diff = F.col("large_size") - F.col("small_size")
    is_ordered = (size_diff > 0) | (
        (size_diff == 0) & (F.col("small") < F.col("large"))
    )
    can_overlap = F.least(
        "small_size", "small_reach", "large_reach"
    ) >= likeness.needed_overlap(*_PAIR_COLUMNS[2:])
    return (
        join_many_to_many(large_df, small_df, ["signature"])
        .filter(is_ordered & can_overlap)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
