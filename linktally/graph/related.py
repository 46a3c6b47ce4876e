"""Exact nearest neighbours of each DOI, by Jaccard similarity of the visits in which they were resolved.

DOI pairs are enumerated directly for short visits, but never for very long ones, such as a proxy's. Instead, DOIs
with the same set of long visits form a group (the `kind` column), and groups are paired. Among the DOIs that share
the same number of long visits with a given DOI, the least visited are the most similar to it, so only the first few
of each group are candidates.

Pairs are the largest intermediate result, and most occur only once. They are therefore counted by numeric ID, and
only those that share enough visits are joined back to their DOI strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.operators.counts import count_by
from linktally.operators.joins import (
    MAX_BROADCAST_BYTES,
    HotKeys,
    join_many_to_many,
    join_lookup,
    join_skewed,
    estimate_table_bytes,
)
from linktally.operators.ranking import top_per_group
from linktally.sinks.scratch import materialized

RELATED_LIMIT = 10
MIN_SHARED_VISITS = 2
MAX_PAIRED_DOIS = 100

_PAIR_COLUMNS = ("doi", "n_visits", "related_doi", "related_visits")
_ID_PAIR_COLUMNS = ("id", "kind", "related_id", "related_kind")


def find_nearest_dois(
    visit_dois: DataFrame,
    limit: int = RELATED_LIMIT,
    min_shared: int = MIN_SHARED_VISITS,
    max_paired_dois: int = MAX_PAIRED_DOIS,
) -> DataFrame:
    """Rank the most similar DOIs for each DOI, given (visit, doi) rows.

    Returns doi, place (the rank), related_doi, n_shared (shared visits) and similarity.
    A visit with more than `max_paired_dois` DOIs is treated as long, which does not affect the result. Deduplicated
    input may include each visit's n_dois (null if unknown) to avoid counting them here.
    """
    if "n_dois" not in visit_dois.columns:
        visit_dois = (
            visit_dois.select("visit", "doi")
            .distinct()
            .withColumn("n_dois", F.lit(None).cast("bigint"))
        )
    visits = materialized(visit_dois.select("visit", "doi", "n_dois"))
    visit_counts = (
        count_by(visits, "doi")
        .filter(F.col("n") >= min_shared)
        .withColumnRenamed("n", "n_visits")
    )
    dois = materialized(visit_counts.withColumn("id", F.monotonically_increasing_id()))
    hot_dois = HotKeys.of_counts(dois.withColumnRenamed("n_visits", "n"), "doi")
    pairable_rows = _find_long_visit_candidates(visits, 1)
    long_candidates = materialized(_find_long_visit_candidates(visits, max_paired_dois))
    long_visits = materialized(
        count_by(long_candidates, "visit")
        .filter(F.col("n") > max_paired_dois)
        .select("visit")
    )
    long_visits_bytes = estimate_table_bytes(long_visits)

    if not long_visits_bytes:
        members = hot_dois.join(pairable_rows, dois, ["doi"]).withColumn(
            "kind", F.lit(None).cast("bigint")
        )
        pairs = _resolve_pair_dois(_count_short_visit_pairs(members), dois, min_shared)
    else:
        can_broadcast = long_visits_bytes <= MAX_BROADCAST_BYTES
        short_visit_dois = join_lookup(
            pairable_rows, long_visits, ["visit"], "left_anti", can_broadcast
        )
        long_visit_dois = join_lookup(
            long_candidates, long_visits, ["visit"], "left_semi", can_broadcast
        )
        doi_groups, group_pairs = _group_dois_by_long_visits(
            materialized(long_visit_dois), dois
        )
        members = hot_dois.join(
            short_visit_dois,
            dois.join(doi_groups.drop("n_visits"), "doi", "left"),
            ["doi"],
        )
        short_visit_pairs = _resolve_pair_dois(
            _add_long_visit_counts(
                _count_short_visit_pairs(members), group_pairs, min_shared
            ),
            dois,
            min_shared,
        )
        all_pairs = short_visit_pairs.union(
            _find_long_visit_pairs(doi_groups, group_pairs, limit, min_shared)
        )
        pairs = all_pairs.groupBy(*_PAIR_COLUMNS).agg(
            F.max("n_shared").alias("n_shared")
        )

    similarity = F.col("n_shared") / (
        F.col("n_visits") + F.col("related_visits") - F.col("n_shared")
    )
    nearest = top_per_group(
        pairs.withColumn("n", similarity), "doi", "related_doi", limit
    )
    return nearest.select(
        "doi", "place", "related_doi", "n_shared", F.col("n").alias("similarity")
    )


def _find_long_visit_candidates(visit_dois: DataFrame, threshold: int) -> DataFrame:
    """Return the (visit, doi) rows of visits whose DOI count exceeds `threshold` or is unknown."""
    return visit_dois.filter(
        (F.col("n_dois") > threshold) | F.col("n_dois").isNull()
    ).select("visit", "doi")


def _count_short_visit_pairs(members: DataFrame) -> DataFrame:
    """Count each unordered DOI pair in the given short visits, returning `_ID_PAIR_COLUMNS` and n."""
    visits = members.groupBy("visit").agg(
        F.sort_array(F.collect_list(F.struct("id", "kind"))).alias("dois")
    )
    exploded = visits.select("dois", F.posexplode("dois").alias("index", "one"))
    pairs = exploded.select(
        "one",
        F.explode(F.slice("dois", F.col("index") + 2, F.size("dois"))).alias("other"),
    )
    return count_by(
        pairs.select("one.*", "other.*").toDF(*_ID_PAIR_COLUMNS), *_ID_PAIR_COLUMNS
    )


def _resolve_pair_dois(pairs: DataFrame, dois: DataFrame, min_shared: int) -> DataFrame:
    """Map ID pairs that meet `min_shared` to DOIs, returning `_PAIR_COLUMNS` and n_shared in both directions."""
    pairs = pairs.filter(F.col("n") >= min_shared).select("id", "related_id", "n")
    for join_key, columns in (
        ("id", _PAIR_COLUMNS[:2]),
        ("related_id", _PAIR_COLUMNS[2:]),
    ):
        pairs = join_skewed(
            materialized(pairs), dois.toDF(*columns, join_key), [join_key]
        ).drop(join_key)
    swapped = (
        F.col(source).alias(name)
        for source, name in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    )
    return pairs.select(
        F.inline(F.array(F.struct(*_PAIR_COLUMNS), F.struct(*swapped))),
        F.col("n").alias("n_shared"),
    )


def _group_dois_by_long_visits(
    long_visit_dois: DataFrame, dois: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group DOIs that have the same set of long visits.

    Returns the group assignments (doi, n_visits, kind) and the number of long visits shared by each
    pair of groups (kind, related_kind, n_long).
    """
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "visit")) for seed in (0, 1)))
    digests = materialized(
        long_visit_dois.groupBy("doi").agg(digest.alias("digest")).join(dois, "doi")
    )
    group_ids = digests.groupBy("digest").agg(F.min("id").alias("kind"))
    doi_groups = materialized(
        join_skewed(digests, group_ids, ["digest"]).select("doi", "n_visits", "kind")
    )
    group_visits = materialized(
        join_skewed(long_visit_dois, doi_groups, ["doi"])
        .select("visit", "kind")
        .distinct()
    )
    cooccurrences = join_many_to_many(
        group_visits, group_visits.toDF("visit", "related_kind"), ["visit"]
    )
    return doi_groups, materialized(
        count_by(cooccurrences, "kind", "related_kind").withColumnRenamed("n", "n_long")
    )


def _add_long_visit_counts(
    pairs: DataFrame, group_pairs: DataFrame, min_shared: int
) -> DataFrame:
    """Keep the short-visit pairs that could reach `min_shared`, and add their shared long visits to n."""
    both_have_long_visits = F.isnotnull("kind") & F.isnotnull("related_kind")
    candidates = materialized(
        pairs.filter((F.col("n") >= min_shared) | both_have_long_visits)
    )
    joined = join_skewed(candidates, group_pairs, ["kind", "related_kind"], "left")
    return joined.withColumn("n", F.col("n") + F.zeroifnull("n_long"))


def _find_long_visit_pairs(
    doi_groups: DataFrame, group_pairs: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Return the pairs that could rank in the top `limit` on long visits alone, as `_PAIR_COLUMNS` and n_long."""
    # Keep limit + 1 rows, since a DOI may be among its own top candidates.
    rarest_first = doi_groups.toDF(
        "related_doi", "related_visits", "related_kind"
    ).withColumn("n", -F.col("related_visits"))
    top_dois = top_per_group(rarest_first, "related_kind", "related_doi", limit + 1)
    candidates = join_skewed(
        group_pairs.filter(F.col("n_long") >= min_shared), top_dois, ["related_kind"]
    )
    top_candidates = top_per_group(
        candidates.withColumn("tier", F.struct("kind", "n_long")),
        "tier",
        "related_doi",
        limit + 1,
    )
    return (
        join_skewed(doi_groups, top_candidates, ["kind"])
        .filter(F.col("doi") != F.col("related_doi"))
        .select(*_PAIR_COLUMNS, "n_long")
    )
