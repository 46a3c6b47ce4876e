"""PageRank on the bipartite referral graph. Edges are unweighted: click counts are ignored.

A node's score is (1 - damping) / (nodes on its side), plus damping times the sum of its neighbours'
scores, each divided by that neighbour's degree. Substituting the DOI equations into the domain equations gives
x = base + M x over the domains alone, where M is the domain-DOI-domain transition matrix. Its eigenvalues lie
between 0 and damping squared, so Chebyshev step sizes need under a third of the usual iterations.
"""

import logging
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.operators.counts import sum_if
from linktally.operators.joins import (
    BYTES_PER_ROW,
    MAX_BROADCAST_BYTES,
    HotKeys,
    join_skewed,
)
from linktally.session import map_concurrently
from linktally.sinks.scratch import cached, checkpoint_dataframe

DAMPING = 0.85
TOLERANCE = 1e-8

_STEPS_PER_CYCLE = 7
_MAX_CYCLES = 200
_EDGES_PER_TASK = 2_000_000

logger = logging.getLogger(__name__)


def compute_influence(
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each node's side, degree and PageRank score, with a relative error of at most about `tolerance`.

    If the domain scores are small enough to broadcast, the edges are shuffled once for all iterations.
    """
    (domains, n_domains), (dois, n_dois) = map_concurrently(
        links.sparkSession,
        lambda side: _assign_node_ids(links, side),
        ["domain", "doi"],
    )
    domain_teleport = (1 - damping) / max(n_domains, 1)
    doi_teleport = (1 - damping) / max(n_dois, 1)
    hot_domains = HotKeys.of(links, "domain")
    edges = hot_domains.join(join_skewed(links, dois, ["doi"]), domains, ["domain"])
    walks = _build_transitions(edges, damping, domain_teleport, doi_teleport)
    if n_domains * BYTES_PER_ROW <= max_broadcast_bytes:
        n_partitions = max(
            links.sparkSession.sparkContext.defaultParallelism,
            walks.count() // _EDGES_PER_TASK,
        )
        with cached(
            walks.repartition(n_partitions, "hub").sortWithinPartitions("hub")
        ) as walks_by_hub:
            # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
            walks_by_hub.count()
            solution = _solve_scores(
                walks_by_hub, _hub_totals_by_broadcast, damping, tolerance
            )
    else:
        with_hub_totals = partial(
            _hub_totals_by_shuffle,
            HotKeys.of(walks, "domain_id"),
            HotKeys.of(walks, "hub"),
        )
        solution = _solve_scores(walks, with_hub_totals, damping, tolerance)

    scores = domains.join(solution, "domain_id")
    doi_score = doi_teleport + damping * F.sum(F.col("score") / F.col("domain_degree"))
    doi_rows = (
        hot_domains.join(links, scores, ["domain"])
        .groupBy(F.lit("doi"), "doi")
        .agg(F.count("*"), doi_score)
    )
    domain_rows = scores.select(F.lit("domain"), "domain", "domain_degree", "score")
    return domain_rows.union(doi_rows).toDF("side", "node", "degree", "score")


def _assign_node_ids(links: DataFrame, side: str) -> tuple[DataFrame, int]:
    """Return one side's nodes with their degree and a numeric ID (cheaper to shuffle than text), and the node count."""
    degrees = links.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
    nodes = checkpoint_dataframe(
        degrees.withColumn(f"{side}_id", F.monotonically_increasing_id())
    )
    return nodes, nodes.count()


def _build_transitions(
    edges: DataFrame, damping: float, domain_teleport: float, doi_teleport: float
) -> DataFrame:
    """Encode the linear system as weighted edges between domains and hubs.

    A domain sends `outward` times its score to a hub and receives `back` times the hub's total.
    Every DOI with several domains is a hub. DOIs with a single referring domain, the majority, are
    collapsed into a self-loop hub for that domain, which has a negative ID. Its total is the domain's
    score, and its edge holds the constant term `base`.
    """
    doi_degree = F.col("doi_degree")
    shared_edges = edges.filter(doi_degree > 1).select(
        "domain_id",
        F.col("doi_id").alias("hub"),
        (1 / F.col("domain_degree")).alias("outward"),
        (damping**2 / doi_degree).alias("back"),
        F.lit(0.0).alias("base"),
    )
    self_loops = edges.groupBy("domain_id").agg(
        (-1 - F.col("domain_id")).alias("hub"),
        F.lit(1.0).alias("outward"),
        (damping**2 * F.count_if(doi_degree == 1) / F.count("*")).alias("back"),
        (domain_teleport + damping * doi_teleport * F.sum(1 / doi_degree)).alias(
            "base"
        ),
    )
    return checkpoint_dataframe(shared_edges.unionByName(self_loops))


def _hub_totals_by_broadcast(walks: DataFrame, scores: DataFrame) -> DataFrame:
    """Add hub totals using a broadcast join. Expects few domains and `walks` sorted by hub.

    Window partitions are bounded, since no hub has more edges than there are domains.
    """
    total = F.sum(F.col("score") * F.col("outward")).over(Window.partitionBy("hub"))
    return walks.join(F.broadcast(scores), "domain_id").withColumn("total", total)


def _hub_totals_by_shuffle(
    hot_domains: HotKeys, hot_hubs: HotKeys, walks: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add hub totals using skew-aware shuffle joins, which scale to any number of domains."""
    total = F.sum(F.col("score") * F.col("outward")).alias("total")
    hub_totals = (
        hot_domains.join(walks, scores, ["domain_id"]).groupBy("hub").agg(total)
    )
    return hot_hubs.join(walks, hub_totals, ["hub"])


def _solve_scores(
    walks: DataFrame,
    with_hub_totals: Callable[[DataFrame, DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until the domain scores converge. The largest residual-to-base ratio bounds their relative error."""
    angles = (
        math.pi * (step + 0.5) / _STEPS_PER_CYCLE for step in range(_STEPS_PER_CYCLE)
    )
    step_sizes = [1 / (1 - damping**2 * (1 + math.cos(angle)) / 2) for angle in angles]
    scores = walks.filter(F.col("hub") < 0).withColumn(
        "score", F.col("base") / (1 - damping**2)
    )
    for cycle in range(1, _MAX_CYCLES + 1):
        for step_size in step_sizes:
            scores = _update_scores(
                with_hub_totals(walks, scores.select("domain_id", "score")), step_size
            )
        scores = checkpoint_dataframe(scores)
        (residual,) = scores.agg(F.zeroifnull(F.max("relative_residual"))).first()
        logger.info(
            "the largest relative residual after %d passes is %.1e",
            cycle * _STEPS_PER_CYCLE,
            residual,
        )
        if residual <= tolerance:
            return scores
    raise ArithmeticError(
        f"the scores did not settle within a relative error of {tolerance}"
    )


def _update_scores(walks_with_totals: DataFrame, step_size: float) -> DataFrame:
    prev_score = sum_if(F.col("hub") < 0, "total")
    residual = F.sum(F.col("base") + F.col("back") * F.col("total")) - prev_score
    return walks_with_totals.groupBy("domain_id").agg(
        (prev_score + step_size * residual).alias("score"),
        (F.abs(residual) / F.sum("base")).alias("relative_residual"),
    )
