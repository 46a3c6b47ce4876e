"""Tests for the graph algorithms against brute-force reference implementations."""

import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktally.graph import similarity
from linktally.graph.components import connected_components
from linktally.graph.influence import compute_influence
from linktally.graph.related import find_nearest_dois
from linktally.graph.similarity import (
    SimilarityThresholds,
    find_mirror_groups,
    find_similar_pairs,
)
from linktally.operators import joins
from linktally.operators.clients import distinct_dois_per_visit
from linktally.operators.counts import count_by
from linktally.plans.graph import doi_domain_influence
from linktally.sinks.scratch import checkpoint_dataframe, get_shared_folder
from tests.support import (
    get_file_mtimes,
    get_query_plan,
    plans_of_writes,
    rows,
    select,
    table,
)


def make_links_df(spark, doi_sets):
    records = [(domain, doi) for domain, dois in doi_sets.items() for doi in dois]
    return checkpoint_dataframe(table(spark, records, "domain STRING, doi STRING"))


def generate_doi_sets(seed):
    """Generate clusters of near-duplicate DOI sets with skewed DOI frequencies. One DOI is on nearly every site."""
    rng = random.Random(seed)
    doi_sets = {}
    for cluster in range(60):
        base_dois = {
            str(int(rng.paretovariate(0.4)))
            for _ in range(rng.choice([2, 3, 4, 6, 12, 90]))
        } | {""}
        for variant in range(rng.randint(1, 5)):
            sample_rate = rng.choice([1, 1, 0.8, 0.5])
            unique_dois = {
                f"own-{cluster}-{variant}-{index}"
                for index in range(rng.choice([0, 0, 1, 3]))
            }
            doi_sets[f"{rng.randrange(10**6)}.test"] = {
                doi for doi in sorted(base_dois) if rng.random() < sample_rate
            } | unique_dois
    return doi_sets


@pytest.mark.parametrize(
    ("seed", "likeness"),
    [
        (1, SimilarityThresholds()),
        (2, SimilarityThresholds()),
        (3, SimilarityThresholds(0.2, 1)),
        (4, SimilarityThresholds(1, 2)),
    ],
)
def test_similar_pairs_match_brute_force(spark, seed, likeness):
    doi_sets = generate_doi_sets(seed)
    expected = [
        (a, b, len(doi_sets[a]), len(doi_sets[b]), n_shared)
        for a, b in itertools.combinations(sorted(doi_sets), 2)
        if (n_shared := len(doi_sets[a] & doi_sets[b])) >= likeness.min_shared
        and n_shared / len(doi_sets[a] | doi_sets[b]) >= likeness.min_similarity
    ]
    assert len(expected) > 10
    assert (
        rows(
            find_similar_pairs(make_links_df(spark, doi_sets), likeness).drop(
                "similarity"
            )
        )
        == expected
    )


def test_candidate_pairs_stay_bounded_with_low_doi_cardinality(spark, monkeypatch):
    rng = random.Random(7)
    original_candidates = similarity._candidates
    candidate_dfs = []
    doi_sets = {
        f"{site:05}.test": sorted(map(str, rng.sample(range(1_000), 4)))
        for site in range(20_000)
    }
    sites_by_triple = defaultdict(list)
    for site, dois in doi_sets.items():
        for triple in itertools.combinations(dois, 3):
            sites_by_triple[triple].append(site)

    def capture_candidates(*args):
        candidate_dfs.append(checkpoint_dataframe(original_candidates(*args)))
        return candidate_dfs[0]

    monkeypatch.setattr(similarity, "_candidates", capture_candidates)
    actual = rows(
        find_similar_pairs(make_links_df(spark, doi_sets)), "domain_a", "domain_b"
    )
    assert actual == sorted(
        {
            pair
            for sites in sites_by_triple.values()
            for pair in itertools.combinations(sites, 2)
        }
    )
    # For comparison, a million site pairs share one of their two rarest DOIs.
    assert candidate_dfs[0].count() < 10_000


def test_similarity_thresholds_are_inclusive(spark):
    doi_sets = {
        "half": "abc",
        "whole": "abcdef",
        "too large": "abcuvwx",
        "two": "ab",
        "two again": "ab",
    }
    assert rows(find_similar_pairs(make_links_df(spark, doi_sets))) == [
        ("half", "whole", 3, 6, 3, 0.5)
    ]


def test_identical_sites_produce_each_pair_once(spark):
    identical_sites = {f"farm{index}": "abc" for index in range(600)}
    grouped_pairs = find_similar_pairs(
        make_links_df(spark, {**identical_sites, "near": "abcd"})
    ).groupBy("similarity")
    actual = rows(
        grouped_pairs.agg(F.count("*"), F.count_distinct("domain_a", "domain_b"))
    )
    assert actual == [(0.75, 600, 600), (1, math.comb(600, 2), math.comb(600, 2))]


def test_large_site_is_paired_with_its_mirror(spark):
    doi_sets = {
        "huge": map(str, range(30_000)),
        "mirror": map(str, range(5_000, 30_000)),
        "small": "123",
    }
    assert rows(
        find_similar_pairs(make_links_df(spark, doi_sets)).drop("similarity")
    ) == [("huge", "mirror", 30_000, 25_000, 25_000)]


def test_transitive_mirrors_and_identical_sites_each_form_one_group(spark):
    chained_sites = {
        f"chain{index}": set(map(str, range(index, index + 4))) for index in range(9)
    }
    identical_sites = {f"farm{index}": set("xyz") for index in range(30_000)}
    links_df = make_links_df(
        spark, {**chained_sites, **identical_sites, "alone": set("xab")}
    )
    groups_df = find_mirror_groups(links_df, count_by(links_df, "domain"))
    assert rows(groups_df.groupBy("group_domain", "group_size", "group_n").count()) == [
        ("chain0", 9, 36, 9),
        ("farm0", 30_000, 90_000, 30_000),
    ]


def test_connected_components_with_long_paths_stars_and_duplicate_edges(spark):
    nodes = random.Random(5).sample(range(1_000), 400)
    path = nodes[:200]
    star = nodes[200:390]
    clique = nodes[390:]
    edges = [
        *itertools.pairwise(path),
        *((leaf, star[0]) for leaf in star),
        *itertools.permutations(clique, 2),
    ]
    actual = rows(
        connected_components(table(spark, [*edges, (1001, 1001)], "a BIGINT, b BIGINT"))
    )
    assert actual == sorted(
        (node, min(component))
        for component in (path, star, clique)
        for node in component
    )


@pytest.mark.parametrize("max_paired_dois", [6, 1_000])
def test_related_dois_match_brute_force_regardless_of_long_visit_threshold(
    spark, max_paired_dois
):
    rng = random.Random(8)
    visits_by_doi = defaultdict(set)
    records = [
        (visit, str(int(rng.paretovariate(0.3)) % 150))
        for visit in range(300)
        for _ in range(visit % 7)
    ]
    records += [
        (-visit, str(doi)) for visit in (1, 2, 3) for doi in rng.sample(range(150), 100)
    ]
    for visit, doi in records:
        visits_by_doi[doi].add(visit)
    expected = []
    for doi, visits in sorted(visits_by_doi.items()):
        overlaps = {
            other: visits & other_visits
            for other, other_visits in visits_by_doi.items()
            if other != doi and len(visits & other_visits) > 1
        }
        ranked = sorted(
            (-len(overlap) / len(visits | visits_by_doi[other]), other)
            for other, overlap in overlaps.items()
        )
        expected += [
            (doi, rank, other, len(overlaps[other]))
            for rank, (_, other) in enumerate(ranked[:10], 1)
        ]
    related_df = find_nearest_dois(
        table(spark, records, "visit BIGINT, doi STRING"),
        max_paired_dois=max_paired_dois,
    )
    assert rows(related_df.drop("similarity")) == expected


def test_identical_crawls_do_not_cause_pair_explosion(spark):
    crawls_df = spark.range(100_000).selectExpr(
        "id % 2 AS visit", "lpad(id DIV 2, 5, '0') AS doi"
    )
    summary_df = (
        find_nearest_dois(crawls_df)
        .groupBy("n_shared", "similarity")
        .agg(F.count("*"), F.max("related_doi"))
    )
    assert rows(summary_df) == [(2, 1, 500_000, "00010")]


def test_long_visits_do_not_materialize_unrelated_pairs(spark):
    grid = [
        (visit, f"10.1/{i}.{j}")
        for i in range(40)
        for j in range(40)
        for visit in (i, 40 + j)
    ]
    crawls = [(visit, f"10.2/{doi}") for visit in (-1, -2) for doi in range(101)]
    files_before = get_file_mtimes(get_shared_folder(spark))
    related_df = find_nearest_dois(
        table(spark, grid + crawls, "visit BIGINT, doi STRING")
    )
    assert rows(related_df.groupBy("n_shared", "similarity").count()) == [(2, 1, 1_010)]
    stored_bytes = sum(
        path.stat().st_size
        for path in get_file_mtimes(get_shared_folder(spark)).keys() - files_before
    )
    assert stored_bytes < 4 * 80 * math.comb(40, 2)


def edge_case_requests(spark):
    """Build synthetic requests with duplicates, a null client, null and empty DOIs, and a constant line_id."""
    visits = [
        ("reader", 0, ["a", "b", "a", "b", None]),
        ("reader", 9_000, ["a", "a"]),
        ("reader", 18_000, [None]),
        (None, 0, ["a", "b", ""]),
        ("proxy", 0, ["a", "b", "c", ""] * 4),
        ("proxy", 9_000, ["c"]),
        ("robot", 0, ["a", "c"] * 11),
    ]
    records = [
        (client, second, doi, "200/OK")
        for client, second, dois in visits
        for doi in dois
    ]
    requests_df = table(
        spark, records, "client STRING, second BIGINT, doi STRING, status STRING"
    )
    return requests_df.selectExpr(
        "*",
        "timestamp_seconds(second) AS event_time",
        "DATE '1970-01-01' AS event_date",
        "7L AS line_id",
    )


@pytest.mark.parametrize(
    ("max_sorted_requests", "max_paired_dois"), [(100, 3), (10, 3), (0, 100)]
)
def test_related_dois_handle_edge_cases_regardless_of_client_volume_threshold(
    spark, max_sorted_requests, max_paired_dois
):
    related_df = find_nearest_dois(
        distinct_dois_per_visit(edge_case_requests(spark), max_sorted_requests),
        max_paired_dois=max_paired_dois,
    )
    assert rows(related_df.withColumn("similarity", F.round("similarity", 2))) == [
        ("", 1, "b", 2, 0.67),
        ("", 2, "a", 2, 0.5),
        ("a", 1, "b", 3, 0.75),
        ("a", 2, "", 2, 0.5),
        ("b", 1, "a", 3, 0.75),
        ("b", 2, "", 2, 0.67),
    ]


def test_empty_input_returns_no_related_dois(spark):
    assert (
        rows(
            find_nearest_dois(
                distinct_dois_per_visit(edge_case_requests(spark).filter("second < 0"))
            )
        )
        == []
    )


def test_visit_sets_require_one_shuffle_and_one_full_scan(spark):
    visit_dois_df = distinct_dois_per_visit(edge_case_requests(spark))
    with plans_of_writes() as plans:
        find_nearest_dois(visit_dois_df, max_paired_dois=3)
    sets_path, sets_plan = next(iter(plans.items()))
    assert len(re.findall(r"\bExchange ", sets_plan)) == 1
    pushed_filters = re.findall(
        rf"{re.escape(sets_path)}.*PushedFilters: \[(.*?)\]", "".join(plans.values())
    )
    assert sum("n_dois" not in scan_filters for scan_filters in pushed_filters) == 1


def test_high_volume_robots_are_filtered_before_visit_join(spark):
    plan = get_query_plan(
        distinct_dois_per_visit(edge_case_requests(spark), max_sorted_requests=10)
    )
    assert "LeftAnti" in plan.partition("Inner")[2]


def test_pair_join_salts_hot_dois(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 4)
    with plans_of_writes() as plans:
        related_df = find_nearest_dois(
            distinct_dois_per_visit(edge_case_requests(spark))
        )
    assert re.search(r"Join \[doi#\d+, salt#\d+\]", "".join(plans.values()))
    assert rows(related_df.filter("doi = 'a'"), "related_doi", "n_shared") == [
        ("", 2),
        ("b", 3),
    ]


def reference_scores(edges):
    node_ids = defaultdict(lambda: len(node_ids))
    domain_ids, doi_ids = np.array(
        [(node_ids["domain", domain], node_ids["doi", doi]) for domain, doi in edges]
    ).T
    sources = np.concatenate([domain_ids, doi_ids])
    targets = np.concatenate([doi_ids, domain_ids])
    degrees = np.bincount(sources)
    is_domain = np.array([node_type == "domain" for node_type, _ in node_ids])
    teleport_scores = 0.15 / np.where(is_domain, is_domain.sum(), (~is_domain).sum())
    scores = teleport_scores
    for _ in range(250):
        scores = teleport_scores + 0.85 * np.bincount(
            targets, (scores / degrees)[sources]
        )
    return {
        node: (degrees[node_id], scores[node_id]) for node, node_id in node_ids.items()
    }


def assert_scores(scores_df, edges):
    expected = reference_scores(edges)
    actual = rows(scores_df)
    assert [row[:3] for row in actual] == sorted(
        (*node, metrics[0]) for node, metrics in expected.items()
    )
    np.testing.assert_allclose(
        [row[3] for row in actual], [expected[row[:2]][1] for row in actual], rtol=1e-8
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_influence_with_hubs_path_and_disconnected_components(
    spark, max_broadcast_bytes
):
    path_sites = {f"path{index}": {f"p{index}", f"p{index + 1}"} for index in range(40)}
    doi_sets = {
        **generate_doi_sets(6),
        **path_sites,
        "same text": {"same text"},
        "huge": set(map(str, range(25_000))),
    }
    scores_df = compute_influence(
        make_links_df(spark, doi_sets), max_broadcast_bytes=max_broadcast_bytes
    )
    assert_scores(
        scores_df, [(domain, doi) for domain, dois in doi_sets.items() for doi in dois]
    )


def test_influence_matches_reference_on_sample_archive(spark, sample_archive):
    edges = select(sample_archive, "SELECT DISTINCT domain, doi FROM web_referrals")
    assert_scores(doi_domain_influence(spark, sample_archive), edges)
