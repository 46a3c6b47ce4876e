"""Compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from linktally.operators.sketches import (
    build_audience_sketches,
    estimate_audiences,
    find_heavy_hitter_pairs,
    estimate_popularity_quantiles,
)
from linktally.plans import estimates
from tests.support import rows, select


def assert_close_counts(result, expected):
    """Compare rows ending in an exact count and a distinct count, which is approximate in `result`."""
    assert [row[:-1] for row in result] == sorted(row[:-1] for row in expected)
    errors = [
        (abs(estimate[-1] - exact[-1]), exact[-1])
        for estimate, exact in zip(result, sorted(expected))
    ]
    assert all(1 <= row[-1] <= row[-2] for row in result)
    assert all(error <= max(4, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(1, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def assert_heavy_pairs(result, counts):
    total = sum(counts.values())
    reported = {(doi, domain): estimate for doi, domain, estimate, _ in result}
    assert {row[3] for row in result} == {total}
    assert {pair for pair, n in counts.items() if n >= total / 1000} <= reported.keys()
    assert all(
        counts[pair] >= total / 2000 >= abs(estimate - counts[pair])
        for pair, estimate in reported.items()
    )


def assert_quantiles(row, values):
    _, n_dois, n_max, *quantiles = row
    assert (n_dois, n_max, quantiles) == (len(values), values[-1], sorted(quantiles))
    for probability, estimate in zip((0.5, 0.9, 0.99, 0.999), quantiles):
        lower = bisect_left(values, estimate) + 1
        upper = bisect_right(values, estimate)
        tolerance = 0.0005 * n_dois + 1
        assert (
            lower <= upper
            and lower - tolerance <= probability * n_dois <= upper + tolerance
        )


@pytest.fixture(params=["sample_archive", "odd_archive"])
def archive_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_doi_estimates_are_within_tolerance(spark, archive_dir):
    exact_sql = "SELECT domain, period_start, count(*), count(DISTINCT doi) FROM referrals GROUP BY ALL"
    assert_close_counts(
        rows(estimates.approx_distinct_dois(spark, archive_dir)),
        select(archive_dir, exact_sql),
    )


def test_audience_estimates_are_within_tolerance(spark, archive_dir, tmp_path):
    result = rows(
        estimates.approx_audience_rollup(spark, archive_dir, output_dir=str(tmp_path))
    )
    for unit, label in {
        "month": "period",
        "year": "year(event_date)::TEXT",
        "all": "'all'",
    }.items():
        exact_sql = f"SELECT doi, '{unit}', {label}, count(*), count(DISTINCT client) FROM referrals GROUP BY ALL"
        assert_close_counts(
            [row for row in result if row[1] == unit], select(archive_dir, exact_sql)
        )
    assert spark.read.parquet(str(tmp_path / "summaries")).columns == [
        "doi",
        "period_start",
        "n",
        "sketch",
    ]


def test_large_audience_sketches_stay_compact_and_deduplicate_returning_clients(spark):
    requests = spark.range(600_000).selectExpr(
        "'hot' AS doi",
        "string(id % 200000) AS client",
        "make_date(2013, int(id DIV 200000) + 1, 1) AS event_date",
    )
    sketches = build_audience_sketches(requests)
    assert sketches.filter("length(sketch) > 9000").isEmpty()
    yearly_estimates = estimate_audiences(sketches).filter("period_unit = 'year'")
    assert_close_counts(
        rows(yearly_estimates), [("hot", "year", "2013", 600_000, 200_000)]
    )


def test_finds_heavy_hitter_pairs(spark, archive_dir):
    counts = {
        (doi, domain): n
        for doi, domain, n in select(archive_dir, "SELECT * FROM doi_domain_totals")
    }
    assert_heavy_pairs(rows(estimates.approx_heavy_pairs(spark, archive_dir)), counts)


@pytest.mark.parametrize("partitions", [1, 300])
def test_finds_heavy_hitter_pairs_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    doi_sql = """CASE WHEN id < 400 THEN 'early' WHEN id < 599 THEN 'light'
                  WHEN id % 999 = 0 THEN 'spread' ELSE string(id) END"""
    requests = spark.range(400_000, numPartitions=partitions).selectExpr(
        f"{doi_sql} AS doi", "'site.test' AS domain"
    )
    counts = {
        (doi, domain): n
        for doi, domain, n in requests.groupBy("doi", "domain").count().collect()
    }
    assert_heavy_pairs(rows(find_heavy_hitter_pairs(requests)), counts)


def test_popularity_quantiles(spark, archive_dir):
    values = dict(
        select(
            archive_dir,
            "SELECT period_start, list(n ORDER BY n) FROM doi_by_month GROUP BY ALL",
        )
    )
    result = rows(estimates.approx_popularity_quantiles(spark, archive_dir))
    assert [row[0] for row in result] == sorted(values)
    for row in result:
        assert_quantiles(row, values[row[0]])


def test_popularity_quantiles_when_all_counts_differ(spark):
    requests = spark.range(1_500**2).selectExpr(
        "string(floor(sqrt(id))) AS doi", "DATE '2013-01-01' AS event_date"
    )
    (row,) = rows(estimate_popularity_quantiles(requests))
    assert_quantiles(row, list(range(1, 3_000, 2)))
