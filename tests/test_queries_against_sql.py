"""Compare each exact named query with its reference SQL, and smoke-test the rest on edge-case archives."""

import pytest

from linktally.plans.catalog import named_queries
from linktally.plans.sql import has_statement, get_statement
from linktally.session import map_concurrently
from tests.support import assert_matches_sql, write_archive

QUERIES = named_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(
    spark, sample_archive, odd_archive, empty_archive, name
):
    def assert_query_matches(archive_dir):
        assert_matches_sql(
            QUERIES[name](spark, archive_dir), archive_dir, get_statement(name)
        )

    map_concurrently(
        spark, assert_query_matches, [sample_archive, odd_archive, empty_archive]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERY_NAMES]
)
def test_estimate_or_model_handles_edge_case_and_empty_archives(
    spark, odd_archive, empty_archive, name
):
    assert QUERIES[name](spark, odd_archive).collect()
    assert QUERIES[name](spark, empty_archive).collect() == []
