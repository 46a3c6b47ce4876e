"""Test the URL filter's range join against brute-force rule matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linktally.llm.queries import URL_RULES
from linktally.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tests.llm.support import create_df, add_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id BIGINT, url STRING"


def reference_match_url(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(None, ALLOW))[-2:]


@pytest.mark.parametrize("urls_per_range", [150, 10_000])
def test_verdicts_match_brute_force_reference(spark, urls_per_range):
    rng = random.Random(urls_per_range)

    def random_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "", "É", "😀"], k=rng.randint(1, max_labels)
            )
        )

    def random_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/\n"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), random_host(3), random_path(3)) for _ in range(120)
    ]
    suffixes = ["", "?u=y://a", "#/x"]
    urls = [
        f"x://{random_host(4).replace('b', 'B', 1)}{random_path(4)}{rng.choice(suffixes)}"
        for _ in range(3_000)
    ]
    expected = [
        (page_id, *reference_match_url(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 40
    actual = apply_url_rules(
        create_df(spark, enumerate(urls), PAGE_SCHEMA),
        create_df(spark, rules, RULE_SCHEMA),
        ALLOW,
        urls_per_range,
    )
    assert rows(actual) == expected


def test_skewed_host_is_distributed_across_partitions(spark):
    pages = spark.range(8_000).select(
        F.col("id").alias("page_id"), F.lit("http://example.com/en/").alias("url")
    )
    verdicts = apply_url_rules(
        pages, create_df(spark, URL_RULES, RULE_SCHEMA), urls_per_range=1_000
    )
    partition_counts = rows(
        verdicts.groupBy("verdict", F.spark_partition_id()).count(), "verdict", "count"
    )
    assert {verdict for verdict, _ in partition_counts} == {BLOCK} and max(
        n for _, n in partition_counts
    ) < 2_000


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/es/" + "x" * 1_000_000
    edge_case_rules = [
        (None, "org", "/"),
        (ALLOW, None, "/"),
        (ALLOW, "Any.TEST", None),
        *[(BLOCK, "net", "/es/")] * 2,
    ]
    pages_and_verdicts = [
        ((None, "ftp://any.test"), ("any.test", "", "any.test", ALLOW)),
        ((1, None), ("", "", None, "ask")),
        ((2, "example.com/en/"), ("", "", None, "ask")),
        *[
            (
                (3, "http://WWW.Example.com/en/1?x"),
                ("www.example.com", "/en/1", "www.example.com/en/", ALLOW),
            )
        ]
        * 2,
        ((4, "http://myexample.com/en/"), ("myexample.com", "/en/", "com/", ALLOW)),
        ((5, "http://example.com:80/en/"), ("example.com:80", "/en/", None, "ask")),
        ((6, "http://a.org/"), ("a.org", "/", None, "ask")),
        ((7, f"http://net{long_path}"), ("net", long_path, "net/es/", BLOCK)),
    ]
    pages = add_conflicting_columns(
        create_df(spark, [page for page, _ in pages_and_verdicts], PAGE_SCHEMA)
    ).withColumn("host", F.lit(1))
    rules = add_conflicting_columns(
        create_df(
            spark, [*URL_RULES, *edge_case_rules, (ALLOW, "net", "/es/")], RULE_SCHEMA
        )
    )
    assert rows(apply_url_rules(pages, rules, "ask")) == [
        (page[0], *verdict) for page, verdict in pages_and_verdicts
    ]
    assert set(rows(apply_url_rules(pages, rules.limit(0)), "rule", "verdict")) == {
        (None, ALLOW)
    }
    assert rows(apply_url_rules(pages.limit(0), rules)) == []
