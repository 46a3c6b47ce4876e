"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so a rule covers one interval of the sorted keys,
and any two intervals are nested or disjoint. URLs and rules are range-partitioned on the same boundaries and sorted
together; a scan of each partition tracks the active rules on a stack. Neither table is broadcast, so both can be large.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.llm.tables import about
from linktally.llm.tasks import Columns, map_batches, apply_text_udf

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict STRING, host STRING, path STRING"
URLS_PER_RANGE = 500_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RESULT_SCHEMA = "page_id BIGINT, host STRING, path STRING, rule STRING, verdict STRING"
# Limits on the sample used to choose range boundaries. They affect only the partitioning, not the verdicts.
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 30
_BOUNDARY_LENGTH = 100


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    urls_per_range: int = URLS_PER_RANGE,
) -> DataFrame:
    """Return page_id, host, path, the best matching rule and its verdict for each row of `pages` (page_id, url).

    The host runs from the first `://` to a `/`, `?` or `#` and is ASCII-lowercased; the path runs from there to a `?` or
    `#`. Both are empty for a null URL or one without `://`. A rule (verdict, host, path) matches its host and all
    subdomains if its path is a prefix of the URL's. A rule's name is its host plus path. The longest name takes
    precedence, then the longer host, then `block`. If no rule matches, rule is null and the verdict is `default`.

    Rules with a null host or verdict are ignored, and a rule without a path matches all paths. Duplicate pages are
    preserved, duplicate rules count once, and empty `pages` gives an empty result.
    """
    spark = pages.sparkSession
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    urls = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        F.lit(None).cast("string").alias("verdict"),
    )
    # Salt the key with a hash so that a skewed host's URLs can be split across ranges.
    urls = urls.withColumn(
        "key",
        F.concat(_reversed_host_key(), F.lit("/"), F.hex(F.hash("page_id", "path"))),
    )
    rules = rules.dropna(subset=["verdict", "host"]).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )

    n_urls = pages.count()
    n_ranges = min(
        max(-(-n_urls // urls_per_range), spark.sparkContext.defaultParallelism),
        _MAX_RANGES,
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_range_boundaries(urls, n_urls, n_ranges)
    )
    span = apply_text_udf(
        spark, partial(_find_range_spans, boundaries), "first INT, last INT", "key"
    )
    urls_and_rules = urls.unionByName(
        rules.withColumn("key", _reversed_host_key()), allowMissingColumns=True
    ).withColumn("span", span)
    with_range = urls_and_rules.withColumn(
        "range", F.explode(F.sequence("span.first", "span.last"))
    ).drop("span")
    sorted_df = with_range.repartitionById(n_ranges, "range").sortWithinPartitions(
        "range", "key"
    )
    return map_batches(sorted_df, partial(_match_sorted_urls, default), _RESULT_SCHEMA)


@dataclass
class _ActiveHostRules:
    """The rules for a host whose key interval contains the current scan position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        """Yield the name and verdict of each rule that matches the path."""
        prefixes = (path[:length] for length in self.path_lengths)
        return (
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        )


def _match_sorted_urls(
    default: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        decisions = []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                )
                decisions.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, default))
                )
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null())
        yield urls["page_id"], urls["host"], urls["path"], *zip(*decisions)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key() -> Column:
    """`www.example.com` as `com.example.www.`"""
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _compute_range_boundaries(urls: DataFrame, n_urls: int, n_ranges: int) -> list[str]:
    """Return up to `n_ranges - 1` boundary keys that split the URLs into roughly equal ranges."""
    sample_size = n_ranges * _SAMPLES_PER_RANGE
    sample = (
        about(urls, sample_size / max(n_urls, 1), "key")
        .select(F.substring("key", 1, _BOUNDARY_LENGTH))
        .distinct()
    )
    keys = sorted(key for (key,) in sample.collect())
    return (
        sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def _find_range_spans(boundaries: Broadcast, keys: list[str]) -> Columns:
    """Return the first and last range each key prefix covers. A rule is replicated to all of them; a URL has just one."""
    boundary_keys = boundaries.value
    first_ranges = [bisect_right(boundary_keys, key) for key in keys]
    last_ranges = [
        (
            first
            if "/" in key
            else bisect_right(
                boundary_keys,
                key,
                key=lambda boundary, length=len(key): boundary[:length],
            )
        )
        for key, first in zip(keys, first_ranges)
    ]
    return first_ranges, last_ranges
