"""Append-only streams of resolutions, deduplicated requests and newly seen hosts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktally.functions.log_fields import line_digest
from linktally.functions.referrers import is_web
from linktally.jobs.line_tables import REJECT_SCHEMA, RESOLUTION_SCHEMA
from linktally.months import MonthRange
from linktally.operators.joins import HotKeys
from linktally.operators.parsing import (
    filter_accepted,
    parse_selected_files,
    filter_rejected,
    resolutions,
    with_hosts,
)
from linktally.operators.suffixes import HOST_KEY, SuffixList
from linktally.sinks.scratch import cached
from linktally.streaming.base import LogStream, append_idempotent, is_batch_pending

_REQUEST_SCHEMA = "digest BINARY, event_time TIMESTAMP, event_date DATE, client STRING, doi STRING, status STRING, referrer STRING"
_HOST_SCHEMA = "full_domain STRING, domain STRING, domain_name STRING, line_id BIGINT"


class ResolutionStream(LogStream):
    """Appends resolutions to the typed table and malformed lines to a quarantine table."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        suffixes: SuffixList,
    ) -> None:
        super().__init__(spark, base_dir, months, **suffixes.identity)
        self.suffixes = suffixes
        self.resolutions = self.open_table(
            "resolutions", RESOLUTION_SCHEMA, "event_date"
        )
        self.quarantine = self.open_table("quarantine", REJECT_SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        parsed = parse_selected_files(lines, self.months).drop("date_text", "date_form")
        return parsed.withColumn(
            "raw_line", F.when(F.isnotnull("reason"), F.col("raw_line"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as parsed:
            append_idempotent(
                self.resolutions,
                self.suffixes.with_sites(filter_accepted(parsed, self.months)),
                batch_id,
            )
            append_idempotent(self.quarantine, filter_rejected(parsed), batch_id)

    def result(self) -> DataFrame:
        return self.resolutions.read().select(
            "line_id", "event_time", "doi", "status", "kind", "domain", "full_domain"
        )


class DistinctRequestStream(LogStream):
    """Appends deduplicated requests, regardless of how often or how late a line is redelivered.

    Duplicate lines share an event date, so a batch is compared only with stored requests for the same
    dates. For dates where the batch has few rows, the stored requests are also filtered by digest.
    """

    def __init__(self, spark: SparkSession, base_dir: str, months: MonthRange) -> None:
        super().__init__(spark, base_dir, months)
        self.requests = self.open_table("requests", _REQUEST_SCHEMA, "event_date")

    def transform(self, lines: DataFrame) -> DataFrame:
        requests = resolutions(lines, self.months).withColumn("digest", line_digest())
        return requests.select(*self.requests.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.requests, batch_id):
            with cached(batch) as requests:
                existing = self.requests.read_around(requests, ["digest"])
                # Cache so that the sampling pass of range partitioning doesn't scan and filter the table again.
                with cached(existing.select("event_time", "digest")) as existing_keys:
                    self.requests.append(
                        _deduplicate_requests(requests, existing_keys),
                        in_date_ranges=True,
                        batch_id=batch_id,
                    )

    def result(self) -> DataFrame:
        by_date = self.requests.read().groupBy("event_date")
        return by_date.agg(
            F.count("*").alias("n_requests"), F.count_distinct("doi").alias("n_dois")
        )


def _deduplicate_requests(requests: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the distinct requests not in `existing_keys`, range-partitioned by time. `requests` should be cached.

    A single shuffle co-locates duplicates with any matching stored row and partitions the output for writing.
    Only hot keys are deduplicated beforehand, to avoid skewed tasks.
    """
    key_cols = ["event_time", "digest"]
    if hot_key_hashes := list(HotKeys.of(requests, "digest").salts_by_hash):
        is_hot_key = F.xxhash64("digest").isin(hot_key_hashes)
        requests = requests.filter(~is_hot_key).union(
            requests.filter(is_hot_key).distinct()
        )
    existing = existing_keys.select(*key_cols, F.lit(False).alias("is_new"))
    combined = requests.withColumn("is_new", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("is_new"))
    return (
        combined.repartitionByRange(*key_cols)
        .withColumn("turn", row_number)
        .filter("turn = 1 AND is_new")
    )


class NewHostStream(LogStream):
    """Emits each web host once, with a line ID from the first batch in which it appears."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: MonthRange,
        suffixes: SuffixList,
    ) -> None:
        super().__init__(spark, base_dir, months, **suffixes.identity)
        self.suffixes = suffixes
        self.hosts = self.open_table("hosts", _HOST_SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        return with_hosts(resolutions(lines, self.months)).select(
            "host", "ref_class", "line_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Unlike a streaming dropDuplicates, this pre-aggregates a high-volume host's rows before the shuffle.
        min_line_id = F.min("line_id").alias("line_id")
        sites = self.suffixes.split(batch.groupBy("host", "ref_class").agg(min_line_id))
        web_hosts = sites.filter(is_web()).groupBy(*HOST_KEY).agg(min_line_id)
        append_idempotent(
            self.hosts,
            web_hosts.join(self.hosts.read(), list(HOST_KEY), "left_anti"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hosts.read()
