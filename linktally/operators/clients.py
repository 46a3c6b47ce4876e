"""Sessionize client requests into visits and detect days with robot activity."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.functions.log_dates import MINUTE, time_bucket
from linktally.functions.periods import period_start
from linktally.functions.statuses import is_not_found
from linktally.operators.counts import count_by
from linktally.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    estimate_table_bytes,
)
from linktally.sinks.scratch import checkpoint_dataframe, materialized

VISIT_GAP_SECONDS = 1800
ROBOT_REQUESTS_PER_MINUTE = 20

# Maximum number of requests per client to sort in a single task.
MAX_SORTED_REQUESTS = 50_000
_NUM_SALTS = 256


def sessionize_visits(
    referrals: DataFrame,
    gap_seconds: int = VISIT_GAP_SECONDS,
    max_sorted_requests: int = MAX_SORTED_REQUESTS,
) -> DataFrame:
    """Return each client's visits with their entry domains. Inactivity longer than `gap_seconds` ends a visit.

    Regular clients need one shuffle, which sorts each client's requests. Hot clients with more than
    `max_sorted_requests` requests, such as proxies and crawlers, take a costlier time-bucketed path to avoid skew.
    """
    requests = materialized(
        referrals.select("client", "event_time", "line_id", "doi", "domain")
    )
    sessionized_dfs = _sessionize_requests(
        requests, gap_seconds, max_sorted_requests, "domain"
    )
    return reduce(DataFrame.unionByName, map(_aggregate_visits, sessionized_dfs))


def distinct_dois_per_visit(
    resolutions: DataFrame, max_sorted_requests: int = MAX_SORTED_REQUESTS
) -> DataFrame:
    """Return distinct (visit, doi) pairs, excluding robot requests and requests for nonexistent DOIs.

    Excluded requests still count as activity during sessionization. A regular client's visits are already in one
    partition, so they include `n_dois`. A hot client's visits stay spread across partitions, and `n_dois` is null.
    """
    doi = F.when(~is_not_found(), F.col("doi")).alias("doi")
    requests = materialized(
        resolutions.select("client", "event_time", "event_date", "line_id", doi)
    )
    robot_days = checkpoint_dataframe(
        find_robot_days(requests).select("client", "event_date")
    )
    can_broadcast = estimate_table_bytes(robot_days) <= MAX_BROADCAST_BYTES

    def filter_valid_requests(df: DataFrame) -> DataFrame:
        valid_df = join_lookup(
            df.dropna(subset="doi"),
            robot_days,
            robot_days.columns,
            "left_anti",
            can_broadcast,
        )
        return valid_df.select("client", "visit.started_at", "doi")

    regular_df, *hot_dfs = map(
        filter_valid_requests,
        _sessionize_requests(requests, VISIT_GAP_SECONDS, max_sorted_requests),
    )
    visit = F.struct("client", "started_at").alias("visit")
    regular_pairs = _deduplicate_visit_dois(regular_df).select(visit, "doi", "n_dois")
    hot_pair_dfs = (
        df.select(visit, "doi").distinct().withColumn("n_dois", F.lit(None))
        for df in hot_dfs
    )
    return reduce(DataFrame.union, hot_pair_dfs, regular_pairs)


def _deduplicate_visit_dois(requests: DataFrame) -> DataFrame:
    """Deduplicate DOIs within each visit and add their count, `n_dois`. Both steps share one sort."""
    visit_window = Window.partitionBy("client", "started_at")
    is_first = ~F.col("doi").eqNullSafe(F.lag("doi").over(visit_window.orderBy("doi")))
    deduplicated = (
        requests.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )
    return deduplicated.withColumn("n_dois", F.count("*").over(visit_window))


def _sessionize_requests(
    requests: DataFrame, gap_seconds: int, max_sorted_requests: int, *entry_cols: str
) -> list[DataFrame]:
    """Assign visits to materialized requests; see `_with_visit`.

    Returns one DataFrame for regular clients, followed by one for hot clients if there are any.
    """

    def sessionize_by_sorting(df: DataFrame) -> DataFrame:
        return _with_visit(
            df.withColumn("last_time", F.col("event_time")), gap_seconds, *entry_cols
        )

    hot_clients = checkpoint_dataframe(
        count_by(requests, "client")
        .filter(F.col("n") > max_sorted_requests)
        .select("client")
    )
    hot_clients_bytes = estimate_table_bytes(hot_clients)
    if not hot_clients_bytes:
        return [sessionize_by_sorting(requests)]
    can_broadcast = hot_clients_bytes <= MAX_BROADCAST_BYTES
    regular_df = join_lookup(
        requests, hot_clients, ["client"], "left_anti", can_broadcast
    )
    hot_df = join_lookup(requests, hot_clients, ["client"], "left_semi", can_broadcast)
    return [
        sessionize_by_sorting(regular_df),
        _sessionize_by_time_bucket(hot_df, gap_seconds, *entry_cols),
    ]


def _sessionize_by_time_bucket(
    requests: DataFrame, gap_seconds: int, *entry_cols: str
) -> DataFrame:
    """Assign visits by sorting time buckets instead of individual requests.

    A bucket of `gap_seconds` cannot span two visits, and the date range bounds the number of buckets per client.
    Visits are joined back on a salted key to avoid skew when one burst holds most of a client's requests.
    """
    salt = F.pmod(F.xxhash64("line_id", "doi"), F.lit(_NUM_SALTS))
    bucketed = requests.withColumns(
        {"slot": time_bucket("event_time", gap_seconds), "salt": salt}
    )
    buckets = bucketed.groupBy("client", "slot").agg(
        F.min(F.struct("event_time", "line_id", *entry_cols)).alias("first"),
        F.max("event_time").alias("last_time"),
        F.collect_set("salt").alias("salts"),
    )
    bucket_visits = _with_visit(
        buckets.select("*", "first.*"), gap_seconds, *entry_cols
    ).select("client", "slot", F.explode("salts").alias("salt"), "visit", "last_time")
    return bucketed.join(bucket_visits, ["client", "slot", "salt"])


def _with_visit(spans: DataFrame, gap_seconds: int, *entry_cols: str) -> DataFrame:
    """Add a `visit` struct with the visit's start time and the `entry_cols` of its first row.

    Each input row spans `event_time` to `last_time`.
    """
    client_window = Window.partitionBy("client").orderBy("event_time", "line_id")
    idle_seconds = F.unix_seconds("event_time") - F.unix_seconds(
        F.lag("last_time").over(client_window)
    )
    visit_start = F.struct(F.col("event_time").alias("started_at"), *entry_cols)
    with_starts = spans.withColumn(
        "opening",
        F.when(idle_seconds.isNull() | (idle_seconds > gap_seconds), visit_start),
    )
    return with_starts.withColumn(
        "visit", F.last("opening", ignorenulls=True).over(client_window)
    )


def _aggregate_visits(requests: DataFrame) -> DataFrame:
    return (
        requests.groupBy(
            "client", "visit.started_at", F.col("visit.domain").alias("entry_domain")
        )
        .agg(
            F.max("last_time").alias("ended_at"),
            F.count("*").alias("n"),
            F.count_distinct("doi").alias("n_dois"),
        )
        .select("client", "started_at", "ended_at", "n", "n_dois", "entry_domain")
    )


def find_robot_days(
    resolutions: DataFrame, max_per_minute: int = ROBOT_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Find the days on which a client exceeded `max_per_minute` requests in one clock minute, with its peak rate."""
    return (
        count_by(resolutions, "client", "event_date", time_bucket("event_time", MINUTE))
        .filter(F.col("n") > max_per_minute)
        .groupBy("client", "event_date")
        .agg(F.max("n").alias("peak_per_minute"))
    )


def count_with_robot_split(
    resolutions: DataFrame,
    robot_days: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Count resolutions per DOI and month, split into human and robot by the client days in `robot_days`."""
    robot_flags = robot_days.select(
        "client", "event_date", F.lit(True).alias("is_robot")
    )
    can_broadcast = estimate_table_bytes(robot_flags) <= max_broadcast_bytes
    return (
        join_lookup(
            resolutions, robot_flags, ["client", "event_date"], "left", can_broadcast
        )
        .groupBy("doi", period_start())
        .agg(
            F.count_if(F.isnull("is_robot")).alias("n_human"),
            F.count("is_robot").alias("n_robot"),
        )
    )
