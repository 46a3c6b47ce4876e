"""Score each site's monthly referrals for forged or automated traffic.

Legitimate referrals come from many readers, at low rates and irregular intervals. Each signal is a share,
from 0 to 1, of the month's referrals that deviates from this pattern:

* burst_share: referrals in minutes when the client exceeded a plausible human request rate;
* rotation_share: referrals in minutes when the client reported many different referring sites;
* bulk_share: referrals on days when one client made a high volume of requests from this site;
* clockwork_share: referrals on days when one client's requests from this site were periodic;
* concentration: the probability that two referrals have the same client;
* not_found_share: referrals to nonexistent DOIs, which is typical of guessed DOIs.

Referrals of the first three kinds are *suspect*. Months are scored independently, so a single forged month
stands out even for a large site, and a client's activity in one month does not penalize the site in others.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.functions.log_dates import MINUTE, time_bucket
from linktally.functions.periods import period_start, start_of_label
from linktally.functions.referrers import is_web
from linktally.functions.statuses import is_not_found
from linktally.models import classifier, pacing
from linktally.operators.counts import sum_if, sums
from linktally.operators.joins import join_skewed
from linktally.sinks.scratch import materialized_for_a_while, materialize_to_parquet

BURST_PER_MINUTE = 10
ROTATED_SITES_PER_MINUTE = 5
BULK_PER_DAY = 25
# If either class has fewer training reviews than this, fixed weights outperform learned ones.
MIN_TRAINING_REVIEWS = 10

SITE_MONTH_KEY = ("domain", "period_start")

# Spam probability implied by each signal alone when it covers all of a month's referrals.
_SIGNAL_WEIGHTS = {
    "burst_share": 0.9,
    "rotation_share": 0.9,
    "bulk_share": 0.7,
    "clockwork_share": 0.5,
    "concentration": 0.4,
    "not_found_share": 0.3,
}
# Referral count at which smoothing halves the fixed-weight score.
_SMOOTHING_COUNT = 10


def build_site_month_features(referrals: DataFrame, path: str) -> DataFrame:
    """Compute features per site and month, and materialize them to `path`.

    The features are `n`, `n_suspect`, `n_clients`, `n_readers` (clients with any non-suspect referral), the signals
    and `pace`, the mean log interval in seconds between a client's referrals within a day.
    """
    # Keep requests without a site under a null domain, since they still count towards the client's request rate.
    web_domain = F.when(is_web(), F.col("domain")).alias("domain")
    grouped = referrals.groupBy(
        "client",
        "event_date",
        time_bucket("event_time", MINUTE).alias("minute"),
        web_domain,
    )
    aggregates = (
        F.count("*").alias("n"),
        F.count_if(is_not_found()).alias("not_found"),
        *pacing.timing_aggregates(),
    )
    with materialized_for_a_while(grouped.agg(*aggregates)) as minute_stats:
        return materialize_to_parquet(
            _compute_signals(_aggregate_client_days(minute_stats)), path
        )


def latest_labels(reviews: DataFrame, test_from: str) -> DataFrame:
    """Return the latest label and train/test split (`usage`) per reviewed site and month. Ties resolve to spam."""
    reviews_with_period = reviews.select("*", start_of_label("month", "traffic_month"))
    return classifier.get_latest_labels(
        reviews_with_period, SITE_MONTH_KEY, "is_spam", test_from
    )


def compute_spam_scores(labelled: DataFrame, model_path: str) -> DataFrame:
    """Add `score` (0 to 1), `flagged` and `reason` to the labelled output of `build_site_month_features`.

    `reason` is a flagged month's strongest signal. With enough training reviews, a classifier is trained, saved and
    used for scoring. Otherwise the signals are treated as independent and combined in a fixed-weight noisy-OR,
    with the score shrunk towards zero for low referral counts.
    """
    signals = {name: weight * F.col(name) for name, weight in _SIGNAL_WEIGHTS.items()}
    if min(classifier.count_training_labels(labelled)) >= MIN_TRAINING_REVIEWS:
        features = labelled.withColumns(
            {"volume": F.ln("n"), "per_client": F.ln(F.col("n") / F.col("n_clients"))}
        )
        model = classifier.train(
            features, [*_SIGNAL_WEIGHTS, "pace", "volume", "per_client"], model_path
        )
        scored = classifier.with_scores(model, features).drop("volume", "per_client")
    else:
        p_not_spam = math.prod(1 - prob for prob in signals.values())
        shrinkage = F.col("n") / (F.col("n") + _SMOOTHING_COUNT)
        scored = classifier.with_flags(
            labelled.withColumn("score", (1 - p_not_spam) * shrinkage)
        )
    strongest = F.greatest(
        *(
            F.struct(prob.alias("hint"), F.lit(name).alias("signal"))
            for name, prob in signals.items()
        )
    )
    return scored.withColumn("reason", F.when(F.col("flagged"), strongest["signal"]))


def compute_spam_adjusted_counts(scores: DataFrame) -> DataFrame:
    """Count non-suspect referrals per site and month. In a flagged month, each reader counts only once.

    This prevents a client from pushing a site into the top lists, or getting one with legitimate readers removed.
    """
    n = F.when(F.col("flagged"), F.col("n_readers")).otherwise(
        F.col("n") - F.col("n_suspect")
    )
    return scores.select(*SITE_MONTH_KEY, n.alias("n")).filter(F.col("n") > 0)


def _aggregate_client_days(minute_stats: DataFrame) -> DataFrame:
    n = F.sum("n")
    is_burst = F.col("is_burst")
    is_rotation = F.col("is_rotation")
    suspect_minutes = (
        minute_stats.groupBy("client", "minute")
        .agg(
            (n > BURST_PER_MINUTE).alias("is_burst"),
            (F.count("domain") >= ROTATED_SITES_PER_MINUTE).alias("is_rotation"),
        )
        .filter(is_burst | is_rotation)
    )
    return (
        join_skewed(
            minute_stats.filter(F.isnotnull("domain")),
            suspect_minutes,
            ["client", "minute"],
            "left",
        )
        .groupBy("domain", "client", "event_date")
        .agg(
            *sums("n", "not_found"),
            sum_if(is_burst).alias("burst"),
            sum_if(is_rotation).alias("rotation"),
            F.when(n > BULK_PER_DAY, n).otherwise(0).alias("bulk"),
            F.when(n > BULK_PER_DAY, n)
            .otherwise(sum_if(is_burst | is_rotation))
            .alias("suspect"),
            F.when(pacing.is_periodic(), n).otherwise(0).alias("clockwork"),
            (n * pacing.log_mean_interval()).alias("pace"),
        )
    )


def _compute_signals(client_days: DataFrame) -> DataFrame:
    n = F.sum("n")
    signal_cols = ("burst", "rotation", "bulk", "clockwork", "not_found")
    client_months = client_days.groupBy("domain", period_start(), "client").agg(
        *sums("n", "suspect", "pace", *signal_cols)
    )
    same_client_pairs = F.sum(F.col("n") * (F.col("n") - 1.0))
    return client_months.groupBy(*SITE_MONTH_KEY).agg(
        n.alias("n"),
        F.sum("suspect").alias("n_suspect"),
        F.count("*").alias("n_clients"),
        F.count_if(F.col("suspect") < F.col("n")).alias("n_readers"),
        *((F.sum(name) / n).alias(f"{name}_share") for name in signal_cols),
        (same_client_pairs / F.greatest(n * (n - 1.0), F.lit(1))).alias(
            "concentration"
        ),
        (F.sum("pace") / n).alias("pace"),
    )
