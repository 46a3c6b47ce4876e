"""Classify clients as robots or humans from behavioural features, using staff-labelled training data."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions.log_dates import MINUTE, time_bucket
from linktally.functions.statuses import is_not_found
from linktally.models import classifier, pacing
from linktally.operators.counts import sum_if, sums


def latest_labels(reviews: DataFrame, test_from: str) -> DataFrame:
    """Return the latest label and train/test split (`usage`) for each reviewed client. Ties resolve to robot."""
    return classifier.get_latest_labels(reviews, ["client"], "is_robot", test_from)


def build_client_features(resolutions: DataFrame) -> DataFrame:
    """Compute the request count `n` and the model features for each client.

    Requests are aggregated by minute, then by day, then by client, to avoid sorting each client's requests.
    """
    feature_exprs = (expr.alias(name) for name, expr in _feature_aggregates().items())
    return (
        _aggregate_client_days(resolutions)
        .groupBy("client")
        .agg(*sums("n"), *feature_exprs)
    )


def _aggregate_client_days(resolutions: DataFrame) -> DataFrame:
    minute_stats = resolutions.groupBy(
        "client", "event_date", time_bucket("event_time", MINUTE)
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.trim("referrer") == "").alias("no_referrer"),
        F.count_if(is_not_found()).alias("not_found"),
        *pacing.timing_aggregates(),
    )
    return minute_stats.groupBy("client", "event_date").agg(
        *sums("n", "no_referrer", "not_found"),
        F.count("*").alias("minutes"),
        F.max("n").alias("peak"),
        pacing.span_seconds().alias("span"),
        pacing.is_periodic().alias("is_clockwork"),
    )


def _feature_aggregates() -> dict[str, Column]:
    n = F.sum("n")
    n_intervals = F.greatest(n - F.count("*"), F.lit(1))
    return {
        "volume": F.ln(n),
        "per_day": F.ln(F.avg("n")),
        "per_minute": F.ln(n / F.sum("minutes")),
        "peak_minute": F.ln(F.max("peak")),
        "pace": F.log1p(F.sum("span") / n_intervals),
        "clockwork_share": sum_if(F.col("is_clockwork")) / n,
        "no_referrer_share": F.sum("no_referrer") / n,
        "not_found_share": F.sum("not_found") / n,
    }


def train(
    client_features: DataFrame, labels: DataFrame, model_path: str
) -> PipelineModel:
    """Fit a model on the clients in the training split and save it; see `classifier.train`."""
    feature_cols = client_features.drop("client", "n").columns
    return classifier.train(
        client_features.join(labels, "client"), feature_cols, model_path
    )


def score(model: PipelineModel, client_features: DataFrame) -> DataFrame:
    """Return each client's request count `n`, robot probability `score` and `flagged` status."""
    return classifier.with_scores(model, client_features).select(
        "client", "n", "score", "flagged"
    )
