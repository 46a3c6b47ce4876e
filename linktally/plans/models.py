"""Plans for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from linktally.models import classifier, forecast, rhythms, robots, spam
from linktally.months import MonthRange
from linktally.operators.ranking import TOP_LIMIT, top_per_group
from linktally.plans import REPORTING_RANGE
from linktally.sinks.scratch import (
    checkpoint_dataframe,
    new_scratch_path,
    materialize_to_parquet,
)
from linktally.sources.archive import Archive

# Staff reviews from this date on are held out for testing.
_TEST_FROM = "2015-09-01"


def robot_classifier(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
    test_from: str = _TEST_FROM,
) -> DataFrame:
    """Predict each client's robot probability, saving the model to `model` and holdout metrics to `quality`.

    Trains on the labels in robot_labels dated before `test_from`. Columns: client, n, label, usage (train,
    test or unlabelled), score and flagged.
    """
    archive = Archive(spark, archive_dir)
    output_dir = output_dir or new_scratch_path(spark, "robot-model")
    features = checkpoint_dataframe(
        robots.build_client_features(archive.resolutions(months))
    )
    labels = robots.latest_labels(archive.table("robot_labels"), test_from)
    model = robots.train(features, labels, f"{output_dir}/model")
    scores = checkpoint_dataframe(
        classifier.with_labels(robots.score(model, features), labels)
    )
    classifier.evaluate_scores(scores).write.parquet(f"{output_dir}/quality")
    return scores.select("client", "n", "label", "usage", "score", "flagged")


def domain_traffic_forecast(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast daily referrals for each high-traffic domain in the last month of the range.

    Trains only on the earlier months and writes error metrics for each method to `errors`. Columns: domain,
    event_date, actual and forecast.
    """
    forecasts = checkpoint_dataframe(
        forecast.forecast_last_month(
            Archive(spark, archive_dir).referrals(months), months
        )
    )
    output_dir = output_dir or new_scratch_path(spark, "forecast")
    forecast.compute_forecast_errors(forecasts).write.parquet(f"{output_dir}/errors")
    return forecasts.drop("last_week")


def domain_rhythm_clusters(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster domains by hourly traffic profile and write the centroids to `clusters`.

    Only includes domains with at least 20 referrals. Columns: domain, n, peak_hour (UTC), cluster (0 to 3) and
    distance (to the cluster centroid).
    """
    clustered = rhythms.with_clusters(
        rhythms.build_hourly_profiles(Archive(spark, archive_dir).referrals(months))
    )
    output_dir = output_dir or new_scratch_path(spark, "rhythms")
    return rhythms.with_distances(
        clustered,
        materialize_to_parquet(
            rhythms.compute_centroids(clustered), f"{output_dir}/clusters"
        ),
    )


def referrer_spam_detection(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    output_dir: str | None = None,
    test_from: str = _TEST_FROM,
) -> DataFrame:
    """Score each domain and month for spoofed or automated referrals, saving holdout metrics to `quality`.

    Trains on the labels in referrer_labels dated before `test_from`, if there are enough. Columns: domain,
    period_start, the counts and features documented in `linktally.models.spam`, label, usage, score, flagged and
    reason (the strongest signal in a flagged month).
    """
    output_dir = output_dir or new_scratch_path(spark, "spam-model")
    scores = checkpoint_dataframe(
        _build_spam_scores(Archive(spark, archive_dir), months, output_dir, test_from)
    )
    classifier.evaluate_scores(scores).write.parquet(f"{output_dir}/quality")
    return scores


def top_sites_without_spam(
    spark: SparkSession,
    archive_dir: str,
    months: MonthRange = REPORTING_RANGE,
    limit: int = TOP_LIMIT,
) -> DataFrame:
    """Return the top domains per month after excluding suspected spam referrals.

    In a month flagged as spam, each of the domain's remaining clients counts once. Columns: period_start, place,
    domain and n.
    """
    scores = _build_spam_scores(
        Archive(spark, archive_dir),
        months,
        new_scratch_path(spark, "spam-model"),
        _TEST_FROM,
    )
    top_domains = top_per_group(
        spam.compute_spam_adjusted_counts(scores), "period_start", "domain", limit
    )
    return top_domains.select("period_start", "place", "domain", "n")


def _build_spam_scores(
    archive: Archive, months: MonthRange, output_dir: str, test_from: str
) -> DataFrame:
    features = spam.build_site_month_features(
        archive.referrals(months), f"{output_dir}/signals"
    )
    labels = spam.latest_labels(archive.optional_table("referrer_labels"), test_from)
    return spam.compute_spam_scores(
        classifier.with_labels(features, labels), f"{output_dir}/model"
    )
