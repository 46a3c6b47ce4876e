"""Tests for the ML models using held-out data and synthetic patterns."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linktally import MonthRange
from linktally.models import classifier, forecast, rhythms, robots
from linktally.plans import REPORTING_RANGE, models
from linktally.plans.sql import build_standalone_query
from linktally.sources.archive import TABLE_SCHEMAS, Archive
from tests.support import (
    RULES,
    assert_matches_sql,
    log_line,
    assign_line_ids,
    make_referrals_df,
    rows,
    select,
    write_parquet,
)


def test_robot_classifier_detects_robots_in_held_out_set(
    spark, sample_archive, tmp_path
):
    scores = models.robot_classifier(spark, sample_archive, output_dir=str(tmp_path))
    expected_sql = "SELECT client, count(*) AS n FROM referrals GROUP BY ALL"
    assert_matches_sql(
        scores.select("client", "n"),
        sample_archive,
        build_standalone_query(expected_sql),
    )
    assert scores.filter(
        "NOT coalesce(score BETWEEN 0 AND 1 AND flagged = (score >= 0.5), false)"
    ).isEmpty()

    is_robot, score = map(
        np.array, zip(*rows(scores.filter("usage = 'test'"), "label", "score"))
    )
    auc = (np.sign(score[is_robot, None] - score[~is_robot]).mean() + 1) / 2
    assert auc > 0.85
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc, abs=1e-6
    )

    features = robots.build_client_features(
        Archive(spark, sample_archive).resolutions(REPORTING_RANGE)
    )
    rescored = robots.score(PipelineModel.load(str(tmp_path / "model")), features)
    assert dict(rows(rescored, "client", "score")) == pytest.approx(
        dict(rows(scores, "client", "score"))
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_archive, tmp_path):
    archive = Archive(spark, sample_archive)
    features = robots.build_client_features(archive.resolutions(REPORTING_RANGE))
    labels = robots.latest_labels(archive.table("robot_labels"), "2015-09-01")
    flipped_labels = labels.withColumn("label", F.expr("label != (usage = 'test')"))
    first = robots.score(robots.train(features, labels, f"{tmp_path}/first"), features)
    second = robots.score(
        robots.train(features, flipped_labels, f"{tmp_path}/second"), features
    )
    assert dict(rows(first, "client", "score")) == pytest.approx(
        dict(rows(second, "client", "score")), abs=1e-9
    )


def test_robot_classifier_uses_latest_complete_label(spark, odd_archive):
    assert rows(
        models.robot_classifier(spark, odd_archive), "client", "label", "usage"
    ) == [
        ("", None, "unlabelled"),
        ("2001:db8::1", None, "unlabelled"),
        ("240.0.0.1", False, "train"),
        ("240.0.0.2", False, "test"),
        ("240.6.6.6", True, "train"),
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([True] * 5, 0.75), ([False], 0.25)]
)
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, tmp_path, labels, score
):
    examples = [
        *((float(index), label, "train") for index, label in enumerate(labels)),
        (9.0, True, "test"),
    ]
    labelled = spark.createDataFrame(
        examples, "volume DOUBLE, label BOOLEAN, usage STRING"
    )
    scored = classifier.with_scores(
        classifier.train(labelled, ["volume"], str(tmp_path / "model")), labelled
    )
    assert rows(scored, "score") == [(pytest.approx(score),)] * len(examples)


def test_auc_is_exact_for_tied_and_nearly_tied_scores(spark):
    scores = [
        (True, 0.9),
        (True, 0.5 + 1e-12),
        (False, 0.5),
        (True, 0.2),
        (False, 0.2),
        (False, 0.1),
    ]
    held_out = spark.createDataFrame(scores, "label BOOLEAN, score DOUBLE").withColumn(
        "usage", F.lit("test")
    )
    assert rows(classifier.evaluate_scores(held_out)) == [
        pytest.approx((3, 3, 7.5 / 9, 2 / 3, 2 / 3))
    ]


def test_scoring_works_in_session_with_observed_metrics(spark, odd_archive):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert models.robot_classifier(spark, odd_archive).count() == 5


def test_forecast_outperforms_both_baselines(spark, sample_archive, tmp_path):
    result = rows(
        models.domain_traffic_forecast(spark, sample_archive, output_dir=str(tmp_path))
    )
    daily = defaultdict(int)
    history_totals = defaultdict(int)
    counts = select(
        sample_archive,
        "SELECT domain, event_date, count(*) FROM web_referrals GROUP BY ALL",
    )
    for domain, day, n in counts:
        daily[domain, day] = n
        history_totals[domain] += n * (day < date(2015, 4, 1))
    april = [date(2015, 4, day) for day in range(1, 31)]
    eligible_sites = [
        site for site in sorted(history_totals) if history_totals[site] > 100
    ]
    assert [row[:3] for row in result] == [
        (site, day, daily[site, day]) for site in eligible_sites for day in april
    ]

    same_weekday_in_march = {
        day: date(2015, 3, 25 + (day.day - 1) % 7) for day in april
    }
    errors = {
        "model": sum((actual - predicted) ** 2 for _, _, actual, predicted in result),
        "zero": sum(actual**2 for _, _, actual, _ in result),
        "last_week": sum(
            (actual - daily[site, same_weekday_in_march[day]]) ** 2
            for site, day, actual, _ in result
        ),
    }
    assert errors["model"] < min(errors["zero"], errors["last_week"])
    assert dict(rows(spark.read.parquet(str(tmp_path / "errors")))) == pytest.approx(
        errors
    )


def test_forecast_reproduces_weekly_seasonality_and_ignores_target_month(suffixes):
    days = [datetime(2013, 1, 1) + timedelta(day) for day in range(90)]
    history = [
        log_line(day) for day in days for _ in range(1 if day.weekday() > 4 else 3)
    ]
    spike = [
        log_line("2013-04-02 10:00:00", referrer=f"http://{site}.test/")
        for site in ("site", "new")
    ] * 500
    referrals = make_referrals_df(suffixes, history + spike)
    result = forecast.forecast_last_month(
        referrals, MonthRange.parse("2013-01", "2013-04")
    )
    april = [date(2013, 4, day) for day in range(1, 31)]
    expected = [("site.test", day, 1 if day.weekday() > 4 else 3) for day in april]
    assert rows(result, "domain", "event_date", "forecast") == expected


def best_split_cost(points, n_restarts=30):
    rng, costs = np.random.default_rng(9), []
    for _ in range(n_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_hourly_profile_clustering_cost_is_close_to_reference_kmeans(
    spark, sample_archive, tmp_path
):
    hourly = defaultdict(lambda: np.zeros(24))
    counts = select(
        sample_archive,
        "SELECT domain, hour(event_time), count(*) FROM web_referrals GROUP BY ALL",
    )
    for domain, hour, n in counts:
        hourly[domain][hour] = n
    sites = sorted(
        domain for domain, domain_counts in hourly.items() if domain_counts.sum() >= 20
    )
    points = np.array([hourly[domain] / hourly[domain].sum() for domain in sites])

    result = rows(
        models.domain_rhythm_clusters(spark, sample_archive, output_dir=str(tmp_path))
    )
    assert [row[:3] for row in result] == [
        (domain, hourly[domain].sum(), hourly[domain].argmax()) for domain in sites
    ]
    clusters = np.array([row[3] for row in result])
    distances = np.array([row[4] for row in result])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(sites)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 1.1 * best_split_cost(points)
    np.testing.assert_allclose(
        [row[2] for row in rows(spark.read.parquet(str(tmp_path / "clusters")))],
        centroids,
    )


@pytest.mark.parametrize("rhythm_count", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(suffixes, rhythm_count):
    hours = [0] * 20 + list(range(rhythm_count))
    lines = [
        log_line(f"2013-03-05 {hour}:00:00", referrer=f"http://s{site}.test/")
        for site, hour in enumerate(hours)
    ]
    clustered = rhythms.with_clusters(
        rhythms.build_hourly_profiles(make_referrals_df(suffixes, lines * 20))
    )
    pairs = set(rows(clustered, "peak_hour", "cluster"))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == rhythm_count


@pytest.fixture(scope="module")
def planted_spam(tmp_path_factory):
    """Build a synthetic archive with legitimate sites, several spam patterns and no review labels."""
    rng = random.Random(10)
    start = datetime(2013, 3, 1)

    def visit(site, client, seconds):
        return log_line(
            start + timedelta(seconds=seconds),
            referrer=f"http://{site}.test/",
            client=client,
        )

    def random_offset():
        return rng.randrange(30 * 86_400)

    lines = [
        visit(f"honest{index % 5}", f"240.1.0.{rng.randrange(200)}", random_offset())
        for index in range(500)
    ]
    lines += [visit("campus", "240.2.0.1", random_offset()) for _ in range(90)]
    lines += [visit("tiny", "240.2.0.2", 0)]
    lines += [visit("honest0", "240.3.0.9", second) for second in range(30)]
    lines += [
        visit("hammer", f"240.3.0.{index // 20}", index % 20) for index in range(160)
    ]
    lines += [
        visit(f"ring{index % 6}", f"240.4.0.{index // 6}", index % 6)
        for index in range(360)
    ]
    lines += [visit("drip", "240.5.0.1", 300 * index) for index in range(200)]

    april, may = 31 * 86_400, 61 * 86_400
    lines += [
        visit("large", f"240.6.{index % 999}.1", may + 20_000 * index)
        for index in range(3_000)
    ]
    lines += [
        visit("large", f"240.7.0.{index // 20}", april + index % 20)
        for index in range(200)
    ]
    lines += [
        visit("small", f"240.8.0.{index}", month + 9_000 * index)
        for index in range(3)
        for month in (april, may)
    ]
    lines += [visit("small", "240.8.1.1", april + second) for second in range(40)]

    folder = tmp_path_factory.mktemp("spam")
    tables = {
        "access_log": assign_line_ids({"access_log_201303": lines}),
        "suffix_rules": enumerate(RULES),
    }
    for name, records in tables.items():
        write_parquet(folder / f"{name}.parquet", records, TABLE_SCHEMAS[name])
    return str(folder)


def test_flags_only_spam_months_with_expected_reasons(spark, planted_spam):
    scores = models.referrer_spam_detection(spark, planted_spam)
    assert scores.filter("NOT coalesce(score BETWEEN 0 AND 1, false)").isEmpty()
    assert rows(
        scores.filter("flagged").select(F.month("period_start"), "domain", "reason")
    ) == [
        (3, "drip.test", "bulk_share"),
        (3, "hammer.test", "burst_share"),
        *((3, f"ring{index}.test", "rotation_share") for index in range(6)),
        (4, "large.test", "burst_share"),
        (4, "small.test", "burst_share"),
    ]


def test_top_sites_exclude_spam_but_keep_legitimate_traffic_after_single_client_burst(
    spark, planted_spam
):
    top_sites = models.top_sites_without_spam(
        spark, planted_spam, MonthRange.parse("2013-03", "2013-05"), limit=2
    )
    assert rows(top_sites.select(F.month("period_start"), "place", "domain", "n")) == [
        (3, 1, "honest0.test", 100),
        (3, 2, "honest1.test", 100),
        (4, 1, "small.test", 3),
        (5, 1, "large.test", 134),
        (5, 2, "small.test", 3),
    ]


def test_spam_scores_agree_with_held_out_reviews(spark, sample_archive, tmp_path):
    scores = models.referrer_spam_detection(
        spark, sample_archive, output_dir=str(tmp_path)
    )
    expected_sql = (
        "SELECT domain, period_start, count(*) AS n FROM web_referrals GROUP BY ALL"
    )
    assert_matches_sql(
        scores.select("domain", "period_start", "n"),
        sample_archive,
        build_standalone_query(expected_sql),
    )
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc > 0.8
    assert PipelineModel.load(str(tmp_path / "model")).stages
