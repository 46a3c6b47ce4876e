"""Train a binary classifier on staff reviews and evaluate it on a time-based holdout set."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.operators.counts import sum_if
from linktally.operators.ranking import with_ranks
from linktally.sinks.scratch import checkpoint_dataframe

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
FLAG_THRESHOLD = 0.5


def get_latest_labels(
    reviews: DataFrame, keys: Sequence[str], label_col: str, test_from: str
) -> DataFrame:
    """Return the latest label and train/test split (`usage`) for each reviewed key. Ties resolve to true.

    Reviews containing nulls are ignored. Keys last reviewed on or after the date `test_from` are held out for testing.
    """
    latest = (
        reviews.dropna()
        .groupBy(*keys)
        .agg(F.max(F.struct("reviewed_at", label_col)).alias("review"))
    )
    split = F.when(
        F.col("review.reviewed_at") < F.lit(test_from).cast("timestamp_ntz"), TRAIN
    ).otherwise(TEST)
    return latest.select(
        *keys, F.col("review")[label_col].alias("label"), split.alias("usage")
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `label` and `usage` columns from `get_latest_labels`."""
    return df.join(labels, labels.drop("label", "usage").columns, "left").fillna(
        UNLABELLED, "usage"
    )


def count_training_labels(labelled: DataFrame) -> tuple[int, int]:
    """Return the counts of positive and negative training rows."""
    return tuple(
        labelled.filter(F.col("usage") == TRAIN)
        .agg(F.count_if("label"), F.count_if(~F.col("label")))
        .first()
    )


def train(
    labelled: DataFrame, feature_cols: Sequence[str], model_path: str
) -> PipelineModel:
    """Fit a logistic regression on the training split and save it for `PipelineModel.load`.

    If the split is empty or has only one class, fall back to a constant model that predicts the positive rate,
    smoothed with pseudocounts of one positive and two negatives.
    """
    train_df = checkpoint_dataframe(
        labelled.filter(F.col("usage") == TRAIN).withColumn(
            "target", F.col("label").cast("double")
        )
    )
    n_positive, n_negative = count_training_labels(train_df)
    if n_positive and n_negative:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(
                labelCol="target", family="binomial", regParam=0.01, tol=1e-5
            ),
        ]
    else:
        prior = (n_positive + 1) / (n_positive + n_negative + 3)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {1 - prior}D AS chance_false, {prior}D AS chance_true FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=["chance_false", "chance_true"], outputCol="probability"
            ),
        ]
    Pipeline(stages=stages).fit(train_df).save(model_path)
    # Reload the model: a freshly fitted one references its session, which Spark cannot always serialize to executors.
    return PipelineModel.load(model_path)


def with_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `score`, the positive-class probability, and `flagged`, whether it meets the threshold."""
    return with_flags(
        model.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )
    )


def with_flags(scored: DataFrame) -> DataFrame:
    """Add `flagged`, which is true when `score` is at least `FLAG_THRESHOLD`."""
    return scored.withColumn("flagged", F.col("score") >= FLAG_THRESHOLD)


def evaluate_scores(labelled_scores: DataFrame) -> DataFrame:
    """Return one row of test-set metrics: `n_true`, `n_false`, exact ROC AUC, precision and recall.

    AUC is computed from the rank sum of the negative rows, with all rows ranked by score and tied ranks averaged.
    """
    test_df = labelled_scores.filter(F.col("usage") == TEST).select(
        "usage", F.col("score").alias("n"), "label"
    )
    score_groups = with_ranks(test_df, "usage", "label").groupBy(
        F.col("n").alias("score")
    )
    label_counts = F.count_if("label").alias("trues"), F.count_if(
        ~F.col("label")
    ).alias("falses")
    n_positive = F.sum("trues")
    n_negative = F.sum("falses")
    flagged = F.col("flagged")
    mean_positives_above = (
        F.try_divide(F.sum(F.col("falses") * F.col("place")), n_negative)
        - (n_negative + 1) / 2
    )
    true_positives = sum_if(flagged, "trues")
    return with_flags(
        score_groups.agg(*label_counts, F.avg("place").alias("place"))
    ).agg(
        F.zeroifnull(n_positive).alias("n_true"),
        F.zeroifnull(n_negative).alias("n_false"),
        F.try_divide(mean_positives_above, n_positive).alias("auc"),
        F.try_divide(true_positives, true_positives + sum_if(flagged, "falses")).alias(
            "precision"
        ),
        F.try_divide(true_positives, n_positive).alias("recall"),
    )
