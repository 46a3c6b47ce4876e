"""Test toxicity classification with positive-unlabelled learning. The insults are synthetic nonsense words."""

import zlib

import numpy as np
import pytest

from linktally.llm import positive_unlabelled, toxicity
from linktally.llm.positive_unlabelled import (
    SparseRows,
    fit_positive_unlabelled,
    sigmoid,
)
from linktally.llm.queries import toxicity_scores
from linktally.llm.toxicity import (
    ToxicityModel,
    ToxicityOptions,
    drop_toxic,
    score_toxicity,
)
from tests.llm.support import ZipfTextGenerator, create_df, add_conflicting_columns
from tests.support import get_query_plan, rows

INSULTS = ["grubnax", "grubnaxes", "snorvel", "snorvelling", "blight", "quagdor"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_mixed_texts(seed, count):
    """Generate synthetic texts, appending toxic words to every eighth one."""
    generator = ZipfTextGenerator(seed)
    texts = generator.texts(count)
    for index in range(0, count, 8):
        texts[index] += f" {' '.join(generator.chance.sample(INSULTS, 3))}"
    return texts


@pytest.fixture(scope="module")
def model(spark):
    docs = add_conflicting_columns(
        create_df(spark, [*enumerate(generate_mixed_texts(9, 1_600)), (0, None)])
    )
    return ToxicityModel.fit(
        docs.filter("doc_id % 16 = 0"),
        docs,
        1 / 8,
        ToxicityOptions(max_unlabelled=1_200),
    )


def test_class_prior_corrects_for_unlabelled_positives():
    rows_with_feature = np.flatnonzero(np.repeat([True, True, False], [50, 100, 400]))
    examples = SparseRows(rows_with_feature, np.zeros(150, int), np.ones(150), (550, 1))
    for prior, prob_given_feature in ((0.2, 1), (0.1, 0.5)):
        weights, bias = fit_positive_unlabelled(examples, np.arange(550) < 50, prior)
        assert sigmoid(np.array([bias, bias + weights[0]])) == pytest.approx(
            [0, prob_given_feature], abs=0.03
        )


def test_negative_class_risk_is_clamped_at_zero_when_model_can_overfit():
    examples = SparseRows(np.arange(20), np.arange(20), np.ones(20), (120, 20))
    is_positive = np.arange(120) < 20
    weights, bias = fit_positive_unlabelled(examples, is_positive, 0.3)
    losses = np.logaddexp(0, examples.times(weights) + bias)
    assert losses[~is_positive].mean() - 0.3 * losses[is_positive].mean() > -0.05


def test_classifies_unseen_texts(spark, model):
    predictions = rows(
        score_toxicity(
            create_df(spark, enumerate(generate_mixed_texts(10, 800))), model
        ),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean([predicted for doc_id, predicted in predictions if doc_id % 8 == 0])
        > 0.97
    )
    assert (
        np.mean([predicted for doc_id, predicted in predictions if doc_id % 8 != 0])
        < 0.01
    )


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    text_with_toxic_suffix = f"{ZipfTextGenerator(11).text(200_000)} {' '.join(f'snorvel{variant}' for variant in range(20_000))}"
    clean_rows = [(None, "ka lo"), (1, None), (2, ""), (3, "ka"), (3, "ka")]
    docs = add_conflicting_columns(
        create_df(
            spark, [*clean_rows, (3, "Grubnax, BLIGHT!"), (4, text_with_toxic_suffix)]
        )
    )
    filtered = drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert get_query_plan(filtered).count("Exchange") == get_query_plan(docs).count(
        "Exchange"
    )
    assert rows(filtered, "doc_id", "text", "score") == [
        (*row, "my score") for row in clean_rows
    ]
    assert rows(score_toxicity(create_df(spark, []), model)) == []


def test_training_uses_all_texts_regardless_of_collect_limits(spark, monkeypatch):
    monkeypatch.setattr(positive_unlabelled, "_STEPS", 10)
    monkeypatch.setattr(toxicity, "_ROWS_PER_TASK", 50, raising=False)
    docs = create_df(spark, enumerate(generate_mixed_texts(13, 800)))
    distributed, local = (
        ToxicityModel.fit(docs.filter("doc_id % 16 = 0"), docs, 1 / 8, options)
        for options in (
            ToxicityOptions(max_positives=10, max_unlabelled=40),
            ToxicityOptions(),
        )
    )
    assert distributed.cues.keys.tolist() == local.cues.keys.tolist() != []
    assert [*distributed.weights, distributed.bias] == pytest.approx(
        [*local.weights, local.bias]
    )


def test_scores_equal_prior_without_positive_labels(spark):
    docs = create_df(spark, [(1, "ka"), (2, None)])
    assert rows(
        score_toxicity(docs, ToxicityModel.fit(create_df(spark, []), docs, 0.25))
    ) == [(1, 0.25, 0), (2, 0.25, 0)]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, results = generate_mixed_texts(12, 400), []
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(400)]
    for flipped in (False, True):
        labels = [
            (i, int((i % 8 == 0) != (flipped and is_held_out[i]))) for i in range(400)
        ]
        create_df(spark, enumerate(texts)).write.parquet(
            f"{tmp_path}/{flipped}/documents.parquet"
        )
        create_df(spark, [*labels, (5, None)], LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        results.append(rows(toxicity_scores(spark, f"{tmp_path}/{flipped}")))
    assert results[0] == results[1]
    assert [(held_out, predicted) for _, held_out, _, predicted in results[0]] == [
        (is_held_out[i], i % 8 == 0) for i in range(400)
    ]
