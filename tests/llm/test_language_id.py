"""Test language identification against a reference implementation and on held-out texts."""

import math
from collections import Counter, defaultdict

import pytest

from linktally.llm.language_id import (
    NGRAM_LENGTHS,
    UNSEEN_PENALTY,
    LanguageModel,
    identify_languages,
)
from tests.llm.support import ZipfTextGenerator, create_df, add_conflicting_columns
from tests.support import rows

LABELLED_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "ka lo mü sch ter ung",
    "cc": "ra mi ção ñe ez ll",
}


def generate_labelled_texts(seed, counts, most=200):
    texts = (
        ZipfTextGenerator(seed, syllables).texts(count, 1, most)
        for syllables, count in zip(SYLLABLES.values(), counts)
    )
    return [
        (lang, text)
        for lang, lang_texts in zip(SYLLABLES, texts)
        for text in lang_texts
    ]


def extract_char_ngrams(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def train_reference_identifier(training):
    counts = defaultdict(Counter)
    for lang, text in training:
        for length in (0, *NGRAM_LENGTHS):
            counts[length, lang].update(
                feature
                for word in text.split()
                for feature in extract_char_ngrams(word, length)
            )
    log_probs = defaultdict(lambda: defaultdict(dict))
    for (length, lang), feature_counts in counts.items():
        total = feature_counts.total()
        for feature, n in feature_counts.items():
            log_probs[length][feature][lang] = math.log(n / total)
    unseen_log_probs = {
        n: min(min(by_lang.values()) for by_lang in log_probs[n].values())
        - math.log(UNSEEN_PENALTY)
        for n in log_probs
    }

    def score_word(word, lang):
        for length in (0, *NGRAM_LENGTHS):
            if matches := [
                log_probs[length][feature]
                for feature in extract_char_ngrams(word, length)
                if feature in log_probs[length]
            ]:
                return sum(
                    by_lang.get(lang, unseen_log_probs[length]) for by_lang in matches
                ) / len(matches)
        return 0

    def identify(text):
        words = text.split()
        scores = {
            lang: math.exp(
                sum(score_word(word, lang) for word in words) / len(words) ** 0.5
            )
            for lang in SYLLABLES
        }
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-5
        )

    return identify


@pytest.fixture(scope="module")
def training():
    return generate_labelled_texts(17, (40, 30, 20))


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.fit(
        add_conflicting_columns(
            create_df(
                spark, [*training, (None, "ka ka"), ("aa", None)], LABELLED_SCHEMA
            )
        )
    )


def test_scores_match_reference_backoff_model(spark, training, model):
    texts = [
        *(text for _, text in generate_labelled_texts(18, (50, 50, 50), most=4)),
        "xschterx",
        "xüx",
        "zz qq",
        "q",
    ]
    identify = train_reference_identifier(training)
    expected = [(doc_id, *identify(text)) for doc_id, text in enumerate(texts)]
    assert (
        rows(identify_languages(create_df(spark, enumerate(texts)), model)) == expected
    )


def test_scores_include_non_broadcast_words_and_ngrams(spark, training):
    texts = [
        *(text for _, text in generate_labelled_texts(18, (50, 50, 50), most=4)),
        "xschterx xschterx",
        "xüx",
        "q",
    ]
    identify = train_reference_identifier(training)
    small_model = LanguageModel.fit(
        create_df(spark, training, LABELLED_SCHEMA), max_entries=90
    )
    expected = [(doc_id, *identify(text)) for doc_id, text in enumerate(texts)]
    assert (
        rows(identify_languages(create_df(spark, enumerate(texts)), small_model))
        == expected
    )


def test_small_model_is_accurate_on_held_out_texts(spark, training):
    small_model = LanguageModel.fit(
        create_df(spark, training, LABELLED_SCHEMA), max_entries=900
    )
    held_out = generate_labelled_texts(19, (100, 100, 100))
    assert len(small_model.common.entry_gains) <= 900
    predictions = rows(
        identify_languages(
            create_df(spark, enumerate(text for _, text in held_out)), small_model
        )
    )
    assert (
        sum(
            row[1] == lang for row, (lang, _) in zip(predictions, held_out, strict=True)
        )
        >= 295
    )


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = "nupe " * 50_000 + "schung " * 200_000
    records = [
        (None, "ÑEÇÃO"),
        (1, None),
        (2, ""),
        (3, "12 \u0301!"),
        (4, "Жук"),
        (4, "Жук"),
        (5, long_mixed_text),
    ]
    predictions = rows(
        identify_languages(add_conflicting_columns(create_df(spark, records)), model)
    )
    assert [lang for _, lang, _ in predictions] == [
        "cc",
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [score for *_, score in predictions[1:]] == pytest.approx(
        [0, 0, 0, 1 / 3, 1 / 3, 1]
    )
    assert rows(identify_languages(create_df(spark, []), model)) == []


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(create_df(spark, [], LABELLED_SCHEMA))
    assert rows(identify_languages(create_df(spark, [(1, "ka")]), model)) == [
        (1, "und", 0)
    ]
