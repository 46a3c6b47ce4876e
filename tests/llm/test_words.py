"""Test word tokenization and hashing."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linktally.llm.tasks import apply_text_udf
from linktally.llm.words import NON_WHITESPACE, LETTERS, TokenizedTexts
from tests.llm.support import create_df, plain_words
from tests.support import rows

TEXTS_STRATEGY = st.lists(st.text("abAB1éÉж _.\n😀\0", max_size=30), max_size=6)


def get_word_strings(words):
    return [words.text[start:end] for start, end in zip(words.starts, words.ends)]


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_map_one_to_one_to_hashes(texts):
    words = TokenizedTexts(texts)
    expected = [plain_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert_one_to_one(words.hashes.tolist(), list(itertools.chain(*expected)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shingles_do_not_cross_text_boundaries(texts):
    expected = [
        (text_index, tuple(words[start : start + 3]))
        for text_index, words in enumerate(map(plain_words, texts))
        for start in range(max(len(words) - 2, bool(words)))
    ]
    text_indices, hashes = TokenizedTexts(texts).shingles(3)
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    assert_one_to_one(hashes.tolist(), [shingle for _, shingle in expected])


def test_handles_character_classes_and_scripts_without_spaces():
    text = "Año 42, हिन्दी ok日本語x"
    assert get_word_strings(TokenizedTexts([text])) == [
        "Año",
        "42",
        "हिन्दी",
        "ok",
        "日",
        "本",
        "語",
        "x",
    ]
    assert get_word_strings(TokenizedTexts([text], LETTERS))[:2] == ["Año", "हिन्दी"]
    assert len(np.unique(TokenizedTexts(["a A a, a"], NON_WHITESPACE).hashes)) == 3


def test_word_hash_is_position_independent_in_long_text():
    assert (
        TokenizedTexts(["x " * 1_000_000 + "end"]).hashes[-1]
        == TokenizedTexts(["End"]).hashes[0]
    )


def test_text_udf_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The test data is deliberately not all valid UTF-8.
    docs = create_df(
        spark,
        enumerate([None, b"a\xffb", b"x" * 600_000]),
        "doc_id BIGINT, text BINARY",
    )
    result_col = apply_text_udf(
        spark,
        lambda texts: ([text[:3] for text in texts],),
        "start STRING",
        F.col("text").cast("string"),
    )
    assert rows(docs.select("doc_id", result_col["start"])) == [
        (0, ""),
        (1, "a\ufffdb"),
        (2, "xxx"),
    ]
