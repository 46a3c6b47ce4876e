"""Test the latent space against a dense SVD, and contamination search against a brute-force comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linktally.llm import decontamination
from linktally.llm.decontamination import (
    DecontaminationOptions,
    Item,
    drop_contaminated,
    find_contamination,
)
from linktally.llm.latent_space import LatentOptions, LatentSpace
from tests.llm.support import ZipfTextGenerator, create_df, add_conflicting_columns
from tests.support import rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
SMALL_OPTIONS = DecontaminationOptions(
    space=LatentOptions(n_terms=4_096, rank=16, power_iterations=1)
)


def longest_common_subsequence(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lengths[i + 1, j + 1] = (
            lengths[i, j] + 1
            if left[i] == right[j]
            else max(lengths[i, j + 1], lengths[i + 1, j])
        )
    return lengths[-1, -1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=80),
    st.lists(st.integers(0, 5), max_size=80),
)
def test_bit_parallel_lcs_matches_dynamic_programming(words, span):
    assert Item(words, []).overlap(span) == longest_common_subsequence(
        words, span
    ) / len(words)


def test_latent_space_approximates_exact_svd(spark):
    text_gen = ZipfTextGenerator(23)
    options = LatentOptions(n_terms=512, rank=20)
    corpus = text_gen.texts(100)
    queries = text_gen.texts(10, 10, 50)
    space = LatentSpace.fit(
        create_df(spark, enumerate(corpus)),
        create_df(spark, enumerate(queries)),
        options,
    )

    def count_terms(texts):
        passages, terms, n = space.passages(texts).term_counts
        return np.bincount(passages * 513 + terms, n, (passages[-1] + 1) * 513).reshape(
            -1, 513
        )[:, :512]

    def compute_tfidf(texts):
        weighted = count_terms(texts) * idf
        return weighted / np.linalg.norm(weighted, axis=1, keepdims=True)

    idf = 1 + np.log(
        (len(count_terms(corpus)) + 1) / ((count_terms(corpus) > 0).sum(axis=0) + 1)
    )
    matrix = np.vstack(
        [
            part / np.sqrt(len(part))
            for part in (compute_tfidf(corpus), compute_tfidf(queries))
        ]
    )
    basis = space.term_vectors[:512] / idf[:, None]
    np.testing.assert_allclose(basis.T @ basis, np.eye(20), atol=1e-4)
    np.testing.assert_allclose(
        space.project(space.passages(corpus)), compute_tfidf(corpus) @ basis, atol=1e-4
    )
    assert ((matrix @ basis) ** 2).sum() > 0.98 * (
        np.linalg.svdvals(matrix)[:20] ** 2
    ).sum()


def test_fit_uses_all_passages_regardless_of_task_size(spark):
    text_gen = ZipfTextGenerator(27)
    corpus, queries = (
        create_df(spark, enumerate(texts))
        for texts in (text_gen.texts(100), text_gen.texts(10, 10, 50))
    )
    chunked, unchunked = (
        LatentSpace.fit(
            corpus, queries, LatentOptions(n_terms=512, rank=8, fit_passages=size)
        ).term_vectors
        for size in (50, 10**6)
    )
    np.testing.assert_allclose(chunked @ chunked.T, unchunked @ unchunked.T, atol=1e-2)


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    text_gen = ZipfTextGenerator(24)
    items = text_gen.texts(300, 12, 90)
    texts = text_gen.texts(600, 20, 300)
    for index, item in enumerate(items):
        words = text_gen.edited(item, len(item.split()) * (index % 3) // 9).split()
        for _ in range(index % 4):
            words.insert(text_gen.chance.randrange(len(words)), text_gen.text(2))
        texts[index] = f"{text_gen.text(index)} {' '.join(words)} {texts[index]}"

    def is_contained(item, words):
        if sum(map(set(words).__contains__, item.words)) < 0.75 * len(item.words):
            return False
        return any(
            item.overlap(words[pos : pos + 2 * len(item.words) + 8]) >= 0.75
            for pos in range(0, len(words), 8)
        )

    queries = [Item(item.split(), []) for item in items]
    doc_words = [text.split() for text in texts]
    expected = {
        (i, j)
        for i, words in enumerate(doc_words)
        for j, item in enumerate(queries)
        if is_contained(item, words)
    }
    options = DecontaminationOptions(
        block_bytes=60_000, space=LatentOptions(fit_passages=3_000)
    )
    report = find_contamination(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        options,
    )
    actual = {
        (doc_id, item_id)
        for doc_id, item_ids in rows(report, "doc_id", "item_ids")
        for item_id in item_ids
    }
    assert len(expected) == 300 and actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_detects_all_short_items_embedded_in_longer_texts(spark):
    text_gen = ZipfTextGenerator(26)
    items, texts = text_gen.texts(400, 6, 14), []
    for index, item in enumerate(items):
        words = item.split()
        # Synthetic paraphrases: replace a quarter of the words, or up to half while preserving the last four.
        n_editable = len(words) - 4 * (index % 2)
        for pos in text_gen.chance.sample(
            range(n_editable), min(len(words) // (2 if index % 2 else 4), n_editable)
        ):
            words[pos] = text_gen.chance.choice(text_gen.vocabulary)
        texts.append(
            f"{text_gen.text(index % 70)} {' '.join(words)} {text_gen.text(50)}"
        )
    report = find_contamination(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert [
        doc_id
        for doc_id, item_ids in rows(report, "doc_id", "item_ids")
        if doc_id not in item_ids
    ] == []


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    # The question is made up for this test.
    question = "which river flows past the old salt mines of northern velmora"
    paraphrase = "name the stream that runs past the old salt works of northern velmora"
    texts = [
        f"{paraphrase}: the Grey Tarn.",
        f"{paraphrase}: a tarn, grey.",
        f"{question.upper()}?",
        None,
    ]
    docs = create_df(spark, enumerate(texts))
    items = [(item_id, question, "grey tarn") for item_id in (7, 7, 3, None)]
    report = find_contamination(
        add_conflicting_columns(docs),
        create_df(spark, items, f"{BENCHMARK_SCHEMA}, answer STRING"),
        SMALL_OPTIONS,
    )
    assert rows(report) == [
        (0, True, (None, 3, 7), pytest.approx(7 / 11)),
        (1, False, (), 0),
        (2, True, (None, 3, 7), 1),
        (3, False, (), 0),
    ]


@pytest.mark.parametrize(
    ("n_terms", "read_again"), [(4_096, [7]), (1, list(range(20)))]
)
def test_only_term_match_candidates_are_reread_for_word_level_verification(
    spark, monkeypatch, n_terms, read_again
):
    text_gen = ZipfTextGenerator(30)
    map_texts = decontamination.map_texts
    scanned_ids = []
    item = text_gen.text(20)
    texts = text_gen.texts(20, 40, 200)
    texts[7] = f"{texts[7]} {item}"

    def spy_map_texts(docs, function, schema):
        scanned_ids.extend(doc_id for (doc_id,) in rows(docs, "doc_id"))
        return map_texts(docs, function, schema)

    monkeypatch.setattr(decontamination, "map_texts", spy_map_texts)
    docs = create_df(spark, [(-2, None), (-1, "?"), *enumerate(texts)])
    benchmark = create_df(spark, [(5, item)], BENCHMARK_SCHEMA)
    options = DecontaminationOptions(
        space=LatentOptions(n_terms=n_terms, rank=16, power_iterations=1)
    )
    assert rows(
        find_contamination(docs.coalesce(1), benchmark, options).filter("contaminated")
    ) == [(7, True, (5,), 1)]
    assert scanned_ids == read_again


def test_drops_only_contaminated_rows_in_edge_cases(spark):
    text_gen = ZipfTextGenerator(25)
    item = text_gen.text(20)
    clean_text = text_gen.text(50)
    clean_rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, "ka lo"),
    ]
    contaminated_rows = [
        (None, item),
        (3, item),
        (5, item),
        (5, item),
        (6, f"{text_gen.text(200_000)} {item}"),
    ]
    docs = add_conflicting_columns(create_df(spark, clean_rows + contaminated_rows))
    benchmark = add_conflicting_columns(
        create_df(spark, enumerate([item, None, "", "ka lo"]), BENCHMARK_SCHEMA)
    )
    result = drop_contaminated(docs, benchmark, SMALL_OPTIONS)
    assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id", "text", "key") == [
        (*row, "my key") for row in clean_rows
    ]


@pytest.mark.parametrize("records", [[], [(1, "ka lo mi")]])
def test_empty_benchmark_flags_no_documents(spark, records):
    report = find_contamination(
        create_df(spark, records), create_df(spark, [], BENCHMARK_SCHEMA), SMALL_OPTIONS
    )
    assert rows(report) == [(doc_id, False, (), 0) for doc_id, _ in records]
