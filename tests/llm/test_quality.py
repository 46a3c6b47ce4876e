"""Test the sharded Kneser-Ney model against a reference implementation, and the quality filter that uses it."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktally.llm.kneser_ney import KneserNey, KneserNeyOptions
from linktally.llm.quality import QualityOptions, drop_low_quality, score_quality
from linktally.llm.trigrams import RARE_WORD_FLAG, argsort_ngrams
from tests.llm.support import ZipfTextGenerator, create_df, add_conflicting_columns
from tests.support import rows

DOC_WITH_LANG_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
EDGE, UNKNOWN = "<edge>", "<unknown>"


class ReferenceKneserNey:
    """Recursive, in-memory reference implementation of interpolated modified Kneser-Ney for trigrams."""

    def __init__(self, texts):
        self.vocabulary = {word for text in texts for word in text.split()} | {
            EDGE,
            UNKNOWN,
        }
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        for order in (3, 2, 1):
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[k] * n[k + 1]
            ]
            is_valid = len(estimates) == 3 and min(estimates) > 0
            self.discounts[order] = [0, *(estimates if is_valid else (0.5, 1, 1.5))]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            EDGE,
            EDGE,
            *(word if word in self.vocabulary else UNKNOWN for word in text.split()),
            EDGE,
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.vocabulary)
        )
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(n, 3)] for n in followers.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text):
        counts = Counter(self.trigrams(text))
        log_likelihood = sum(
            n * math.log(self.probability(ngram)) for ngram, n in counts.items()
        )
        return math.exp(-log_likelihood / counts.total())


@pytest.mark.parametrize(("broadcast_words", "waves"), [(1_000, 1), (100, 2), (0, 2)])
def test_perplexities_match_reference_across_shards_replicas_and_waves(
    spark, broadcast_words, waves
):
    generator = ZipfTextGenerator(13, "ka lo mi nu")
    train_texts = [*generator.texts(150, 1, 120), "Ka, lo!", "ka"]
    reference = ReferenceKneserNey(train_texts)
    assert sum(
        reference.probability(("ka", "lo", word)) for word in reference.vocabulary
    ) == pytest.approx(1)

    options = KneserNeyOptions(
        broadcast_words, shard_words=1_500, lookups_per_task=2_000, waves=waves
    )
    model = KneserNey.fit(
        create_df(spark, enumerate([*train_texts, None, " "])), options
    )
    eval_texts = [
        *generator.texts(100, 1, 120),
        *train_texts[-5:],
        "never seen",
        "ka lo never " * 100_000,
    ]
    actual = model.perplexities(
        create_df(spark, enumerate([*eval_texts, "", None]), "key BIGINT, text STRING")
    )
    assert dict(rows(actual)) == pytest.approx(
        dict(enumerate(map(reference.perplexity, eval_texts))), rel=1e-4
    )


def test_singleton_words_keep_separate_counts_without_broadcast(spark):
    train_texts = [*["ka lo ka"] * 5, "ka mi nu pe"]
    eval_texts = ["ka mi nu pe", "ka pe nu mi", "ka ra si to"]
    model = KneserNey.fit(create_df(spark, enumerate(train_texts)), KneserNeyOptions(2))
    actual = dict(
        rows(
            model.perplexities(
                create_df(spark, enumerate(eval_texts), "key BIGINT, text STRING")
            )
        )
    )
    assert actual[0] < min(actual[1], actual[2])
    assert actual == pytest.approx(
        dict(enumerate(map(ReferenceKneserNey(train_texts).perplexity, eval_texts))),
        rel=1e-4,
    )


@pytest.mark.parametrize("largest_rank", [50, 2**40])
def test_argsort_ngrams_matches_lexsort(largest_rank):
    rng = np.random.default_rng(3)
    ranks, hashes = (
        rng.integers(high, size=20, dtype=np.uint64) for high in (largest_rank, 2**64)
    )
    ids = rng.choice(np.concatenate([ranks, hashes | RARE_WORD_FLAG]), (3, 5_000))
    np.testing.assert_array_equal(
        ids[:, argsort_ngrams(*ids)], ids[:, np.lexsort(ids[::-1])]
    )


def test_scoring_handles_empty_model_shards(spark):
    train_texts = ["ka ka"] * 20
    eval_text = "ka lo ka ka"
    model = KneserNey.fit(
        create_df(spark, enumerate(train_texts)),
        KneserNeyOptions(shard_words=2, waves=1),
    )
    actual = model.perplexities(
        create_df(spark, [(1, eval_text)], "key BIGINT, text STRING")
    ).first()
    assert actual.perplexity == pytest.approx(
        ReferenceKneserNey(train_texts).perplexity(eval_text), rel=1e-4
    )


def test_rejects_noisy_text_and_keeps_clean_text_per_language(spark):
    simple_gen = ZipfTextGenerator(14, "ka lo mi")
    rich_gen = ZipfTextGenerator(15)
    # Synthetic low-quality text.
    noisy = [text.replace(" ", "$$$ ") for text in simple_gen.texts(30)]
    texts = [
        *((text, "simple") for text in simple_gen.texts(300) + noisy),
        *((text, None) for text in rich_gen.texts(300)),
    ]
    docs = create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(texts)],
        DOC_WITH_LANG_SCHEMA,
    )
    trusted = docs.filter("doc_id % 3 > 0 AND NOT contains(text, '$')")

    scored = score_quality(docs, trusted).join(docs.drop("lang"), "doc_id")

    assert scored.filter(
        "keep != (perplexity <= threshold) OR keep AND contains(text, '$')"
    ).isEmpty()
    held_out = scored.filter("doc_id % 3 = 0 AND NOT contains(text, '$')").groupBy(
        "lang", "threshold"
    )
    (_, rich_threshold, rich_keep_rate), (_, simple_threshold, simple_keep_rate) = rows(
        held_out.agg(F.avg(F.col("keep").cast("int")))
    )
    assert (
        rich_threshold > 3 * simple_threshold
        and min(rich_keep_rate, simple_keep_rate) > 0.93
    )


def test_corpus_quantile_alone_filters_edge_case_rows(spark):
    generator = ZipfTextGenerator(16)
    clean_text = generator.text(100)
    clean_rows = [
        (doc_id, text, "xx")
        for doc_id, text in [
            (None, clean_text),
            *enumerate(generator.texts(15)),
            *[(20, clean_text)] * 2,
        ]
    ]
    low_quality_rows = [(None, "?? !! ??", "xx"), (21, "## ## ##", "xx")]
    low_quality_rows += [(22, None, None), (23, " \n", "xx"), (None, None, "xx")]
    docs = add_conflicting_columns(
        create_df(spark, clean_rows + low_quality_rows, DOC_WITH_LANG_SCHEMA)
    )
    result = drop_low_quality(
        docs,
        docs.filter("doc_id < 10"),
        QualityOptions(corpus_quantile=0.9, trusted_quantile=0),
    )
    assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id", "text", "lang", "key") == [
        (*row, "my key") for row in clean_rows
    ]


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    docs = create_df(
        spark, [(1, "ka lo", "xx"), (2, "$$$", "xx")], DOC_WITH_LANG_SCHEMA
    )
    assert rows(score_quality(docs, docs.limit(0)), "doc_id", "keep") == [
        (1, True),
        (2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], DOC_WITH_LANG_SCHEMA)
    assert rows(score_quality(empty_df, empty_df)) == []
