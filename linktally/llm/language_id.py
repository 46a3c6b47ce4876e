"""Word-based language identification with backoff to character n-grams (based on Jauhiainen et al. 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktally.llm.arrays import (
    KeyIndex,
    count_by_group,
    run_offsets,
    run_indices,
    concat_ranges,
    find_runs,
)
from linktally.llm.shards import coalesce_batches
from linktally.llm.tables import Materializer, top_k_by_count, scratch_tables
from linktally.llm.tasks import (
    Columns,
    TextSlices,
    build_list_array,
    map_texts,
    apply_text_udf,
)
from linktally.llm.words import LETTERS, TokenizedTexts
from linktally.operators.counts import count_by
from linktally.sinks.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

NGRAM_LENGTHS = (5, 4, 3, 2, 1)
# A feature unseen in a language is treated as this many times rarer than the rarest known feature of the same length.
UNSEEN_PENALTY = 10

_WHOLE_WORD = 0
_LETTER = regex.compile(r"\p{L}")
# Fixed-point scale: gains are summed as integers so that the result is order-independent.
_GAIN_SCALE = 1 << 22
_DOC_STATS_SCHEMA = "has_letters BOOLEAN, n_words BIGINT, gains ARRAY<BIGINT>, text ARRAY<STRING>, times ARRAY<BIGINT>"


@dataclass(frozen=True)
class CommonWords:
    """Lookup table of per-language gains for a model's most frequent words.

    Word i has `sizes[i]` entries in `entry_languages` and `entry_gains`, starting at offset `starts[i]`.
    """

    n_languages: int
    words: KeyIndex
    starts: np.ndarray
    sizes: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, n_languages: int) -> "CommonWords":
        """Build the lookup table from an Arrow table with columns feature, lang and gain."""
        word_hashes, lang_ids, gains = (
            column.to_numpy() for column in entries.sort_by("feature").columns
        )
        starts, sizes, lang_ids, gains = (
            column.astype(np.int32)
            for column in (*find_runs(word_hashes), lang_ids, gains)
        )
        return cls(
            n_languages, KeyIndex(word_hashes[starts]), starts, sizes, lang_ids, gains
        )

    def read(self, texts: list[str]) -> Columns:
        """Compute `_DOC_STATS_SCHEMA` for each text: common-word gains by language and counts of all other words."""
        words = TokenizedTexts(texts, LETTERS)
        vocab_indices = self.words.find(words.hashes)
        matched = np.flatnonzero(vocab_indices >= 0)
        unmatched = np.flatnonzero(vocab_indices < 0)
        sizes = self.sizes[vocab_indices[matched]]
        bin_offsets = np.arange(len(texts) + 1) * self.n_languages
        entry_indices = concat_ranges(self.starts[vocab_indices[matched]], sizes)
        bins = (
            np.repeat(bin_offsets[words.owners[matched]], sizes)
            + self.entry_languages[entry_indices]
        )
        gains = np.bincount(
            bins, self.entry_gains[entry_indices], bin_offsets[-1]
        ).astype(np.int64)

        unique_indices, counts = count_by_group(
            words.owners[unmatched], words.hashes[unmatched]
        )
        offsets = run_offsets(
            np.bincount(words.owners[unmatched[unique_indices]], minlength=len(texts))
        )
        unmatched_words = build_list_array(
            pa.array(_word_strings(words, unmatched[unique_indices]), pa.string()),
            offsets,
        )
        has_letters = [_LETTER.search(text) is not None for text in texts]
        return (
            has_letters,
            words.counts,
            build_list_array(gains, bin_offsets),
            unmatched_words,
            build_list_array(counts, offsets),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language gains for every known word and character n-gram.

    A gain is a feature's log frequency in a language minus that of an unseen feature. `entries` is a materialized
    table of all gains, with columns length, feature, lang, gain and is_first (true for one row per feature).
    """

    languages: list[str]
    entries: DataFrame
    common: CommonWords

    @classmethod
    def fit(cls, docs_df: DataFrame, max_entries: int = 2_400_000) -> "LanguageModel":
        """Train on the full `text` of every row with a non-null `lang`, without pruning words or n-grams.

        Up to `max_entries` entries for the most frequent words are also broadcast, which reduces join work without
        affecting results.
        """
        labelled_df = docs_df.select("lang", "text").filter(F.col("lang").isNotNull())
        lang_counts_df = count_by(labelled_df, "lang").orderBy(F.desc("n"), "lang")
        languages = [row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        lang_id = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        encoded_df = labelled_df.withColumn("lang", lang_id)
        words_df = _sum_partial_counts(
            map_texts(encoded_df, _count_words, "lang BIGINT, text STRING, n BIGINT")
        )
        features_df = _sum_partial_counts(
            map_texts(
                words_df,
                _count_features,
                "lang BIGINT, length BIGINT, feature BIGINT, n BIGINT",
            )
        )
        with scratch_tables(docs_df.sparkSession) as store:
            counts_df = store(features_df)
            entries_df = materialized(_build_model_entries(counts_df))
            top_entries_df = top_k_by_count(
                entries_df.filter(F.col("length") == _WHOLE_WORD), max_entries
            )
            common_words = CommonWords.of(
                top_entries_df.select("feature", "lang", "gain").toArrow(),
                len(languages),
            )
        return cls(languages, entries_df.drop("n"), common_words)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and a score from 0 to 1 for each (doc_id, text) row, including duplicates.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    (e.g. for text in an unknown script) are broken by most training rows, then by language name in ascending order.
    """
    if not model.languages:
        return docs_df.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    spark = docs_df.sparkSession
    broadcast_words = spark.sparkContext.broadcast(model.common)
    stats_col = apply_text_udf(
        spark,
        lambda texts: broadcast_words.value.read(texts),
        _DOC_STATS_SCHEMA,
        "text",
    ).alias("reading")
    with scratch_tables(spark) as store:
        row_id = F.monotonically_increasing_id().alias("row")
        doc_stats_df = store(
            docs_df.select("doc_id", stats_col).select("doc_id", "reading.*", row_id)
        )
        unmatched_df = doc_stats_df.select(
            "row", F.inline(F.arrays_zip("text", "times"))
        ).withColumn("word", F.xxhash64("text"))
        word_gains_df = _word_gains(
            unmatched_df.select("word", "text").distinct(), model.entries, store
        )
        joined_df = unmatched_df.join(word_gains_df.hint("merge"), "word")
        gain_sums_df = _sum_partial_counts(
            joined_df.select("row", "lang", (F.col("gain") * F.col("times")).alias("n"))
        )
        extra_gains_df = gain_sums_df.groupBy("row").agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("more")
        )
        total_gains = F.transform(
            "gains",
            lambda gain, lang_id: gain
            + F.zeroifnull(F.try_element_at("more", lang_id)),
        )
        return materialized(
            _predict_languages(
                doc_stats_df.join(extra_gains_df, "row", "left").withColumn(
                    "gains", total_gains
                ),
                model.languages,
            )
        )


def _build_model_entries(counts_df: DataFrame) -> DataFrame:
    """Build the model's `entries` table, plus a column `n` with each feature's total count across languages."""
    totals_df = counts_df.groupBy("lang", "length").agg(
        F.sum("n").alias("total"), (F.min("n") / F.sum("n")).alias("rarest")
    )
    normalizers_df = totals_df.withColumn(
        "rarest", F.min("rarest").over(Window.partitionBy("length"))
    )
    gain = F.log(F.col("n") / F.col("total") / F.col("rarest") * UNSEEN_PENALTY)
    feature_window = Window.partitionBy("length", "feature")
    return counts_df.join(F.broadcast(normalizers_df), ["lang", "length"]).select(
        "length",
        "feature",
        "lang",
        F.rint(gain * _GAIN_SCALE).cast("bigint").alias("gain"),
        (F.col("lang") == F.min("lang").over(feature_window)).alias("is_first"),
        F.sum("n").over(feature_window).alias("n"),
    )


def _word_gains(
    words_df: DataFrame, entries_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return (word, lang, gain) rows for `words_df` (word, text).

    An unknown word backs off to the mean gain of its longest known n-grams.
    """
    resolved_dfs, count_col = [], F.col("times")
    agg_exprs = F.sum(count_col * F.col("gain")).alias("gain"), F.sum(
        F.when(F.col("is_first"), count_col)
    ).alias("n_known")
    mean_gain = (
        F.rint(F.col("gain") / F.sum("n_known").over(Window.partitionBy("word")))
        .cast("bigint")
        .alias("gain")
    )
    for length in (_WHOLE_WORD, *NGRAM_LENGTHS):
        words_df = store(words_df)
        features_df = map_texts(
            words_df,
            partial(_list_features, length),
            "word BIGINT, feature BIGINT, times BIGINT",
        )
        matched_df = features_df.join(
            entries_df.filter(F.col("length") == length).hint("merge"), "feature"
        )
        resolved_dfs.append(
            store(
                matched_df.groupBy("word", "lang")
                .agg(*agg_exprs)
                .select("word", "lang", mean_gain)
            )
        )
        words_df = words_df.join(resolved_dfs[-1].hint("merge"), "word", "anti")
    return reduce(DataFrame.union, resolved_dfs)


def _predict_languages(doc_stats_df: DataFrame, languages: list[str]) -> DataFrame:
    # Words in a text are highly correlated, so confidence grows only with the square root of the word count.
    temperature = F.sqrt(F.greatest("n_words", F.lit(1))) * _GAIN_SCALE
    max_gain = F.col("top")
    has_letters = F.col("has_letters")
    softmax_denominator = F.aggregate(
        "gains",
        F.lit(0.0),
        lambda acc, gain: acc + F.exp((gain - max_gain) / temperature),
    )
    best_language = F.element_at(
        F.lit(languages), F.array_position("gains", max_gain).cast("int")
    )
    return doc_stats_df.withColumn("top", F.array_max("gains")).select(
        "doc_id",
        F.when(has_letters, best_language).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letters, 1 / softmax_denominator).otherwise(0.0).alias("score"),
    )


def _sum_partial_counts(partial_counts_df: DataFrame) -> DataFrame:
    return partial_counts_df.groupBy(*partial_counts_df.columns[:-1]).agg(
        F.sum("n").alias("n")
    )


def _ngrams(
    words: TokenizedTexts, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-grams of the selected words as (positions in `word_indices`, hashes).

    For lengths above 1, the spaces surrounding each word are included.
    """
    padding = int(length > 1)
    ngram_counts = np.maximum(
        words.ends[word_indices]
        - words.starts[word_indices]
        + 2 * padding
        - length
        + 1,
        0,
    )
    starts = concat_ranges(words.starts[word_indices] - padding, ngram_counts)
    # Invert the hash bits so that an n-gram does not collide with a whole word of the same spelling.
    return run_indices(ngram_counts), ~words.hash_spans(starts, starts + length)


def _list_features(length: int, slices: TextSlices) -> Iterator[Columns]:
    for batch, texts in slices:
        words = TokenizedTexts(texts, LETTERS)
        all_indices = np.arange(len(words))
        word_indices, features = (
            (all_indices, words.hashes)
            if length == _WHOLE_WORD
            else _ngrams(words, all_indices, length)
        )
        unique_indices, counts = count_by_group(word_indices, features)
        yield batch["word"].to_numpy()[
            words.owners[word_indices[unique_indices]]
        ], features[unique_indices], counts


def _word_strings(words: TokenizedTexts, word_indices: np.ndarray) -> list[str]:
    return [
        words.text[start:end]
        for start, end in zip(
            words.starts[word_indices].tolist(), words.ends[word_indices].tolist()
        )
    ]


def _count_words(slices: TextSlices) -> Iterator[Columns]:
    for batch, texts in slices:
        words = TokenizedTexts(texts, LETTERS)
        lang_ids = batch["lang"].to_numpy()[words.owners]
        unique_indices, counts = count_by_group(lang_ids, words.hashes)
        yield lang_ids[unique_indices], _word_strings(words, unique_indices), counts


def _count_features(slices: TextSlices) -> Iterator[Columns]:
    """Expand word counts into counts of whole-word and character n-gram features."""

    def extract_features() -> Iterator[Columns]:
        for batch, texts in slices:
            words = TokenizedTexts(texts, LETTERS)
            lang_ids, counts = (
                batch[name].to_numpy()[words.owners] for name in ("lang", "n")
            )
            yield lang_ids, np.full(len(words), _WHOLE_WORD), words.hashes, counts
            for length in NGRAM_LENGTHS:
                word_indices, ngrams = _ngrams(words, np.arange(len(words)), length)
                yield lang_ids[word_indices], np.full(
                    len(word_indices), length
                ), ngrams, counts[word_indices]

    for lang_ids, lengths, features, counts in coalesce_batches(extract_features()):
        unique_indices, sums = count_by_group(lang_ids, features, counts)
        yield lang_ids[unique_indices], lengths[unique_indices], features[
            unique_indices
        ], sums
