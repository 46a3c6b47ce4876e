"""Train a sharded Kneser-Ney trigram model with Spark and compute perplexity by joining texts to it.

See `linktally.llm.trigrams` for the model and its sharding scheme. Unigrams, bigrams and trigrams are stored in tables
without pruning. The most frequent words are also broadcast, purely to reduce lookups.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.llm import trigrams
from linktally.llm.arrays import (
    KeyIndex,
    merge_sums,
    mix64,
    run_offsets,
    chunk_slices,
    hash_bucket,
    sum_by_key,
)
from linktally.llm.shards import (
    BLOCK_SCHEMA,
    Entries,
    Shards,
    concat_entries,
    coalesce_batches,
    pack,
    reduce_shards,
    unpack,
)
from linktally.llm.tables import Materializer, about, top_k_by_count, scratch_tables
from linktally.llm.tasks import Columns, TextSlices, map_batches, map_texts
from linktally.llm.trigrams import (
    RARE_WORD_FLAG,
    Discounts,
    ModelShard,
    Smoothing,
    WordModel,
    get_pair_shard,
    build_lookup_entries,
)
from linktally.llm.words import NON_WHITESPACE, TokenizedTexts
from linktally.sinks.scratch import materialized

_COUNT_OF_COUNTS_COLUMNS = ("ones", "twos", "threes", "fours")
_WORD_COUNT_COLUMNS = ("continuations", "total", "followers", *_COUNT_OF_COUNTS_COLUMNS)
_TRIGRAMS, _CONTEXTS, _RARE_WORDS, _LOOKUPS = range(4)
_OWN_SHARD = -1

# Fraction of texts sampled to estimate each shard's load. This affects only how work is distributed.
_LOAD_SAMPLE_FRACTION = 1 / 16


@dataclass(frozen=True)
class KneserNeyOptions:
    """Performance tuning options, none of which affect results.

    Up to `broadcast_words` of the most frequent words get compact IDs and need no separate lookup. Each shard is built
    from about `shard_words` words of training text and has one replica per `lookups_per_task` words it scores.
    Scoring processes the shards in `waves`: each wave rereads the texts, but only one wave's lookups are on disk at
    a time.
    """

    broadcast_words: int = 1 << 20
    shard_words: int = 1 << 19
    lookups_per_task: int = 1 << 23
    waves: int = 4


@dataclass(frozen=True)
class KneserNey:
    """A fitted Kneser-Ney model. Text is tokenized on whitespace, preserving case and punctuation."""

    common_words: Broadcast
    word_model: Broadcast
    blocks: DataFrame
    n_shards: int
    options: KneserNeyOptions

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        options: KneserNeyOptions = KneserNeyOptions(),
        materialize: Materializer = materialized,
    ) -> "KneserNey":
        """Train on the full `text` column, including duplicates, and store the model with `materialize`.

        If the input has no words, the model is uniform.
        """
        texts_df = docs_df.select("text")
        broadcast = docs_df.sparkSession.sparkContext.broadcast
        with scratch_tables(docs_df.sparkSession) as store:
            partial_counts_df = map_texts(
                texts_df, _count_words, "word BIGINT, n BIGINT"
            )
            word_counts_df = store(
                partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
            )
            (n_words,) = word_counts_df.agg(F.sum("n")).first()
            top_words = top_k_by_count(
                word_counts_df, options.broadcast_words
            ).toArrow()
            top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
            common_words = broadcast(KeyIndex(top_words["word"].to_numpy()))
            shards = Shards.holding(n_words or 0, options.shard_words)
            blocks = materialize(
                _build_model_blocks(
                    store(_counts_by_context(texts_df, common_words, shards)), shards
                )
            )
        trigram_blocks_df = blocks.filter(F.col("part") == _TRIGRAMS).select(
            "shard", "block"
        )
        with scratch_tables(docs_df.sparkSession) as store:
            counts_df = store(_counts_by_word(trigram_blocks_df))
            smoothing = _estimate_smoothing(counts_df)
            discount_mass = _discount_mass(
                smoothing.pair_discounts,
                F.col("ones"),
                F.col("twos"),
                F.col("followers"),
            )
            words_df = counts_df.select(
                "word", "continuations", "total", discount_mass.alias("freed")
            )
            word_model = _build_word_model(
                words_df.filter("word >= 0"),
                len(top_words) + trigrams.FIRST_WORD,
                smoothing,
            )
            rare_blocks_df = materialize(
                _build_rare_word_blocks(
                    words_df.filter("word < 0"), trigram_blocks_df, shards
                )
            )
        return cls(
            common_words,
            broadcast(word_model),
            blocks.union(rare_blocks_df),
            shards.count,
            options,
        )

    def perplexities(
        self, docs_df: DataFrame, materialize: Materializer = materialized
    ) -> DataFrame:
        """Return (key, perplexity) for each `key` whose `text` contains words.

        `key` must be a non-null BIGINT. Texts with the same key are scored together.
        """
        texts_df = docs_df.select("key", "text")
        with scratch_tables(docs_df.sparkSession) as store:
            loads = self._loads(texts_df)
            replica_offsets = run_offsets(-(-loads // self.options.lookups_per_task))
            waves = chunk_slices(loads, -(-loads.sum() // self.options.waves))
            wave_dfs = [
                store(
                    self._wave(texts_df, wave, replica_offsets, int(loads[wave].sum()))
                )
                for wave in waves
            ]
            mean_log_prob = (
                F.sum("log_probability") / F.sum("predictions") / trigrams.LOG_SCALE
            )
            return materialize(
                reduce(DataFrame.union, wave_dfs)
                .groupBy("key")
                .agg(F.exp(-mean_log_prob).alias("perplexity"))
            )

    def _loads(self, texts_df: DataFrame) -> np.ndarray:
        """Estimate the number of lookups per shard, with a minimum of one."""
        count_lookups = partial(_count_lookups, self.common_words, self.n_shards)
        sample_counts_df = (
            map_texts(
                about(texts_df, _LOAD_SAMPLE_FRACTION, "key"),
                count_lookups,
                "shard BIGINT, n BIGINT",
            )
            .groupBy("shard")
            .sum("n")
        )
        shard_ids, counts = (
            column.to_numpy() for column in sample_counts_df.toArrow().columns
        )
        return (
            np.bincount(shard_ids, counts, self.n_shards) / _LOAD_SAMPLE_FRACTION
        ).astype(np.int64) + 1

    def _wave(
        self,
        texts_df: DataFrame,
        shard_range: slice,
        replica_offsets: np.ndarray,
        n_lookups: int,
    ) -> DataFrame:
        """Compute each key's partial log probability and prediction count for a range of shards."""
        wave_offsets = (
            replica_offsets[shard_range.start : shard_range.stop + 1]
            - replica_offsets[shard_range.start]
        )
        key_shards = Shards.holding(n_lookups, self.options.lookups_per_task)
        shard_join = _ShardRangeJoin(
            self.common_words,
            self.word_model,
            self.n_shards,
            shard_range,
            wave_offsets,
            key_shards,
        )
        wave_blocks_df = self.blocks.filter(
            F.col("shard").between(shard_range.start, shard_range.stop - 1)
        )
        model_df = map_batches(
            wave_blocks_df, shard_join.copy_blocks, f"{BLOCK_SCHEMA}, part INT"
        )
        lookups_df = shard_join.copies.deliver(
            map_texts(texts_df, shard_join.send_lookups, BLOCK_SCHEMA)
        )
        combined_df = model_df.union(lookups_df.withColumn("part", F.lit(_LOOKUPS)))
        results_df = key_shards.deliver(
            reduce_shards(combined_df, shard_join.answer, BLOCK_SCHEMA, order=["part"])
        )
        return reduce_shards(
            results_df,
            _sum_lookup_results,
            "key BIGINT, log_probability BIGINT, predictions BIGINT",
        )


@dataclass(frozen=True)
class _ShardRangeJoin:
    """Joins all texts to a range of shards. Replica IDs for the range's i-th shard start at `first_copies[i]`."""

    common_words: Broadcast
    word_model: Broadcast
    n_shards: int
    shards: slice
    first_copies: np.ndarray
    by_key: Shards

    @property
    def copies(self) -> Shards:
        return Shards(int(self.first_copies[-1]))

    def copy_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard_index = row["shard"] - self.shards.start
            for replica_id in range(*self.first_copies[shard_index : shard_index + 2]):
                yield [replica_id], [row["block"]], [row["part"]]

    def send_lookups(self, slices: TextSlices) -> Iterator[Columns]:
        n_replicas = np.diff(self.first_copies)
        for shard_indices, keys, *word_ids in coalesce_batches(
            itertools.starmap(self._lookups, slices)
        ):
            yield self.copies.deal(
                self.first_copies[shard_indices]
                + hash_bucket(mix64(keys), n_replicas[shard_indices]),
                keys,
                *word_ids,
            )

    def answer(self, _: int, blocks: Iterator[Entries]) -> Iterator[Columns]:
        shard = ModelShard(
            self.word_model.value, next(blocks), next(blocks), next(blocks)
        )
        for keys, u, v, w in coalesce_batches(blocks, 1 << 18):
            keys, sums = sum_by_key(
                keys,
                np.column_stack(
                    [shard.log_terms(u, v, w), trigrams.is_predictive_trigram(v, w)]
                ),
            )
            yield self.by_key.deal(
                hash_bucket(mix64(keys), self.by_key.count), keys, *sums.T
            )

    def _lookups(self, batch: pa.RecordBatch, texts: list[str]) -> Entries:
        row_indices, u, v, w = build_lookup_entries(
            texts, self.common_words.value, self._is_ours
        )
        return (
            get_pair_shard(v, w, self.n_shards) - self.shards.start,
            batch["key"].to_numpy()[row_indices],
            u,
            v,
            w,
        )

    def _is_ours(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        shard_ids = get_pair_shard(v, w, self.n_shards)
        return (shard_ids >= self.shards.start) & (shard_ids < self.shards.stop)


def _sum_lookup_results(_: int, blocks: Iterator[Entries]) -> Iterator[Columns]:
    keys, sums = merge_sums((keys, np.column_stack(values)) for keys, *values in blocks)
    yield keys, *sums.T


def _count_lookups(
    common_words: Broadcast, n_shards: int, slices: TextSlices
) -> Iterator[Columns]:
    for v, w in coalesce_batches(
        build_lookup_entries(texts, common_words.value)[2:] for _, texts in slices
    ):
        yield np.unique(get_pair_shard(v, w, n_shards), return_counts=True)


def _count_words(slices: TextSlices) -> Iterator[Columns]:
    for (word_hashes,) in coalesce_batches(
        ([TokenizedTexts(texts, NON_WHITESPACE).hashes] for _, texts in slices), 1 << 22
    ):
        yield np.unique(word_hashes, return_counts=True)


def _counts_by_context(
    texts_df: DataFrame, common_words: Broadcast, shards: Shards
) -> DataFrame:
    """Count trigrams, sharded by their context bigram (u, v).

    Return one row per non-empty shard, with a block of sorted (u, v, w, count) entries and its count-of-counts.
    """

    def count_trigrams(slices: TextSlices) -> Iterator[Columns]:
        for u, v, w in coalesce_batches(
            trigrams.extract_trigrams(texts, common_words.value)[1:]
            for _, texts in slices
        ):
            is_predictive = trigrams.is_predictive_trigram(v, w)
            trigram_counts = trigrams.sum_trigram_counts(
                u[is_predictive],
                v[is_predictive],
                w[is_predictive],
                np.ones(is_predictive.sum(), np.int8),
            )
            yield shards.deal(
                get_pair_shard(*trigram_counts[:2], shards.count), *trigram_counts
            )

    def merge_counts(shard_id: int, blocks: Iterator[Entries]) -> Iterator[Columns]:
        trigram_counts = trigrams.sum_trigram_counts(*next(blocks))
        for batch in coalesce_batches(blocks):
            trigram_counts = trigrams.sum_trigram_counts(
                *concat_entries([trigram_counts, batch])
            )
        yield [shard_id], [pack(*trigram_counts)], *trigrams.count_of_counts(
            trigram_counts[3]
        )[:, None]

    schema = f"{BLOCK_SCHEMA}, {_bigint_schema(_COUNT_OF_COUNTS_COLUMNS)}"
    return reduce_shards(
        shards.deliver(map_texts(texts_df, count_trigrams, BLOCK_SCHEMA)),
        merge_counts,
        schema,
    )


def _build_model_blocks(context_counts_df: DataFrame, shards: Shards) -> DataFrame:
    """Build two rows per shard, even if empty: the trigrams ending in its bigrams, and those bigrams' backoffs."""
    discounts = Discounts.estimate(
        context_counts_df.groupBy().sum(*_COUNT_OF_COUNTS_COLUMNS).first()
    )
    empty_ids = np.zeros(0, np.uint64)

    def partition_discounted_probs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for trigram_counts in _unpack_blocks(batches):
            discounted_probs, _ = trigrams.discount_contexts(trigram_counts, discounts)
            yield shards.deal(
                get_pair_shard(*trigram_counts[1:3], shards.count),
                *trigram_counts[:3],
                discounted_probs,
            )

    def build_shard_blocks(
        shard_id: int, blocks: Iterator[Entries]
    ) -> Iterator[Columns]:
        _, contexts = trigrams.discount_contexts(next(blocks), discounts)
        u, v, w, discounted_probs = concat_entries(
            [[empty_ids] * 3 + [empty_ids.astype(np.float32)], *blocks]
        )
        order = trigrams.argsort_ngrams(v, w, u)
        trigram_block = pack(u[order], v[order], w[order], discounted_probs[order])
        yield [shard_id, shard_id], [trigram_block, pack(*contexts)], [
            _TRIGRAMS,
            _CONTEXTS,
        ]

    empty_shards_df = _all_shard_ids(context_counts_df.sparkSession, shards).join(
        context_counts_df, "shard", "anti"
    )
    empty_block = F.lit(
        pack(empty_ids, empty_ids, empty_ids, empty_ids.astype(np.int64))
    )
    counts_df = context_counts_df.select("shard", "block").union(
        empty_shards_df.withColumn("block", empty_block)
    )
    discounted_df = shards.deliver(
        map_batches(
            context_counts_df.select("block"), partition_discounted_probs, BLOCK_SCHEMA
        )
    )
    combined_df = counts_df.withColumn("turn", F.lit(0)).union(
        discounted_df.withColumn("turn", F.lit(1))
    )
    return reduce_shards(
        combined_df, build_shard_blocks, f"{BLOCK_SCHEMA}, part INT", order=["turn"]
    )


def _all_shard_ids(spark: SparkSession, shards: Shards) -> DataFrame:
    return spark.range(shards.count).select(F.col("id").cast("int").alias("shard"))


def _counts_by_word(trigram_blocks_df: DataFrame) -> DataFrame:
    partial_counts_df = map_batches(
        trigram_blocks_df,
        _count_pairs_per_word,
        _bigint_schema(("word", *_WORD_COUNT_COLUMNS)),
    )
    return partial_counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _WORD_COUNT_COLUMNS)
    )


def _estimate_smoothing(counts_df: DataFrame) -> Smoothing:
    count_of_counts_exprs = (
        F.count_if(F.col("continuations") == count) for count in (1, 2, 3, 4)
    )
    totals_df = counts_df.agg(
        F.count("*"),
        F.sum("continuations"),
        F.array(*count_of_counts_exprs),
        F.array(*map(F.sum, _COUNT_OF_COUNTS_COLUMNS)),
    )
    vocab_size, n_pairs, word_count_of_counts, pair_count_of_counts = totals_df.first()
    discounts = Discounts.estimate(word_count_of_counts)
    # The +1 reserves mass for the unknown word. Without training text, only it and the boundary token exist.
    uniform_mass = (
        _discount_mass(discounts, *word_count_of_counts[:2], vocab_size)
        / (vocab_size + 1)
        if vocab_size
        else 1 / 2
    )
    return Smoothing(
        Discounts.estimate(pair_count_of_counts), discounts, uniform_mass, n_pairs or 1
    )


def _discount_mass(
    discounts: Discounts, n1: Column | int, n2: Column | int, n_distinct: Column | int
) -> Column | float:
    """Return the total mass discounted from `n_distinct` n-grams, of which `n1` have count 1 and `n2` have count 2."""
    return sum(
        n * amount
        for n, amount in zip((n1, n2, n_distinct - n1 - n2), discounts.amounts)
    )


def _build_word_model(
    common_words_df: DataFrame, n_ids: int, smoothing: Smoothing
) -> WordModel:
    word_ids, *columns = (
        column.to_numpy() for column in common_words_df.toArrow().columns
    )
    continuations, totals, discount_mass = (
        np.bincount(word_ids, column, n_ids) for column in columns
    )
    return WordModel(
        smoothing,
        smoothing.word_values(continuations.astype(np.int64), totals, discount_mass),
    )


def _build_rare_word_blocks(
    rare_words_df: DataFrame, trigram_blocks_df: DataFrame, shards: Shards
) -> DataFrame:
    """Build one row per shard with the rare-word counts needed for its bigrams and unigram lookups."""

    def list_required_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            word_ids = np.concatenate(unpack(row["block"])[1:3])
            rare_ids = np.unique(word_ids[word_ids >= RARE_WORD_FLAG])
            yield rare_ids, np.full(len(rare_ids), row["shard"])

    def partition_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for word_ids, *counts, shard_ids in coalesce_batches(
            [column.to_numpy() for column in batch.columns] for batch in batches
        ):
            word_ids = word_ids.view(np.uint64)
            unigram_shard_ids = get_pair_shard(
                np.full_like(word_ids, trigrams.ALONE), word_ids, shards.count
            )
            yield shards.deal(
                np.where(shard_ids == _OWN_SHARD, unigram_shard_ids, shard_ids),
                word_ids,
                *counts,
            )

    def build_shard_block(
        shard_id: int, blocks: Iterator[Entries]
    ) -> Iterator[Columns]:
        entries = concat_entries(blocks)
        _, unique_indices = np.unique(entries[0], return_index=True)
        yield [shard_id], [pack(*(column[unique_indices] for column in entries))], [
            _RARE_WORDS
        ]

    required_words_df = map_batches(
        trigram_blocks_df, list_required_words, "word BIGINT, shard BIGINT"
    )
    assignments_df = (
        rare_words_df.hint("merge")
        .join(required_words_df, "word")
        .union(rare_words_df.withColumn("shard", F.lit(_OWN_SHARD)))
    )
    empty_block = F.lit(
        pack(
            *(
                np.zeros(0, dtype)
                for dtype in (np.uint64, np.int64, np.int64, np.float64)
            )
        )
    )
    partitioned_df = shards.deliver(
        map_batches(assignments_df, partition_word_counts, BLOCK_SCHEMA)
    )
    combined_df = partitioned_df.union(
        _all_shard_ids(rare_words_df.sparkSession, shards).withColumn(
            "block", empty_block
        )
    )
    return reduce_shards(combined_df, build_shard_block, f"{BLOCK_SCHEMA}, part INT")


def _count_pairs_per_word(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each shard's partial counts for `_WORD_COUNT_COLUMNS`.

    Bigrams use continuation counts: the number of distinct words that precede them.
    """
    for _, v, w, _ in _unpack_blocks(batches):
        starts, counts = trigrams.find_ngram_runs(v, w)
        word_ids, inverse_indices = np.unique(
            np.concatenate([v[starts], w[starts]]), return_inverse=True
        )
        v_indices, w_indices = np.split(inverse_indices, 2)
        context_indices = (
            np.repeat(v_indices, counts),
            v_indices,
            *(v_indices[counts == count] for count in (1, 2, 3, 4)),
        )
        yield word_ids, *(
            np.bincount(indices, minlength=len(word_ids))
            for indices in (w_indices, *context_indices)
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    return (unpack(block) for batch in batches for block in batch["block"].to_pylist())


def _bigint_schema(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} BIGINT" for name in column_names)
