"""Detect near-duplicate documents using weighted MinHash over TF-IDF word shingles.

Exact duplicates are processed once. Distinct texts are partitioned into chunks of bounded size. Each chunk sends its
shingle counts to shards, which return the exact document frequency of shingles found in multiple texts. Even a shingle
that occurs in a third of all texts therefore costs only one entry per chunk. Each chunk then computes TF-IDF weights
and LSH bands for its texts, and texts that share a band are compared exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.llm.arrays import KeyIndex, count_by_group, run_offsets, hash_bucket
from linktally.llm.linking import Linker
from linktally.llm.shards import (
    BLOCK_SCHEMA,
    Shards,
    concat_entries,
    partition_shards_round_robin,
    reduce_shards,
    unpack,
)
from linktally.llm.tables import scratch_tables, text_digest, unique_column_name
from linktally.llm.tasks import (
    Columns,
    TextSlices,
    build_list_array,
    map_cogroups,
    map_groups,
    map_texts,
    iter_text_slices,
)
from linktally.llm.weighted_minhash import (
    JaccardVerifier,
    compute_band_keys,
    max_candidate_weights,
    compute_minhash_signature,
)
from linktally.llm.words import TokenizedTexts

_VECTOR_SCHEMA = "item BINARY, buckets ARRAY<BIGINT>, total BIGINT, reach BIGINT, shingles ARRAY<BIGINT>, weights ARRAY<INT>"
_DEDUP_CACHE_SIZE = 100_000

# Weights are stored as fixed-point integers with this scale so that their sums are exact.
WEIGHT_SCALE = 256


@dataclass(frozen=True)
class MinHashOptions:
    """Options for near-duplicate detection.

    Texts are linked if their `width`-word shingles have a weighted Jaccard similarity of at least `threshold`.
    With the default bands, a pair with similarity 0.8 becomes a candidate with probability 0.99995, and a pair at 0.9
    almost always does. `chunk_bytes` and `tile_size` limit memory use per task.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 25
    samples_per_band: int = 5
    chunk_bytes: int = 6 << 20
    tile_size: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )


def cluster_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return doc_id, class_id and class_size for each row of `docs` (doc_id, text).

    A cluster is a connected component of near-duplicate or identical texts. class_id is its minimum doc_id, or null if
    all are null. For N distinct texts, a shingle's weight is (1 + ln tf) * (1 + ln((N + 1) / df) / ln(N + 1)). The IDF
    factor is bounded between 1 and 2; otherwise copies of a text would become less similar as their number grows.

    Case and punctuation are ignored. A text shorter than the shingle width forms a single shingle. Texts without words
    cluster only with identical texts, with null treated as empty. Duplicate rows are preserved. Empty input produces
    empty output.
    """
    return _assign_clusters(docs, options).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`, choosing the smallest doc_id (nulls last)."""
    key = unique_column_name()
    canonical_keys = (
        _assign_clusters(docs, options)
        .where("is_first")
        .select(F.struct("doc_id", "item").alias(key))
        .distinct()
    )
    keyed = docs.withColumn(key, F.struct("doc_id", text_digest().alias("item")))
    return keyed.dropDuplicates([key]).join(canonical_keys, key).drop(key)


def _assign_clusters(docs: DataFrame, options: MinHashOptions) -> DataFrame:
    texts = docs.select("doc_id", text_digest().alias("item"), "text")
    with scratch_tables(docs.sparkSession) as store:
        metadata = store(
            texts.select(
                "doc_id", "item", F.zeroifnull(F.octet_length("text")).alias("size")
            )
        )
        n_texts, n_bytes = (
            metadata.select("item", "size")
            .distinct()
            .agg(F.count("*"), F.sum("size"))
            .first()
        )
        vectorizer = _TfidfVectorizer(
            options, n_texts, Shards.holding(n_bytes or 0, options.chunk_bytes)
        )
        frequencies = store(vectorizer.shared_frequencies(texts))
        vectors = store(vectorizer.vectors(texts, frequencies)).withColumn(
            "bulk", F.col("total")
        )
        return Linker(
            partial(JaccardVerifier, options.threshold), options.tile_size
        ).classes(metadata.drop("size"), vectors)


@dataclass(frozen=True)
class _TfidfVectorizer:
    """Converts texts to TF-IDF vectors. Texts are partitioned across `shards` by digest, and shingles by hash."""

    options: MinHashOptions
    n_texts: int
    shards: Shards

    def shared_frequencies(self, texts: DataFrame) -> DataFrame:
        """Return blocks of each chunk's shingles that occur in multiple texts, with their document frequencies."""
        counts = map_groups(
            self._chunks(texts), "shard", self._count_chunk, BLOCK_SCHEMA
        )
        return self.shards.deliver(
            reduce_shards(
                self.shards.deliver(counts), self._answer_chunks, BLOCK_SCHEMA
            )
        )

    def vectors(self, texts: DataFrame, frequencies: DataFrame) -> DataFrame:
        """Return vectors for the texts with enough weight in shared shingles to meet the similarity threshold."""
        return map_cogroups(
            self._chunks(texts),
            partition_shards_round_robin(frequencies),
            "shard",
            self._weigh_chunk,
            _VECTOR_SCHEMA,
        )

    def _chunks(self, texts: DataFrame) -> DataFrame:
        prefiltered = map_texts(
            texts.select("item", "text"),
            _drop_recent_duplicates,
            "item BINARY, text STRING",
        )
        return partition_shards_round_robin(
            prefiltered.withColumn(
                "shard", F.pmod(F.hash("item"), F.lit(self.shards.count))
            )
        )

    def _term_counts(
        self, chunk: pa.Table
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each slice's distinct text digests, plus the text index, hash and count of each distinct shingle."""
        _, unique_idx = np.unique(chunk["item"].to_numpy(), return_index=True)
        for batch, texts in iter_text_slices(chunk.take(unique_idx).to_batches()):
            text_idx, shingles = TokenizedTexts(texts).shingles(self.options.width)
            first_idx, counts = count_by_group(text_idx, shingles)
            yield batch["item"], text_idx[first_idx], shingles[first_idx], counts

    def _count_chunk(self, chunk: pa.Table) -> Iterator[Columns]:
        all_shingles = np.concatenate(
            [shingles for _, _, shingles, _ in self._term_counts(chunk)]
        )
        shingles, counts = np.unique(all_shingles, return_counts=True)
        chunk_ids = np.full(len(shingles), chunk["shard"][0].as_py(), np.uint32)
        yield self.shards.deal(
            hash_bucket(shingles, self.shards.count),
            shingles,
            counts.astype(np.uint32),
            chunk_ids,
        )

    def _answer_chunks(self, _: int, blocks: Iterator[Columns]) -> Iterator[Columns]:
        shingles, counts, chunk_ids = concat_entries(blocks)
        codes, _ = pd.factorize(shingles)
        frequencies = np.bincount(codes, counts).astype(np.int64)[codes]
        is_shared = frequencies > 1
        yield self.shards.deal(
            chunk_ids[is_shared], shingles[is_shared], frequencies[is_shared]
        )

    def _weigh_chunk(
        self, chunk: pa.Table, frequency_blocks: pa.Table
    ) -> Iterator[Columns]:
        if not len(frequency_blocks):
            return
        shared_shingles, frequencies = concat_entries(
            map(unpack, frequency_blocks["block"].to_pylist())
        )
        index = KeyIndex(shared_shingles)
        idf = 2 - np.log(np.append(frequencies, 1)) / np.log(self.n_texts + 1)
        for items, text_idx, shingles, counts in self._term_counts(chunk):
            positions = index.find(shingles)
            weights = np.rint(
                WEIGHT_SCALE * (1 + np.log(counts)) * idf[positions]
            ).astype(np.int32)
            totals, shared = (
                np.bincount(text_idx, w, len(items))
                for w in (weights, weights * (positions >= 0))
            )
            max_similarity = shared / np.maximum(totals, 1)
            candidates = np.flatnonzero(max_similarity >= self.options.threshold)
            output_mask = (positions >= 0) & (max_similarity >= self.options.threshold)[
                text_idx
            ]
            offsets = run_offsets(
                np.bincount(text_idx[output_mask], minlength=len(items))[candidates]
            )
            spans = map(
                slice,
                np.searchsorted(text_idx, candidates),
                np.searchsorted(text_idx, candidates, "right"),
            )
            yield (
                items.take(candidates),
                [self._buckets(shingles[span], weights[span]) for span in spans],
                totals[candidates].astype(np.int64),
                max_candidate_weights(
                    totals[candidates], shared[candidates], self.options.threshold
                ),
                build_list_array(shingles[output_mask], offsets),
                build_list_array(weights[output_mask], offsets),
            )

    def _buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        signature = compute_minhash_signature(
            shingles, weights, self.options.bands * self.options.samples_per_band
        )
        return compute_band_keys(signature, self.options.bands).view(np.int64)


def _drop_recent_duplicates(slices: TextSlices) -> Iterator[Columns]:
    """Drop recently seen texts before the shuffle so that a heavily duplicated text does not skew its chunk."""
    seen: set[bytes] = set()
    for batch, texts in slices:
        unseen = {
            item: text
            for item, text in zip(batch["item"].to_pylist(), texts)
            if item not in seen
        }
        if len(seen) > _DEDUP_CACHE_SIZE:
            seen.clear()
        seen.update(unseen)
        yield list(unseen), list(unseen.values())
