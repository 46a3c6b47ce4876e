"""Latent semantic analysis of passages using a distributed randomised SVD (Halko et al., 2011).

Words are hashed to a fixed-size vocabulary of terms and split into blocks. Each pair of adjacent blocks in a text
forms a passage. The passage-term matrix is only used in multiplications on the executors. Only term-by-dimension
matrices, whose size is set by the options, are collected and broadcast.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.llm.arrays import run_offsets, run_indices, concat_ranges, hash_bucket
from linktally.llm.row_sums import (
    BAND_COLUMNS,
    FixedSizeGroups,
    VariableSizeGroups,
    to_bands,
    to_matrix,
)
from linktally.llm.shards import Entries, coalesce_batches, pack, unpack
from linktally.llm.tables import scratch_tables
from linktally.llm.tasks import Columns, TextSlices, map_batches, map_texts
from linktally.llm.words import TokenizedTexts

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_OVERSAMPLING = 8
# Sized so that one band of a batch's block vectors fits in the CPU cache.
_BLOCK_BATCH_SIZE = 1 << 14
_TASKS_PER_CORE = 2
_PRODUCT_STRIPES = 32
_ROUNDING_TOLERANCE = 1e-5
_TERM_COLUMNS = ["terms", "counts", "text_hashes"]


@dataclass(frozen=True)
class LatentOptions:
    """Options for fitting a latent space. Term weights and the SVD are computed from all passages.

    Fitting uses one task per `fit_passages` passages, capped at a few per core because each task emits a full matrix.
    """

    n_terms: int = 1 << 15
    rank: int = 128
    power_iterations: int = 2
    fit_passages: int = 200_000


class TermPassages:
    """Overlapping passages of terms. Each block flagged in `is_passage_start` forms a passage with the next block."""

    def __init__(self, blocks: np.ndarray, is_passage_start: np.ndarray) -> None:
        self._blocks = blocks
        self._first_halves = np.flatnonzero(is_passage_start)

    def __len__(self) -> int:
        return len(self._first_halves)

    @cached_property
    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passage index, term and count for each distinct term in each passage."""
        terms, is_first = self._sorted_terms()
        run_starts = np.flatnonzero(is_first)
        return (
            run_starts // PASSAGE_WORDS,
            terms[run_starts],
            np.diff(run_starts, append=terms.size),
        )

    def frequencies(self, n_terms: int) -> np.ndarray:
        """Count the passages that contain each term."""
        terms, is_first = self._sorted_terms()
        return np.bincount(terms[is_first], minlength=n_terms)[:n_terms]

    def inverse_norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the inverse L2 norms of the passages' TF-IDF vectors as a column vector.

        A term occurrence preceded by k others increases the squared term count by 2k + 1.
        """
        terms = np.ascontiguousarray(self._blocks.T)
        in_same_block, in_prev_block = np.zeros((2, *terms.shape), np.uint8)
        for pos, terms_at_pos in enumerate(terms):
            in_same_block[pos + 1 :] += (terms[pos + 1 :] == terms_at_pos).view(
                np.uint8
            )
            in_prev_block[:, 1:] += (terms[:, 1:] == terms_at_pos[:-1]).view(np.uint8)
        idf_squared = (idf**2).take(terms, mode="clip")
        within, cross = (
            np.einsum("ij,ij->j", idf_squared, n)
            for n in (2 * in_same_block + 1, 2 * in_prev_block)
        )
        return (
            1
            / np.sqrt(
                within[self._first_halves] + (within + cross)[self._first_halves + 1]
            )[:, None]
        )

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by `term_vectors`, summing one row per word in each passage."""
        block_sums = FixedSizeGroups(self._blocks, term_vectors.shape[1]).sums(
            term_vectors
        )
        sums = block_sums.take(self._first_halves, axis=0)
        sums += block_sums.take(self._first_halves + 1, axis=0)
        return sums

    def add_gram_product(
        self, term_bands: np.ndarray, weights: np.ndarray, sum_bands: np.ndarray
    ) -> None:
        """Add each passage's weighted row of `times` to its terms' sums. Both matrices are split into column bands."""
        terms = self._blocks.ravel()
        block_terms = FixedSizeGroups(self._blocks)
        n_occurrences = np.bincount(terms, minlength=term_bands.shape[1])
        occurrences = VariableSizeGroups(
            np.argsort(terms, kind="stable") // BLOCK_WORDS, n_occurrences
        )
        # Row i represents the passage ending at block i, and stays 0 if there is no such passage.
        factors, passage_sums = np.zeros(
            (2, len(self._blocks) + 1, BAND_COLUMNS), np.float32
        )
        factors[self._first_halves + 1] = weights
        for band, sums in zip(term_bands, sum_bands):
            block_sums = block_terms.sums(band)
            np.add(block_sums[:-1], block_sums[1:], out=passage_sums[1:-1])
            passage_sums *= factors
            sums += occurrences.sums(
                np.add(passage_sums[:-1], passage_sums[1:], out=block_sums)
            )

    def _sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened terms, sorted within each passage, and a mask of first occurrences per passage."""
        terms = (
            self._blocks.take(self._first_halves[:, None] + [0, 1], axis=0)
            .astype(np.int32)
            .ravel()
        )
        terms.reshape(-1, PASSAGE_WORDS).sort()
        is_first = np.empty(len(terms), bool)
        np.not_equal(terms[1:], terms[:-1], out=is_first[1:])
        is_first[::PASSAGE_WORDS] = True
        return terms, is_first


class TextPassages(TermPassages):
    """Passages of texts with the given `word_counts`. Passage i starts at word `starts[i]` of text `owners[i]`.

    `terms` holds the concatenated terms of all texts, with text i starting at `offsets[i]`.
    """

    def __init__(
        self, terms: np.ndarray, word_counts: np.ndarray, n_terms: int
    ) -> None:
        super().__init__(*_to_blocks(terms, word_counts, n_terms))
        self.terms = terms
        self.offsets = run_offsets(word_counts)
        n_passages = np.maximum(_count_blocks(word_counts) - 1, 0)
        self.owners = run_indices(n_passages)
        self.starts = concat_ranges(np.zeros_like(n_passages), n_passages) * BLOCK_WORDS


class Passages(TextPassages):
    """Passages built from raw texts, with the tokenized texts available as `words`."""

    def __init__(self, texts: Sequence[str], n_terms: int) -> None:
        self.words = TokenizedTexts(texts)
        super().__init__(
            _hash_to_terms(self.words.hashes, n_terms), self.words.counts, n_terms
        )


@dataclass(frozen=True)
class LatentSpace:
    """Each term's passage-level IDF and its IDF-scaled row of the right singular vectors."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        queries: DataFrame,
        options: LatentOptions = LatentOptions(),
    ) -> "LatentSpace":
        """Fit on all passages in the `text` column of both DataFrames, including duplicates.

        The queries get the same total weight as the corpus. Otherwise the most frequent terms would dominate the
        limited dimensions, and the rare terms that distinguish queries would be lost.

        Either input may instead be the materialized output of `encode_terms`, encoded with `options.n_terms`.
        """
        spark = corpus.sparkSession
        with scratch_tables(spark) as store:
            corpus, queries = (
                (
                    df
                    if df.columns == _TERM_COLUMNS
                    else store(encode_terms(df, options.n_terms))
                )
                for df in (corpus, queries)
            )
            frequencies, n_passages = _passage_frequencies(corpus, options.n_terms)
            _, n_queries = _passage_frequencies(queries, options.n_terms)
            # The IDF is at least 1, so an item can be found even if its words are common across the corpus.
            idf = np.append(1 + np.log((n_passages + 1) / (frequencies + 1)), 0).astype(
                np.float32
            )
            weighted = corpus.withColumn("weight", F.lit(1 / max(n_passages, 1))).union(
                queries.withColumn("weight", F.lit(1 / max(n_queries, 1)))
            )
            max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
            terms_df = weighted.coalesce(
                min((n_passages + n_queries) // options.fit_passages + 1, max_tasks)
            )
            return cls(
                idf, idf[:, None] * _right_singular_vectors(terms_df, idf, options)
            )

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term IDs."""
        return _hash_to_terms(word_hashes, len(self.idf) - 1)

    def passages(self, texts: Sequence[str]) -> Passages:
        """Split the texts into passages."""
        return Passages(texts, len(self.idf) - 1)

    def project(self, passages: TermPassages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        vectors = passages.times(self.term_vectors)
        vectors *= passages.inverse_norms(self.idf)
        return vectors


# Batches of passages, each paired with a column vector of passage weights.
_WeightedPassages = Iterator[tuple[TermPassages, np.ndarray]]
_Product = Callable[[LatentSpace, _WeightedPassages], np.ndarray]


def encode_terms(texts: DataFrame, n_terms: int) -> DataFrame:
    """Encode each slice of texts as one row holding its term IDs and each text's word count and xxhash64.

    Reading these rows back is much cheaper than tokenizing the texts again.
    """

    def encode_slices(slices: TextSlices) -> Iterator[Columns]:
        for batch, batch_texts in slices:
            words = TokenizedTexts(batch_texts)
            text_hashes = batch["text_hash"].to_numpy()
            yield [pack(_hash_to_terms(words.hashes, n_terms))], [pack(words.counts)], [
                text_hashes.tobytes()
            ]

    hashed = texts.select("text", F.xxhash64("text").alias("text_hash"))
    return map_texts(
        hashed, encode_slices, ", ".join(f"{name} BINARY" for name in _TERM_COLUMNS)
    )


def read_passages(
    batches: Iterator[pa.RecordBatch], n_terms: int
) -> Iterator[tuple[TextPassages, np.ndarray, np.ndarray]]:
    """Decode `encode_terms` rows into batches of passages, text hashes and text weights.

    Each text takes the `weight` of its row, defaulting to 1. Texts without words are skipped.
    """

    def decode_row(row: dict) -> Entries:
        (terms,), (counts,) = unpack(row["terms"]), unpack(row["counts"])
        block_weights = np.full(
            _count_blocks(counts).sum(), row.get("weight", 1), np.float32
        )
        return (
            block_weights,
            terms,
            counts[counts > 0],
            np.frombuffer(row["text_hashes"], np.int64)[counts > 0],
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    for block_weights, terms, counts, text_hashes in coalesce_batches(
        map(decode_row, rows), _BLOCK_BATCH_SIZE
    ):
        yield TextPassages(terms, counts, n_terms), text_hashes, block_weights[
            run_offsets(_count_blocks(counts))[:-1]
        ]


def _hash_to_terms(word_hashes: np.ndarray, n_terms: int) -> np.ndarray:
    return hash_bucket(word_hashes, n_terms).astype(np.min_scalar_type(n_terms))


def _count_blocks(n_words: np.ndarray) -> np.ndarray:
    return np.where(n_words > 0, np.maximum(-(-n_words // BLOCK_WORDS), 2), 0)


def _to_blocks(
    word_terms: np.ndarray, counts: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts of `counts` words into blocks padded with `n_terms`, and flag the blocks that start a passage.

    Every word belongs to at least one passage. Texts without words produce no passages.
    """
    block_offsets = run_offsets(_count_blocks(counts))
    terms = np.insert(
        word_terms,
        np.repeat(np.cumsum(counts), np.diff(block_offsets) * BLOCK_WORDS - counts),
        n_terms,
    )
    is_passage_start = np.ones(block_offsets[-1], bool)
    is_passage_start[block_offsets[1:][counts > 0] - 1] = False
    return terms.reshape(-1, BLOCK_WORDS), is_passage_start


def _passage_frequencies(df: DataFrame, n_terms: int) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term and the total number of passages."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_terms + 1, np.int64)
        for passages, _, _ in read_passages(batches, n_terms):
            counts += np.append(passages.frequencies(n_terms), len(passages))
        yield np.flatnonzero(counts), counts[counts > 0]

    table = (
        map_batches(df, count_partition, "term BIGINT, n BIGINT")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(*(column.to_numpy() for column in table.columns), n_terms + 1)
    return counts[:-1], int(counts[-1])


def _right_singular_vectors(
    df: DataFrame, idf: np.ndarray, options: LatentOptions
) -> np.ndarray:
    """Approximate the matrix's range by randomised power iteration, then decompose the matrix in that subspace."""
    width = options.rank + _OVERSAMPLING
    basis = _orthonormalize(
        np.random.default_rng(0).standard_normal((len(idf), width), np.float32)
    )
    for _ in range(options.power_iterations):
        basis = _orthonormalize(
            _compute_distributed_product(
                _gram_product, df, LatentSpace(idf, idf[:, None] * basis), len(idf)
            )
        )
    _, rotation = np.linalg.eigh(
        _compute_distributed_product(
            _projected_gram, df, LatentSpace(idf, idf[:, None] * basis), width
        )
    )
    return basis @ rotation[:, ::-1][:, : options.rank]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return a zero-padded orthonormal basis of the column space, avoiding the large copies of a QR decomposition."""
    stripes = (
        stripe.astype(np.float64) for stripe in np.array_split(matrix, _PRODUCT_STRIPES)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(stripe.T @ stripe for stripe in stripes)
    )
    norms = np.sqrt(
        np.where(
            eigenvalues > _ROUNDING_TOLERANCE**2 * eigenvalues.max(),
            eigenvalues,
            np.inf,
        )
    )
    return matrix @ (eigenvectors / norms).astype(np.float32)


def _gram_product(space: LatentSpace, batches: _WeightedPassages) -> np.ndarray:
    """Compute `A.T @ A @ Q`, where A is the weighted passage-term matrix and Q is the basis of `space`."""
    bands = to_bands(space.term_vectors)
    sums = np.zeros_like(bands)
    for passages, weights in batches:
        passages.add_gram_product(
            bands, passages.inverse_norms(space.idf) ** 2 * weights, sums
        )
    del bands
    sums *= space.idf[:, None]
    return to_matrix(sums, space.term_vectors.shape[1])


def _projected_gram(space: LatentSpace, batches: _WeightedPassages) -> np.ndarray:
    """Compute `Q.T @ A.T @ A @ Q` (see `_gram_product`). This small matrix needs only the projected passages."""
    gram = np.zeros((space.term_vectors.shape[1],) * 2)
    for passages, weights in batches:
        coordinates = space.project(passages)
        coordinates *= np.sqrt(weights)
        gram += coordinates.T @ coordinates
    return gram.astype(np.float32)


def _compute_distributed_product(
    product: _Product, df: DataFrame, space: LatentSpace, n_rows: int
) -> np.ndarray:
    """Compute a product with `n_rows` rows over all passages, summing partial results by stripe on the executors."""
    shared = df.sparkSession.sparkContext.broadcast(space)
    schema = "stripe INT, cells BINARY"
    partial_products = map_batches(
        df, partial(_partial_product, product, shared), schema
    )
    stripes = map_batches(partial_products.repartition("stripe"), _sum_stripes, schema)
    total = np.zeros((n_rows, space.term_vectors.shape[1]), np.float32)
    for stripe_id, cells in stripes.collect():
        np.array_split(total, _PRODUCT_STRIPES)[stripe_id].flat = np.frombuffer(
            cells, np.float32
        )
    shared.destroy()
    return total


def _partial_product(
    product: _Product, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    space: LatentSpace = shared.value
    decoded = read_passages(batches, len(space.idf) - 1)
    result = product(
        space,
        (
            (passages, weights[passages.owners, None])
            for passages, _, weights in decoded
        ),
    )
    for stripe_id, stripe in enumerate(np.array_split(result, _PRODUCT_STRIPES)):
        yield [stripe_id], [stripe.tobytes()]


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(float)
    for record in (row for batch in batches for row in batch.to_pylist()):
        totals[record["stripe"]] += np.frombuffer(record["cells"], np.float32).astype(
            np.float64
        )
    for stripe_id, total in totals.items():
        yield [stripe_id], [total.astype(np.float32).tobytes()]
