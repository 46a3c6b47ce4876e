"""Detect documents that contain a verbatim or paraphrased benchmark item.

Candidates are generated by cosine similarity between document passages and item passages in a latent semantic
space. Each is verified on the surrounding span, using the longest common subsequence (LCS) of words and the
presence of the item's answer. Surrounding text dilutes the similarity of items shorter than a passage, so those
items also get candidates from an exact-match inverted index.

The first pass uses the hashed terms that the space was fitted on. Identical words hash to the same term, so this
adds no false negatives. Collisions can add false positives, so a second pass rechecks matching texts by word.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.llm.arrays import run_offsets, run_indices, chunk_slices, concat_ranges
from linktally.llm.latent_space import (
    PASSAGE_WORDS,
    LatentOptions,
    LatentSpace,
    TextPassages,
    encode_terms,
    read_passages,
)
from linktally.llm.tables import filter_by_keys, scratch_tables
from linktally.llm.tasks import Columns, TextSlices, map_batches, map_texts
from linktally.llm.words import TokenizedTexts
from linktally.operators.joins import estimate_table_bytes
from linktally.sinks.scratch import materialized

_MATCH_SCHEMA = "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, overlap DOUBLE"
_QUERY_BATCH_SIZE = 1_024
_PASSAGE_BATCH_SIZE = 2_048
# Number of hash buckets for a span's words. A collision only costs an extra comparison.
_WORD_BUCKETS = 2_048
_SCREENING_BATCH_SIZE = 1 << 21
# An earlier prefilter uses one bit signature per text segment, shared by all spans that overlap the segment.
_SEGMENT_WORDS = 32
_SIGNATURE_BITS = 1_024

# Converts an item's word hashes to the representation used for the text: either terms or the hashes unchanged.
_Encoder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DecontaminationOptions:
    """Options for contamination detection. Passages with cosine similarity of at least `min_cosine` are candidates.

    Overlap is the fraction of an item's words that occur in order near a candidate. An item matches at
    `min_overlap`, or at `min_overlap_with_answer` if its answer also appears verbatim. An item without an answer is
    treated as a completion task, with its last `closing_words` words as the answer. Items shorter than `min_words`
    are skipped because they match by chance. The benchmark is broadcast in blocks of about `block_bytes`, with one
    pass over the documents per block.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.5
    closing_words: int = 4
    min_words: int = 6
    block_bytes: int = 4 << 20
    space: LatentOptions = LatentOptions()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Return doc_id, contaminated, sorted matching item_ids and maximum overlap for each row of `docs` (doc_id, text).

    `benchmark` has item_id, text and, optionally, answer. Matching ignores case and punctuation. Null or empty
    documents are clean, and null or empty items match nothing. Clean rows have empty item_ids and overlap 0.
    Items with identical text are all listed, with null for a missing id. Duplicate input rows are preserved.
    An empty benchmark marks every row as clean, and empty input produces empty output.
    """
    item_ids = F.array_sort(F.collect_set(F.struct("item_id")))["item_id"]
    matches_df = (
        _find_matches(docs, benchmark, options)
        .groupBy("key")
        .agg(item_ids.alias("ids"), F.max("overlap").alias("most"))
    )
    return (
        docs.select("doc_id", _join_key().alias("key"))
        .join(matches_df, "key", "left")
        .select(
            "doc_id",
            F.col("ids").isNotNull().alias("contaminated"),
            F.coalesce("ids", F.array().cast("array<bigint>")).alias("item_ids"),
            F.zeroifnull("most").alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    return filter_by_keys(
        docs, _join_key(), _find_matches(docs, benchmark, options).select("key"), "anti"
    )


class Item:
    """A benchmark item's text and answer, encoded as word hashes or terms."""

    def __init__(self, words: list[int], answer: list[int]) -> None:
        self.words, self.answer = words, answer

    def overlap(self, span: Sequence[int]) -> float:
        """Return the fraction of the item's words in its LCS with `span`, using bit-parallel LCS (Hyyrö 2004)."""
        position_masks: dict[int, int] = defaultdict(int)
        for position, word in enumerate(self.words):
            position_masks[word] |= 1 << position
        full_mask = unmatched = (1 << len(self.words)) - 1
        for word in filter(position_masks.__contains__, span):
            match_bits = unmatched & position_masks[word]
            unmatched = (unmatched + match_bits | unmatched - match_bits) & full_mask
        return (len(self.words) - unmatched.bit_count()) / len(self.words)

    def is_answered_in(self, span: list[int]) -> bool:
        """Return whether `span` contains the answer as a contiguous sequence of words."""
        return any(
            span[start : start + len(self.answer)] == self.answer
            for start in range(len(span))
        )


class _AnchorIndex:
    """An inverted index of anchor phrases, at least one of which occurs in every match of an item.

    An item's anchors are its answer and its rarest words, taking one more word than a match is allowed to miss.
    Each phrase is keyed by the term of its rarest word. Rarity only affects how many positions are checked.
    """

    def __init__(
        self, items: dict[int, Item], space: LatentSpace, min_overlap: float
    ) -> None:
        def argsort_by_idf_desc(words: list[int]) -> list[int]:
            return np.argsort(
                -space.idf[space.terms(np.array(words, np.uint64))], kind="stable"
            ).tolist()

        anchors = []
        for item_idx, item in items.items():
            length, key_position = len(item.words), argsort_by_idf_desc(item.answer)[0]
            ends_with_answer = item.words[-len(item.answer) :] == item.answer
            answer_position = length - len(item.answer) if ends_with_answer else length
            anchors.append(
                (
                    item.answer[key_position],
                    item.answer,
                    item_idx,
                    answer_position,
                    key_position,
                )
            )
            max_missing = sum(
                n_matched / length >= min_overlap for n_matched in range(length)
            )
            for position in argsort_by_idf_desc(item.words)[: max_missing + 1]:
                anchors.append(
                    (
                        item.words[position],
                        [item.words[position]],
                        item_idx,
                        position,
                        0,
                    )
                )
        keys, phrases, *columns = zip(*sorted(anchors))
        # The hash-to-term mapping preserves order, so sorting by hash also sorts by term.
        terms = space.terms(np.array(keys, np.uint64))
        self._numbers, self._item_places, self._key_places = map(np.array, columns)
        self._words = np.array(
            [word for phrase in phrases for word in phrase], np.uint64
        )
        self._lengths = np.array([len(phrase) for phrase in phrases])
        self._sizes = np.bincount(terms, minlength=len(space.idf))
        self._starts, self._offsets = run_offsets(self._sizes), run_offsets(
            self._lengths
        )
        self._costs = np.diff(self._offsets[self._starts])

    def candidates(
        self, passages: TextPassages, words: np.ndarray, encode: _Encoder
    ) -> Iterator[Columns]:
        """Yield the text indices, item indices and implied item start offsets of all anchor phrase matches."""
        hits = np.flatnonzero((self._sizes > 0).take(passages.terms))
        for chunk in chunk_slices(
            self._costs[passages.terms[hits]], _SCREENING_BATCH_SIZE
        ):
            keys = passages.terms[hits[chunk]]
            anchors = concat_ranges(self._starts[keys], self._sizes[keys])
            positions = np.repeat(hits[chunk], self._sizes[keys])
            starts = positions - self._key_places[anchors]
            lengths = self._lengths[anchors]
            expected = encode(
                self._words[concat_ranges(self._offsets[anchors], lengths)]
            )
            is_match = (
                np.bincount(
                    run_indices(lengths),
                    words.take(concat_ranges(starts, lengths), mode="clip") != expected,
                )
                == 0
            )
            anchors = anchors[is_match]
            text_indices = (
                np.searchsorted(passages.offsets, positions[is_match], "right") - 1
            )
            yield text_indices, self._numbers[anchors], starts[
                is_match
            ] - self._item_places[anchors]


class _ItemSearch:
    """A search index for one block of benchmark items."""

    def __init__(
        self, block: pa.Table, space: LatentSpace, options: DecontaminationOptions
    ) -> None:
        passages = space.passages(block["text"].to_pylist())
        answers = TokenizedTexts(block["answer"].to_pylist())
        self._space, self._options = space, options
        self._ids = block["item_id"].to_pylist()
        self._answers = np.split(answers.hashes, answers.offsets[1:-1])
        self._words = passages.words.hashes
        self._offsets = passages.words.offsets
        self._lengths = passages.words.counts

        is_searchable = self._lengths[passages.owners] >= options.min_words
        self._owners = passages.owners[is_searchable]
        self._starts = passages.starts[is_searchable]
        # Projection loses part of each vector. Divide by the squared norm so that a passage's self-similarity is 1.
        vectors = space.project(passages)[is_searchable]
        self._queries = vectors / np.maximum(
            (vectors**2).sum(axis=1, keepdims=True), np.finfo(np.float32).tiny
        )

        items = [
            self._item(item_idx, space.terms) for item_idx in range(len(self._ids))
        ]
        answer_terms = np.array(
            [term for item in items for term in item.answer], np.int64
        )
        self._answer_signatures = _bit_signatures(
            answer_terms, np.array([len(item.answer) for item in items], np.int64)
        )
        self._item_signatures = _bit_signatures(space.terms(self._words), self._lengths)

        is_short = (self._lengths >= max(options.min_words, 1)) & (
            self._lengths < PASSAGE_WORDS
        )
        short_items = {
            item_idx: self._item(item_idx, np.asarray)
            for item_idx in np.flatnonzero(is_short).tolist()
        }
        self._anchors = (
            _AnchorIndex(short_items, space, options.min_overlap)
            if short_items
            else None
        )

    def suspects(self, passages: TextPassages) -> list[int]:
        """Return the indices of texts that match an item by term, including false positives from hash collisions."""
        matched, encode = set(), self._space.terms
        for text_idx, item_idx, span in self._spans(passages, passages.terms, encode):
            if text_idx not in matched and self._confirmed_overlap(
                self._item(item_idx, encode), span.tolist()
            ):
                matched.add(text_idx)
        return sorted(matched)

    def matches(self, texts: list[str]) -> list[tuple[int, int | None, float]]:
        """Return (text index, item_id, maximum overlap) for each matching text and item pair."""
        passages = self._space.passages(texts)
        max_overlaps = defaultdict(float)
        for text_idx, item_idx, span in self._spans(
            passages, passages.words.hashes, np.asarray
        ):
            if max_overlaps[text_idx, item_idx] < 1:
                overlap = self._confirmed_overlap(
                    self._item(item_idx, np.asarray), span.tolist()
                )
                max_overlaps[text_idx, item_idx] = max(
                    max_overlaps[text_idx, item_idx], overlap
                )
        return [
            (text_idx, self._ids[item_idx], overlap)
            for (text_idx, item_idx), overlap in max_overlaps.items()
            if overlap
        ]

    def _item(self, item_idx: int, encode: _Encoder) -> Item:
        words = encode(
            self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        ).tolist()
        return Item(
            words,
            encode(self._answers[item_idx]).tolist()
            or words[-self._options.closing_words :],
        )

    def _candidates(
        self, passages: TextPassages, words: np.ndarray, encode: _Encoder
    ) -> Iterator[Columns]:
        """Yield batches of candidates as text indices, item indices and implied item start offsets."""
        vectors = self._space.project(passages)
        row_starts = range(0, len(vectors), _PASSAGE_BATCH_SIZE)
        col_starts = range(0, len(self._queries), _QUERY_BATCH_SIZE)
        for row_start, col_start in product(row_starts, col_starts):
            cosines = (
                vectors[row_start : row_start + _PASSAGE_BATCH_SIZE]
                @ self._queries[col_start : col_start + _QUERY_BATCH_SIZE].T
            )
            rows, cols = np.divmod(
                np.flatnonzero(cosines >= self._options.min_cosine), cosines.shape[1]
            )
            text_indices = passages.owners[row_start + rows]
            item_indices = self._owners[col_start + cols]
            yield text_indices, item_indices, passages.offsets[
                text_indices
            ] + passages.starts[row_start + rows] - self._starts[col_start + cols]
        if self._anchors:
            yield from self._anchors.candidates(passages, words, encode)

    def _spans(
        self, passages: TextPassages, words: np.ndarray, encode: _Encoder
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, item index, surrounding words) for each candidate that passes the prefilters."""
        terms = passages.terms
        segment_signatures = _bit_signatures(
            terms, np.diff(np.arange(0, len(terms), _SEGMENT_WORDS), append=len(terms))
        )
        for text_indices, item_indices, item_starts in self._candidates(
            passages, words, encode
        ):
            padding = PASSAGE_WORDS + self._lengths[item_indices] // 2
            bounds = passages.offsets[[text_indices, text_indices + 1]]
            starts, ends = np.clip(
                [
                    item_starts - padding,
                    item_starts + self._lengths[item_indices] + padding,
                ],
                *bounds,
            )
            candidates = np.column_stack(
                [text_indices, item_indices, starts, ends - starts]
            )[ends > starts]
            for chunk in chunk_slices(
                candidates[:, 3] + _WORD_BUCKETS, _SCREENING_BATCH_SIZE
            ):
                spans = candidates[chunk][
                    self._has_enough_bits(segment_signatures, *candidates[chunk, 1:].T)
                ]
                for text_idx, item_idx, start, size in spans[
                    self._has_enough_words(terms, *spans[:, 1:].T)
                ].tolist():
                    yield text_idx, item_idx, words[start : start + size]

    def _has_enough_bits(
        self,
        segment_signatures: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Prefilter spans by signature: each item or answer bit unset in a span's segments implies a missing word."""
        options = self._options
        lengths = self._lengths[item_indices]
        first_segments = starts // _SEGMENT_WORDS
        n_segments = (starts + sizes - 1) // _SEGMENT_WORDS + 1 - first_segments
        missing_bits = ~np.bitwise_or.reduceat(
            segment_signatures.take(concat_ranges(first_segments, n_segments), axis=0),
            run_offsets(n_segments)[:-1],
        )
        upper_bounds = (
            lengths
            - np.bitwise_count(self._item_signatures[item_indices] & missing_bits).sum(
                axis=1, dtype=int
            )
        ) / lengths
        may_have_answer = ~(self._answer_signatures[item_indices] & missing_bits).any(
            axis=1
        )
        return (upper_bounds >= options.min_overlap) | may_have_answer & (
            upper_bounds >= options.min_overlap_with_answer
        )

    def _has_enough_words(
        self,
        terms: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Prefilter spans by unordered word overlap, which is an upper bound on LCS overlap."""
        occupancy = _bucket_occupancy(
            terms[concat_ranges(starts, sizes)], sizes, _WORD_BUCKETS
        )
        lengths = self._lengths[item_indices]
        span_indices = run_indices(lengths)
        item_terms = self._space.terms(
            self._words[concat_ranges(self._offsets[item_indices], lengths)]
        )
        upper_bounds = (
            np.bincount(
                span_indices,
                occupancy[span_indices, _term_buckets(item_terms, _WORD_BUCKETS)],
            )
            / lengths
        )
        return upper_bounds >= min(
            self._options.min_overlap, self._options.min_overlap_with_answer
        )

    def _confirmed_overlap(self, item: Item, span: list[int]) -> float:
        """Return the item's overlap with `span` if it meets the match threshold, otherwise 0."""
        options = self._options
        overlap = item.overlap(span)
        is_answer_match = (
            overlap >= options.min_overlap_with_answer and item.is_answered_in(span)
        )
        return overlap if overlap >= options.min_overlap or is_answer_match else 0.0


def _term_buckets(terms: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map terms to hash buckets. `n_buckets` must be a power of two."""
    return terms & np.int32(n_buckets - 1)


def _bucket_occupancy(
    terms: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return a boolean matrix of occupied buckets, with one row per run of terms."""
    occupancy = np.zeros((len(sizes), n_buckets), bool)
    occupancy.ravel()[
        np.repeat(np.arange(0, occupancy.size, n_buckets), sizes)
        + _term_buckets(terms, n_buckets)
    ] = True
    return occupancy


def _bit_signatures(terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return `_bucket_occupancy` packed into one bit per bucket."""
    return (
        np.packbits(_bucket_occupancy(terms, sizes, _SIGNATURE_BITS))
        .view(np.uint64)
        .reshape(-1, _SIGNATURE_BITS // 64)
    )


def _join_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Return the matches as a materialized DataFrame of key, item_id and overlap."""
    spark = docs.sparkSession
    texts_df = docs.select(_join_key().alias("key"), "text").select("key.*", "text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit("")
    text_columns = {"text": F.col("text"), "answer": answer.cast("string")}
    sanitized_columns = (
        F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(name)
        for name, column in text_columns.items()
    )
    with scratch_tables(spark) as materialize:
        items_df = materialize(
            benchmark.select("item_id", *sanitized_columns).distinct()
        )
        terms_df = materialize(encode_terms(texts_df, options.space.n_terms))
        space = LatentSpace.fit(terms_df, items_df, options.space)
        n_blocks = estimate_table_bytes(items_df) // options.block_bytes + 1
        match_dfs = []
        for block_idx in range(n_blocks):
            block = items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), F.lit(n_blocks)) == block_idx
            ).toArrow()
            search = spark.sparkContext.broadcast(_ItemSearch(block, space, options))
            hashes_df = materialize(
                map_batches(
                    terms_df,
                    partial(_search_candidates, search, options.space.n_terms),
                    "hash BIGINT",
                )
            )
            candidates_df = filter_by_keys(
                texts_df, F.col("text_hash"), hashes_df, "semi"
            )
            match_dfs.append(
                materialize(
                    map_texts(
                        candidates_df, partial(_search_texts, search), _MATCH_SCHEMA
                    )
                )
            )
            search.destroy()
        key = F.struct("doc_id", "text_hash").alias("key")
        return materialized(
            reduce(DataFrame.union, match_dfs).select(key, "item_id", "overlap")
        )


def _search_candidates(
    search: Broadcast, n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for passages, text_hashes, _ in read_passages(batches, n_terms):
        yield [text_hashes[search.value.suspects(passages)]]


def _search_texts(search: Broadcast, slices: TextSlices) -> Iterator[Columns]:
    for rows, texts in slices:
        if matches := search.value.matches(texts):
            text_indices, item_ids, overlaps = map(list, zip(*matches))
            yield rows["doc_id"].take(text_indices), rows["text_hash"].take(
                text_indices
            ), item_ids, overlaps
