"""Per-shard computations for an interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998).

`u`, `v`, `w` are the ids of three consecutive words: the rank for a common word, otherwise its hash. The model is

    p(w | u, v) = backoff(u, v) * (surplus(u, v, w) + p(w | v))

where backoff is the context's discount mass divided by its count, and surplus is the trigram's discounted count divided
by that mass. They default to 1 and 0 for unseen n-grams. Log probabilities are summed over a text, so each backoff
weight can be applied one word early, at the last word of its context.

For an unseen bigram, p(w | v) is backoff(v) * p(w). Each word therefore contributes its unigram probability and backoff
weight, and the shard of the bigram (v, w) adds a correction if the bigram was seen. This spreads even the most frequent
word across all shards. The values for common words are replicated to every shard; those for a rare word are looked up
separately, under the key (ALONE, w).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from linktally.llm.arrays import (
    KeyIndex,
    mix64,
    run_offsets,
    run_indices,
    concat_ranges,
    hash_bucket,
)
from linktally.llm.shards import Entries, concat_entries
from linktally.llm.words import NON_WHITESPACE, TokenizedTexts

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

BOUNDARY, ALONE, FIRST_WORD = 0, 1, 2
# This bit distinguishes a hash from a rank, and makes the id negative as a BIGINT.
RARE_WORD_FLAG = np.uint64(1 << 63)
# Log probabilities are summed as fixed-point integers at this scale, so that the sum is order-independent.
LOG_SCALE = 1 << 16

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_HASH_SEED = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Discounts:
    """The discounts subtracted from counts of one, two, and three or more."""

    amounts: Sequence[float]

    @classmethod
    def estimate(cls, count_freqs: Sequence[int | None]) -> "Discounts":
        """Estimate discounts from the number of n-grams with counts 1 to 4, using defaults if there is no valid estimate."""
        if not all(count_freqs):
            return cls(_FALLBACK_DISCOUNTS)
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        amounts = [
            float(
                count
                - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
            )
            for count in (1, 2, 3)
        ]
        return cls(amounts if min(amounts) > 0 else _FALLBACK_DISCOUNTS)

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count."""
        return np.array([0, *self.amounts])[np.minimum(counts, 3)]


@dataclass(frozen=True)
class Smoothing:
    """Unigram and bigram smoothing parameters. `even_share` is a pseudocount added to every word, even unseen ones."""

    pair_discounts: Discounts
    word_discounts: Discounts
    even_share: float
    n_pairs: int

    def word_values(
        self, continuations: np.ndarray, totals: np.ndarray, discount_mass: np.ndarray
    ) -> np.ndarray:
        """Return three rows: the words' unigram probabilities, backoff weights and total counts as contexts."""
        unigram = (
            continuations - self.word_discounts.of(continuations) + self.even_share
        ) / self.n_pairs
        # A word never seen as a context backs off entirely to the unigram probability.
        return np.stack(
            [
                unigram,
                np.where(totals, discount_mass, 1) / np.maximum(totals, 1),
                np.maximum(totals, 1),
            ]
        )


@dataclass(frozen=True)
class WordModel:
    """State shared by all shards: the smoothing parameters and the `word_values` of common words, indexed by id."""

    smoothing: Smoothing
    common: np.ndarray


class ModelShard:
    """One model shard: the trigrams ending in its bigrams, those bigrams' backoff weights, and their rare-word counts."""

    def __init__(
        self,
        word_model: WordModel,
        trigrams: Entries,
        contexts: Entries,
        rare_words: Entries,
    ) -> None:
        u, v, w, surplus = trigrams
        *context, log_backoff = contexts
        rare_ids, *rare_counts = rare_words
        self._common = word_model.common
        self._rare_ids = KeyIndex(rare_ids)
        self._rare = word_model.smoothing.word_values(
            *(np.append(column, 0) for column in rare_counts)
        )

        starts, counts = find_ngram_runs(v, w)
        (_, backoff, total), (unigram, _, _) = self._word_values(
            v[starts]
        ), self._word_values(w[starts])
        backoff_prob = backoff * unigram
        bigram_prob = (
            counts - word_model.smoothing.pair_discounts.of(counts)
        ) / total + backoff_prob
        self._pairs = KeyIndex(hash_ngrams(v[starts], w[starts]))
        self._trigrams = KeyIndex(hash_ngrams(u, v, w))
        self._pair_gain = np.append(np.log(bigram_prob / backoff_prob), 0)
        self._trigram_gain = np.append(
            np.log1p(surplus / np.repeat(bigram_prob, counts)), 0
        )
        self._contexts = KeyIndex(hash_ngrams(*context))
        self._log_backoff = np.append(log_backoff, 0)

    def log_terms(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each `build_lookup_entries` entry's contribution to its text's log probability, scaled by `LOG_SCALE`."""
        bigram_keys = hash_ngrams(v, w)
        gains = (
            self._pair_gain[self._pairs.find(bigram_keys)]
            + self._trigram_gain[self._trigrams.find(hash_ngrams(u, v, w))]
        )
        terms = np.rint(
            (gains + self._log_backoff[self._contexts.find(bigram_keys)]) * LOG_SCALE
        )
        needs_unigram = (v == ALONE) | is_predictive_trigram(v, w) & (
            w < RARE_WORD_FLAG
        )
        unigram, backoff, _ = self._word_values(w[needs_unigram])
        terms[needs_unigram] += np.rint(np.log(unigram * backoff) * LOG_SCALE)
        return terms.astype(np.int64)

    def _word_values(self, ids: np.ndarray) -> np.ndarray:
        is_rare = ids >= RARE_WORD_FLAG
        values = self._common.take(np.where(is_rare, 0, ids).view(np.int64), axis=1)
        values[:, is_rare] = self._rare[:, self._rare_ids.find(ids[is_rare])]
        return values


def extract_trigrams(texts: Sequence[str], common_words: KeyIndex) -> Entries:
    """Return the text index, u, v and w for each word and for the end of each text that has words.

    Each such text starts with three boundary tokens, which predict nothing but carry the first backoff weight.
    """
    windows = _trigram_windows(texts, common_words)
    in_text = windows[0] >= 0
    return [column[in_text] for column in windows]


def build_lookup_entries(
    texts: Sequence[str], common_words: KeyIndex, predicate: PairPredicate | None = None
) -> Entries:
    """Return the `extract_trigrams` entries plus a unigram entry per rare word, optionally filtered by `predicate(v, w)`."""
    text_indices, _, v, w = windows = _trigram_windows(texts, common_words)
    mask, rare_indices = text_indices >= 0, np.flatnonzero(w >= RARE_WORD_FLAG)
    if predicate:
        mask &= predicate(v, w)
        rare_indices = rare_indices[
            predicate(np.full(len(rare_indices), ALONE, np.uint64), w[rare_indices])
        ]
    selected = np.flatnonzero(mask)
    unigram_entries = (
        text_indices[rare_indices],
        *(
            np.full(len(rare_indices), sentinel, np.uint64)
            for sentinel in (BOUNDARY, ALONE)
        ),
        w[rare_indices],
    )
    return concat_entries([[column[selected] for column in windows], unigram_entries])


def _trigram_windows(texts: Sequence[str], common_words: KeyIndex) -> Entries:
    """Return the `extract_trigrams` windows as views of one id array. Windows spanning two texts have text index -1."""
    words = TokenizedTexts(texts, NON_WHITESPACE)
    sizes = np.where(words.counts > 0, words.counts + 2, 0) + 2
    starts = run_offsets(sizes)
    text_indices = run_indices(sizes)
    text_indices[starts[1:] - 1] = text_indices[starts[1:] - 2] = -1
    ranks = common_words.find(words.hashes)
    ids = np.where(
        ranks < 0, words.hashes | RARE_WORD_FLAG, (ranks + FIRST_WORD).astype(np.uint64)
    )
    padded = np.full(starts[-1] + 2, BOUNDARY, np.uint64)
    padded[concat_ranges(starts[:-1] + 3, words.counts)] = ids
    return text_indices, padded[:-2], padded[1:-1], padded[2:]


def is_predictive_trigram(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Return whether each entry is a trigram that predicts a word or the end of a text."""
    return (v != ALONE) & ((v != BOUNDARY) | (w != BOUNDARY))


def hash_ngrams(*ids: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    keys = np.full(len(ids[0]), _HASH_SEED, np.uint64)
    for column in ids:
        keys = mix64(keys + column)
    return keys


def argsort_ngrams(*ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams lexicographically by id, packing each into a single integer sort key."""
    keys, n_keys = np.zeros(len(ids[0]), np.uint64), 1
    for column in ids:
        rare_indices = np.flatnonzero(column >= RARE_WORD_FLAG)
        digits = column.copy()
        hashes, ranks = np.unique(column[rare_indices], return_inverse=True)
        digits[rare_indices] = 0
        n_common = int(digits.max(initial=0)) + 1
        digits[rare_indices], base = n_common + ranks, n_common + len(hashes)
        if n_keys * base >> 64:
            distinct, inverse = np.unique(keys, return_inverse=True)
            keys = inverse.astype(np.uint64)
            n_keys = len(distinct)
        keys, n_keys = keys * base + digits, n_keys * base
    return np.argsort(keys)


def find_ngram_runs(*ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal n-grams."""
    is_start = np.ones(len(ids[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in ids], axis=0)
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def sum_trigram_counts(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, counts: np.ndarray
) -> Entries:
    """Return the distinct trigrams in sorted order, with their summed counts."""
    order = argsort_ngrams(u, v, w)
    u, v, w = u[order], v[order], w[order]
    starts, _ = find_ngram_runs(u, v, w)
    return (
        u[starts],
        v[starts],
        w[starts],
        np.add.reduceat(counts[order], starts, dtype=np.int64),
    )


def get_pair_shard(first: np.ndarray, second: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard index for each pair of word ids."""
    return hash_bucket(hash_ngrams(first, second), n_shards)


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts equal 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discount_contexts(
    trigram_counts: Entries, discounts: Discounts
) -> tuple[np.ndarray, Entries]:
    """Return trigram surpluses and (u, v, log backoff) per context. Input must be sorted and complete for each context."""
    u, v, _, counts = trigram_counts
    starts, sizes = find_ngram_runs(u, v)
    discount_mass = np.add.reduceat(discounts.of(counts), starts)
    surplus = (counts - discounts.of(counts)) / np.repeat(discount_mass, sizes)
    log_backoff = np.log(discount_mass / np.add.reduceat(counts, starts))
    return surplus.astype(np.float32), (
        u[starts],
        v[starts],
        log_backoff.astype(np.float32),
    )
