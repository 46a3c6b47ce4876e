"""Vectorized tokenization of text batches, with each word identified by a 64-bit hash."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import regex

from linktally.llm.arrays import mix64, run_indices, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 20
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_MIN_UNSPACED_CODE_POINT = 0x2E80


@dataclass(frozen=True)
class Alphabet:
    """Tokenizer settings: a regular expression matching word characters, and whether to ignore case."""

    characters: str
    ignores_case: bool = True


LETTERS = Alphabet(r"[\p{L}\p{M}]")
LETTERS_AND_DIGITS = Alphabet(r"[\p{L}\p{M}\p{N}]")
NON_WHITESPACE = Alphabet(r"\S", ignores_case=False)


class TokenizedTexts:
    """A batch of texts tokenized into words and stored in flat arrays.

    A word is a run of alphabet characters, or a single Chinese or Japanese character.
    `text` concatenates the inputs with a newline on either side of each; `starts` and `ends` index into it.
    Text i has `counts[i]` words, starting at word index `offsets[i]`.
    """

    def __init__(
        self, texts: Sequence[str], alphabet: Alphabet = LETTERS_AND_DIGITS
    ) -> None:
        self.text = "\n".join(["", *texts, ""])
        self.code_points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        normalized_chars = _build_translation_table(alphabet).take(self.code_points)
        self.starts, self.ends = _find_word_spans(normalized_chars)

        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

        powers, self._inverse_powers = _get_power_tables(len(normalized_chars))
        self._sums = normalized_chars * powers[: len(normalized_chars)]
        np.cumsum(self._sums, out=self._sums)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return run_indices(self.counts)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans of `text`, treating every character outside the alphabet as the same separator."""
        polynomial = (
            self._sums[ends - 1] - self._sums[np.maximum(starts - 1, 0)]
        ) * self._inverse_powers[starts]
        return mix64(polynomial + ((ends - starts).view(np.uint64) << 32))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle of `width` consecutive words.

        A text with at least one word but fewer than `width` yields a single shingle.
        """
        n_shingles = np.where(
            self.counts > 0, np.maximum(self.counts - width + 1, 1), 0
        )
        pad_offsets = np.arange(len(self.counts)) * width
        padded = np.zeros(len(self) + width * (len(self.counts) + 1), np.uint64)
        padded[concat_ranges(self.offsets[:-1] + pad_offsets, self.counts)] = (
            self.hashes
        )
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            window_hashes *= _HASH_BASE
            window_hashes += padded[shift : shift + len(window_hashes)]
        return run_indices(n_shingles), mix64(
            window_hashes[concat_ranges(self.offsets[:-1] + pad_offsets, n_shingles)]
        )


def _find_word_spans(normalized_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = normalized_chars != 0
    is_boundary = in_word[1:] != in_word[:-1]
    if normalized_chars.max() >= _MIN_UNSPACED_CODE_POINT:
        is_unspaced = _build_membership_mask(_UNSPACED_SCRIPTS).take(normalized_chars)
        is_boundary |= is_unspaced[1:] | is_unspaced[:-1]
    return (
        np.flatnonzero(is_boundary & in_word[1:]) + 1,
        np.flatnonzero(is_boundary & in_word[:-1]) + 1,
    )


def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def _build_membership_mask(characters: str) -> np.ndarray:
    is_member = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{characters}+", _all_characters()):
        is_member[match.start() : match.end()] = True
    return is_member


@cache
def _build_translation_table(alphabet: Alphabet) -> np.ndarray:
    """Map each code point to its normalized form, or to 0 if it is outside the alphabet."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    if alphabet.ignores_case:
        uppercase = np.flatnonzero(_build_membership_mask(r"[\p{Lu}\p{Lt}]"))
        table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table * _build_membership_mask(alphabet.characters)


def _get_power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    return (
        _cached_power_tables()
        if length <= _CACHED_POWERS
        else _build_power_tables(length)
    )


@cache
def _cached_power_tables() -> tuple[np.ndarray, np.ndarray]:
    return _build_power_tables(_CACHED_POWERS)


def _build_power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute powers of the hash base and of its inverse, modulo 2**64."""
    powers, inverses = (
        np.cumprod(np.full(length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers, inverses
