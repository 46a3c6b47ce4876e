"""Encode texts as little-endian uint32 token ids using a tokenizer file from the `tokenizers` library."""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linktally.llm.arrays import run_offsets

ID_TYPE = np.dtype("<u4")

_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&*,.:;?]*)$"
_PROBE_TEXT = "Ça VA,  déjà?!\nIt's\t42 (or so): Größe; x$ y%. "


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    If the tokenizer ignores whitespace and case and splits punctuation from words, a word's ids are independent of
    context. In that case the ids of up to `max_words` recent words are kept in an LRU cache, which is much faster.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int = 2_000_000) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = self._tokenize(self._words)
        self._idle_for = np.zeros(0, np.int32)
        probe = pa.array([_PROBE_TEXT])
        self._works_by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._tokenize(probe).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and an offsets array: the start of each text, then the total length."""
        if self._works_by_word:
            return self._encode_by_word(texts)
        encoded = self._tokenize(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, lowercasing plain ones and splitting off trailing punctuation so variants share a cache key."""
        matches = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        normalized_words = pc.coalesce(
            pc.utf8_lower(pc.struct_field(matches, "letters")), words
        )
        parts = pa.concat_arrays(
            [normalized_words, pc.struct_field(matches, "marks").fill_null("")]
        ).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        encoded = self._recall(parts.dictionary).take(interleaved_indices)
        return pa.LargeListArray.from_arrays(
            encoded.offsets.to_numpy()[::2], encoded.values
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up the token ids of distinct words in the cache, tokenizing and caching any misses."""
        if len(self._words) > self._max_words:
            recent_indices = np.argsort(self._idle_for, kind="stable")[
                : self._max_words // 2
            ]
            self._words, self._ids = self._words.take(recent_indices), self._ids.take(
                recent_indices
            )
            self._idle_for = self._idle_for[recent_indices]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(misses)])
        self._idle_for = np.append(
            (self._idle_for + 1) * (input_indices < 0), np.zeros(len(misses), np.int32)
        )
        return self._ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.LargeListArray:
        batches = itertools.batched(texts.to_pylist(), 256)
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        values = np.fromiter(itertools.chain.from_iterable(ids), ID_TYPE)
        return pa.LargeListArray.from_arrays(
            run_offsets([len(row) for row in ids]), values
        )


@dataclass
class TokenizerFile:
    """The contents of a tokenizer JSON file. When broadcast, each worker reuses one encoder while it is in use."""

    content: str

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder for this process, created on first access."""
        return Encoder(Tokenizer.from_str(self.content))
