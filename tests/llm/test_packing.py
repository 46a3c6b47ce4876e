"""Test token IDs against the reference tokenizer, and minimum bin slack packing against brute-force subset search."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linktally.llm.bin_slack import pack_lengths
from linktally.llm.packing import (
    tokenize_and_split,
    default_tokenizer_path,
    pack_pieces,
    assemble_sequences,
)
from linktally.llm.queries import packing_plan
from linktally.llm.token_ids import Encoder
from tests.llm.support import ZipfTextGenerator, create_df, add_conflicting_columns
from tests.support import rows

FRAGMENTS = [
    *"aBsÉßÿÞİΣJ'.,!<=1 \t\n\r\0\x1c\x85\xa0\u0301\u030c\u0338\u2003日😀",
    "'ll",
    "<|endoftext|>",
    "The",
    "  ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer_path()))


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_small_cache(file_name):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path().with_name(file_name)))
    encoder = Encoder(tokenizer, max_words=30)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=10))
def test_each_bin_minimizes_slack_over_remaining_items(lengths):
    bins, offsets = pack_lengths(np.array(lengths), 20)
    for bin_id in range(bins.max() + 1):
        remaining = [
            length for length, item_bin in zip(lengths, bins) if item_bin >= bin_id
        ]
        sums = {
            sum(subset)
            for size in range(len(remaining) + 1)
            for subset in itertools.combinations(remaining, size)
        }
        starts, sizes = zip(
            *sorted(zip(offsets[bins == bin_id], np.array(lengths)[bins == bin_id]))
        )
        assert [*starts, max(total for total in sums if total <= 20)] == [
            0,
            *itertools.accumulate(sizes),
        ]


def test_bin_count_is_near_lower_bound_for_large_input():
    lengths = np.random.default_rng(6).lognormal(6.3, 1, 20_000).astype(int) % 2048 + 1
    bins, _ = pack_lengths(lengths, 2048)
    assert bins.max() + 1 <= 1.001 * lengths.sum() / 2048


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 20"):
        pack_lengths(np.array([21]), 20)


def test_packing_plan_covers_all_tokens_without_gaps(spark, tokenizer):
    generator = ZipfTextGenerator(7)
    edge_cases = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "a " * 2047),
        (-4, "a " * 2048),
        *[(-5, "twice")] * 2,
    ]
    records = [
        *enumerate([generator.text(100_000), *generator.texts(60, 1, 1_500)]),
        *edge_cases,
    ]
    expected = Counter()
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[doc_id, start // 2048, start, len(piece), zlib.crc32(piece)] += 1

    actual = rows(packing_plan(add_conflicting_columns(create_df(spark, records))))
    next_offsets = defaultdict(int)
    assert Counter(row[:5] for row in actual) == expected
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == next_offsets[sequence_id] <= 2048 - length
        next_offsets[sequence_id] += length


def test_sequences_preserve_document_tokens_across_shards(spark, tokenizer):
    texts = ZipfTextGenerator(8).texts(200, 1, 6)
    pieces = add_conflicting_columns(
        tokenize_and_split(
            create_df(spark, enumerate(texts)), default_tokenizer_path(), capacity=32
        )
    )
    packed = pack_pieces(
        pieces.withColumn("offset", pieces.length), capacity=32, per_shard=50
    )
    actual = rows(assemble_sequences(packed))
    assert sorted(doc_id for _, _, doc_ids, _ in actual for doc_id in doc_ids) == list(
        range(200)
    )
    for _, ids, doc_ids, offsets in actual:
        expected = [
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
            for doc_id in doc_ids
        ]
        assert [
            part.tolist() for part in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        ] == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(packing_plan(create_df(spark, []))) == []
