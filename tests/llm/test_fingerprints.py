"""Test SimHash against a bit-by-bit reference implementation, and block tables against brute-force search."""

import math
import random
from collections import Counter

import pytest

from linktally.llm.arrays import mix64
from linktally.llm.fingerprints import (
    BITS,
    BlockTables,
    cluster_by_fingerprint,
    hamming_similarity,
    simhash,
)
from linktally.llm.words import TokenizedTexts
from tests.llm.support import (
    ZipfTextGenerator,
    create_df,
    brute_force_components,
    plain_words,
    add_conflicting_columns,
)
from tests.support import rows

FINGERPRINT_SCHEMA = "doc_id BIGINT, fingerprint STRING"


def reference_simhash(text):
    votes = [0] * BITS
    for word, count in Counter(plain_words(text)).items():
        hashes = TokenizedTexts([word]).hashes
        for position, bit in enumerate(f"{hashes[0]:064b}{mix64(hashes)[0]:064b}"):
            votes[position] += (
                (1 if bit == "1" else -1)
                * round(4 * (1 + math.log(count)))
                * min(len(word), 12) ** 2
            )
    return f"{int(''.join(str(int(vote > 0)) for vote in votes), 2):032x}"


def hamming_distance(left, right):
    return (int(left, 16) ^ int(right, 16)).bit_count()


@pytest.fixture(scope="module")
def clouds():
    """Generate fingerprints around random centres, forming one large cluster and several small ones."""
    rng, values = random.Random(3), []
    for cluster_size in (150, *[6] * 25):
        centre = rng.getrandbits(BITS)
        bit_flips = (
            rng.sample(range(BITS), rng.randrange(9)) for _ in range(cluster_size)
        )
        values += [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    return [f"{value:032x}" for value in values]


def test_fingerprints_match_reference_including_edge_cases(spark):
    text_gen = ZipfTextGenerator(4)
    text_a, text_b, long_text = (
        *text_gen.texts(2),
        f"{text_gen.text(50)} " * 5_000 + "ultimate",
    )
    records = [
        (None, text_a),
        (1, None),
        (2, ""),
        (3, "..."),
        (4, text_a),
        (4, text_a),
        (5, text_a.upper()),
        (6, text_b),
        (7, long_text),
    ]
    clusters = [(4, 4), (1, 3), (1, 3), (1, 3), (4, 4), (4, 4), (4, 4), (6, 1), (7, 1)]
    expected = [
        (doc_id, reference_simhash(text), *cluster)
        for (doc_id, text), cluster in zip(records, clusters)
    ]
    assert (
        rows(cluster_by_fingerprint(add_conflicting_columns(create_df(spark, records))))
        == expected
    )


def test_similarity_decreases_as_more_words_change(spark):
    text_gen = ZipfTextGenerator(5)
    texts = text_gen.texts(20, 300, 300)
    pairs = [
        (edits, text, text_gen.edited(text, edits))
        for text in texts
        for edits in (0, 3, 100, 300)
    ]
    pairs_df = create_df(spark, pairs, "edits BIGINT, one STRING, other STRING")
    scored = pairs_df.withColumn(
        "alike", hamming_similarity(simhash(spark, "one"), simhash(spark, "other"))
    )
    identical, few_edits, many_edits, unrelated = (
        mean for _, mean in rows(scored.groupBy("edits").avg("alike"))
    )
    assert 1 == identical > few_edits > 0.88 > many_edits > 0.56 > unrelated > 0.45


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(radius=4, key_blocks=3), BlockTables(0, 1)]
)
def test_search_returns_exactly_the_matches_within_radius(spark, clouds, tables):
    indexed = create_df(spark, [*enumerate(clouds), (0, None)], FINGERPRINT_SCHEMA)
    all_pairs = {
        (query, value, hamming_distance(query, value))
        for query in clouds[::5]
        for value in clouds
    }
    actual = tables.search(
        indexed.filter("doc_id % 5 = 0"), add_conflicting_columns(indexed)
    )
    assert rows(actual) == sorted(row for row in all_pairs if row[2] <= tables.radius)


def test_clusters_match_brute_force_components(spark, clouds):
    expected = brute_force_components(
        len(clouds), lambda i, j: hamming_distance(clouds[i], clouds[j]) <= 6
    )
    actual = BlockTables(tile_size=16).classes(
        create_df(spark, enumerate(clouds), FINGERPRINT_SCHEMA)
    )
    assert rows(actual, "doc_id", "class_id") == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_by_fingerprint(create_df(spark, []))) == []
