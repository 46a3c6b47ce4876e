"""SimHash fingerprints (Charikar 2002) and near-duplicate search with permuted block tables (Manku et al. 2007)."""

import itertools
import operator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.llm.arrays import count_by_group, mix64
from linktally.llm.linking import Linker, LinkPredicate
from linktally.llm.tables import scratch_tables
from linktally.llm.tasks import Columns, apply_text_udf
from linktally.llm.words import TokenizedTexts
from linktally.operators.joins import join_skewed
from linktally.sinks.scratch import materialized

BITS = 128

_HEX_DIGITS = BITS // 4
# Lookup table from each of the 256 byte values to the signs of its bits: +1 if set, -1 otherwise.
_BIT_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
_MAX_WEIGHTED_LENGTH = 12


def simhash(spark: SparkSession, text: Column | str) -> Column:
    """Compute the SimHash fingerprint of the full text as 32 hexadecimal digits.

    Each distinct word adds its weight at the bit positions set in its hash and subtracts it at the rest. The weight
    grows with the log of the word's count and the square of its length. Using length as a proxy for rarity makes
    fingerprints independent of the corpus and comparable across runs. Case and punctuation are ignored. A bit whose
    weights sum to zero is 0, as are all bits for null text or text without words.
    """
    return apply_text_udf(spark, _compute_simhashes, "fingerprint STRING", text)[
        "fingerprint"
    ]


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits that differ between two fingerprints."""

    def parse_chunk(fingerprint: Column | str, start: int) -> Column:
        return F.conv(F.substring(fingerprint, start, 8), 16, 10).cast("bigint")

    chunk_distances = (
        F.bit_count(parse_chunk(left, start).bitwiseXOR(parse_chunk(right, start)))
        for start in range(1, _HEX_DIGITS, 8)
    )
    return reduce(operator.add, chunk_distances)


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


@dataclass(frozen=True)
class BlockTables:
    """Index for finding all fingerprints within Hamming distance `radius` of each other.

    Fingerprints are split into `radius + key_blocks` blocks, so any two within the radius share at least `key_blocks`
    blocks. Each combination of that many blocks is the key of one table. Increasing `key_blocks` gives more tables
    and fewer false-positive candidates; the defaults give 28 tables with 32-bit keys.
    """

    radius: int = 6
    key_blocks: int = 2
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.radius < 0
            or self.key_blocks < 1
            or self.radius + self.key_blocks > _HEX_DIGITS
        ):
            raise ValueError(
                f"cannot cut {BITS} bits into {self.radius} + {self.key_blocks} blocks"
            )

    def keys(self, fingerprint: Column | str) -> Column:
        """Return an array with the fingerprint's join key for each table."""
        n_blocks = self.radius + self.key_blocks
        boundaries = [_HEX_DIGITS * block // n_blocks for block in range(n_blocks + 1)]
        blocks = [
            F.substring(fingerprint, start + 1, end - start)
            for start, end in itertools.pairwise(boundaries)
        ]
        combinations = itertools.combinations(blocks, self.key_blocks)
        return F.array(
            *(
                F.xxhash64(F.lit(table_id), *key_parts)
                for table_id, key_parts in enumerate(combinations)
            )
        )

    def search(self, queries_df: DataFrame, indexed_df: DataFrame) -> DataFrame:
        """Return the distinct (query, fingerprint, distance) matches within the radius.

        Both inputs need a `fingerprint` column; nulls never match. Join the result back to retrieve the documents.
        """

        def explode_keys(df: DataFrame, column_name: str) -> DataFrame:
            distinct_df = (
                df.select(F.col("fingerprint").alias(column_name)).dropna().distinct()
            )
            return distinct_df.withColumn("key", F.explode(self.keys(column_name)))

        with scratch_tables(indexed_df.sparkSession) as store:
            candidates_df = join_skewed(
                store(explode_keys(indexed_df, "fingerprint")),
                explode_keys(queries_df, "query"),
                ["key"],
            )
            distances_df = candidates_df.select(
                "query",
                "fingerprint",
                hamming_distance("query", "fingerprint").alias("distance"),
            )
            return materialized(
                distances_df.filter(F.col("distance") <= self.radius).distinct()
            )

    def classes(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Cluster rows by fingerprint, returning doc_id, fingerprint, `passthrough_cols`, class_id and class_size.

        A class is a connected component of the graph linking rows within the radius. Its class_id is the minimum
        doc_id, or null if all are null. A null fingerprint is treated as that of an empty text. Duplicate rows are
        preserved, and empty input gives empty output.
        """
        item_col = F.unhex(F.coalesce("fingerprint", F.lit("0" * _HEX_DIGITS))).alias(
            "item"
        )
        with scratch_tables(df.sparkSession) as store:
            stored_df = store(
                df.select(
                    "doc_id",
                    item_col,
                    F.struct("fingerprint", *passthrough_cols).alias("carried"),
                )
            )
            items_df = store(stored_df.select("item").distinct()).withColumn(
                "buckets", self.keys(F.hex("item"))
            )
            clusters_df = Linker(
                partial(_make_radius_predicate, self.radius), self.tile_size
            ).classes(stored_df, items_df)
        return clusters_df.select("doc_id", "carried.*", "class_id", "class_size")


def cluster_by_fingerprint(
    docs_df: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Cluster (doc_id, text) rows by `simhash`, returning doc_id, fingerprint, class_id and class_size for each."""
    return tables.classes(
        docs_df.select(
            "doc_id", simhash(docs_df.sparkSession, "text").alias("fingerprint")
        )
    )


def _compute_simhashes(texts: list[str]) -> Columns:
    words = TokenizedTexts(texts)
    term_indices, counts = count_by_group(words.owners, words.hashes)
    lengths = np.minimum(
        words.ends[term_indices] - words.starts[term_indices], _MAX_WEIGHTED_LENGTH
    )
    # Round to integer weights so that sums are exact and order-independent.
    weights = np.rint(4 * (1 + np.log(counts))) * lengths**2
    hashes = np.stack(
        [words.hashes[term_indices], mix64(words.hashes[term_indices])], axis=1
    ).astype(">u8")
    bin_offsets = words.owners[term_indices] * 256
    histograms = (
        np.bincount(bin_offsets + byte, weights, len(texts) * 256)
        for byte in hashes.view(np.uint8).T
    )
    bit_sums = np.hstack(
        [histogram.reshape(-1, 256) @ _BIT_SIGNS for histogram in histograms]
    )
    return ([row.tobytes().hex() for row in np.packbits(bit_sums > 0, axis=1)],)


def _make_radius_predicate(radius: int, tile: pa.Table) -> LinkPredicate:
    fingerprints = np.frombuffer(b"".join(tile["item"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    return (
        lambda index, candidates: np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[index]
        ).sum(axis=1)
        <= radius
    )
