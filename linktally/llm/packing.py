"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.llm.arrays import run_indices, chunk_slices, concat_ranges
from linktally.llm.bin_slack import pack_lengths
from linktally.llm.tables import scratch_tables
from linktally.llm.tasks import Columns, map_batches, map_groups
from linktally.llm.token_ids import ID_TYPE, TokenizerFile
from linktally.sinks.scratch import materialized

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# Large enough that a shard has many pieces of every length, so all but its last few sequences are full.
PIECES_PER_SHARD = 1 << 16

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ENCODE_BATCH_BYTES = 4 << 20


def default_tokenizer_path() -> Path:
    """Return the path of the word-level BPE file in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text), append `end_id`, and split into pieces of `capacity` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids (little-endian uint32).
    A document's last piece may be shorter. Null or empty text yields one piece containing only `end_id`. Duplicate rows
    and null doc_ids are preserved. The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        TokenizerFile(Path(tokenizer_path).read_text("utf-8"))
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return map_batches(
        docs.select("doc_id", text),
        partial(_tokenize_and_split_batches, tokenizer, capacity, end_id),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a sequence_id and an offset in that sequence, replacing any existing columns with those names.

    Packing uses only `length`, which must be between 1 and `capacity`. Pieces are distributed evenly, regardless of
    content, into shards of about `per_shard` rows, and each shard is packed by minimum bin slack. Sequences have no
    gaps. Equal-length pieces are packed in read order. Empty input produces empty output.
    """
    input_df = pieces.drop("sequence_id", "offset")
    with scratch_tables(pieces.sparkSession) as materialize:
        indexed = materialize(
            input_df.select(
                F.struct("*").alias("piece"),
                F.monotonically_increasing_id().alias("number"),
            )
        )
        n_shards = max(-(-indexed.count() // per_shard), 1)
        sharded = indexed.withColumn(
            "shard", F.pmod(F.xxhash64("number"), F.lit(n_shards))
        )
        schema = f"piece STRUCT<{input_df.schema.toNullable().toDDL()}>, sequence_id BIGINT, offset BIGINT"
        packed = map_groups(sharded, "shard", partial(_pack_shard, capacity), schema)
        return materialized(packed.select("piece.*", "sequence_id", "offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, concatenated ids, doc_ids and offsets."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    offsets = F.col("pieces.offset").alias("offsets")
    return grouped.select("sequence_id", ids.alias("ids"), doc_ids, offsets)


def _tokenize_and_split_batches(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = tokenizer.value.encoder
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_indices = run_indices(n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            buffers = [
                None,
                pa.py_buffer((piece_offsets * ID_TYPE.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            piece_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
            yield batch["doc_id"][chunk].take(
                doc_indices
            ), piece_indices, piece_indices * capacity, np.diff(
                piece_offsets
            ), piece_ids


def _pack_shard(capacity: int, shard: pa.Table) -> Iterator[Columns]:
    pieces = shard.sort_by("number")["piece"].combine_chunks()
    bins, offsets = pack_lengths(
        pieces.field("length").to_numpy(zero_copy_only=False), capacity
    )
    yield pieces, (shard["shard"][0].as_py() << 32) + bins, offsets
