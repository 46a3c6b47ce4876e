"""Shuffle billions of small numeric entries, such as n-gram counts, as compressed blocks.

Shuffling a two-number entry as a Spark row takes several times its raw size and requires a sort. Instead, each task
serializes its entries for a shard into a single binary block, and Spark shuffles the blocks.
"""

import io
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from linktally.llm.arrays import find_runs
from linktally.llm.tasks import Columns, map_batches

Entries = Sequence[np.ndarray]

BLOCK_SCHEMA = "shard INT, block BINARY"

# Number of entries a task holds in memory at once, either buffered for partitioning or as the contents of a shard.
ENTRIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shards:
    """A partitioner that routes entries to `count` shards.

    Each task writes to at most `fan_out` destinations; otherwise its blocks would shrink to single entries as the
    data grows. Larger shard counts use a multi-stage shuffle.
    """

    count: int
    fan_out: int = 2048

    @classmethod
    def holding(cls, total: int, per_shard: int) -> "Shards":
        """Create enough shards to hold `total` units at `per_shard` units each."""
        return cls(max(1, -(-total // per_shard)))

    def deal(self, shard_ids: np.ndarray, *columns: np.ndarray) -> Columns:
        """Partition entries into `BLOCK_SCHEMA` rows for the first shuffle stage; `deliver` runs the remaining ones."""
        return _partition_into_blocks(self._strides()[0], shard_ids, columns)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Repartition the blocks from `deal` until each contains only entries for the shard in its `shard` column."""
        for stride in self._strides()[1:]:
            rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
            blocks = map_batches(
                rebalanced, partial(_repartition_blocks, stride), BLOCK_SCHEMA
            )
        return blocks

    def _strides(self) -> list[int]:
        """Return the number of consecutive shards that share a block at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def partition_shards_round_robin(df: DataFrame) -> DataFrame:
    """Assign equal-sized shards to shuffle partitions round-robin, avoiding the skew of hash partitioning."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
    )


def reduce_shards(
    blocks: DataFrame,
    reducer: Callable[[int, Iterator[Entries]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `reducer` with each shard id and an iterator of its unpacked blocks, sorted by the columns in `order`."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["block"].to_pylist())
        )
        for shard_id, group in itertools.groupby(rows, key=lambda row: row[0]):
            yield from reducer(shard_id, (unpack(block) for _, block in group))

    return map_batches(
        partition_shards_round_robin(blocks).sortWithinPartitions("shard", *order),
        reduce_partition,
        schema,
    )


def concat_entries(batches: Iterable[Entries]) -> Entries:
    """Concatenate batches of entries, column by column."""
    return [np.concatenate(column) for column in zip(*batches)]


def coalesce_batches(
    batches: Iterable[Entries], target_size: int = ENTRIES_PER_BATCH
) -> Iterator[Entries]:
    """Merge small batches into batches of about `target_size` entries."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch[0])
        if size >= target_size:
            entries = concat_entries(buffer)
            buffer = []
            size = 0
            yield entries
    if size:
        yield concat_entries(buffer)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns. Each byte plane is compressed separately, so small values take little space.

    Small and large values of a 64-bit column are stored apart; otherwise a few hashes would bloat every byte plane.
    """
    planes = [
        plane
        for column in columns
        for part in _parts(column)
        if len(part)
        for plane in _byte_planes(part)
    ]
    stream = _compressor().compressobj(sum(map(len, planes)))
    chunks = [
        f"{''.join(column.dtype.char for column in columns)}:{len(columns[0])}:".encode()
    ]
    for plane in planes:
        chunks += stream.compress(plane.copy()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(block: bytes) -> Entries:
    """Deserialize a block produced by `pack` into its original columns."""
    type_codes, length_field, compressed = block.split(b":", 2)
    stream = io.BytesIO(_decompressor().decompress(compressed))
    length = int(length_field)

    def read_array(dtype: type, size: int) -> np.ndarray:
        values = np.empty(size, dtype)
        for plane in _byte_planes(values):
            plane[:] = np.frombuffer(stream.read(size), np.uint8)
        return values

    def read_column(dtype: np.dtype) -> np.ndarray:
        if dtype.itemsize < 8:
            return read_array(dtype.type, length)
        is_small = np.unpackbits(
            read_array(np.uint8, -(-length // 8)), count=length
        ).view(bool)
        values = np.empty(length, np.uint64)
        small_idx = np.flatnonzero(is_small)
        large_idx = np.flatnonzero(~is_small)
        values[small_idx], values[large_idx] = read_array(
            np.uint32, len(small_idx)
        ), read_array(np.uint64, len(large_idx))
        return values.view(dtype)

    return [read_column(np.dtype(code)) for code in type_codes.decode()]


def _parts(column: np.ndarray) -> Entries:
    """Split a 64-bit column into a fits-in-32-bits bitmap, small values and large values. Keep narrower ones whole."""
    if column.itemsize < 8:
        return [np.ascontiguousarray(column)]
    bits = column.view(np.uint64)
    is_small = bits < 1 << 32
    return np.packbits(is_small), bits[is_small].astype(np.uint32), bits[~is_small]


def _byte_planes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(len(values), values.itemsize).T


def _partition_into_blocks(
    stride: int, shard_ids: np.ndarray, columns: Entries
) -> Columns:
    group_ids = shard_ids // stride
    # Downcast to the narrowest integer type so that NumPy uses radix sort.
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts, sizes = find_runs(group_ids[order])
    payload = [*columns, shard_ids] if stride > 1 else columns
    blocks = [
        pack(*(column[order[start : start + size]] for column in payload))
        for start, size in zip(starts, sizes)
    ]
    return group_ids[order[starts]].astype(np.int64) * stride, blocks


def _repartition_blocks(
    stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for *columns, shard_ids in coalesce_batches(
        unpack(block) for batch in batches for block in batch["block"].to_pylist()
    ):
        yield _partition_into_blocks(stride, shard_ids, columns)


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
