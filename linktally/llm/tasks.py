"""Helpers for running NumPy code on Arrow batches inside Spark tasks.

Functions passed to these helpers yield tuples of columns (lists, NumPy arrays or Arrow arrays) in output schema
order. Unsigned 64-bit hashes are reinterpreted bit for bit as BIGINT.
"""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktally.llm.arrays import chunk_slices
from linktally.sinks.filesystem import Folder
from linktally.sinks.scratch import get_shared_folder

Columns = Sequence[Sequence | np.ndarray | pa.Array]
TextSlices = Iterator[tuple[pa.RecordBatch, list[str]]]

# Process texts in slices of about this size so that the derived arrays stay in the CPU cache.
_SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 64
# Minimum group size, in bytes, that triggers a memory release. Smaller groups free too little to be worth it.
_PACKAGE_DIR = 1 << 20

_PACKAGE = Path(__file__).parent.parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> TextSlices:
    """Yield small batch slices with their decoded `text` values. Nulls become empty and invalid UTF-8 is replaced."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in chunk_slices(
            sizes.astype(np.int64) + _BYTES_PER_ROW, _SLICE_BYTES
        ):
            rows = batch[chunk]
            encoded = rows["text"].cast(pa.binary()).to_pylist()
            yield rows, [
                text.decode(errors="replace") if text else "" for text in encoded
            ]


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each partition's iterator of Arrow batches."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(function(batches), arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, function: Callable[[TextSlices], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `function` to the output of `iter_text_slices` for each partition."""
    return map_batches(
        rows, lambda batches: function(iter_text_slices(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by `key` and apply `function` to each group as one Arrow table. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: _apply_group_function(function, arrow_schema, group), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `key` and apply `function` to each pair of groups."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: _apply_group_function(
            function, arrow_schema, left_group, right_group
        ),
        schema,
    )


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[list[str]], Columns],
    schema: str,
    text: Column | str,
) -> Column:
    """Compute a struct column with an Arrow UDF. `function` takes a slice of texts and returns one row per text."""
    arrow_schema = _prepare_arrow_task(spark, schema)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = (
            function(text_slice)
            for _, text_slice in iter_text_slices([pa.record_batch({"text": texts})])
        )
        return _to_arrow_table(results, arrow_schema).to_struct_array().combine_chunks()

    return F.arrow_udf(evaluate, schema)(text)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), _to_signed(values))


def _apply_group_function(
    function: Callable[..., Iterable[Columns]], schema: pa.Schema, *groups: pa.Table
) -> pa.Table:
    result = _to_arrow_table(function(*groups), schema)
    if sum(group.get_total_buffer_size() for group in groups) >= _PACKAGE_DIR:
        _release_unused_memory()
    return result


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at their peak usage.

    Both Arrow's memory pool and glibc's allocator, which NumPy and the tokenizer use, retain freed memory.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := _get_malloc_trim():
        malloc_trim(ctypes.c_size_t(0))


@cache
def _get_malloc_trim() -> Callable[[ctypes.c_size_t], int] | None:
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, unless it was already submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_shared_folder(spark))
    archive_name = f"{folder.new_name(_PACKAGE.name)}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(archive_name))
    _contexts_with_package.add(spark.sparkContext)


def _to_signed(
    column: Sequence | np.ndarray | pa.Array,
) -> Sequence | np.ndarray | pa.Array:
    return (
        column.view(np.int64)
        if isinstance(column, np.ndarray) and column.dtype == np.uint64
        else column
    )


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        if len(columns[0]):
            yield pa.record_batch(
                [_to_signed(column) for column in columns], schema=schema
            )


def _to_arrow_table(results: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(_to_record_batches(results, schema), schema)
