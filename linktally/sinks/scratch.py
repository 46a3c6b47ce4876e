"""Checkpoint, materialize or cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linktally.sinks.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Used for Parquet tables whose size grows with the input.
HIGH_COMPRESSION_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. If unset, only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="linktally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage and avoid recomputation on reuse."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Like `checkpoint_dataframe`, but write Parquet, for large results that benefit from column pruning."""
    return materialize_to_parquet(
        rows, new_scratch_path(rows.sparkSession, "intermediate")
    )


@contextmanager
def materialized_for_a_while(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialized`, but delete the table when the context exits."""
    scratch = Folder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    with scratch.draft() as temp_dir:
        yield materialize_to_parquet(rows, scratch.path(f"{temp_dir}/rows"))


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back."""
    rows.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
