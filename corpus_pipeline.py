"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared folder, so
losing an executor never recomputes an earlier stage. All stages process full texts of any length, accept nulls
in every column and return empty output for empty input. All but the last pass every column through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from linktally.llm.corpus import Corpus
from linktally.llm.decontamination import drop_contaminated
from linktally.llm.near_duplicates import drop_near_duplicates
from linktally.llm.quality import drop_low_quality
from linktally.llm.queries import packing_plan
from linktally.llm.toxicity import drop_toxic
from linktally.sinks.filesystem import Folder
from linktally.sinks.scratch import get_shared_folder, materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus's confirmed toxic documents.

    Classification uses only the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model(docs))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity under a model trained on trusted documents exceeds their language's threshold.

    Null and blank texts are dropped. Documents at the threshold are kept, and duplicate rows get the same result.
    """
    return drop_low_quality(docs, Corpus(spark, sf_dir).trusted_ids())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest doc_id (nulls last) per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all documents that contain a benchmark item, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each text chunk a position in a 2,048-token sequence. A null or empty text counts as one token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, discarding each intermediate table once the next is written."""
    scratch = Folder(spark, get_shared_folder(spark))
    docs = Corpus(spark, sf_dir).table("documents")
    prev_table = None
    for name, stage in STAGES:
        table = scratch.new_name(name)
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), scratch.path(table))
        if prev_table:
            scratch.discard(prev_table)
        prev_table = table
    return docs
