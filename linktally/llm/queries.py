"""Named queries that run the text operators on a corpus directory. See `linktally.llm.corpus` for its tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.llm.corpus import Corpus, is_held_out
from linktally.llm.decontamination import find_contamination
from linktally.llm.language_id import LanguageModel, identify_languages
from linktally.llm.near_duplicates import cluster_near_duplicates
from linktally.llm.packing import (
    tokenize_and_split,
    default_tokenizer_path,
    pack_pieces,
)
from linktally.llm.quality import score_quality
from linktally.llm.toxicity import score_toxicity
from linktally.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from linktally.llm.warc_captures import (
    METADATA,
    archive_pages,
    assemble_captures,
    extract_page_id,
    payload_digest,
)
from linktally.llm.warc_files import read_records
from linktally.sinks.scratch import new_scratch_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster exact and near duplicates. One row per document: doc_id, class_id (cluster's min doc_id), class_size."""
    return cluster_near_duplicates(Corpus(spark, corpus_dir).table("documents"))


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens. See `packing_plan` for the output schema."""
    return packing_plan(Corpus(spark, corpus_dir).table("documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return one row per document piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    pieces = tokenize_and_split(docs, default_tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score toxicity. One row per document: doc_id, held_out, score and predicted (1 if score >= 0.7)."""
    corpus = Corpus(spark, corpus_dir)
    docs = corpus.table("documents")
    return score_toxicity(docs, corpus.toxicity_model(docs)).select(
        "doc_id", is_held_out(), "score", "predicted"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score quality with a model of trusted text. One row per document: doc_id, lang, perplexity, threshold, keep."""
    corpus = Corpus(spark, corpus_dir)
    return score_quality(corpus.table("documents"), corpus.trusted_ids())


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify languages. One row per document: doc_id, held_out (excluded from training), lang_pred and score."""
    docs = Corpus(spark, corpus_dir).table("documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def web_archive(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read the files back and list their contents.

    One row per page: page_id, payload_bytes, payload_digest, record_type (response or revisit) and refers_to
    (the original's page_id, for revisits only).
    """
    archive_dir = archive_dir or new_scratch_path(spark, "warc")
    archive_pages(Corpus(spark, corpus_dir).table("pages"), archive_dir)
    records = read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
        F.when(F.col("record_type") == METADATA, F.col("payload")).alias("payload"),
    )
    captures = assemble_captures(records).withColumn(
        "page_id", extract_page_id(F.get("metadata", 0))
    )
    summary = captures.withColumn("stored", F.coalesce("original", "response")).select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "response.record_type",
        "original.record_id",
    )
    page_lookup = captures.select(
        F.col("capture_id").alias("record_id"), F.col("page_id").alias("refers_to")
    )
    revisits = summary.join(page_lookup, "record_id")
    return (
        summary.filter(F.col("record_id").isNull())
        .unionByName(revisits, allowMissingColumns=True)
        .drop("record_id")
    )


def url_verdicts(
    spark: SparkSession,
    corpus_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Apply URL allow and block rules. One row per page: page_id, host, path, rule (null if none matches), verdict."""
    return apply_url_rules(
        Corpus(spark, corpus_dir).table("pages"),
        spark.createDataFrame(list(rules), RULE_SCHEMA),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect benchmark contamination. One row per document: doc_id, contaminated, item_ids and overlap."""
    corpus = Corpus(spark, corpus_dir)
    return find_contamination(corpus.table("documents"), corpus.table("benchmark"))
