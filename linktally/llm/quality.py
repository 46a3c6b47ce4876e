"""Quality filter that rejects documents with unusually high perplexity under a language model of trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.llm.kneser_ney import KneserNey, KneserNeyOptions
from linktally.llm.tables import filter_by_keys, scratch_tables
from linktally.sinks.scratch import materialized

# Buckets per unit of log perplexity. Quantiles are exact over buckets, which bounds the distinct values a task counts.
GRID_STEPS = 1_000


@dataclass(frozen=True)
class QualityOptions:
    """Options for the per-language perplexity threshold: the higher of the corpus and trusted-text quantiles.

    The corpus quantile caps the fraction of a language that is dropped. The trusted quantile avoids over-filtering a
    clean corpus. It is computed on a holdout set of one in `held_back_one_in` trusted texts, excluded from training.
    """

    corpus_quantile: float = 0.8
    trusted_quantile: float = 0.995
    held_back_one_in: int = 4
    model: KneserNeyOptions = KneserNeyOptions()


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return doc_id, lang, perplexity, the language's threshold and keep for each row of `docs` (doc_id, text, lang).

    The model is trained on documents whose doc_id is in `trusted_ids`, so those seen in training get a low perplexity.
    The threshold is inclusive, so ties are treated alike. Without trusted text, all documents with words are kept.
    Null, empty or blank text has a null perplexity and is rejected. A null lang is treated as a separate language.
    Rows sharing a doc_id are scored as one document but each produce an output row; rows with a null doc_id are keyed
    by their text. Empty input produces empty output.
    """
    return _score_documents(docs, trusted_ids, options).drop("key")


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Drop the rows of `docs` that `score_quality` rejects."""
    rejected_keys = materialized(
        _score_documents(docs, trusted_ids, options)
        .filter(~F.col("keep"))
        .select("key")
    )
    return filter_by_keys(docs, _join_key(), rejected_keys, "anti")


def _score_documents(
    docs: DataFrame, trusted_ids: DataFrame, options: QualityOptions
) -> DataFrame:
    keyed_docs = docs.select("doc_id", "lang", _join_key().alias("key"), "text")
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(options.held_back_one_in)) == 0
    with scratch_tables(docs.sparkSession) as materialize:
        trusted_keys = materialize(trusted_ids.select("doc_id").distinct())
        training_docs = filter_by_keys(
            keyed_docs.filter(~is_holdout), F.col("doc_id"), trusted_keys, "semi"
        )
        perplexities = KneserNey.fit(
            training_docs, options.model, materialize
        ).perplexities(keyed_docs, materialize)
        doc_metadata = keyed_docs.select(
            "doc_id", "lang", "key", is_holdout.alias("is_held_back")
        )
        scored = materialize(doc_metadata.join(perplexities, "key", "left"))

        holdout = filter_by_keys(
            scored.filter("is_held_back"), F.col("doc_id"), trusted_keys, "semi"
        )
        quantiles = _quantiles(scored, options.corpus_quantile).union(
            _quantiles(holdout, options.trusted_quantile)
        )
        thresholds = materialize(
            quantiles.groupBy(F.col("lang").alias("language")).agg(
                F.max("step").alias("highest")
            )
        )
        with_thresholds = scored.join(
            thresholds, F.col("lang").eqNullSafe(F.col("language")), "left"
        )
        threshold = F.exp(F.col("highest") / GRID_STEPS)
        keep = F.coalesce(_perplexity_bucket() <= F.col("highest"), F.lit(False))
        return materialized(
            with_thresholds.select(
                "doc_id",
                "lang",
                "perplexity",
                threshold.alias("threshold"),
                keep.alias("keep"),
                "key",
            )
        )


def _join_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


def _perplexity_bucket() -> Column:
    return F.ceil(F.log("perplexity") * GRID_STEPS)


def _quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the lowest perplexity bucket per lang whose cumulative fraction of scores reaches `quantile`."""
    quantile_bucket = F.expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)"
    ).alias("step")
    return (
        scored.select("lang", _perplexity_bucket().alias("step"))
        .groupBy("lang")
        .agg(quantile_bucket)
    )
