"""Toxicity scoring with positive-unlabelled (PU) learning. No labelled non-toxic examples are required.

The features ("cues") are words and word prefixes, which act as stems. Spark selects the features that are significantly
more frequent in confirmed toxic texts than in unlabelled ones; a small model over those is then fitted on all texts.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.llm.arrays import KeyIndex, count_by_group, run_indices
from linktally.llm.positive_unlabelled import (
    Examples,
    RiskTerms,
    SparseRows,
    minimise_risk,
    sigmoid,
)
from linktally.llm.shards import coalesce_batches
from linktally.llm.tables import scratch_tables, text_digest
from linktally.llm.tasks import (
    Columns,
    TextSlices,
    build_list_array,
    map_batches,
    map_texts,
    apply_text_udf,
)
from linktally.llm.words import TokenizedTexts
from linktally.operators.counts import count_by, sums

TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 8)
# Minimum G statistic (log-likelihood ratio) for selecting a feature; corresponds to a p-value of about 0.0005.
_MIN_LLR_SCORE = 12.0
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options. The model uses at most `max_cues` features and is always trained on all texts.

    Up to `max_positives` and `max_unlabelled` distinct density vectors are collected to the driver, saving a Spark job
    per optimisation step. Larger datasets stay on the executors. Both paths give the same model up to rounding.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 40_000
    max_cues: int = 4_096


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over per-text feature densities."""

    cues: KeyIndex
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        positive_df: DataFrame,
        unlabelled_df: DataFrame,
        prior: float,
        options: ToxicityOptions = ToxicityOptions(),
    ) -> "ToxicityModel":
        """Train on the `text` column of both DataFrames; `prior` is the fraction of unlabelled texts that are toxic.

        Texts are deduplicated and null is treated as empty. If either input is empty, the model always returns the prior.
        """
        if not 0 < prior < 1:
            raise ValueError(f"the prior must lie between 0 and 1, not at {prior}")
        positives = _deduplicate_texts(positive_df).withColumn(
            "is_positive", F.lit(True)
        )
        unlabelled = _deduplicate_texts(unlabelled_df).withColumn(
            "is_positive", F.lit(False)
        )
        with scratch_tables(positive_df.sparkSession) as materialize:
            examples = materialize(positives.union(unlabelled))
            class_counts = dict(count_by(examples, "is_positive").collect())
            if len(class_counts) < 2:
                return cls(
                    KeyIndex(np.zeros(0, np.uint64)),
                    np.zeros(0),
                    float(np.log(prior / (1 - prior))),
                )
            features = _select_features(
                materialize(_count_features(examples)), prior, options.max_cues
            )
            with _distributed_risk_terms(
                materialize(_build_density_rows(examples, features, class_counts)),
                len(features),
                options,
            ) as risk_terms:
                return cls(features, *minimise_risk(risk_terms, len(features), prior))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null, empty and featureless texts score lowest."""

        def score_batch(texts: list[str]) -> Columns:
            return (
                sigmoid(
                    _compute_feature_densities(texts, self.cues).times(self.weights)
                    + self.bias
                ),
            )

        return apply_text_udf(spark, score_batch, "score DOUBLE", text)["score"]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return doc_id, score and predicted (1 if score >= threshold) per row of `docs` (doc_id, text), keeping duplicates."""
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below the threshold. Rows are scored independently, so no shuffle is needed."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    return (
        df.select("text")
        .groupBy(text_digest())
        .agg(F.first("text").alias("text"))
        .select("text")
    )


def _extract_feature_occurrences(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature hash and word count for each feature of each distinct word in a text."""
    first_indices, counts = count_by_group(words.owners, words.hashes)
    starts = words.starts[first_indices]
    lengths = words.ends[first_indices] - words.starts[first_indices]
    index_chunks = [np.arange(len(first_indices))]
    feature_chunks = [words.hashes[first_indices]]
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        index_chunks.append(long_enough)
        feature_chunks.append(
            words.hash_spans(starts[long_enough] - 1, starts[long_enough] + length)
        )
    term_indices = np.concatenate(index_chunks)
    return (
        words.owners[first_indices][term_indices],
        np.concatenate(feature_chunks),
        counts[term_indices],
    )


def _compute_feature_densities(texts: list[str], features: KeyIndex) -> SparseRows:
    """Compute log-scaled feature counts per 300 words. Lengths are smoothed by 100 words to damp short texts."""
    words = TokenizedTexts(texts)
    text_indices, feature_hashes, counts = _extract_feature_occurrences(words)
    columns = features.find(feature_hashes)
    matched = np.flatnonzero(columns >= 0)
    flat_indices, inverse = np.unique(
        text_indices[matched] * len(features) + columns[matched], return_inverse=True
    )
    rows, columns = np.divmod(flat_indices, len(features))
    values = (
        np.bincount(inverse, 1 + np.log(counts[matched]))
        * 300
        / (words.counts[rows] + 100)
    )
    return SparseRows(rows, columns, values, (len(texts), len(features)))


def _count_features(examples: DataFrame) -> DataFrame:
    """Count each feature's total occurrences, its occurrences in positives, and the positive texts containing it."""

    def iter_occurrences(slices: TextSlices) -> Iterator[Columns]:
        for batch, texts in slices:
            text_indices, features, _ = _extract_feature_occurrences(
                TokenizedTexts(texts)
            )
            is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            is_first = np.zeros(len(features), bool)
            is_first[count_by_group(text_indices, features)[0]] = True
            yield features, is_positive, is_positive & is_first

    def count_occurrences(slices: TextSlices) -> Iterator[Columns]:
        for features, *masks in coalesce_batches(iter_occurrences(slices)):
            distinct, counts = np.unique(features, return_counts=True)
            subset_indices = (
                np.searchsorted(distinct, np.sort(features[mask])) for mask in masks
            )
            yield distinct, counts, *(
                np.bincount(indices, minlength=len(distinct))
                for indices in subset_indices
            )

    schema = "cue BIGINT, sightings BIGINT, in_positives BIGINT, positive_texts BIGINT"
    return (
        map_texts(examples, count_occurrences, schema)
        .groupBy("cue")
        .agg(*sums("sightings", "in_positives", "positive_texts"))
    )


def _select_features(counts: DataFrame, prior: float, limit: int) -> KeyIndex:
    """Select the features most associated with the positives by likelihood-ratio test; each must be in at least two.

    A stem is counted once per distinct word form in a text, so it can be significant even when each form is rare.
    In a large sample even a slightly overrepresented common word is significant, so a minimum effect size is also
    required: the square root of 1 / prior, where 1 / prior is the lift of a feature that occurs only in toxic texts.
    """
    total_count = F.col("sightings")
    positive_count = F.col("in_positives")
    (positive_fraction,) = counts.agg(
        F.zeroifnull(F.sum(positive_count) / F.sum(total_count))
    ).first()

    def llr_term(observed: Column, fraction: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(F.try_divide(observed, total_count * fraction)),
        ).otherwise(0)

    llr_score = llr_term(positive_count, positive_fraction) + llr_term(
        total_count - positive_count, 1 - positive_fraction
    )
    has_min_lift = (
        positive_count * (1 - positive_fraction) * prior**0.5
        > (total_count - positive_count) * positive_fraction
    )
    candidates = counts.filter((F.col("positive_texts") > 1) & has_min_lift)
    significant = candidates.filter(llr_score >= _MIN_LLR_SCORE).orderBy(
        llr_score.desc(), "cue"
    )
    return KeyIndex(np.array([row.cue for row in significant.take(limit)], np.int64))


def _build_density_rows(
    examples: DataFrame, features: KeyIndex, class_counts: dict[bool, int]
) -> DataFrame:
    """Return each class's distinct sparse density vectors (columns, values), weighted by their share of its texts."""

    def vectorise(slices: TextSlices) -> Iterator[Columns]:
        for batch, texts in slices:
            matrix = _compute_feature_densities(texts, features)
            offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
            columns = matrix.columns.astype(np.int32)
            values = matrix.values.astype(np.float32)
            yield batch["is_positive"], build_list_array(
                columns, offsets
            ), build_list_array(values, offsets)

    densities = map_texts(
        examples,
        vectorise,
        "is_positive BOOLEAN, columns ARRAY<INT>, values ARRAY<FLOAT>",
    )
    share = F.count("*") / F.when(F.col("is_positive"), class_counts[True]).otherwise(
        class_counts[False]
    )
    return densities.groupBy(*densities.columns).agg(share.alias("share"))


def _to_examples(densities: pa.Table | pa.RecordBatch, n_cues: int) -> Examples:
    rows = run_indices(pc.list_value_length(densities["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(densities[name]).to_numpy() for name in ("columns", "values")
    )
    matrix = SparseRows(
        rows, columns.astype(np.int64), values, (len(densities), n_cues)
    )
    return Examples(
        matrix,
        *(
            densities[name].to_numpy(zero_copy_only=False)
            for name in ("is_positive", "share")
        ),
    )


@contextmanager
def _distributed_risk_terms(
    densities: DataFrame, n_cues: int, options: ToxicityOptions
) -> Iterator[RiskTerms]:
    """Yield a function computing risk terms over materialized `_build_density_rows` output, valid within the context."""
    row_counts = dict(count_by(densities, "is_positive").collect())
    if (
        row_counts[True] <= options.max_positives
        and row_counts[False] <= options.max_unlabelled
    ):
        # Sort by row hash so that the order is independent of the partitioning.
        table = (
            densities.withColumn("place", F.xxhash64(*densities.columns))
            .toArrow()
            .sort_by("place")
        )
        yield _to_examples(table, n_cues).risk_terms
        return

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (([pickle.dumps(_to_examples(batch, n_cues))],) for batch in batches)

    n_tasks = -(-sum(row_counts.values()) // _ROWS_PER_TASK)
    serialised = map_batches(densities.repartition(n_tasks), serialise, "part BINARY")
    examples_rdd = serialised.rdd.map(lambda row: pickle.loads(row.part)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield lambda parameters, prior: examples_rdd.map(
            lambda batch: batch.risk_terms(parameters, prior)
        ).treeReduce(np.add)
    finally:
        examples_rdd.unpersist()
