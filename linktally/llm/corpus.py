"""Read a corpus: a folder of Parquet tables containing documents, labels, a benchmark and raw web pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.llm.tables import filter_by_keys
from linktally.llm.toxicity import ToxicityModel


def is_held_out() -> Column:
    """Return whether doc_id is in the classifier test split (one third of documents). False for a null doc_id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    ).alias("held_out")


@dataclass(frozen=True)
class Corpus:
    """The corpus tables at `<folder>/<name>.parquet`. Only the tables a query reads need to exist.

    * documents: doc_id, text, lang, and any additional columns
    * labels, for a subset of documents: doc_id, quality and toxic (each label is 0, 1 or null)
    * benchmark: item_id, text and, optionally, answer
    * pages: page_id, url, html
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def trusted_ids(self) -> DataFrame:
        """Return the doc_id of each document labelled as high quality."""
        return self.table("labels").filter(F.col("quality") == 1).select("doc_id")

    def toxicity_model(self, docs: DataFrame) -> ToxicityModel:
        """Fit a toxicity model on `docs`, excluding held-out documents and their labels.

        Labels of 0 are not used as negative examples. They only affect the prior: the smoothed rate of toxic labels.
        """
        labels_df = self.table("labels").filter(~is_held_out())
        train_df = docs.filter(~is_held_out())
        is_toxic = F.col("toxic") == 1
        n_toxic, n_labels = labels_df.agg(
            F.count_if(is_toxic), F.count("toxic")
        ).first()
        toxic_df = filter_by_keys(
            train_df,
            F.col("doc_id"),
            labels_df.filter(is_toxic).select("doc_id"),
            "semi",
        )
        return ToxicityModel.fit(
            toxic_df, train_df, prior=(n_toxic + 1) / (n_labels + 2)
        )
