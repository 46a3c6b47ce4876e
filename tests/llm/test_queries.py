"""Test the named queries on the sample corpus against reference SQL or held-out labels."""

import duckdb
import pytest
from pyspark.sql import functions as F

from linktally.llm import queries, sql
from linktally.llm.corpus import Corpus
from tests.support import rows


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.web_archive, sql.ARCHIVED_PAGES),
    ],
    ids=["url_verdicts", "web_archive"],
)
def test_query_matches_reference_sql(spark, sample_archive, query, statement):
    expected = (
        duckdb.connect()
        .read_parquet(f"{sample_archive}/pages.parquet")
        .query("pages", statement)
    )
    actual = query(spark, sample_archive)
    assert (actual.columns, rows(actual)) == (
        expected.columns,
        sorted(expected.fetchall()),
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_archive):
    documents = Corpus(spark, sample_archive).table("documents")
    predictions = (
        queries.document_languages(spark, sample_archive)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    assert fraction_matching(predictions, "lang_pred = lang") > 0.99


def test_detects_most_held_out_toxic_documents_with_few_positive_labels(
    spark, sample_archive
):
    labels = Corpus(spark, sample_archive).table("labels")
    predictions = (
        queries.toxicity_scores(spark, sample_archive)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert fraction_matching(predictions.filter("toxic = 1"), "predicted = 1") > 0.7
    assert fraction_matching(predictions.filter("toxic = 0"), "predicted = 1") < 0.02
