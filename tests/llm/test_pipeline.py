"""End-to-end pipeline tests on a synthetic corpus seeded with documents that each filter should remove."""

import corpus_pipeline
from tests.llm.support import ZipfTextGenerator, create_df, add_conflicting_columns
from tests.support import rows

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def test_each_stage_removes_target_documents_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    generator = ZipfTextGenerator(26, "ka lo mi nu pe")
    clean = [*generator.texts(399, 150, 250), generator.text(50_000)]
    benchmark_texts = generator.texts(5, 30, 40)
    injected = {
        "toxicity": [f"{text} grubnax snorvel quagdor" for text in generator.texts(60)],
        "quality": [
            *(text.replace(" ", "!! ") for text in generator.texts(20)),
            "",
            None,
        ],
        "near_duplicates": [*clean[:10], *(f"{text} ka" for text in clean[5:15])],
        "decontamination": [
            f"{generator.text(100)} {item} {generator.text(100)}"
            for item in benchmark_texts
        ],
    }
    ids = {
        name: set(range(1_000 * n, 1_000 * n + len(texts)))
        for n, (name, texts) in enumerate(injected.items(), 1)
    }
    texts = [
        *enumerate(clean),
        (0, clean[0]),
        *(row for name in ids for row in zip(sorted(ids[name]), injected[name])),
    ]
    labels = [
        *((doc_id, 1, 0) for doc_id in range(300)),
        *((doc_id, None, 1) for doc_id in range(1_000, 1_045)),
    ]
    documents = add_conflicting_columns(
        create_df(spark, [(*row, "xx", None) for row in texts], DOCUMENT_SCHEMA)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    create_df(spark, enumerate(benchmark_texts), BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    stage_inputs = []

    def spy_on_stage(stage):
        def run(spark, docs, sf_dir):
            assert docs.dtypes == documents.dtypes
            stage_inputs.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))

    for name, before, after in zip(injected, stage_inputs, stage_inputs[1:]):
        assert set(before) & ids[name] and not set(after) & ids[name]
        assert len(set(before) - set(after) - ids[name]) <= (
            8 if name == "quality" else 0
        )
    assert [
        doc_id for (doc_id,) in rows(packed.filter("piece = 0"), "doc_id")
    ] == sorted(set(stage_inputs[-1]))


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
