"""Test that each pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from groveworks.llm.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    requires_vocabularies,
    make_edge_case_rows,
    generate_text,
)

FOOTER = "\n".join(generate_text(seed, 8) for seed in (21, 22, 23))
BENCHMARK_ITEM = generate_text(30, 25)

# Synthetic documents covering each reason a document can be modified or dropped.
TEXTS = {
    1: f"{generate_text(1, 100)}\n{FOOTER}",
    2: f"{generate_text(2, 100)}\n{FOOTER}",
    3: f"{generate_text(1, 100)}\n{FOOTER}",
    4: generate_text(4, 300),
    5: f"{generate_text(4, 300)} encore",
    6: f"{generate_text(6, 100)} {BENCHMARK_ITEM}",
    7: generate_text(7, 100).upper(),
    8: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "xx", None, len(text or ""))
            for doc_id, text in TEXTS.items()
        ],
        "benchmark": [(0, BENCHMARK_ITEM)],
        "labels": [(1, 1, 0), (7, 0, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@requires_vocabularies
def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, folder, output, monkeypatch
):
    packed_df = corpus_pipeline.run(spark, folder, output)
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        sorted({row.doc_id for row in stage_df.collect()}) for stage_df in stage_dfs
    ]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 6],
        [1, 2, 4],
        [1, 2, 4],
    ]
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage_df.schema == source_df.schema for stage_df in stage_dfs[:-1])
    expected_texts = {1: TEXTS[1], 2: generate_text(2, 100), 4: TEXTS[4]}
    assert_rows_equal(
        stage_dfs[3],
        [
            (doc_id, text, "xx", None, len(text))
            for doc_id, text in expected_texts.items()
        ],
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows_equal(corpus_pipeline.run(spark, folder, output), packed_df)


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 7),
        ("line_dedup", 13),
        ("jaccard_join", 12),
        ("decontamination", 13),
    ],
)
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, folder, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, make_edge_case_rows())
    result_df = stage(spark, docs_df, folder)
    assert result_df.columns == docs_df.columns
    rows = result_df.collect()
    assert len(rows) == n_kept and set(rows) <= set(docs_df.collect())
    assert stage(spark, docs_df.limit(0), folder).collect() == []
