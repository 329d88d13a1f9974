"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import make_df

FOOTER = "\n".join(generate_text(50 + line, 6) for line in range(3))
QUESTION = generate_text(60, 20)


def write_input_table(spark, data_dir, documents_df):
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df(spark, [(1, QUESTION)], item_id="bigint", text="string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    texts = {
        0: f"too short\n{FOOTER}",
        1: f"{generate_text(1, 60)}\n{FOOTER}",
        2: f"{generate_text(2, 60)}\n{FOOTER}",
        3: f"{generate_text(1, 60)}\n{FOOTER}",
        4: generate_text(2, 60).upper(),
        5: f"{generate_text(5, 60)} {QUESTION}",
        6: "again and " * 50,
    }
    rows = [(doc_id, text, "en", len(text)) for doc_id, text in texts.items()]
    df = make_df(
        spark, rows, doc_id="bigint", text="string", lang="string", n_chars="bigint"
    )
    data_dir = write_input_table(spark, tmp_path, df)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = spark.createDataFrame(stage(spark, df, data_dir).toArrow())
        ids_by_stage.append(sorted(row.doc_id for row in df.collect()))
    assert ids_by_stage == [[1, 2, 3, 4, 5], [1, 2, 4, 5], [1, 2, 5], [1, 2]]
    assert sorted(df.collect()) == [
        rows[1],
        (2, generate_text(2, 60), "en", len(generate_text(2, 60))),
    ]


@pytest.mark.parametrize(
    ("rows", "ids"), [([], []), (edge_case_documents(), [None, -7, 6, 2**62])]
)
def test_handles_edge_cases_and_empty_input_end_to_end(spark, tmp_path, rows, ids):
    chunks_df = corpus_pipeline.run(
        spark, write_input_table(spark, tmp_path, documents(spark, rows))
    )
    assert [
        row.doc_id for row in chunks_df.filter("start = 0").orderBy("doc_id").collect()
    ] == ids
