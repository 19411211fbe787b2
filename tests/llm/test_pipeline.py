"""Tests for the pipeline stages, on a synthetic corpus that triggers every filter."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from caseload.llm.tables import SCHEMAS, read_corpus_table
from caseload.storage import materialize
from tests.llm.corpus import make_text, token_ids, with_conflicting_columns, words
from tests.support import make_df

FOOTER = "All rights reserved."
CLEAN_DOCS = {n: make_text(60, n) for n in range(40)} | {40: make_text(50_000, 40)}
LOW_QUALITY_DOCS = {n: " | ".join(words(60, n)) for n in range(50, 62)}
DUPLICATE_DOCS = {70: CLEAN_DOCS[3], 71: CLEAN_DOCS[4].replace(" ", "  ")}
CONTAMINATED_DOCS = {
    80: f"{make_text(30, 80)} {make_text(12, 999)} {make_text(30, 81)}"
}


def write_corpus(spark, output_dir, **tables: list) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = {
        n: f"{text}\n{FOOTER}"
        for n, text in (
            CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
        ).items()
    }
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(n, text, "en", "site", len(text)) for n, text in texts.items()],
        labels=[(n, int(n in CLEAN_DOCS)) for n in (*range(30), *range(50, 60))],
        benchmark=[(1, make_text(12, 999))],
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    docs_df = with_conflicting_columns(
        docs_df, "score", "n_lines", "others", "row", "component_id", "n_hit"
    )
    expected_dtypes, remaining = (
        docs_df.dtypes,
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS,
    )
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES,
        (LOW_QUALITY_DOCS, {}, DUPLICATE_DOCS, CONTAMINATED_DOCS),
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        remaining = {n: text for n, text in remaining.items() if n not in removed}
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining)
    assert dict(docs_df.select("doc_id", "text").collect()) == CLEAN_DOCS
    assert docs_df.where(length("text") != col("n_chars")).isEmpty()


def test_run_packs_exactly_the_clean_texts(spark, corpus_dir):
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.token_ids)
    assert tokens_by_doc == {n: [*token_ids(text), 1] for n, text in CLEAN_DOCS.items()}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [None, 1, 2, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("simhash_near_dedup", [1, 3]),
        ("benchmark_decontamination", [1, 2, 3, 3]),
        ("best_fit_packing", [1, 2, 3, 3]),
    ],
)
def test_stage_handles_nulls_empty_texts_and_duplicate_rows(
    spark, tmp_path, stage, kept
):
    rows = [
        {},
        {"doc_id": 1},
        {"doc_id": 2, "text": ""},
        *[{"doc_id": 3, "text": "twice"}] * 2,
    ]
    docs_df = make_df(spark, SCHEMAS["documents"], rows)
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_corpus(spark, tmp_path)
    )
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == kept


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
