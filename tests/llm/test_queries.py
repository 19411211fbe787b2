"""Tests that run the queries on the sample tables with production settings."""

import math
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from caseload.expected import build_expected_sql
from caseload.llm import queries
from caseload.llm.__main__ import main
from tests.llm import test_neighbours, test_simhash, test_token_files, test_warc
from tests.llm.corpus import token_ids
from tests.support import assert_same_rows, to_multiset, sample_dir


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return sorted(tuple(row.values()) for row in arrow_table.to_pylist())


@pytest.mark.parametrize(
    "job", [queries.strip_site_boilerplate, queries.report_contamination]
)
def test_query_matches_reference_sql(spark, job):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(build_expected_sql(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, data_dir), expected)


def test_cli_archives_pages(spark, tmp_path):
    expected = test_warc.expected_rows(
        read_sample_rows("pages", "page_id", "url", "html")
    )
    output_args = ["--save", f"{tmp_path}/records", "--target", f"{tmp_path}/archive"]
    main(["archive_pages", "--data", sample_dir("sf0.001"), *output_args])
    actual = spark.read.parquet(f"{tmp_path}/records").collect()
    assert (tmp_path / "archive/data" / actual[0].file).exists()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        row[:5] for row in expected
    )


def test_recall_of_nearest_embeddings(spark):
    vectors = dict(read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1"))
    expected = {
        (row[0], *row[2:])
        for row in test_neighbours.brute_force_neighbours(vectors, 20)
    }
    actual = (
        queries.nearest_embeddings(spark, sample_dir("sf0.1")).drop("rank").collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_quality_accuracy_on_held_out_labels(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scored = queries.score_quality(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98


def test_near_duplicate_groups(spark):
    ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    fingerprints = list(map(test_simhash.simhash, texts))
    labels = test_simhash.reference_component_labels(np.array(fingerprints, np.uint64))
    assert to_multiset(
        queries.group_near_duplicates(spark, sample_dir("sf0.001"))
    ) == to_multiset(
        (doc_id, f"{value:016x}", ids[label])
        for doc_id, value, label in zip(ids, fingerprints, labels)
    )


def test_passage_dedup_removes_fifty_word_repeats_and_preserves_unique_documents(spark):
    def find_docs_repeating_earlier_ngrams(
        texts: dict[int, str], size: int
    ) -> set[int]:
        first_doc_by_ngram, repeating_ids = {}, set()
        for doc_id, words in (
            (doc_id, texts[doc_id].lower().split()) for doc_id in sorted(texts)
        ):
            ngrams = (
                hash(tuple(words[n : n + size])) for n in range(len(words) - size + 1)
            )
            if {first_doc_by_ngram.setdefault(ngram, doc_id) for ngram in ngrams} - {
                doc_id
            }:
                repeating_ids.add(doc_id)
        return repeating_ids

    before = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    deduplicated_df = queries.cut_repeated_passages(spark, sample_dir("sf0.01"))
    after = dict(deduplicated_df.select("doc_id", "text").collect())
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert (
        find_docs_repeating_earlier_ngrams(before, 50)
        <= changed_ids
        <= find_docs_repeating_earlier_ngrams(before, 10)
    )
    assert len(changed_ids) > 50 and not find_docs_repeating_earlier_ngrams(after, 50)


def test_stored_token_ids(spark):
    expected = test_token_files.expected_rows(
        read_sample_rows("documents", "doc_id", "text")
    )
    assert to_multiset(
        queries.store_token_ids(spark, sample_dir("sf0.001"))
    ) == to_multiset(
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    )


def test_packing_uses_near_minimum_sequence_count(spark):
    total_tokens = sum(
        len(token_ids(text)) + 1
        for _, text in read_sample_rows("documents", "doc_id", "text")
    )
    placements = queries.plan_packing(spark, sample_dir("sf0.001")).collect()
    assert sum(row.length for row in placements) == total_tokens
    assert max(row.offset + row.length for row in placements) == 4096
    assert (
        len({row.sequence_id for row in placements})
        <= math.ceil(total_tokens / 4096) + 1
    )
