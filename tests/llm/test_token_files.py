import struct
import zlib

import pyarrow.parquet as pq
import pytest

from caseload.llm import shards
from caseload.llm.token_files import (
    TokenFileLayout,
    read_tokens,
    with_checksums,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    make_text(30_000, 0),
    *(make_text(40, seed) for seed in range(200)),
]
ROWS = [(7 * n - 100, text) for n, text in enumerate(TEXTS)]
SMALL_FILE_OPTIONS = {
    "row_group_tokens": 2000,
    "row_groups_per_file": 3,
    "page_bytes": 512,
}


def expected_rows(rows: list[tuple]) -> list[tuple]:
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = [*token_ids(text), 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


@pytest.mark.parametrize(
    ("encoding", "written_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_across_multiple_files(
    spark, tmp_path, monkeypatch, encoding, written_as
):
    monkeypatch.setattr(shards, "SMALLEST_SHARD_BYTES", 60_000)
    layout = TokenFileLayout(encoding=encoding, **SMALL_FILE_OPTIONS)
    write_tokens(
        make_documents_df(spark, ROWS[::-1]), str(tmp_path), end_id=2, layout=layout
    )
    assert read_tokens(spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == expected_rows(ROWS)

    files = [pq.ParquetFile(path) for path in sorted((tmp_path / "data").iterdir())]
    stored_ids = [
        n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert len(files) > 5 and stored_ids == [doc_id for doc_id, _ in ROWS]
    for file in files:
        assert file.num_row_groups <= 3
        for i in range(file.num_row_groups):
            row_group = file.metadata.row_group(i)
            id_column = row_group.column(0)
            token_column = row_group.column(3)
            assert token_column.num_values <= 2000 or row_group.num_rows == 1
            assert written_as in token_column.encodings
            assert id_column.has_column_index and token_column.has_offset_index


def test_duplicate_ids_metadata_and_checksums(spark, tmp_path, as_if_huge):
    rows = [(2, "b"), (2, "a"), (2, "a"), (1, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "lost")]), "offset", "file", "shard"
    )
    write_tokens(docs_df, str(tmp_path), end_id=2, metadata=["offset", "file"])
    tokens_df = read_tokens(spark, str(tmp_path))
    assert {tuple(row.metadata) for row in tokens_df.collect()} == {("extra", "extra")}
    assert with_checksums(tokens_df).orderBy("start").collect() == [
        (*index_fields, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *index_fields, ids in expected_rows(rows)
    ]


def test_reads_use_predicate_pushdown_and_column_pruning(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    write_tokens(
        make_documents_df(spark, ROWS),
        str(tmp_path),
        end_id=2,
        layout=TokenFileLayout(page_bytes=512),
    )
    filtered_df = read_tokens(spark, str(tmp_path)).where("doc_id = 600")
    assert filtered_df.collect() == [
        row for row in expected_rows(ROWS) if row[0] == 600
    ]
    assert "EqualTo(doc_id,600)" in get_executed_plan(filtered_df)
    assert "token_ids" not in get_executed_plan(filtered_df.select("start", "n_tokens"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_tokens(make_documents_df(spark, []), str(tmp_path), end_id=2).isEmpty()
    assert with_checksums(read_tokens(spark, str(tmp_path))).collect() == []
