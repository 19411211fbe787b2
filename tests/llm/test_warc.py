"""Tests for reading and writing WARC files. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from caseload import storage
from caseload.llm import shards
from caseload.llm.warc import read_warc, write_warc
from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import Stop, to_multiset, make_df, inject_failure

SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (-4, None, "<p>same</p>"),
    (2, "http://b.example/é", None),
    (3, "http://b.example/x y\r\nWARC-Type: forged", ""),
    (5, "", "Ünï\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00🙂"),
    (6, "http://c.example/", make_text(400_000, 1)),
]
MANY_PAGES = [(n, f"http://d.example/{n}", make_text(200, n % 250)) for n in range(300)]


def expected_rows(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        record = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        rows.append(metadata + record)
    return rows


def read_rows(spark, folder) -> list[tuple]:
    return to_multiset(read_warc(spark, str(folder)).drop("url", "file"))


def read_file_contents(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in (folder / "data").iterdir()}


def test_edge_case_pages_round_trip(spark, tmp_path):
    folder = tmp_path / "with space"
    pages_df = make_df(
        spark,
        SCHEMA,
        [*EDGE_CASE_PAGES, *EDGE_CASE_PAGES[:2], (None, "http://e.example/", "lost")],
    )
    write_warc(
        with_conflicting_columns(pages_df, "identity", "response", "shard", "bytes"),
        str(folder),
    )
    assert read_rows(spark, folder) == to_multiset(expected_rows(EDGE_CASE_PAGES))
    urls = dict(
        read_warc(spark, str(folder), payloads=False).select("page_id", "url").collect()
    )
    assert (urls[-4], urls[5], urls[2]) == (None, None, "http://b.example/é")
    assert urls[3] == "http://b.example/x%20y%0D%0AWARC-Type:%20forged"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, as_if_huge
):
    write_warc(
        make_df(spark, SCHEMA, EDGE_CASE_PAGES[:5]), str(tmp_path), min_revisit_bytes=1
    )
    assert read_rows(spark, tmp_path) == to_multiset(
        expected_rows(EDGE_CASE_PAGES[:5], 1)
    )


def test_files_are_sorted_rolled_by_size_and_deterministic(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "SMALLEST_SHARD_BYTES", 100_000)
    for name, pages, num_partitions in (
        ("one", MANY_PAGES, 1),
        ("other", MANY_PAGES[::-1], 7),
    ):
        pages_df = make_df(spark, SCHEMA, pages).repartition(num_partitions)
        manifest_df = write_warc(pages_df, str(tmp_path / name), max_file_bytes=30_000)
    files = read_file_contents(tmp_path / "one")
    entries = manifest_df.orderBy("file").collect()

    assert files == read_file_contents(tmp_path / "other")
    assert len({name.split("-")[0] for name in files}) == 4 < len(files)
    assert {e.file: (e.bytes, e.sha256) for e in entries} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert 28_000 < max(entry.bytes for entry in entries) <= 30_000
    assert [n for e in entries for n in range(e.first_page_id, e.last_page_id + 1)] == [
        *range(300)
    ]
    assert read_rows(spark, tmp_path / "one") == to_multiset(expected_rows(MANY_PAGES))


def test_records_are_gzip_members_and_revisit_references_response(spark, tmp_path):
    write_warc(make_df(spark, SCHEMA, EDGE_CASE_PAGES[:2]), str(tmp_path))
    (data,), records = read_file_contents(tmp_path).values(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        records.append(dict(line.split(": ", 1) for line in lines))
        assert (
            version == "WARC/1.1"
            and len(block) == int(records[-1]["Content-Length"]) + 4
        )
        data = decompressor.unused_data
    assert [record["WARC-Type"] for record in records] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    assert records[1]["WARC-Refers-To"] == records[2]["WARC-Record-ID"]
    assert records[1]["WARC-Refers-To-Target-URI"] == "http://a.example/9"


def test_interrupted_write_commits_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    pages_df = make_df(spark, SCHEMA, EDGE_CASE_PAGES[:3])
    inject_failure(monkeypatch, storage, "rename")
    with pytest.raises(Stop):
        write_warc(pages_df, str(tmp_path), max_file_bytes=1)
    assert not (tmp_path / "manifest").exists()
    write_warc(pages_df, str(tmp_path))
    assert read_rows(spark, tmp_path) == to_multiset(expected_rows(EDGE_CASE_PAGES[:3]))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_rename_is_idempotent(tmp_path):
    (tmp_path / "a").write_text("content")
    for _ in range(2):
        shards._rename_idempotent(f"file:{tmp_path}/a", f"file:{tmp_path}/b")
    assert (tmp_path / "b").read_text() == "content"
    with pytest.raises(FileNotFoundError):
        shards._rename_idempotent(f"file:{tmp_path}/a", f"file:{tmp_path}/c")


def test_corrupt_record_fails_digest_check(spark, tmp_path):
    write_warc(make_df(spark, SCHEMA, EDGE_CASE_PAGES[:1]), str(tmp_path))
    (file,) = (tmp_path / "data").iterdir()
    # Simulate payload corruption.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"same", b"sane"))
    )
    with pytest.raises(PythonException, match="fails its block digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_data_files(spark, tmp_path):
    assert write_warc(make_df(spark, SCHEMA, []), str(tmp_path)).isEmpty()
    assert not read_file_contents(tmp_path) and not read_rows(spark, tmp_path)
