"""Read and write web pages as WARC 1.1 archives. The same input yields byte-identical files."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from caseload import storage
from caseload.llm import shards
from caseload.llm.batches import (
    Batches,
    to_column_batches,
    group_sorted_batches,
    map_batches,
    split_by_bytes,
)
from caseload.operators.joins import lookup_join

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:invalid"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31
_READ_BATCH_BYTES = 1 << 22

_MANIFEST_SCHEMA = (
    "file string, temporary string, records bigint, bytes bigint, sha256 string,"
    " first_page_id bigint, last_page_id bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string,"
    " refers_to bigint, url string, file string, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when a file's contents do not match its headers or the manifest."""


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    max_file_bytes: int = 1 << 28,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write rows of `page_id`, `url` and `html` in page_id order and return the manifest.

    Each record is a separate gzip member, with headers and digests derived from its content. Files
    roll over before exceeding `max_file_bytes` of compressed data, but always contain at least one
    page. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records. `captured_at` is in UTC.

    Null html is written as an empty payload, and a null or empty url reads back as null. Spaces and
    control characters in a url are percent-encoded. Rows with a null page_id are dropped, rows with
    the same page_id and payload produce one record, and other columns are ignored. Empty input
    produces no WARC files.
    """
    spark = pages.sparkSession
    html = coalesce("html", lit("")).cast("binary").alias("html")
    pages = pages.select(col("page_id").cast("bigint"), "url", html).dropna(
        subset="page_id"
    )

    def write_to_staging(staging: str) -> DataFrame:
        payload_hash = unhex(sha2("html", 256)).alias("identity")
        index_df = pages.select(
            "page_id", "url", payload_hash, length("html").alias("bytes")
        )
        index_df = storage.materialize(index_df, staging)
        # Revisits are narrow marker rows that sort just before their pages, so payloads shuffle once.
        revisits_df = _find_revisits(index_df.where(col("bytes") >= min_revisit_bytes))
        sorted_df = shards.range_partition_and_sort(
            pages.unionByName(revisits_df, allowMissingColumns=True),
            "page_id",
            shards.compute_shard_boundaries(index_df.select("page_id", "bytes")),
            asc_nulls_first("html"),
            desc("url"),
        )
        date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        return map_batches(
            sorted_df,
            partial(_write_files, staging, max_file_bytes, date),
            _MANIFEST_SCHEMA,
        )

    return shards.write_shards(spark, folder, write_to_staging)


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read the committed files into one row per page record, verifying each record's digests.

    `payload_bytes` and `payload_digest` describe the full payload. A revisit has the response's
    page_id in `refers_to` and a null `payload`. If `payloads` is false, that column is omitted.
    """
    files_df = shards.read_manifest(spark, folder).select("file", "records")
    read_files = partial(
        _read_files, storage.qualify_path(spark, f"{folder}/data"), payloads
    )
    records_df = map_batches(
        files_df.repartition(max(files_df.count(), 1)), read_files, _RECORD_SCHEMA
    )
    return records_df if payloads else records_df.drop("payload")


def _find_revisits(index_df: DataFrame) -> DataFrame:
    responses_df = (
        index_df.groupBy("identity")
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        lookup_join(
            index_df.select("page_id", "identity"), responses_df, "identity", "inner"
        )
        .where(col("page_id") != col("response.page_id"))
        .select("page_id", "identity", "response")
    )


def _write_files(
    staging: str, max_file_bytes: int, date: str, batches: Batches
) -> Iterator:
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        records = _iter_page_records(shard_batches, date)
        yield from to_column_batches(
            _write_rolling_files(staging, shard, records, max_file_bytes, date)
        )


def _write_rolling_files(
    staging: str,
    shard: int,
    records: Iterator[tuple[int, bytes]],
    max_bytes: int,
    date: str,
) -> Iterator[tuple]:
    """Write records to files that roll over at `max_bytes`, yielding a manifest row per file."""
    page_id, record = next(records, (None, b""))
    for file_index in count():
        if not record:
            return
        file_name = f"{shard:07d}-{file_index:05d}.warc.gz"
        warcinfo = _build_warcinfo_record(file_name, date)
        file_bytes = len(warcinfo)
        digest = hashlib.sha256(warcinfo)
        record_count = 0
        first_id = page_id
        temp_file, stream = shards.create_staging_file(staging)
        with stream:
            stream.write(warcinfo)
            while record and (
                not record_count or file_bytes + len(record) <= max_bytes
            ):
                stream.write(record)
                digest.update(record)
                file_bytes, record_count, last_id = (
                    file_bytes + len(record),
                    record_count + 1,
                    page_id,
                )
                page_id, record = next(records, (None, b""))
        yield file_name, temp_file, record_count, file_bytes, digest.hexdigest(), first_id, last_id


def _iter_page_records(batches: Batches, date: str) -> Iterator[tuple[int, bytes]]:
    page_id, payload, responses = None, None, {}
    for row in (
        row for chunk in split_by_bytes(batches, "html") for row in chunk.to_pylist()
    ):
        if row["page_id"] != page_id:
            page_id = row["page_id"]
            payload = None
            responses = {}
        if row["response"]:
            responses[row["identity"]] = row["response"]
        elif row["html"] != payload:
            payload = row["html"]
            response = (
                responses.get(hashlib.sha256(payload).digest()) if responses else None
            )
            yield page_id, _build_page_record(
                page_id, row["url"], payload, response, date
            )


def _build_page_record(
    page_id: int, url: str | None, payload: bytes, response: Mapping | None, date: str
) -> bytes:
    digest = _sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = b"HTTP/1.1 200 OK\r\n" + _serialize_fields(http_fields) + b"\r\n"
    if not response:
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(response["page_id"], digest),
        "WARC-Refers-To-Target-URI": _escape_target_uri(response["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": response["page_id"],
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields,
        _serialize_fields({"software": "caseload", "format": "WARC File Format 1.1"}),
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        [_VERSION_LINE, _serialize_fields(fields), b"\r\n", block, _BLANK_LINE]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _serialize_fields(fields: Mapping) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _escape_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_PATTERN.sub(
        lambda match: quote(match[0]), url or _UNKNOWN_URI
    )


def _read_files(folder: str, payloads: bool, batches: Batches) -> Iterator:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, batch_bytes = [], 0
        for *row, payload in _read_file(folder, entry["file"], entry["records"]):
            rows.append((*row, entry["file"], payload if payloads else None))
            batch_bytes += len(payload or b"") + 256
            if batch_bytes >= _READ_BATCH_BYTES:
                yield zip(*rows)
                rows, batch_bytes = [], 0
        yield from to_column_batches(rows)


def _read_file(folder: str, file_name: str, expected_records: int) -> Iterator[tuple]:
    record_count = 0
    with io.BufferedReader(
        shards.open_file(f"{folder}/{file_name}", "gzip"), 1 << 20
    ) as stream:
        for fields, block in _parse_records(stream, file_name):
            if fields["WARC-Type"] != "warcinfo":
                record_count += 1
                yield _parse_page_record(fields, block, file_name)
    if record_count != expected_records:
        raise CorruptArchiveError(
            f"{file_name} holds {record_count} pages instead of {expected_records}"
        )


def _parse_records(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line != _VERSION_LINE:
            raise CorruptArchiveError(f"{file_name} has data between its records")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        terminator = stream.read(len(_BLANK_LINE))
        if (
            terminator != _BLANK_LINE
            or _sha1_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise CorruptArchiveError(
                f"{fields['WARC-Record-ID']} in {file_name} fails its block digest"
            )
        yield fields, block


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_page_record(
    fields: Mapping[str, str], block: bytes, file_name: str
) -> tuple:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"]
    if not is_revisit and _sha1_digest(payload) != digest:
        raise CorruptArchiveError(
            f"{fields['WARC-Record-ID']} in {file_name} fails its payload digest"
        )
    return (
        int(fields["WARC-Page-ID"]),
        int(_parse_fields(http_header.split(b"\r\n")[1:])["Content-Length"]),
        digest.removeprefix("sha1:"),
        fields["WARC-Type"],
        int(fields["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        (
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URI
            else fields["WARC-Target-URI"]
        ),
        None if is_revisit else payload,
    )
