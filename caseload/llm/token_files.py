"""Parquet storage for tokenized documents, supporting point lookups and column pruning."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from caseload import storage
from caseload.llm import shards
from caseload.llm.batches import (
    Batches,
    to_column_batches,
    group_sorted_batches,
    map_batches,
    sizes_to_offsets,
    split_by_bytes,
)
from caseload.llm.tokenizer import compute_checksums, broadcast_encoder
from caseload.operators.joins import lookup_join

DOCUMENT_TOKENS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, token_ids array<int>"
)

_MANIFEST_SCHEMA = (
    "file string, temporary string, documents bigint, tokens bigint,"
    " first_doc_id bigint, last_doc_id bigint"
)
_TOKEN_COLUMN_PATH = "token_ids.list.element"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    A row group is the unit a reader fetches. It holds at most `row_group_tokens`, unless a single
    document exceeds that. Within a row group, the page index locates pages of about `page_bytes`.
    `encoding` is "dictionary", which suits skewed token frequencies, or "delta".
    """

    row_group_tokens: int = 1 << 21
    row_groups_per_file: int = 128
    page_bytes: int = 1 << 16
    encoding: str = "dictionary"

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def open(self, stream: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
        delta_columns = ["doc_id", "offset", "n_tokens"]
        metadata = (
            schema.field("metadata").flatten() if "metadata" in schema.names else []
        )
        dictionary_columns = [field.name for field in metadata]
        (delta_columns if self.encoding == "delta" else dictionary_columns).append(
            _TOKEN_COLUMN_PATH
        )
        return pq.ParquetWriter(
            stream,
            schema,
            compression="zstd",
            use_dictionary=dictionary_columns,
            column_encoding=dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            data_page_size=self.page_bytes,
            # Small doc_id pages let a filter on doc_id skip most token pages of a row group.
            max_rows_per_page=256,
            write_page_index=True,
            write_page_checksum=True,
            sorting_columns=[pq.SortingColumn(0)],
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, write in `doc_id` order and return the manifest.

    Columns listed in `metadata` are nested in a `metadata` struct to avoid name collisions; other
    columns are ignored. Sorting happens before tokenization because texts are smaller than their
    token ids. A null or empty text produces only `end_id`. Rows with a null doc_id are dropped.
    Rows with a duplicate doc_id are all written, ordered by text. Empty input writes no files.
    """
    spark = documents.sparkSession
    metadata_columns = [struct(*metadata).alias("metadata")] if metadata else []
    texts = documents.select(
        col("doc_id").cast("bigint"), "text", *metadata_columns
    ).dropna(subset="doc_id")
    encoder = broadcast_encoder(spark, tokenizer_path)

    def write_to_staging(staging: str) -> DataFrame:
        sizes = storage.materialize(
            texts.select("doc_id", octet_length("text")), staging
        )
        sorted_texts = shards.range_partition_and_sort(
            texts, "doc_id", shards.compute_shard_boundaries(sizes), "text"
        )
        return map_batches(
            sorted_texts,
            partial(_write_files, staging, encoder, end_id, layout),
            _MANIFEST_SCHEMA,
        )

    return shards.write_shards(spark, folder, write_to_staging)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read tokenized documents, adding `start`: the total token count of all preceding documents.

    This is a plain Parquet scan. A filter on doc_id skips row groups and pages, and a projection
    without `token_ids` reads no tokens.
    """
    manifest = shards.read_manifest(spark, folder)
    if manifest.isEmpty():
        return spark.createDataFrame([], DOCUMENT_TOKENS_SCHEMA)
    # The unpartitioned window is small: one row per file of up to a few hundred million tokens.
    file_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    tokens_df = spark.read.parquet(f"{folder}/data").withColumn(
        "file", col("_metadata.file_name")
    )
    with_offsets = lookup_join(
        tokens_df, manifest.select("file", file_offset.alias("before")), "file", "inner"
    )
    start = (col("before") + col("offset")).alias("start")
    return with_offsets.select(
        "doc_id", start, *tokens_df.drop("doc_id", "offset", "file").columns
    )


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace `token_ids` with `ids_crc32` in the output of `read_tokens`, for verifying copies."""

    def checksum_batches(batches: Batches) -> Iterator:
        for batch in batches:
            yield *batch.columns[:-1], compute_checksums(batch["token_ids"])

    return map_batches(
        tokens_df.select("doc_id", "start", "n_tokens", "token_ids"),
        checksum_batches,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _write_files(
    staging: str,
    encoder: Broadcast,
    end_id: int,
    layout: TokenFileLayout,
    batches: Batches,
) -> Iterator:
    def encode_batch(batch: pa.RecordBatch) -> pa.Table:
        ids = encoder.value.encode(batch["text"], end_id)
        table = pa.table(batch.drop_columns(["text", "shard"]))
        table = table.add_column(1, "n_tokens", ids.value_lengths().cast(pa.int64()))
        return table.add_column(2, "token_ids", ids)

    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        row_groups = _build_row_groups(
            map(encode_batch, split_by_bytes(shard_batches)), layout.row_group_tokens
        )
        for file_index, first_group in enumerate(row_groups):
            remaining_groups = islice(row_groups, layout.row_groups_per_file - 1)
            file_info = _write_file(staging, first_group, remaining_groups, layout)
            yield from to_column_batches(
                [(f"{shard:07d}-{file_index:05d}.parquet", *file_info)]
            )


def _build_row_groups(
    tables: Iterator[pa.Table], max_tokens: int
) -> Iterator[pa.Table]:
    """Greedily pack consecutive documents into row groups of up to `max_tokens` tokens."""
    buffered = None
    for table in tables:
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        while (offsets := sizes_to_offsets(buffered["n_tokens"].to_numpy()))[
            -1
        ] > max_tokens:
            num_rows = max(int(np.searchsorted(offsets, max_tokens, "right")) - 1, 1)
            yield buffered.slice(0, num_rows)
            buffered = buffered.slice(num_rows)
    if buffered:
        yield buffered


def _write_file(
    staging: str,
    first_group: pa.Table,
    remaining_groups: Iterator[pa.Table],
    layout: TokenFileLayout,
) -> tuple:
    num_documents, num_tokens = 0, 0
    temp_file, stream = shards.create_staging_file(staging)
    schema = first_group.schema.insert(1, pa.field("offset", pa.int64()))
    with stream, layout.open(stream, schema) as writer:
        for group in chain([first_group], remaining_groups):
            offsets = num_tokens + sizes_to_offsets(group["n_tokens"].to_numpy())
            writer.write_table(
                group.add_column(1, "offset", pa.array(offsets[:-1])), len(group)
            )
            num_documents, num_tokens = num_documents + len(group), int(offsets[-1])
    return (
        temp_file,
        num_documents,
        num_tokens,
        first_group["doc_id"][0].as_py(),
        group["doc_id"][-1].as_py(),
    )
