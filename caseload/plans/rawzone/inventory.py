"""Raw zone inventory: file sizes and locations, header drift, and duplicate deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    min_by,
    octet_length,
    sha2,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from caseload.functions.parsing import ascii_lower
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import first_match
from caseload.sources.deliveries import Deliveries
from caseload.sources.tables import read_table
from caseload.storage import materialize

# Line SHA-256 hashes are summed in chunks of 15 hex digits, each of which fits in a bigint.
_DIGEST_CHUNKS = 4
_CHUNK_HEX_DIGITS = 15


def build_file_inventory(deliveries: Deliveries, definitions: DataFrame) -> DataFrame:
    """List every file with its size in UTF-8 bytes and whether it is in its dataset's folder."""
    sizes = deliveries.lines.groupBy("file_id").agg(
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        count("*").alias("line_count"),
    )
    folders = definitions.select(
        "dataset",
        concat("container", lit("/"), "folder_path", lit("/")).alias("folder"),
    )
    files = lookup_join(deliveries.files, folders, "dataset").join(
        sizes, "file_id", "left"
    )
    return files.select(
        "file_path",
        "dataset",
        substring_index("file_path", "/", -1).alias("file_name"),
        coalesce("size_bytes", lit(0)).alias("size_bytes"),
        coalesce("line_count", lit(0)).alias("line_count"),
        col("created_date").alias("modified_at"),
        coalesce(startswith("file_path", "folder"), lit(False)).alias("in_place"),
    )


def list_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered files with size and delivery time, and flag those in the wrong folder."""
    definitions = read_table(spark, data_dir, "dataset_definitions")
    return build_file_inventory(Deliveries.read(spark, data_dir), definitions)


def _normalize_column_names(names: Column) -> Column:
    return transform(names, lambda name: ascii_lower(trim(name)))


def detect_header_drift(deliveries: Deliveries, definitions: DataFrame) -> DataFrame:
    """Compare each file's header with its dataset's declared columns.

    Case and surrounding spaces do not affect a positional read and are ignored. A status of
    'reordered' or 'different' means that such a read would put values in the wrong columns.
    """
    expected_headers = definitions.select(
        "dataset",
        "column_delimiter",
        _normalize_column_names(col("column_names")).alias("declared"),
    )
    delimiter_pattern = concat(lit("\\Q"), "column_delimiter", lit("\\E"))
    files = (
        lookup_join(deliveries.files, expected_headers, "dataset")
        .join(deliveries.headers(), "file_id", "left")
        .withColumn(
            "found", _normalize_column_names(split("header", delimiter_pattern))
        )
    )
    actual = col("found")
    expected = col("declared")
    status = first_match(
        {
            "no_header": col("header").isNull(),
            "undeclared": expected.isNull() | (size(expected) == 0),
            "ok": actual == expected,
            "reordered": sort_array(actual) == sort_array(expected),
        },
        "different",
    )

    def format_column_diff(left: Column, right: Column) -> Column:
        names = sort_array(array_except(left, right))
        has_diff = (col("status") == "different") & (size(names) > 0)
        return when(has_diff, array_join(names, ","))

    return files.withColumn("status", status).select(
        "file_id",
        "dataset",
        "status",
        format_column_diff(expected, actual).alias("missing_columns"),
        format_column_diff(actual, expected).alias("extra_columns"),
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every delivered file's header with the columns declared for its dataset."""
    definitions = read_table(spark, data_dir, "dataset_definitions")
    return detect_header_drift(Deliveries.read(spark, data_dir), definitions)


def compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's `line_count` and a 240-bit `digest` of its line numbers and text.

    The digest is a sum over the lines' SHA-256 hashes. This allows map-side aggregation, so no
    file has to be sorted or reassembled, and only one row per file and task is shuffled.
    """
    line_hash = sha2(concat_ws(":", "line_no", "line_text"), 256)
    chunks = [
        conv(
            substring("line_hash", 1 + index * _CHUNK_HEX_DIGITS, _CHUNK_HEX_DIGITS),
            16,
            10,
        )
        for index in range(_DIGEST_CHUNKS)
    ]
    chunk_sums = [
        F.sum(chunk.cast("bigint").cast("decimal(28, 0)")) for chunk in chunks
    ]
    return (
        lines.select("file_id", line_hash.alias("line_hash"))
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"), concat_ws(":", *chunk_sums).alias("digest")
        )
    )


def find_redeliveries(deliveries: Deliveries) -> DataFrame:
    """Return files that duplicate an earlier file of the same dataset, with the original's ID."""
    files = deliveries.files.select("file_id", "dataset", "created_date")
    return find_duplicates_by_digest(
        materialize(files.join(compute_content_digests(deliveries.lines), "file_id"))
    )


def find_duplicates_by_digest(files: DataFrame) -> DataFrame:
    """Like `find_redeliveries`, for files already joined to `compute_content_digests` output."""
    content_keys = ["dataset", "line_count", "digest"]
    originals = (
        files.groupBy(*content_keys)
        .agg(
            min_by("file_id", struct("created_date", "file_id")).alias(
                "original_file_id"
            ),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        lookup_join(files, originals, content_keys, "inner")
        .where(col("file_id") != col("original_file_id"))
        .select("file_id", "dataset", "original_file_id", "line_count")
    )


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different path, which would cause double counting."""
    return find_redeliveries(Deliveries.read(spark, data_dir))
