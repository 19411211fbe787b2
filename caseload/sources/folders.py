"""Read every file in a folder as numbered lines.

Spark's text reader provides no line numbers, and skips empty files and names that begin with a dot
or an underscore. This module instead splits files into byte ranges, each read and numbered
independently by one task. File-level line numbers then only require a line count per range.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from caseload import storage
from caseload.operators.joins import lookup_join
from caseload.session import add_package_to_workers

RANGE_BYTES = 1 << 24

_FILES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "bytes": pa.int64(), "modified": pa.timestamp("us")}
)
_LINES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "place": pa.int64(),
        "line_text": pa.string(),
    }
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with their relative `file_path`, `bytes` and UTC `modified` time."""
    file_system, root = storage.for_arrow(storage.qualify_path(spark, folder))
    entries = [
        (
            info.path.removeprefix(root).lstrip("/"),
            info.size,
            info.mtime.replace(tzinfo=None),
        )
        for info in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file
    ]
    listing = pa.Table.from_pylist(
        [dict(zip(_FILES_SCHEMA.names, entry)) for entry in entries], _FILES_SCHEMA
    )
    return spark.createDataFrame(
        listing, "file_path string, bytes bigint, modified timestamp_ntz"
    )


def read_numbered_lines(
    files: DataFrame, folder: str, work_folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read `files` from `list_folder` as rows of `file_path`, 1-based `line_no` and `line_text`.

    Lines end at LF, CRLF or the end of the file. Invalid UTF-8 bytes become replacement
    characters. The result is backed by files in `work_folder`.
    """
    spark = files.sparkSession
    total_bytes = files.agg(F.sum("bytes")).first()[0] or 0
    start_offsets = sequence(lit(0), col("bytes") - 1, lit(range_bytes))
    ranges = (
        files.where(col("bytes") > 0)
        .select("file_path", explode(start_offsets).alias("start"))
        .repartition(
            max(total_bytes // range_bytes, spark.sparkContext.defaultParallelism)
        )
    )
    add_package_to_workers(spark)
    lines = ranges.mapInArrow(
        partial(_read_ranges, storage.qualify_path(spark, folder), range_bytes),
        "file_path string, start bigint, place bigint, line_text string",
    )
    lines = storage.materialize(lines, work_folder)

    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    counts = lines.groupBy("file_path", "start").count()
    line_offsets = counts.withColumn("before", running_total - col("count")).where(
        "before > 0"
    )
    joined_df = lookup_join(
        lines, storage.materialize(line_offsets, work_folder), ranges.columns
    )
    line_no = coalesce("before", lit(0)) + col("place")
    return joined_df.select("file_path", line_no.alias("line_no"), "line_text")


def _read_ranges(
    folder: str, range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start within each byte range."""
    file_system, root = storage.for_arrow(folder)
    for path, start in (
        entry.values() for batch in batches for entry in batch.to_pylist()
    ):
        with io.BufferedReader(
            file_system.open_input_file(f"{root}/{path}"), 1 << 16
        ) as file:
            if start:
                file.seek(start - 1)
                file.readline(range_bytes + 1)
            content = file.read(start + range_bytes - file.tell())
            if not content:
                continue
            if not content.endswith(b"\n"):
                content += file.readline()
        text = content.decode(errors="replace").replace("\r\n", "\n")
        lines = text.removesuffix("\n").split("\n")
        range_columns = pa.repeat(path, len(lines)), pa.repeat(start, len(lines))
        yield pa.record_batch(
            [*range_columns, range(1, len(lines) + 1), lines], _LINES_SCHEMA
        )
