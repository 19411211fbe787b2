"""Write key-ordered shard files that become visible only once all of them are committed.

Tasks write to temporary files, so failed or retried attempts never affect readers. Files from the
attempts that Spark accepts are then renamed into `<folder>/data`, and `<folder>/manifest`, which
lists them, is committed last. Readers rely only on the manifest.
"""

import math
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from caseload import storage
from caseload.llm.batches import Batches
from caseload.llm.columns import search_sorted_right, int_array_literal
from caseload.session import add_package_to_workers

# Small inputs are split enough to use several cores; large inputs are split by maximum shard size.
SMALLEST_SHARD_BYTES = 1 << 21
MAX_SHARD_BYTES = 1 << 30
_TARGET_SHARD_COUNT = 64
_SAMPLES_PER_SHARD = 32
_BYTES_PER_ROW = 64


def compute_shard_boundaries(row_sizes: DataFrame) -> list[int]:
    """Return boundary keys that split (integer key, bytes) rows into ranges of similar byte size.

    Keys are sampled by hash, with probability proportional to size. Unlike `repartitionByRange`,
    this makes the boundaries depend only on the data, not on how it is read.
    """
    key, size_col = row_sizes.columns
    weight = coalesce(size_col, lit(0)).cast("bigint") + _BYTES_PER_ROW
    total_bytes = row_sizes.agg(F.sum(weight)).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / MAX_SHARD_BYTES),
        min(math.ceil(total_bytes / SMALLEST_SHARD_BYTES), _TARGET_SHARD_COUNT),
    )
    if num_shards < 2:
        return []
    interval = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sample = (
        row_sizes.where(pmod(xxhash64(key), lit(interval)) < weight)
        .select(key)
        .distinct()
    )
    sampled_keys = np.sort(sample.toArrow()[key].to_numpy())
    return [
        int(part[0])
        for part in np.array_split(sampled_keys, num_shards)[1:]
        if len(part)
    ]


def range_partition_and_sort(
    rows: DataFrame, key: str, borders: list[int], *tiebreakers: Column | str
) -> DataFrame:
    """Add a `shard` column and put each key range in its own partition, sorted by `key`."""
    return (
        rows.withColumn(
            "shard", search_sorted_right(int_array_literal(borders), col(key))
        )
        .repartitionById(len(borders) + 1, "shard")
        .sortWithinPartitions(key, *tiebreakers)
    )


def create_staging_file(staging_dir: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to the calling task attempt and return its URI and output stream."""
    uri = f"{staging_dir}/{uuid.uuid4().hex}.tmp"
    file_system, path = storage.for_arrow(uri)
    return uri, file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def open_file(uri: str, compression: str | None = None) -> pa.NativeFile:
    """Open a file as an input stream from within a task."""
    file_system, path = storage.for_arrow(uri)
    return file_system.open_input_stream(path, compression=compression)


def write_shards(
    spark: SparkSession, folder: str, write: Callable[[str], DataFrame]
) -> DataFrame:
    """Commit the files produced by `write(staging_dir)` and return their manifest.

    `write` returns one row per file, with the final name in `file` and the staging URI in
    `temporary`. Every column except `temporary` goes into the manifest. A committed folder is
    never overwritten. Retrying an interrupted call redoes the write from scratch.
    """
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds committed files")

    def rename_files(batches: Batches) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.select(["temporary", "file"]).to_pylist():
                _rename_idempotent(entry["temporary"], f"{folder}/data/{entry['file']}")
            yield batch

    add_package_to_workers(spark)
    storage.make_folder(spark, f"{folder}/data")
    with storage.WorkFolder(spark, "staging", folder) as staging_dir:
        staged_files = storage.materialize(write(staging_dir), staging_dir)
        renamed_files = staged_files.mapInArrow(rename_files, staged_files.schema)
        renamed_files.drop("temporary").hint("rebalance").write.parquet(
            f"{staging_dir}/manifest"
        )
        storage.rename(spark, f"{staging_dir}/manifest", f"{folder}/manifest")
    return read_manifest(spark, folder)


def _rename_idempotent(source: str, target: str) -> None:
    """Rename a file, unless an earlier attempt of this task has done so."""
    (file_system, source_path), (_, target_path) = map(
        storage.for_arrow, (source, target)
    )
    source_file, target_file = file_system.get_file_info([source_path, target_path])
    if source_file.is_file or not target_file.is_file:
        file_system.move(source_path, target_path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file. File names sort in the same order as their data."""
    return spark.read.parquet(f"{folder}/manifest")
