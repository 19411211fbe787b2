"""A partitioned Parquet table that supports partition-level overwrites and upserts."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from caseload import storage
from caseload.operators.joins import cast_join_keys
from caseload.operators.sizes import broadcast_limit
from caseload.session import CONCURRENT_WRITER_SETTINGS, with_defaults

MAX_PARTITIONS = 200_000
AFFECTED_COLUMN = "_concerned"

_REDO = "_redo"
_AFFECTED_PARTITION = f"{AFFECTED_COLUMN}=true"
_UNAFFECTED_PARTITION = f"{AFFECTED_COLUMN}=false"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_REPLACED = "_replaced"
_OUTDATED = "_outdated"
_HASH_BYTES = 8

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]
ResolveFn = Callable[[DataFrame, DataFrame], DataFrame]


def count_rows_by_partition(rows: DataFrame, partition_col: Column | str) -> dict:
    """Return the row count per partition value.

    The values are calendar periods or names, so there are few enough to collect to the driver.
    """
    counts = dict(rows.groupBy(partition_col).count().take(MAX_PARTITIONS + 1))
    if len(counts) > MAX_PARTITIONS:
        raise ValueError(
            f"more than {MAX_PARTITIONS} partitions: choose a coarser column"
        )
    return counts


def list_partition_values(rows: DataFrame, partition_col: Column | str) -> list:
    """Return the distinct partition values."""
    return list(count_rows_by_partition(rows, partition_col))


@dataclass(frozen=True)
class ChangeBatch:
    """The `changes` to a group of partitions.

    `holds` is the predicate that selects those partitions. `is_light` is true if the hashes of
    the changed keys fit within the broadcast threshold.
    """

    partitions: list
    holds: Column
    changes: DataFrame
    keys: Sequence[str]
    is_light: bool

    def split(self, rows: DataFrame) -> DataFrame:
        """Filter to these partitions; `AFFECTED_COLUMN` flags rows that may match a changed key."""
        rows = rows.where(self.holds)
        if not self.is_light:
            return rows.withColumn(AFFECTED_COLUMN, lit(True))
        key_hash = xxhash64(*cast_join_keys(rows, self.changes, self.keys).values())
        changed_hashes = broadcast(self.changes.select(key_hash.alias("_changed")))
        return rows.withColumn(AFFECTED_COLUMN, key_hash.isin(changed_hashes))


def batch_changes_by_partition(
    changes: DataFrame, partition_col: str, keys: Sequence[str]
) -> list[ChangeBatch]:
    """Bin-pack the changed partitions into batches whose key hashes can be broadcast.

    Partitions that exceed the broadcast threshold on their own share one oversized batch.
    """
    counts = count_rows_by_partition(changes, partition_col)
    capacity = broadcast_limit(changes.sparkSession) // _HASH_BYTES
    broadcast_groups = []
    oversized = []
    remaining_capacity = 0
    for value in sorted(counts, key=counts.get):
        if counts[value] > capacity:
            oversized.append(value)
            continue
        if counts[value] > remaining_capacity:
            broadcast_groups.append([])
            remaining_capacity = capacity
        broadcast_groups[-1].append(value)
        remaining_capacity -= counts[value]

    def build_batch(values: list) -> ChangeBatch:
        predicate = lit(True)
        column = col(partition_col)
        if len(values) < len(counts):
            predicate = column.isin(values) | (column.isNull() & lit(None in values))
        return ChangeBatch(
            values,
            predicate,
            changes.where(predicate),
            keys,
            is_light=values is not oversized,
        )

    return [build_batch(values) for values in (*broadcast_groups, oversized) if values]


@dataclass(frozen=True)
class PartitionedTable:
    """Parquet files under `path`, with one folder level per `partition_by` column.

    Partition values passed to methods refer to the first partition column. Concurrent writers
    are not supported. Writes do not repartition their input; use `clustered` if a partition's
    rows are spread across many tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    _own_files: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the others' files.

        A table that has not been written yet reads as empty.
        """
        if not storage.exists(self.spark, self.path):
            storage.make_folder(self.spark, self.path)
        return self._scan(
            [self.path] if partitions is None else self._folders(partitions)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def noting_files(self, rows: DataFrame, observation: Observation) -> DataFrame:
        """Track the source files of `rows`, which must be read from this table.

        The first job to read all of the rows sets the `files` metric of `observation`.
        """
        file = substring_index("_metadata.file_path", "/", -len(self.partition_by) - 1)
        files = collect_set("_file").alias("files")
        return rows.withColumn("_file", file).observe(observation, files).drop("_file")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "static")

    def overwrite_partitions(
        self, rows: DataFrame, covering: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving the others unchanged.

        Partitions listed in `covering` are emptied if they receive no rows. To keep a failed write
        safe to retry, `rows` must not be read from this table; use `rewrite` for that.
        """
        previous_files = self._files_by_folder(covering)
        self._write(rows, "dynamic")
        for folder, files in previous_files.items():
            if storage.list_child_names(self.spark, folder) == files:
                empty_df = (
                    rows.select(self.schema.names).drop(*self.partition_by).limit(0)
                )
                empty_df.write.parquet(folder, mode="overwrite")

    def write_partition(self, value: int, rows: DataFrame) -> None:
        """Overwrite one partition without a shuffle. Requires a single integer partition column."""
        (partition_col,) = self.partition_by
        data_df = rows.select(
            [name for name in self.schema.names if name != partition_col]
        )
        data_df.write.parquet(
            f"{self.path}/{partition_col}={value:d}", mode="overwrite"
        )

    def rewrite(
        self,
        partitions: Collection,
        transform: Callable[[DataFrame], DataFrame],
        only_files: Collection[str] | None = None,
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their existing rows.

        The new partitions are written once to a staging folder and then renamed into place. If a
        failure leaves some of them unpublished, the next rewrite publishes them before it reads
        anything. Replaced partitions are archived under `_replaced` for the table's owner to
        expire, except those that this instance published.

        If `only_files` (from `noting_files`) is given, no other files are read or moved.
        """

        def stage(work_dir: str) -> str:
            if only_files is None:
                return self._append(transform(self.read(partitions)), work_dir)
            files = sorted(map(unquote, only_files))
            for file in files:
                storage.touch(self.spark, f"{work_dir}/{_OUTDATED}/{file}")
            return self._append(
                transform(self._scan([f"{self.path}/{file}" for file in files])),
                work_dir,
            )

        self.recover()
        if partitions:
            self._replace(partitions, stage)

    def _replace(self, partitions: Collection, stage: Callable[[str], str]) -> None:
        """Stage and publish replacement partitions.

        `stage` takes a work folder and returns the folder it wrote the new partitions to.
        """
        redo_folder = storage.WorkFolder(self.spark, "rows", f"{self.path}/{_REDO}")
        staging_dir = stage(redo_folder.path)
        # A partition with no remaining rows is replaced by an empty folder.
        for folder in self._folders(partitions):
            storage.make_folder(
                self.spark, staging_dir + folder.removeprefix(self.path)
            )
        storage.touch(self.spark, f"{staging_dir}/{_READY}")
        published = self._publish(staging_dir)
        self._own_files.update({name: self._file_names(name) for name in published})
        redo_folder.discard()

    def merge(
        self, changes: DataFrame, keys: Sequence[str], combine: CombineFn
    ) -> list:
        """Upsert `changes` by key and return the affected partition values.

        `combine(rows, keys)` reduces the rows to one per key. The merge is idempotent if `combine`
        is insensitive to row order and duplicates, e.g. if it keeps the latest version. A key
        must always map to the same partition. See `revise` for shuffle behavior.
        """
        keys = [
            *self.partition_by,
            *(key for key in keys if key not in self.partition_by),
        ]
        deduplicated_df = combine(changes.select(self.schema.names), keys).persist()

        def merge_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return combine(existing_df.unionByName(new_df), keys)

        def merge_rows_by_range(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            # A single range shuffle co-locates each key's existing and new row, splits large
            # partitions evenly, and limits the number of partitions each task writes to.
            return combine(
                existing_df.unionByName(new_df).repartitionByRange(*keys), keys
            )

        try:
            return self.revise(deduplicated_df, keys, merge_rows, merge_rows_by_range)
        finally:
            deduplicated_df.unpersist()

    def revise(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        resolve: ResolveFn,
        resolve_oversized: ResolveFn | None = None,
    ) -> list:
        """Apply `changes` by key using `resolve`, and return the affected partition values.

        `resolve(existing, changes)` returns the final rows and must preserve those whose key is on
        only one side. For a broadcastable `ChangeBatch`, a single scan copies the unaffected rows
        without a shuffle and stages the affected ones, which are then resolved for all such
        batches at once. The oversized batch is resolved in full, by `resolve_oversized` if given.
        Each batch runs as a separate job, so broadcasts stay bounded as `changes` grows.
        `changes` is read more than once.
        """
        batches = batch_changes_by_partition(changes, self.partition_by[0], keys)
        affected_partitions = [value for batch in batches for value in batch.partitions]

        def stage(work_dir: str) -> str:
            staging_dir = f"{work_dir}/{_UNAFFECTED_PARTITION}"
            for batch in batches:
                existing_df = self.read(batch.partitions)
                if batch.is_light:
                    self._append(
                        batch.split(existing_df),
                        work_dir,
                        outer_levels=[AFFECTED_COLUMN],
                    )
                else:
                    self._append(
                        (resolve_oversized or resolve)(existing_df, batch.changes),
                        staging_dir,
                    )
            if predicates := [batch.holds for batch in batches if batch.is_light]:
                affected_df = replace(
                    self, path=f"{work_dir}/{_AFFECTED_PARTITION}"
                ).read()
                resolved_df = resolve(
                    affected_df, changes.where(reduce(or_, predicates))
                )
                self._append(self.clustered(resolved_df), staging_dir)
            return staging_dir

        self.recover()
        if self._folders(affected_partitions):
            self._replace(affected_partitions, stage)
        elif affected_partitions:
            self.overwrite_partitions(self.clustered(changes))
        return affected_partitions

    def recover(self) -> None:
        """Finish publishing any rewrite that was interrupted after its rows were staged."""
        for name in storage.list_child_names(self.spark, f"{self.path}/{_REDO}"):
            work_dir = f"{self.path}/{_REDO}/{name}"
            for folder in (work_dir, f"{work_dir}/{_UNAFFECTED_PARTITION}"):
                if storage.exists(self.spark, f"{folder}/{_READY}"):
                    self._publish(folder)

    def _publish(self, staging_dir: str) -> list[str]:
        """Move remaining staged data into the table and return the fully replaced partitions."""
        archive_dir = storage.generate_folder_path(
            self.spark, "rows", f"{self.path}/{_REPLACED}"
        )
        names = [
            name
            for name in storage.list_child_names(self.spark, staging_dir)
            if "=" in name
        ]
        is_file_level = storage.exists(self.spark, f"{staging_dir}/{_OUTDATED}")
        for name in names:
            if is_file_level:
                self._swap_files(name, staging_dir, archive_dir)
                continue
            if storage.exists(self.spark, f"{self.path}/{name}"):
                is_own_write = self._own_files.pop(name, None) == self._file_names(name)
                backup_dir = (
                    f"{staging_dir}/{_REPLACED}" if is_own_write else archive_dir
                )
                storage.make_folder(self.spark, backup_dir)
                storage.rename(
                    self.spark, f"{self.path}/{name}", f"{backup_dir}/{name}"
                )
            storage.rename(self.spark, f"{staging_dir}/{name}", f"{self.path}/{name}")
        storage.rename(
            self.spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_PUBLISHED}"
        )
        return [] if is_file_level else names

    def _swap_files(self, partition: str, staging_dir: str, archive_dir: str) -> None:
        """Archive a partition's outdated files and move its staged files in. Safe to retry."""
        live_dir, new_dir, backup_dir = (
            f"{folder}/{partition}" for folder in (self.path, staging_dir, archive_dir)
        )
        outdated = storage.list_child_names(
            self.spark, f"{staging_dir}/{_OUTDATED}/{partition}"
        )
        for folder in (live_dir, backup_dir):
            storage.make_folder(self.spark, folder)
        for file in set(outdated).intersection(self._file_names(partition)):
            storage.rename(self.spark, f"{live_dir}/{file}", f"{backup_dir}/{file}")
        for file in storage.list_child_names(self.spark, new_dir):
            storage.rename(self.spark, f"{new_dir}/{file}", f"{live_dir}/{file}")

    def _file_names(self, partition: str) -> list[str]:
        return storage.list_child_names(self.spark, f"{self.path}/{partition}")

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files and split skewed partitions."""
        return rows.select(self.schema.names).hint("rebalance", *self.partition_by)

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = rows.select(self.schema.names).write.partitionBy(*self.partition_by)
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
        with with_defaults(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
            writer.parquet(self.path, mode="overwrite")

    def _append(
        self, rows: DataFrame, folder: str, outer_levels: Sequence[str] = ()
    ) -> str:
        writer = rows.select(*outer_levels, *self.schema.names).write
        with with_defaults(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy(*outer_levels, *self.partition_by).parquet(
                folder, mode="append"
            )
        return folder

    def _folders(self, partitions: Collection) -> list[str]:
        requested_names = {
            f"{self.partition_by[0]}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            for value in partitions
        }
        names = (
            storage.list_child_names(self.spark, self.path) if requested_names else []
        )
        return [
            f"{self.path}/{name}" for name in names if unquote(name) in requested_names
        ]

    def _files_by_folder(self, partitions: Collection) -> dict[str, list[str]]:
        return {
            folder: storage.list_child_names(self.spark, folder)
            for folder in self._folders(partitions)
        }
