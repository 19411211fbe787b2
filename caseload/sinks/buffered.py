"""A keyed table that buffers streaming micro-batches to avoid a merge on every write."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from caseload import schemas
from caseload.sinks.partitioned import CombineFn, PartitionedTable

_SLOT_COLUMN = "buffer_slot"


class BufferedTable:
    """A partitioned table with a ring buffer of recent micro-batches.

    Each batch is written to its own slot, and the buffer is merged into the table when full.
    `combine` must be insensitive to row order and duplicates (e.g. keeping the latest version).
    This makes it safe to replay a batch or to have a row in both the buffer and the table.
    """

    def __init__(
        self,
        table: PartitionedTable,
        keys: Sequence[str],
        combine: CombineFn,
        slots: int = 16,
    ):
        self.table = table
        self._combine = combine
        self._slots = slots
        self._keys = [*table.partition_by, *keys]
        schema = StructType([*table.schema, StructField(_SLOT_COLUMN, schemas.INT)])
        self._ring = PartitionedTable(
            table.spark, f"{table.path}_latest", schema, [_SLOT_COLUMN]
        )

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its stored rows, one per key. Batch IDs must be consecutive."""
        slot = batch_id % self._slots
        combined = self._combine(batch.select(self.table.schema.names), self._keys)
        self._ring.write_partition(slot, combined)
        if slot == self._slots - 1:
            self.table.merge(self._ring.read(), self._keys, self._combine)
        return self._ring.read([slot]).drop(_SLOT_COLUMN)

    def versions(self, partitions: Collection | None = None) -> DataFrame:
        """Return the union of the table and the buffer, without combining rows by key."""
        buffered = self._ring.read().drop(_SLOT_COLUMN)
        if partitions is not None:
            buffered = buffered.where(col(self.table.partition_by[0]).isin(*partitions))
        return self.table.read(partitions).unionByName(buffered)

    def read(self) -> DataFrame:
        """Return one row per key, combining the table and the buffer."""
        return self._combine(self.versions(), self._keys).select(
            self.table.schema.names
        )
