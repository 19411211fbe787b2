"""Size estimation for broadcast checks and shuffle partition counts."""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# The broadcast threshold applies to compressed bytes; allow decoded rows this multiple of it.
MAX_EXPANSION_FACTOR = 8
# Inputs estimated below this fraction of the threshold are not worth running a job to measure.
_SKIP_SIZE_CHECK_FRACTION = 1 / 64
_SLOT_BYTES = 8

TASK_ROWS_SETTING = "spark.caseload.taskRows"
DEFAULT_TASK_ROWS = 600_000


def estimate_num_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate how many partitions are needed for each one to fit in memory.

    Spark sizes partitions by compressed bytes, and reports compress to a few bytes each. If
    `row_count` is not provided, this triggers a job to count the rows.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    row_count = rows.count() if row_count is None else row_count
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism, 2
    )


class RowCounter:
    """Counts `rows` during the first job that reads them, which must be a full scan."""

    def __init__(self, rows: DataFrame):
        self._seen = Observation()
        self.rows = rows.observe(self._seen, count("*").alias("rows"))

    def total(self) -> int | None:
        """Return the count after that job, or None if Spark pruned it along with an empty stage."""
        # `Observation.get` raises in that case instead of returning an empty result.
        return self._seen.get["rows"] if self._seen._jo.getRow().length() else None


def broadcast_limit(spark: SparkSession) -> int:
    """spark.sql.autoBroadcastJoinThreshold in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_plan_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_plan_bytes(rows) <= broadcast_limit(rows.sparkSession)


def exceeds_decoded_size_limit(rows: DataFrame) -> bool:
    """Return whether rows that pass `fits_broadcast` are too large to broadcast once decoded."""
    threshold = broadcast_limit(rows.sparkSession)
    if estimate_plan_bytes(rows) <= threshold * _SKIP_SIZE_CHECK_FRACTION:
        return False
    return measure_decoded_bytes(rows) > threshold * MAX_EXPANSION_FACTOR


def hint_shuffle_if_oversized(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would broadcast rows that are too large once decoded."""
    return (
        rows.hint("merge")
        if fits_broadcast(rows) and exceeds_decoded_size_limit(rows)
        else rows
    )


def measure_decoded_bytes(rows: DataFrame) -> int:
    """Return the approximate in-memory size in bytes. This triggers a full scan."""
    rows = rows.toDF(*(f"field{index}" for index in range(len(rows.columns))))
    return (
        rows.agg(
            F.sum(_estimate_value_bytes(struct(*rows.columns), rows.schema))
        ).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    data_bytes = zero = lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        data_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
        )
    elif isinstance(data_type, MapType):
        data_bytes = _estimate_value_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        data_bytes += _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return coalesce(data_bytes, zero) + _SLOT_BYTES
