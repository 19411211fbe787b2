"""Maintain the latest value of each case record through incremental upserts."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from caseload import schemas, storage
from caseload.functions.calendar import timestamp_ntz_literal, written_month_partition
from caseload.operators.sizes import estimate_num_partitions
from caseload.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from caseload.operators.versions import VERSION_ORDER, newest_rows
from caseload.plans.incremental.loads import DEFAULT_BATCH_BOUNDARIES, load_then_merge
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.tables import read_table

# Composite key of a record. The date stays a string so that invalid dates remain distinct.
RECORD_KEYS = ("country", "indicator", "reported_date", "source")

DEFAULT_LOAD_TIME = datetime(2021, 3, 1)

CASE_REPORTS_SCHEMA = schemas.columns(
    country=schemas.STRING,
    indicator=schemas.STRING,
    reported_date=schemas.STRING,
    source=schemas.STRING,
    daily_count=schemas.BIGINT,
    update_id=schemas.BIGINT,
    created_date=schemas.TIMESTAMP_NTZ,
    report_month=schemas.STRING,
)

_FOLDER_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"
# Each month's series are hashed into this many buckets; an oversized bucket indicates skew.
_SERIES_GROUPS = 16


class LoadPeriod(NamedTuple):
    """A time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: datetime | str, end: datetime | str) -> "LoadPeriod":
        return cls(datetime.fromisoformat(str(start)), datetime.fromisoformat(str(end)))

    def holds_update(self) -> Column:
        created_date = col("created_date")
        return (created_date >= timestamp_ntz_literal(self.start)) & (
            created_date < timestamp_ntz_literal(self.end)
        )


def normalize_case_records(rows: DataFrame) -> DataFrame:
    """Align case report or update columns with `RECORD_KEYS` and cast the count to bigint."""
    return rows.withColumnRenamed("date", "reported_date").withColumn(
        "daily_count", col("daily_count").cast("bigint")
    )


def _add_report_month(records: DataFrame) -> DataFrame:
    return records.withColumn("report_month", written_month_partition("reported_date"))


def build_initial_load(cases: DataFrame, loaded_at: datetime | str) -> DataFrame:
    """Sum a full extract by record key and set `created_date` to `loaded_at`."""
    return _aggregate_records(
        _add_report_month(normalize_case_records(cases)), loaded_at
    )


def _aggregate_records(
    records: DataFrame, loaded_at: datetime | str, *partition_columns: str
) -> DataFrame:
    grouped = records.groupBy(*RECORD_KEYS, "report_month", *partition_columns)
    totals = grouped.agg(F.sum("daily_count").alias("daily_count"))
    version_columns = {
        "update_id": lit(None).cast("bigint"),
        "created_date": timestamp_ntz_literal(loaded_at),
    }
    return totals.select(*RECORD_KEYS, "daily_count", "report_month").withColumns(
        version_columns
    )


def _repartition_by_month(records: DataFrame) -> DataFrame:
    """Split records into balanced, size-bounded partitions (`_task`) that each span few months.

    A single scan determines both the partition count and the month sizes; range partitioning would
    need a second scan for sampling. Within a month, rows are hashed by series for better
    compression, or by record key if a series is oversized.
    """
    spark = records.sparkSession
    series_hash = xxhash64("country", "indicator", "source")
    bucket_counts = records.groupBy(
        "report_month", pmod(series_hash, _SERIES_GROUPS)
    ).count()
    month_sizes = bucket_counts.groupBy("report_month").agg(
        F.sum("count").alias("_size"),
        (F.max("count") - F.sum("count") / _SERIES_GROUPS).alias("_excess"),
    )
    months = month_sizes.toArrow().sort_by("report_month")
    month_ranges = spark.createDataFrame(
        months.append_column("_end", pc.cumulative_sum(months["_size"]))
    )
    total_rows = sum(months["_size"].to_pylist())
    num_partitions = estimate_num_partitions(records, total_rows)

    skew_threshold = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    partition_hash = when(
        col("_excess") > skew_threshold, xxhash64(*RECORD_KEYS)
    ).otherwise(series_hash)
    offset = col("_end") - col("_size") + pmod(partition_hash, "_size")
    return (
        records.join(broadcast(month_ranges), "report_month", "left")
        .select(
            *records.columns,
            (offset * num_partitions / max(total_rows, 1)).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
    )


def standing_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Any update supersedes the initial row (null update_id)."""
    return newest_rows(rows, keys, [col("update_id").isNotNull(), *VERSION_ORDER])


class CaseReportsTable:
    """A table with one row per record key, partitioned by report month.

    A sibling directory holds one marker folder for each period whose updates were withdrawn.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, CASE_REPORTS_SCHEMA, ["report_month"]
        )
        self._withdrawals = f"{path}_withdrawals"

    def load(self, cases: DataFrame, loaded_at: datetime | str) -> None:
        """Overwrite the table with a full extract."""
        records = _add_report_month(normalize_case_records(cases))
        # The aggregation and the write share one shuffle, since each partition spans few months.
        self.table.overwrite(
            _aggregate_records(_repartition_by_month(records), loaded_at, "_task")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert records. Merges are idempotent and batches may arrive in any order."""
        self.table.merge(self.in_force(updates), RECORD_KEYS, standing_rows)

    def in_force(self, updates: DataFrame) -> DataFrame:
        """Filter out withdrawn updates and conform the rest to the table schema."""
        for folder_name in storage.list_child_names(
            self.table.spark, self._withdrawals
        ):
            bounds = (
                datetime.strptime(part, _FOLDER_TIMESTAMP_FORMAT)
                for part in folder_name.split("-")
            )
            updates = updates.where(~LoadPeriod(*bounds).holds_update())
        return _add_report_month(normalize_case_records(updates)).select(
            CASE_REPORTS_SCHEMA.names
        )

    def record_withdrawal(self, period: LoadPeriod) -> str:
        """Exclude a period's updates from future merges and return the marker folder's path."""
        folder_name = "-".join(
            bound.strftime(_FOLDER_TIMESTAMP_FORMAT) for bound in period
        )
        storage.make_folder(self.table.spark, f"{self._withdrawals}/{folder_name}")
        return f"{self._withdrawals}/{folder_name}"

    def read(self) -> DataFrame:
        return self.table.read().drop("report_month")


def upsert_case_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_at: datetime | str = DEFAULT_LOAD_TIME,
    borders: Sequence[datetime | str] = DEFAULT_BATCH_BOUNDARIES,
    target: str | None = None,
) -> DataFrame:
    """Load the cases extract, merge its updates in batches, and return the resulting table."""
    target = target or storage.generate_folder_path(spark, "case_reports")
    reports = CaseReportsTable(spark, f"{target}/table")
    load_then_merge(
        f"{target}/runs",
        lambda: reports.load(read_table(spark, data_dir, "cases_deaths"), loaded_at),
        reports.merge,
        read_table(spark, data_dir, "case_updates"),
        borders,
    )
    return reports.read()
