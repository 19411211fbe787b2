"""Scheduled loads that append only the rows created after the previous load's watermark."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.functions.calendar import timestamp_ntz_literal
from caseload.ledger import JobRun
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path

LOAD_LOG_SCHEMA = schemas.columns(
    run_no=schemas.INT,
    appended_rows=schemas.BIGINT,
    table_rows=schemas.BIGINT,
    high_water_mark=schemas.TIMESTAMP_NTZ,
)


class UpdateArchive:
    """A table of deduplicated updates, partitioned by creation date, with a load log."""

    def __init__(self, spark: SparkSession, path: str, updates_schema: StructType):
        partition_schema = schemas.columns(created_day=schemas.DATE, run_no=schemas.INT)
        self._spark = spark
        self._runs = f"{path}/runs"
        self.table = PartitionedTable(
            spark,
            f"{path}/table",
            StructType([*updates_schema, *partition_schema]),
            partition_schema.names,
        )
        self.log = PartitionedTable(spark, f"{path}/log", LOAD_LOG_SCHEMA, ["run_no"])

    def current_run(self) -> JobRun:
        return JobRun(self._spark, self._runs)

    def unloaded(self, updates: DataFrame) -> DataFrame:
        """Return the updates that the current run would append."""
        return _filter_after_watermark(
            updates, self._state_before(self.current_run())[0]
        )

    def append_new(self, updates: DataFrame) -> None:
        """Append the updates created after the stored watermark, then advance the watermark.

        Each run writes to its own partitions. If it is interrupted before saving its watermark,
        the retry reuses the run number and previous watermark and overwrites the partial output.
        The retry's input must include every update that the interrupted run saw.
        """
        run = self.current_run()
        watermark, previous_row_count = self._state_before(run)
        new_updates = _filter_after_watermark(updates, watermark)
        # Rows sharing an update_id are exact duplicates, so distinct() leaves one row per update.
        batch = new_updates.distinct().withColumns(
            {"created_day": col("created_date").cast("date"), "run_no": lit(run.number)}
        )
        self.table.overwrite_partitions(self.table.clustered(batch))

        previous_watermark = (
            lit(None) if watermark is None else timestamp_ntz_literal(watermark)
        )
        appended = self.table.read().where(col("run_no") == run.number)
        log_entry = appended.agg(
            count("*").alias("appended_rows"),
            (count("*") + previous_row_count).alias("table_rows"),
            coalesce(F.max("created_date"), previous_watermark).alias(
                "high_water_mark"
            ),
        )
        self.log.write_partition(run.number, log_entry)
        run.close()

    def _state_before(self, run: JobRun) -> tuple[datetime | None, int]:
        previous = self.log.read([run.number - 1]).first()
        return (
            (previous.high_water_mark, previous.table_rows) if previous else (None, 0)
        )


def _filter_after_watermark(
    updates: DataFrame, watermark: datetime | None
) -> DataFrame:
    return (
        updates
        if watermark is None
        else updates.where(col("created_date") > timestamp_ntz_literal(watermark))
    )


def append_since_last_load(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_runs: Sequence[datetime | str] = (
        datetime(2021, 3, 15),
        datetime(2021, 3, 29),
    ),
    target: str | None = None,
) -> DataFrame:
    """Load hospital updates as of each of `earlier_runs`, then as of now, and return the load log.

    Calling this again on the same `target` resumes from the next pending run. Once all scheduled
    runs are complete, another run is logged only if there are new updates.
    """
    updates = read_table(spark, data_dir, "hospital_updates")
    archive = UpdateArchive(
        spark, target or generate_folder_path(spark, "update_archive"), updates.schema
    )
    snapshots = [
        updates.where(col("created_date") < timestamp_ntz_literal(run_time))
        for run_time in earlier_runs
    ]
    snapshots.append(updates)
    pending_run = archive.current_run()
    if pending_run.number <= len(snapshots) or not archive.unloaded(updates).isEmpty():
        for snapshot in pending_run.rest_of(snapshots):
            archive.append_new(snapshot)
    return archive.log.read()
