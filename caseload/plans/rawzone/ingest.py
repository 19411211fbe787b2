"""Exactly-once ingestion of delivered files into the raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseload import schemas
from caseload.functions.calendar import timestamp_ntz_literal
from caseload.ledger import JobRun
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.deliveries import Deliveries
from caseload.storage import generate_folder_path

_FILE_COLUMNS = ("dataset", "file_path", "created_date")

LANDED_FILES_SCHEMA = schemas.columns(
    file_id=schemas.BIGINT,
    dataset=schemas.STRING,
    file_path=schemas.STRING,
    created_date=schemas.TIMESTAMP_NTZ,
    load_run=schemas.INT,
)

RAW_TABLE_SCHEMA = schemas.columns(
    file_id=schemas.BIGINT,
    line_no=schemas.BIGINT,
    dataset=schemas.STRING,
    file_path=schemas.STRING,
    created_date=schemas.TIMESTAMP_NTZ,
    load_run=schemas.INT,
    line_text=schemas.STRING,
)


class RawZone:
    """The raw table of lines from all datasets, and a manifest of the files each run ingested."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._runs = f"{path}/runs"
        self.files = PartitionedTable(
            spark, f"{path}/files", LANDED_FILES_SCHEMA, ["load_run"]
        )
        self.lines = PartitionedTable(
            spark, f"{path}/lines", RAW_TABLE_SCHEMA, ["dataset", "load_run"]
        )

    def current_run(self) -> JobRun:
        return JobRun(self._spark, self._runs)

    def land(self, deliveries: Deliveries) -> int:
        """Append the lines of all files not yet ingested, and return the run number.

        A run first records the files it claims, then writes their lines to its own partitions.
        If it is interrupted, the next call resumes it with the same files and overwrites any
        partially written partition, so no line is ingested twice.
        """
        run = self.current_run()
        run.once("claim_files", lambda: self._claim(deliveries.files, run.number))
        claimed = Deliveries(self.files.read([run.number]), deliveries.lines)
        self.lines.overwrite_partitions(claimed.data_lines(*_FILE_COLUMNS, "load_run"))
        run.close()
        return run.number

    def _claim(self, files: DataFrame, load_run: int) -> None:
        previous_files = self.files.read().where(col("load_run") < load_run)
        self.files.write_partition(
            load_run, files.join(previous_files, "file_id", "anti")
        )


def ingest_raw_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_at: datetime | str = datetime(2021, 4, 1),
    target: str | None = None,
) -> DataFrame:
    """Ingest the files delivered before `first_run_at`, then the rest, and return the raw table.

    Calling again with the same `target` resumes from the pending run.
    """
    deliveries = Deliveries.read(spark, data_dir)
    zone = RawZone(spark, target or generate_folder_path(spark, "raw_zone"))
    first_batch = deliveries.where(
        col("created_date") < timestamp_ntz_literal(first_run_at)
    )
    for batch in zone.current_run().rest_of([first_batch, deliveries]):
        zone.land(batch)
    return zone.lines.read()
