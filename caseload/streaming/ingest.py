"""Streaming ingestion of raw case lines into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.operators.reshape import first_match, union_all
from caseload.plans.rawzone.typed import parse_case_lines
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.deliveries import Deliveries
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path
from caseload.streaming.job import StreamingJob

ACCEPTED_ROWS_SCHEMA = StructType(
    [
        *schemas.columns(file_id=schemas.BIGINT, line_no=schemas.BIGINT),
        *(field for field in schemas.CASES_DEATHS if field.name != "date"),
        *schemas.columns(reported_date=schemas.DATE, batch_id=schemas.BIGINT),
    ]
)

REJECTED_LINES_SCHEMA = StructType(
    [
        *schemas.RAW_LINES,
        *schemas.columns(reason=schemas.STRING, batch_id=schemas.BIGINT),
    ]
)


class CasesIngest(StreamingJob):
    """Appends valid case lines to a typed table and invalid ones to a quarantine table.

    Both tables are partitioned by micro-batch, so a retry overwrites its partition instead of
    adding duplicates. `files` is the static file manifest used to identify case lines.
    """

    feeds = ("raw_lines",)
    static_inputs = ("raw_files",)

    def __init__(self, spark: SparkSession, path: str, files: DataFrame):
        super().__init__(spark, path)
        self._files = files
        self.accepted = PartitionedTable(
            spark, f"{path}/accepted", ACCEPTED_ROWS_SCHEMA, ["batch_id"]
        )
        self.rejected = PartitionedTable(
            spark, f"{path}/rejected", REJECTED_LINES_SCHEMA, ["batch_id"]
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        required_cols = ("country", "indicator", "reported_date", "daily_count")
        reject_reason = first_match(
            {f"no_valid_{name}": col(name).isNull() for name in required_cols}
        )
        lines = Deliveries(self._files, batch_df).of("cases_deaths").data_lines()
        parsed_df = (
            parse_case_lines(lines).withColumn("reason", reject_reason).persist()
        )
        try:
            self.accepted.write_partition(batch_id, parsed_df.where("reason IS NULL"))
            self.rejected.write_partition(
                batch_id, parsed_df.where("reason IS NOT NULL")
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        """Return the accepted and rejected line counts and the accepted date range per file."""
        lines = union_all(
            [
                self.accepted.read().select("file_id", "reported_date"),
                self.rejected.read().select("file_id", "reason"),
            ]
        )
        return lines.groupBy("file_id").agg(
            count("reported_date").alias("accepted_lines"),
            count("reason").alias("rejected_lines"),
            F.min("reported_date").alias("first_date"),
            F.max("reported_date").alias("last_date"),
        )


def stream_ingest_cases_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stream raw case lines into typed and quarantine tables, and return line counts per file."""
    files = read_table(spark, data_dir, "raw_files")
    return CasesIngest(
        spark, target or generate_folder_path(spark, "cases_ingest"), files
    ).replay(data_dir)
