"""Ingest a folder of delivered CSV and TSV files into the raw-zone input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from caseload import schemas
from caseload.ledger import JobRun
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import first_match, union_all
from caseload.sinks.files import write_parquet
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.definitions import load_definitions
from caseload.sources.deliveries import Deliveries
from caseload.sources.folders import RANGE_BYTES, list_folder, read_numbered_lines
from caseload.storage import WorkFolder, materialize

_LANDING_COLUMN = "landing_no"


def land_folder(
    folder: str, definitions: DataFrame, target: str, range_bytes: int = RANGE_BYTES
) -> Deliveries:
    """Ingest new files from `folder` into `target` and return all deliveries stored there.

    `target` becomes a data folder with raw_files, raw_lines and dataset_definitions. Files are
    identified by relative path: file_id is the path's hash, and the delivery time is the file's
    modification time. Each file is assigned to the first dataset, in name order, whose folder
    contains it. The dataset is null if none matches.

    Each run records its files before reading them. An interrupted run is resumed first.
    """
    spark = definitions.sparkSession
    files_table, lines_table = (
        PartitionedTable(
            spark,
            f"{target}/{name}.parquet",
            StructType(
                [
                    *schemas.TABLES[name],
                    *extra,
                    StructField(_LANDING_COLUMN, schemas.INT),
                ]
            ),
            [_LANDING_COLUMN],
        )
        for name, extra in (
            ("raw_files", schemas.columns(bytes=schemas.BIGINT)),
            ("raw_lines", ()),
        )
    )

    def claim_new_files() -> None:
        landed = files_table.read().where(col(_LANDING_COLUMN) < run.number)
        new_files = _list_file_metadata(folder, definitions).join(
            landed, "file_path", "anti"
        )
        files_table.write_partition(run.number, new_files)

    is_resumed = True
    while is_resumed:
        run = JobRun(spark, f"{target}/landings")
        is_resumed = run.has_finished("claim_files")
        run.once("claim_files", claim_new_files)
        with WorkFolder(spark, "lines") as work_dir:
            lines = read_numbered_lines(
                files_table.read([run.number]), folder, work_dir, range_bytes
            )
            lines_table.write_partition(
                run.number, lines.withColumn("file_id", xxhash64("file_path"))
            )
        run.close()
    with WorkFolder(spark, "definitions") as work_dir:
        # Materialize first, since the definitions may be read from the path being overwritten.
        write_parquet(
            materialize(definitions, work_dir), f"{target}/dataset_definitions.parquet"
        )
    return Deliveries.read(spark, target)


def _list_file_metadata(folder: str, definitions: DataFrame) -> DataFrame:
    dataset_conditions = {
        d.dataset: col("file_path").startswith(f"{d.container}/{d.folder_path}/")
        for d in sorted(load_definitions(definitions), key=lambda d: d.dataset)
    }
    return list_folder(definitions.sparkSession, folder).withColumns(
        {
            "file_id": xxhash64("file_path"),
            "dataset": first_match(dataset_conditions),
            "created_date": col("modified"),
        }
    )


def join_files_and_lines(deliveries: Deliveries) -> DataFrame:
    """Join each line to its file's path and dataset. Empty files get one row with line_no 0."""
    files, lines = deliveries.files, deliveries.lines
    joined = lookup_join(lines, files, "file_id", "inner")
    empty_files = files.join(lines.where(col("line_no") == 1), "file_id", "anti")
    return union_all([joined, empty_files.withColumn("line_no", lit(0))]).select(
        "file_path", "line_no", "dataset", "line_text"
    )
