"""Land the full extracts as files in the raw zone and inspect their contents."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from caseload.functions import quoted_column
from caseload.operators.profile import describe_schema
from caseload.operators.reshape import union_all
from caseload.session import run_concurrently
from caseload.sources.definitions import DatasetDefinition, load_definitions
from caseload.sources.extracts import EXTRACTS, as_files
from caseload.sources.files import list_files, read_delimited
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path

LANDING_REPORT_SCHEMA = "dataset string, file_count bigint, size_bytes bigint, row_count bigint, intact boolean"


def land(
    tables: Mapping[str, DataFrame],
    definitions: Sequence[DatasetDefinition],
    root: str,
    *,
    gzip: bool = True,
) -> DataFrame:
    """Write each table to its dataset's folder under `root`, using the dataset's CSV dialect.

    Returns file, byte and row counts per dataset, as read back. `intact` indicates whether the
    files match the source row count and checksum; a newline inside a field would cause a mismatch.
    Files are compressed unless `gzip` is false; `size_bytes` is their size in storage.
    """
    spark = next(iter(tables.values())).sparkSession
    selected = [
        definition for definition in definitions if definition.dataset in tables
    ]

    def copy_and_verify(definition: DatasetDefinition) -> DataFrame:
        df = tables[definition.dataset]
        folder = definition.location(root)
        extract = replace(EXTRACTS[definition.dataset], dialect=definition.dialect)
        extract.write(df, folder, gzip=gzip)
        reconciliation_inputs = [
            list_files(spark, folder).select("size_bytes"),
            _hash_rows(df, "sent"),
            _hash_rows(definition.read(spark, root), "landed"),
        ]
        counts_match = count("sent") == count("landed")
        checksums_match = F.sum("sent").eqNullSafe(F.sum("landed"))
        return union_all(reconciliation_inputs).agg(
            lit(definition.dataset).alias("dataset"),
            count("size_bytes").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
            count("landed").alias("row_count"),
            (counts_match & checksums_match).alias("intact"),
        )

    reports = run_concurrently(spark, copy_and_verify, selected)
    return (
        union_all(reports)
        if reports
        else spark.createDataFrame([], LANDING_REPORT_SCHEMA)
    )


def _hash_rows(df: DataFrame, output_column: str) -> DataFrame:
    # xxhash64 skips nulls, so include null flags to detect a value shifted to an adjacent column.
    columns = [quoted_column(column) for column in df.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return df.select(row_hash.cast("decimal(28, 0)").alias(output_column))


def land_extracts(
    spark: SparkSession, data_dir: str, *, root: str | None = None, gzip: bool = True
) -> DataFrame:
    """Copy the six extracts to the folders in their dataset definitions, and verify the copies."""
    return land(
        {name: read_table(spark, data_dir, name) for name in EXTRACTS},
        load_definitions(read_table(spark, data_dir, "dataset_definitions")),
        root or generate_folder_path(spark, "landed_extracts"),
        gzip=gzip,
    )


def describe_population_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and types that Spark infers from the full population source file.

    A year column is inferred as a string if any of its values has a flag, and must then be parsed
    before it can be summed.
    """
    extract = EXTRACTS["population_by_age"]
    with as_files(spark, data_dir, [extract.name]) as paths:
        df = read_delimited(
            spark, paths[extract.name], dialect=extract.dialect, infer_types=True
        )
    return describe_schema(df)
