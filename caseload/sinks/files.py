"""Writers for folders of delimited or Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload import storage
from caseload.functions.delimited import CSV, Dialect
from caseload.session import CONCURRENT_WRITER_SETTINGS, with_defaults


def write_delimited(
    rows: DataFrame,
    folder: str,
    dialect: Dialect = CSV,
    *,
    gzip: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite a folder with delimited files that have a header row, leaving text unchanged.

    Each task writes one file, or rolls over to a new one every `rows_per_file` rows.
    """
    options = dialect.options()
    if gzip:
        options |= {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    if rows_per_file:
        options["maxRecordsPerFile"] = str(rows_per_file)
    rows.write.options(**options).csv(folder, mode="overwrite")


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with Parquet files and return a DataFrame that reads from them."""
    rows.write.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def append_with_schema_evolution(rows: DataFrame, folder: str) -> DataFrame:
    """Append rows that may have new columns, and return the table with the merged schema.

    Older files are not rewritten; their rows read as null in the new columns.
    """
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.parquet(folder, mergeSchema=True)


def write_branches(
    rows: DataFrame, column: str, branches: Sequence[str], folder: str
) -> dict[str, DataFrame]:
    """Overwrite one table per value of `column`, at `folder/<column>=<value>`, in one pass.

    A single job writes all branches, so each row lands in exactly one. A branch without rows
    still gets a readable, empty table. Returns a DataFrame over each branch's written files.
    """
    spark = rows.sparkSession
    with with_defaults(spark, CONCURRENT_WRITER_SETTINGS):
        rows.write.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite", partitionBy=column
        )
    data_df = rows.drop(column)
    paths = {branch: f"{folder}/{column}={branch}" for branch in branches}
    for path in paths.values():
        if not storage.exists(spark, path):
            data_df.limit(0).write.parquet(path)
    return {
        branch: spark.read.schema(data_df.schema).parquet(paths[branch])
        for branch in paths
    }
