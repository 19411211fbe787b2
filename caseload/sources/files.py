"""Read delimited files with a header row, and list the files in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from caseload.functions.delimited import CSV, Dialect


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dialect: Dialect = CSV,
    *,
    infer_types: bool = False,
) -> DataFrame:
    """Read a delimited file with a header row, or a folder of such files.

    An explicit `schema` is applied by position, regardless of the header, and values that cannot
    be parsed become null. Without one, column names come from the header and all columns are
    strings, unless `infer_types` is set, which costs a second pass over the files.
    """
    return spark.read.options(**dialect.options()).csv(
        path, schema=schema, inferSchema=infer_types, mode="PERMISSIVE"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path, name, size and modification time of each non-empty file under a folder.

    No file is opened.
    """
    return (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select(
            col("path").alias("file_path"),
            substring_index("path", "/", -1).alias("file_name"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )
    )
