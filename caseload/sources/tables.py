"""Reader for the input tables, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/<name>.parquet` with its declared schema to avoid a schema inference job."""
    schema = schemas.TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(schema.names)
    )
