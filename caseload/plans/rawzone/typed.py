"""Parse delivered lines into typed rows. Invalid fields become null; no lines are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.functions.delimited import split_fields
from caseload.functions.parsing import ascii_lower, to_day, to_int
from caseload.operators.reshape import convert_types
from caseload.sources.deliveries import (
    Deliveries,
    extract_fields_by_position,
    extract_fields_in_order,
    add_fields_array,
)
from caseload.storage import materialize

LINE_KEYS = ("file_id", "line_no")


def read_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields into `schema` columns by position, ignoring headers, and add failed_columns."""
    return convert_types(extract_fields_in_order(lines, schema.names), schema)


def read_by_header(deliveries: Deliveries, schema: StructType) -> DataFrame:
    """Parse lines like `read_by_position`, but resolve columns by name from each file's header.

    This handles reordered, added and missing columns. Matching is case-insensitive, duplicate
    names resolve to the first occurrence, and missing columns are null.
    """
    index_columns = {name: f"_place_{i}" for i, name in enumerate(schema.names)}
    headers = add_fields_array(
        deliveries.headers(), split_fields(ascii_lower("header"))
    ).select(
        "file_id",
        *(
            (array_position("fields", name.lower()) - 1).cast("int").alias(column)
            for name, column in index_columns.items()
        ),
    )
    layouts = deliveries.files.select("file_id").join(headers, "file_id", "left")
    lines = Deliveries(materialize(layouts), deliveries.lines).data_lines(
        *index_columns.values()
    )
    raw_df = extract_fields_by_position(
        lines, {name: col(column) for name, column in index_columns.items()}
    )
    return convert_types(raw_df, schema).drop(*index_columns.values())


def parse_case_lines(lines: DataFrame) -> DataFrame:
    """Parse case fields as strings by position, then cast daily_count and add `reported_date`."""
    return extract_fields_in_order(lines, schemas.CASES_DEATHS.names).withColumns(
        {"daily_count": to_int("daily_count"), "reported_date": to_day("date")}
    )


def parse_hospital_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered hospital files by position using their declared schema."""
    lines = Deliveries.read(spark, data_dir).of("hospital_admissions").data_lines()
    schema = schemas.HOSPITAL_ADMISSIONS
    return read_by_position(lines, schema).select(*LINE_KEYS, *schema.names)


def convert_testing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered testing files by header, listing cast failures in failed_columns."""
    parsed = read_by_header(
        Deliveries.read(spark, data_dir).of("testing"), schemas.TESTING
    )
    return parsed.select(*LINE_KEYS, *schemas.TESTING.names, "failed_columns")
