"""Declared schemas of the input tables, with their columns in file order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return columns(**dict.fromkeys(schema.names, STRING))


def _build_update_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField("update_id", BIGINT),
            *schema.fields,
            StructField("created_date", TIMESTAMP_NTZ),
        ]
    )


CASES_DEATHS = columns(
    country=STRING,
    country_code=STRING,
    continent=STRING,
    population=STRING,
    indicator=STRING,
    daily_count=INT,
    date=STRING,
    rate_14_day=STRING,
    source=STRING,
)

HOSPITAL_ADMISSIONS = columns(
    country=STRING,
    indicator=STRING,
    date=DATE,
    year_week=STRING,
    value=DOUBLE,
    source=STRING,
    url=STRING,
)

TESTING = columns(
    country=STRING,
    country_code=STRING,
    year_week=STRING,
    new_cases=INT,
    tests_done=STRING,
    population=INT,
    testing_rate=DOUBLE,
    positivity_rate=DOUBLE,
    testing_data_source=STRING,
)

POPULATION_YEARS = range(2008, 2020)

POPULATION_BY_AGE = columns(
    indic_de_geo_time=STRING, **{f"y{year}": STRING for year in POPULATION_YEARS}
)

COUNTRY_LOOKUP = columns(
    country=STRING,
    country_code_2_digit=STRING,
    country_code_3_digit=STRING,
    continent=STRING,
    population=INT,
)

DIM_DATE = columns(
    date_key=STRING,
    date=STRING,
    year=STRING,
    month=STRING,
    day=STRING,
    day_name=STRING,
    day_of_year=STRING,
    week_of_month=STRING,
    week_of_year=STRING,
    month_name=STRING,
    year_month=STRING,
    year_week=STRING,
)

CASE_UPDATES = _build_update_schema(CASES_DEATHS)

HOSPITAL_UPDATES = _build_update_schema(HOSPITAL_ADMISSIONS)

RAW_FILES = columns(
    file_id=BIGINT, dataset=STRING, file_path=STRING, created_date=TIMESTAMP_NTZ
)

RAW_LINES = columns(file_id=BIGINT, line_no=BIGINT, line_text=STRING)

DATASET_DEFINITIONS = columns(
    dataset=STRING,
    container=STRING,
    folder_path=STRING,
    column_delimiter=STRING,
    quote_char=STRING,
    escape_char=STRING,
    column_names=ArrayType(STRING),
    column_types=ArrayType(STRING),
)

TABLES = {
    "cases_deaths": CASES_DEATHS,
    "hospital_admissions": HOSPITAL_ADMISSIONS,
    "testing": TESTING,
    "population_by_age": POPULATION_BY_AGE,
    "country_lookup": COUNTRY_LOOKUP,
    "dim_date": DIM_DATE,
    "case_updates": CASE_UPDATES,
    "hospital_updates": HOSPITAL_UPDATES,
    "raw_files": RAW_FILES,
    "raw_lines": RAW_LINES,
    "dataset_definitions": DATASET_DEFINITIONS,
}
