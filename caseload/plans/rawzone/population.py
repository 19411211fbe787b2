"""Parse the population TSV files, which have no declared schema and one column per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from caseload.functions.delimited import TSV, split_plain
from caseload.functions.parsing import (
    DECIMAL_PATTERN,
    leading_number,
    matches,
    to_int,
    trailing_flag,
)
from caseload.operators.reshape import first_match
from caseload.plans.dimensions import parse_population_key
from caseload.sources.deliveries import Deliveries, add_fields_array
from caseload.storage import materialize

_DATASET = "population_by_age"


def infer_schemas(deliveries: Deliveries, delimiter: str = TSV.delimiter) -> DataFrame:
    """Infer the narrowest type (int, double or string) for each column of each file.

    Inference scans all values of all files in one pass. A single flagged cell such as '16.9 p'
    makes its column a string, so the type can differ between deliveries.
    """
    column_names = deliveries.headers().select(
        "file_id",
        posexplode(split_plain("header", delimiter)).alias("place", "column_name"),
    )
    values = deliveries.data_lines().select(
        "file_id",
        posexplode(split_plain("line_text", delimiter)).alias("place", "value"),
    )
    column_stats = (
        values.where(col("value") != "")
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("value_count"),
            bool_and(to_int("value").isNotNull()).alias("all_int"),
            bool_and(matches("value", f" *{DECIMAL_PATTERN} *")).alias("all_double"),
        )
    )
    data_type = first_match(
        {"int": col("all_int"), "double": col("all_double")}, "string"
    )
    return column_names.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        data_type.alias("data_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def infer_population_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names and inferred types of every delivered population file."""
    return infer_schemas(Deliveries.read(spark, data_dir).of(_DATASET))


def parse_yearly_shares(deliveries: Deliveries) -> DataFrame:
    """Unpivot to one row per line and year column, splitting each cell into its share and flag.

    Years are read from each file's header, so added or reordered year columns are supported.
    """
    columns = transform(
        split_plain("header", TSV.delimiter),
        lambda name, index: struct(
            (index + 1).alias("column_no"),
            when(matches(name, " *[0-9]{4} *"), trim(name).cast("int")).alias("year"),
        ),
    )
    year_columns = F.filter(
        columns, lambda c: (c["column_no"] > 1) & c["year"].isNotNull()
    )
    layouts = deliveries.headers().select("file_id", year_columns.alias("year_columns"))
    # Materialize the layouts, or Spark estimates them to be as large as the source lines.
    lines = Deliveries(materialize(layouts), deliveries.lines).data_lines(
        "year_columns"
    )
    cells = (
        add_fields_array(lines, split_plain("line_text", TSV.delimiter))
        .select("*", *parse_population_key(get("fields", 0)))
        .select("*", inline("year_columns"))
    )
    cell = get("fields", col("column_no") - 1)
    return cells.select(
        "file_id",
        "line_no",
        "column_no",
        "year",
        "age_group",
        "country_code",
        leading_number(cell).alias("share"),
        trailing_flag(cell).alias("flag"),
    )


def unpivot_population_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the delivered population files to one row per age band, country and year."""
    return parse_yearly_shares(Deliveries.read(spark, data_dir).of(_DATASET))
