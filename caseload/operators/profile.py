"""Data profiling: schema descriptions, column statistics and deterministic previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    row_number,
    stack,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from caseload.functions import quoted_column


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column: column_no (1-based), column_name, data_type and nullable."""
    field_structs = [
        struct(
            lit(column_no).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.nullable).alias("nullable"),
        )
        for column_no, field in enumerate(df.schema, start=1)
    ]
    return df.sparkSession.range(0, 1, 1, 1).select(inline(array(*field_structs)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and max length in one scan.

    Min and max compare integral columns numerically and all other columns as strings.
    """
    stack_args = [
        arg
        for column_no, name in enumerate(df.columns, start=1)
        for arg in (lit(column_no), quoted_column(name).cast("string"))
    ]
    value_counts_df = (
        df.select(stack(lit(len(df.columns)), *stack_args).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
    )
    integral_positions = [
        column_no
        for column_no, field in enumerate(df.schema, start=1)
        if isinstance(field.dataType, IntegralType)
    ]
    numeric_value = when(
        col("column_no").isin(integral_positions), col("value").cast("bigint")
    )
    stats_df = value_counts_df.groupBy("column_no").agg(
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        coalesce(F.min(numeric_value).cast("string"), F.min("value")).alias(
            "min_value"
        ),
        coalesce(F.max(numeric_value).cast("string"), F.max("value")).alias(
            "max_value"
        ),
        F.max(length("value")).alias("max_length"),
    )
    return (
        describe_schema(df)
        .join(stats_df, "column_no", "left")
        .fillna(0, ["null_count", "distinct_count"])
        .drop("column_no", "nullable")
    )


def preview(df: DataFrame, order: Sequence[Column], num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows sorted by `order`, numbered in `row_no`.

    Each task keeps only its local top N rows, which avoids a global sort.
    """
    row_no = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(num_rows).select(row_no.alias("row_no"), "*")
