"""DataFrame reshaping: pivots, conditional splits, column renames and type conversions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when
from pyspark.sql.types import StructType

from caseload.functions import ColumnOrName, as_column
from caseload.functions.parsing import to_day, to_type


def pivot_columns(
    value: ColumnOrName, measures: Mapping[str, str], on: str = "indicator"
) -> dict[str, Column]:
    """Build a column per `measures` entry (name: indicator): `value` if `on` matches, else null."""
    return {
        name: when(col(on) == indicator, as_column(value))
        for name, indicator in measures.items()
    }


def pivot_sum(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value: ColumnOrName,
    measures: Mapping[str, str],
    *,
    on: str = "indicator",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Pivot long to wide: one row per key with the sum of each measure and any `extra` aggregates.

    A measure with no values is null, not 0, and a key with only unlisted indicators still gets a
    row. Conditional aggregation needs one shuffle, whereas `DataFrame.pivot` needs two.
    """
    sums = (
        F.sum(column).alias(name)
        for name, column in pivot_columns(value, measures, on).items()
    )
    return df.groupBy(*keys).agg(*sums, *extra)


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first true condition, or `default`. Null conditions count as false."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return coalesce(*names, lit(default).cast("string"))


def split_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], default: str
) -> dict[str, DataFrame]:
    """Split a DataFrame into named branches, with every row in exactly one.

    Each row is routed to the first branch whose condition is true, or else to the `default` branch.
    """
    branch = first_match(conditions, default)
    return {name: df.where(branch == name) for name in (*conditions, default)}


def rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising ValueError for missing ones, which Spark would silently ignore."""
    missing_cols = [name for name in column_mapping if name not in df.columns]
    if missing_cols:
        raise ValueError(f"cannot rename missing columns: {', '.join(missing_cols)}")
    return df.withColumnsRenamed(dict(column_mapping))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_valid_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep rows where `date_col` is a valid yyyy-MM-dd date, and parse it into `reported_date`."""
    return df.where(to_day(date_col).isNotNull()).withColumn(
        "reported_date", col(date_col).try_cast("date")
    )


def convert_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in `schema`, and record failures in `failed_columns`.

    A value that fails to cast becomes null without affecting other fields. `failed_columns` is a
    comma-separated list in schema order, or null if every cast succeeds.
    """
    casts = {
        field.name: to_type(field.name, field.dataType.simpleString())
        for field in schema
    }
    failures = [
        when(col(name).isNotNull() & value.isNull(), lit(name))
        for name, value in casts.items()
    ]
    failed_columns = nullif(concat_ws(",", *failures), lit(""))
    return df.withColumns({**casts, "failed_columns": failed_columns})
