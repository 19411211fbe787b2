"""Window functions for daily time series.

Every function here expects one row per series and day. Window size is then bounded by the number
of calendar days, regardless of the number of underlying reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
)

DATE_COLUMN = "reported_date"


def daily_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window per series. Derived windows share one shuffle and one sort."""
    return Window.partitionBy(*keys).orderBy("_day_no")


def day_range_window(start: int, end: int, *keys: str) -> WindowSpec:
    """Return a window from `start` to `end` calendar days relative to the current row, inclusive."""
    return daily_window(*keys).rangeBetween(start, end)


def so_far(order: WindowSpec) -> WindowSpec:
    """Frame an ordered window to cover all rows up to and including the current row."""
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_day_number(df: DataFrame) -> DataFrame:
    """Add `_day_no`, the ordering column for `daily_window` and `day_range_window`."""
    return df.withColumn("_day_no", unix_date(DATE_COLUMN))


def weighted_lag_sum(value: Column, weights: Sequence[int], *keys: str) -> Column:
    """Sum weights[k - 1] times the value k calendar days earlier; missing days contribute 0."""
    window = daily_window(*keys)
    weight_array = lit(list(weights))
    terms = []
    for lag_rows in range(1, len(weights) + 1):
        lag_days = col("_day_no") - lag("_day_no", lag_rows).over(window)
        term = get(weight_array, lag_days - 1) * lag(value, lag_rows).over(window)
        terms.append(coalesce(term, lit(0)))
    return sum(terms[1:], terms[0])


def forward_fill(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing days in each series; `days_stale` is the age of the source row."""
    days_until_next = lead("_day_no").over(daily_window(*keys)) - col("_day_no")
    return (
        add_day_number(df)
        .withColumn("_stands_for", coalesce(days_until_next, lit(1)))
        .withColumn("days_stale", explode(sequence(lit(0), col("_stands_for") - 1)))
        .withColumn(DATE_COLUMN, date_add(DATE_COLUMN, "days_stale"))
        .drop("_day_no", "_stands_for")
    )


def collect_series_arrays(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each series into one row, with `days` and `values` arrays in date order."""
    sorted_points = sort_array(collect_list(struct(DATE_COLUMN, value_col)))
    points = col("points")
    return (
        df.groupBy(*keys)
        .agg(sorted_points.alias("points"))
        .select(
            *keys, points[DATE_COLUMN].alias("days"), points[value_col].alias("values")
        )
    )
