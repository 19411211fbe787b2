"""Ratio expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from caseload.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return numerator / denominator, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, try_divide(numerator, denominator))


def per_100k(amount: ColumnOrName, population: ColumnOrName) -> Column:
    return ratio(as_column(amount).cast("double") * 100_000, population)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a zero-variance check."""
    return F.min(value) < F.max(value)
