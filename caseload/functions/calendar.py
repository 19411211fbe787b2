"""Week and month labels, and timestamp helpers that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    extract,
    lit,
    lpad,
    substring,
    substring_index,
    weekday,
    weekofyear,
    when,
)

from caseload.functions import ColumnOrName, as_column
from caseload.functions.parsing import to_day

UNKNOWN_MONTH = "unknown"


def week_label(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Return a label such as '2021-W03', or null if the year or week is null."""
    padded_week = lpad(as_column(week).cast("string"), 2, "0")
    return concat(as_column(year).cast("string"), lit("-W"), padded_week)


def iso_week(day: ColumnOrName) -> Column:
    """Return a date's ISO week label using the week-based year: 2021-01-01 gives '2020-W53'."""
    return week_label(extract(lit("YEAROFWEEK"), day), weekofyear(day))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def month_partition(day: ColumnOrName) -> Column:
    """Return the month partition value for a date, or `UNKNOWN_MONTH` if the date is null."""
    return coalesce(month_label(day), lit(UNKNOWN_MONTH))


def written_month_partition(text: ColumnOrName) -> Column:
    """Return the month partition value for a date string, or `UNKNOWN_MONTH` if it is invalid."""
    return when(to_day(text).isNotNull(), substring(text, 1, 7)).otherwise(
        UNKNOWN_MONTH
    )


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Return a timestamp literal without a time zone, matching the loader's created_date type."""
    return lit(str(value)).cast("timestamp_ntz")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(20, 6)")
    return seconds.cast("double") / 3600
