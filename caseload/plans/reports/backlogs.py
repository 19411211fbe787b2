"""Redistribute backlogged case counts across the preceding reporting gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from caseload.indicators import CASES
from caseload.operators.series import daily_window, day_range_window, add_day_number
from caseload.plans.figures import filter_case_reports
from caseload.sources.tables import read_table

LEVEL_DAYS = 7

_SERIES_KEYS = ("country", "source")


def add_days_covered(reports: DataFrame, longest_silence: int | None) -> DataFrame:
    """Add `days_covered`, the number of days each source's daily `cases_count` represents.

    A report after a gap is a backlog if its count is closer to the source's prior daily baseline
    times the elapsed days than to a single day's baseline. Otherwise, the missing reports are
    treated as lost. If `longest_silence` is set, a longer gap is treated as a restart of
    reporting rather than a backlog.
    """
    window = daily_window(*_SERIES_KEYS)
    day_no = col("_day_no")
    count = col("cases_count")
    rolling_cases = F.sum(count).over(
        day_range_window(1 - LEVEL_DAYS, 0, *_SERIES_KEYS)
    )
    rolling_days = least(day_no - first(day_no).over(window) + 1, lit(LEVEL_DAYS))
    elapsed_days = day_no - lag(day_no).over(window)
    threshold = greatest(lag("level").over(window), lit(0)) * (elapsed_days + 1) / 2
    is_backlog = count > threshold
    if longest_silence is not None:
        is_backlog &= elapsed_days <= longest_silence + 1
    return (
        add_day_number(reports)
        .withColumn("level", rolling_cases / rolling_days)
        .withColumn("days_covered", when(is_backlog, elapsed_days).otherwise(1))
        .drop("_day_no", "level")
    )


def redistribute_backlogs(
    cases: DataFrame, longest_silence: int | None = None
) -> DataFrame:
    """Return the reported `cases_count` and backlog-adjusted `spread_count` per country and day.

    Backlogs are detected per source, since country totals mask a single source's gaps. Counts are
    split by integer division, with the remainder assigned to the latest days to preserve totals.
    """
    reports = (
        filter_case_reports(cases, [CASES])
        .groupBy(*_SERIES_KEYS, "reported_date")
        .agg(F.sum("daily_count").alias("cases_count"))
    )
    days_back = col("days_back")
    gets_remainder = days_back < col("cases_count") % col("days_covered")
    allocated_count = expr("cases_count DIV days_covered") + gets_remainder.cast("int")
    return (
        add_days_covered(reports, longest_silence)
        .withColumn("days_back", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy("country", date_sub("reported_date", days_back).alias("reported_date"))
        .agg(
            F.sum(when(days_back == 0, col("cases_count"))).alias("cases_count"),
            F.sum(allocated_count).alias("spread_count"),
        )
    )


def spread_case_backlogs(
    spark: SparkSession, data_dir: str, *, longest_silence: int | None = None
) -> DataFrame:
    """Return daily cases per country, with backlogs spread over the preceding reporting gaps."""
    return redistribute_backlogs(
        read_table(spark, data_dir, "cases_deaths"), longest_silence
    )
