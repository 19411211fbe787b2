"""History of the population each source covers, which is the denominator of all its rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, when

from caseload.functions.parsing import to_count, to_grouped_count
from caseload.operators.reshape import filter_valid_dates
from caseload.operators.series import daily_window, add_day_number, so_far
from caseload.sources.tables import read_table

_REPORTER_KEYS = ("country", "source")


def build_population_history(cases: DataFrame) -> DataFrame:
    """Return one row per country, source and run of reported days with the same population.

    '1,234' and '1234' parse to the same value, and unparseable values are ignored. If a day's
    reports conflict, the maximum is used. Reverting to an earlier population starts a new period.
    """
    population = coalesce(to_count("population"), to_grouped_count("population"))
    daily_populations = (
        filter_valid_dates(cases.where("country IS NOT NULL AND source IS NOT NULL"))
        .groupBy(*_REPORTER_KEYS, "reported_date")
        .agg(F.max(population).alias("population"))
        .where("population > 0")
    )
    reporter_window = daily_window(*_REPORTER_KEYS)
    has_changed = ~col("previous").eqNullSafe(col("population"))
    return (
        add_day_number(daily_populations)
        .withColumn("previous", lag("population").over(reporter_window))
        .withColumn(
            "period_no", count_if(has_changed).over(so_far(reporter_window)).cast("int")
        )
        .groupBy(*_REPORTER_KEYS, "period_no", "population")
        .agg(
            F.max(when(has_changed, col("previous"))).alias("previous_population"),
            F.min("reported_date").alias("first_date"),
            F.max("reported_date").alias("last_date"),
            count("*").alias("reported_days"),
        )
    )


def track_source_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's periods of constant population, to help explain jumps in its rates."""
    return build_population_history(read_table(spark, data_dir, "cases_deaths"))
