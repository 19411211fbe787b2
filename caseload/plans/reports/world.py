"""Comparisons across countries: totals by continent, weekly rankings and pooled testing rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, grouping, lit, row_number

from caseload.functions.calendar import month_label
from caseload.functions.parsing import to_count
from caseload.functions.rates import per_100k, ratio
from caseload.indicators import CASE_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import first_match, pivot_sum
from caseload.plans.dimensions import get_country_attributes
from caseload.plans.figures import filter_case_reports, aggregate_weekly_counts
from caseload.sources.tables import read_table


def build_monthly_rollup(cases: DataFrame) -> DataFrame:
    """Roll up cases and deaths by country, continent and world, per month and over 'all' months.

    The six grouping sets expand pre-aggregated country-month rows rather than the raw reports.
    """
    monthly_totals = pivot_sum(
        filter_case_reports(cases, CASE_MEASURES.values()),
        ["continent", "country", month_label("date").alias("month")],
        "daily_count",
        CASE_MEASURES,
    )
    geo_levels = (["continent", "country"], ["continent"], [])
    grouping_sets = [geo + period for geo in geo_levels for period in (["month"], [])]
    level = first_match(
        {"world": grouping("continent") == 1, "continent": grouping("country") == 1},
        "country",
    )
    return (
        monthly_totals.groupingSets(grouping_sets, "continent", "country", "month")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in CASE_MEASURES))
        .select(
            "level",
            "continent",
            "country",
            coalesce("month", lit("all")).alias("report_month"),
            *CASE_MEASURES,
        )
    )


def continent_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cases and deaths at country, continent and world level."""
    return build_monthly_rollup(read_table(spark, data_dir, "cases_deaths"))


def compute_weekly_incidence(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return weekly case counts and population for countries with a known population."""
    populations = get_country_attributes(lookup, "population").where(
        "population IS NOT NULL"
    )
    return aggregate_weekly_counts(cases, "cases_count").join(populations, "country")


def rank_countries_by_incidence(
    cases: DataFrame, lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's `top_n` countries by cases per 100,000 people, breaking ties by name.

    Spark applies the rank limit in every task before the shuffle, so each weekly window partition
    receives only the top rows from each task.
    """
    window = Window.partitionBy("week_start").orderBy(desc("cases_per_100k"), "country")
    return (
        compute_weekly_incidence(cases, lookup)
        .withColumn("cases_per_100k", per_100k("cases_count", "population"))
        .withColumn("rank_no", row_number().over(window))
        .where(col("rank_no") <= top_n)
        .select(
            "week_start",
            "rank_no",
            "country",
            "population",
            "cases_count",
            "cases_per_100k",
        )
    )


def top_countries_by_week(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the countries with the highest case incidence in each week."""
    return rank_countries_by_incidence(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "country_lookup"),
        places,
    )


def compute_pooled_testing_rates(testing: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute testing and positivity rates per continent and week from summed counts.

    Averaging the published rates would weight small and large populations equally.
    """
    valid_reports = testing.withColumn("tests_done", to_count("tests_done")).where(
        "year_week IS NOT NULL AND new_cases IS NOT NULL AND population > 0 AND tests_done > 0"
    )
    return (
        lookup_join(
            valid_reports, get_country_attributes(lookup, "continent"), "country"
        )
        .groupBy("continent", "year_week")
        .agg(
            count("*").alias("report_count"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("tests_done").alias("tests_done"),
            ratio(F.sum("new_cases") * 100.0, F.sum("tests_done")).alias(
                "positivity_rate"
            ),
            per_100k(F.sum("tests_done"), F.sum("population")).alias("testing_rate"),
        )
    )


def testing_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly testing and positivity rates by continent, weighted by population and tests."""
    return compute_pooled_testing_rates(
        read_table(spark, data_dir, "testing"),
        read_table(spark, data_dir, "country_lookup"),
    )
