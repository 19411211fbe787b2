"""Demographic reports: population by age band, ageing trends and mortality by age structure."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, regr_slope

from caseload.functions.rates import per_100k, ratio
from caseload.indicators import AGE_BANDS, CASE_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import pivot_sum
from caseload.plans.dimensions import (
    get_age_shares,
    get_country_attributes,
    max_valid_population,
)
from caseload.plans.figures import filter_case_reports
from caseload.schemas import POPULATION_YEARS
from caseload.sources.tables import read_table

_OLDEST_BANDS = (AGE_BANDS["age_group_65_79"], AGE_BANDS["age_group_80_max"])


def compute_age_band_populations(population: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute headcounts per two-letter country code and age band from population shares."""
    country_populations = (
        lookup.groupBy(col("country_code_2_digit").alias("country_code"))
        .agg(max_valid_population())
        .where("population IS NOT NULL")
    )
    headcount = col("population") * col("share") / 100
    return (
        get_age_shares(population)
        .join(country_populations, "country_code")
        .select(
            "country_code",
            "age_group",
            "population",
            "share",
            headcount.alias("people"),
        )
    )


def age_band_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the 2019 age-band percentages to headcounts per country."""
    return compute_age_band_populations(
        read_table(spark, data_dir, "population_by_age"),
        read_table(spark, data_dir, "country_lookup"),
    )


def compute_elderly_shares(
    population: DataFrame, years: Iterable[int] = (2019,)
) -> DataFrame:
    """Compute `share_65_plus` per country_code and year where both 65+ age bands have data."""
    return (
        get_age_shares(population, years)
        .where(col("age_group").isin(*_OLDEST_BANDS))
        .groupBy("country_code", "year")
        .agg(F.sum("share").alias("share_65_plus"), count("*").alias("bands"))
        .where(col("bands") == len(_OLDEST_BANDS))
        .drop("bands")
    )


def compute_ageing_trends(population: DataFrame) -> DataFrame:
    """Return the 65+ population share per country_code for its first and last available years.

    `points_per_year` is the least-squares slope over all available years, or null with only one.
    """
    return (
        compute_elderly_shares(population, POPULATION_YEARS)
        .groupBy("country_code")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("share_65_plus", "year").alias("first_share"),
            max_by("share_65_plus", "year").alias("last_share"),
            regr_slope("share_65_plus", "year").alias("points_per_year"),
        )
    )


def population_ageing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trend in each country's 65+ population share."""
    return compute_ageing_trends(read_table(spark, data_dir, "population_by_age"))


def compare_mortality_and_age(
    cases: DataFrame, population: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the death rate, case fatality ratio and 65+ population share per country.

    Countries with no death count, population or 65+ share are excluded.
    """
    totals = pivot_sum(
        filter_case_reports(cases, CASE_MEASURES.values()),
        ["country"],
        "daily_count",
        CASE_MEASURES,
    )
    elderly_shares = compute_elderly_shares(population).withColumnRenamed(
        "country_code", "country_code_2_digit"
    )
    countries = get_country_attributes(lookup, "country_code_2_digit", "population")
    return (
        lookup_join(countries, elderly_shares, "country_code_2_digit", "inner")
        .join(totals, "country")
        .where("deaths_count IS NOT NULL AND population IS NOT NULL")
        .select(
            "country",
            "share_65_plus",
            "deaths_count",
            per_100k("deaths_count", "population").alias("deaths_per_100k"),
            ratio("deaths_count", "cases_count").alias("fatality_ratio"),
        )
    )


def mortality_by_age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's death rate and case fatality ratio with its 65+ population share."""
    table_names = ("cases_deaths", "population_by_age", "country_lookup")
    return compare_mortality_and_age(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
