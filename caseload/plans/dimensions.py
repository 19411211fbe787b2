"""Country, calendar and age dimensions, deduplicated to one row per key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, lit, struct, when

from caseload.functions import ColumnOrName
from caseload.functions.calendar import iso_week, week_label
from caseload.functions.parsing import extract_key_part, leading_number, to_day
from caseload.indicators import AGE_BANDS


def max_valid_population() -> Column:
    """Aggregate the maximum positive population; the hand-edited lookup may have 0s or conflicts."""
    return F.max(when(col("population") > 0, col("population"))).alias("population")


def get_country_attributes(lookup: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with one row per country name, to prevent join fan-out.

    Conflicting lookup rows resolve to the minimum string value and the maximum population.
    """
    agg_exprs = [
        max_valid_population() if c == "population" else F.min(c).alias(c)
        for c in columns
    ]
    return lookup.where("country IS NOT NULL").groupBy("country").agg(*agg_exprs)


def get_week_labels(dim_date: DataFrame, *, iso: bool = False) -> DataFrame:
    """Return each calendar `date` with its `year_week` label.

    The label combines the date dimension's year and week number, which can differ from the ISO week
    around New Year: 2021-01-01 gets '2021-W53'. With `iso`, it is derived from the date instead.
    """
    label = iso_week(to_day("date")) if iso else week_label("year", "week_of_year")
    return dim_date.select("date", label.alias("year_week"))


def get_week_bounds(dim_date: DataFrame, *, iso: bool = False) -> DataFrame:
    """Return the start and end dates, as strings, for each `year_week` label."""
    return (
        get_week_labels(dim_date, iso=iso)
        .groupBy("year_week")
        .agg(
            F.min("date").alias("reported_week_start_date"),
            F.max("date").alias("reported_week_end_date"),
        )
    )


def parse_population_key(key: ColumnOrName) -> list[Column]:
    """Parse `age_group` and `country_code` from a composite key such as 'PC_Y0_14,AT'."""
    return [
        extract_key_part(key, 0).alias("age_group"),
        extract_key_part(key, 1).alias("country_code"),
    ]


def unpivot_age_bands(population: DataFrame, years: Iterable[int]) -> DataFrame:
    """Unpivot the six age bands to country_code, age_group, year and share, dropping nulls."""
    year_structs = [
        struct(lit(year).alias("year"), leading_number(f"y{year}").alias("share"))
        for year in years
    ]
    return (
        population.select(
            *parse_population_key("indic_de_geo_time"),
            array(*year_structs).alias("cells"),
        )
        .where(col("age_group").isin(*AGE_BANDS.values()))
        .select("country_code", "age_group", inline_outer("cells"))
        .dropna()
    )


def get_age_shares(population: DataFrame, years: Iterable[int] = (2019,)) -> DataFrame:
    """Return the percentage `share` per country_code, age_group and year (max if duplicated)."""
    keys = ["country_code", "age_group", "year"]
    return (
        unpivot_age_bands(population, years)
        .groupBy(*keys)
        .agg(F.max("share").alias("share"))
    )
