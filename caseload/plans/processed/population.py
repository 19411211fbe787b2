"""Pivot population data from one row per age band and country to one row per country."""

from pyspark.sql import DataFrame, SparkSession

from caseload.functions import quoted_column
from caseload.functions.parsing import leading_number
from caseload.indicators import AGE_BANDS
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import pivot_sum, rename
from caseload.plans.dimensions import parse_population_key
from caseload.plans.processed.cases import COUNTRY_CODE_COLUMNS
from caseload.plans.processed.table import ProcessedTable
from caseload.sinks.catalog import Database
from caseload.sinks.serving import ServingDatabase
from caseload.sources.extracts import POPULATION_KEY_HEADER, population_year_header

# The serving table has never included the 15-24 age band, and consumers depend on its schema.
SERVED_BANDS = {
    name: band for name, band in AGE_BANDS.items() if name != "age_group_15_24"
}


def age_structure(
    population: DataFrame,
    lookup: DataFrame,
    year: int = 2019,
    *,
    keep_all_bands: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return each lookup country's population share per age band, sorted by country.

    `population` must have the source file's header. A flagged value such as '16.9 p' parses to its
    number and ':' to null; with `strict`, such values are cast directly, which fails in ANSI mode.
    Country codes missing from either input are dropped.
    """
    bands = AGE_BANDS if keep_all_bands else SERVED_BANDS
    raw_value = quoted_column(population_year_header(year))
    share = raw_value.cast("double") if strict else leading_number(raw_value)
    shares = population.select(
        *parse_population_key(quoted_column(POPULATION_KEY_HEADER)),
        share.alias("share"),
    )
    pivoted = rename(
        pivot_sum(shares, ["country_code"], "share", bands, on="age_group"),
        {"country_code": "country_code_2_digit"},
    )
    return (
        lookup_join(lookup, pivoted, "country_code_2_digit", "inner")
        .select("country", *COUNTRY_CODE_COLUMNS, "population", *bands)
        .orderBy("country", *COUNTRY_CODE_COLUMNS)
    )


POPULATION_TABLE = ProcessedTable(
    name="population_delta",
    serving_name="Population",
    inputs=("population_by_age", "country_lookup"),
    transform=age_structure,
    read_back_by="population",
)


def process_population(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2019,
    keep_all_bands: bool = False,
    database: Database | None = None,
    name: str | None = None,
    serving: ServingDatabase | None = None,
    serving_name: str | None = None,
) -> DataFrame:
    """Build, store and publish each country's age structure for the given year."""
    table = POPULATION_TABLE.with_options(year=year, keep_all_bands=keep_all_bands)
    return table.named(name, serving_name).build_from_tables(
        spark, data_dir, database, serving
    )
