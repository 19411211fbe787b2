"""Pivot daily cases and deaths from one row per indicator to one row per source and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from caseload.indicators import CASE_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import pivot_sum, rename
from caseload.operators.sizes import RowCounter, estimate_num_partitions
from caseload.operators.skew import transform_with_skew_handling
from caseload.plans.processed.table import ProcessedTable
from caseload.sinks.catalog import Database
from caseload.sinks.partitioned import PartitionedTable
from caseload.sinks.serving import ServingDatabase
from caseload.sources.tables import read_table
from caseload.storage import materialize, generate_folder_path

DEFAULT_CONTINENT = "Europe"
CONTINENTS = ("Africa", "America", "Asia", "Europe", "Oceania")
COUNTRY_CODE_COLUMNS = ("country_code_2_digit", "country_code_3_digit")

_SERIES_KEYS = ("continent", "country", "country_code", "population", "source")


def filter_national_reports(
    cases: DataFrame, continents: Sequence[str] = (DEFAULT_CONTINENT,)
) -> DataFrame:
    """Filter reports to the given continents, excluding regional totals (null country_code)."""
    return cases.where(
        col("continent").isin(*continents) & col("country_code").isNotNull()
    )


def pivot_counts(
    cases: DataFrame,
    continents: Sequence[str],
    measures: Mapping[str, str] = CASE_MEASURES,
) -> DataFrame:
    """Pivot and sum each measure by continent, country, code, population, source and date."""
    reports = rename(
        filter_national_reports(cases, continents), {"date": "reported_date"}
    )
    return pivot_sum(reports, [*_SERIES_KEYS, "reported_date"], "daily_count", measures)


def cases_with_codes(
    cases: DataFrame, lookup: DataFrame, continent: str = DEFAULT_CONTINENT
) -> DataFrame:
    """Pivot a continent's counts and join both country codes, which are null if unmatched.

    The aggregation and the lookup join share one shuffle by country. This also colocates each
    country's reports, so compression does not depend on the number of partitions.
    """
    projected = cases.select(*_SERIES_KEYS, "date", "indicator", "daily_count")
    row_counter = RowCounter(filter_national_reports(projected, [continent]))
    # Materialize because skew detection rescans the reports, which is slow for delimited files.
    reports = materialize(row_counter.rows)
    codes = lookup.select("country", *COUNTRY_CODE_COLUMNS)
    num_partitions = estimate_num_partitions(reports, row_counter.total())

    def transform_non_skewed(df: DataFrame) -> DataFrame:
        counts = pivot_counts(df.repartition(num_partitions, "country"), [continent])
        return counts.join(codes.hint("merge"), "country", "left")

    def transform_skewed(df: DataFrame) -> DataFrame:
        counts = pivot_counts(df, [continent])
        return lookup_join(counts, codes, "country", costly_facts=True)

    enriched = transform_with_skew_handling(
        reports, ["country"], transform_non_skewed, transform_skewed
    )
    return enriched.select(
        "country",
        *COUNTRY_CODE_COLUMNS,
        "population",
        *CASE_MEASURES,
        "reported_date",
        "source",
    )


CASES_DEATHS_TABLE = ProcessedTable(
    name="cases_deaths_delta",
    serving_name="CasesDeaths",
    inputs=("cases_deaths", "country_lookup"),
    transform=cases_with_codes,
    merge_schema=True,
)


def process_cases_deaths(
    spark: SparkSession,
    data_dir: str,
    *,
    continent: str = DEFAULT_CONTINENT,
    database: Database | None = None,
    name: str | None = None,
    serving: ServingDatabase | None = None,
    serving_name: str | None = None,
) -> DataFrame:
    """Build, store and publish Europe's daily cases and deaths with country codes."""
    table = CASES_DEATHS_TABLE.with_options(continent=continent)
    return table.named(name, serving_name).build_from_tables(
        spark, data_dir, database, serving
    )


def overwrite_continent_partitions(
    cases: DataFrame,
    target: str,
    continents: Sequence[str],
    measures: Mapping[str, str] = CASE_MEASURES,
) -> DataFrame:
    """Overwrite the given continents' partitions at `target` and return the full table."""
    counts = pivot_counts(cases, continents, measures)
    table = PartitionedTable(cases.sparkSession, target, counts.schema, ["continent"])
    table.overwrite_partitions(counts, covering=continents)
    return table.read()


def process_cases_by_continent(
    spark: SparkSession,
    data_dir: str,
    *,
    continents: Sequence[str] = CONTINENTS,
    measures: Mapping[str, str] = CASE_MEASURES,
    target: str | None = None,
) -> DataFrame:
    """Write pivoted cases and deaths partitioned by continent and return totals per partition."""
    stored = overwrite_continent_partitions(
        read_table(spark, data_dir, "cases_deaths"),
        target or generate_folder_path(spark, "cases_by_continent"),
        continents,
        measures,
    )
    return stored.groupBy("continent").agg(
        count("*").alias("row_count"),
        count_distinct("country").alias("country_count"),
        *(F.sum(name).alias(name) for name in measures),
    )
