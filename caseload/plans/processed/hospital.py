"""Split hospital reports by indicator into daily occupancy and weekly admissions tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit

from caseload.indicators import (
    ADMISSION_MEASURES,
    OCCUPANCY_MEASURES,
    WEEKLY_INDICATORS,
)
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import (
    first_match,
    pivot_sum,
    rename,
    split_by_conditions,
    union_all,
)
from caseload.plans.dimensions import get_week_bounds
from caseload.plans.processed.cases import COUNTRY_CODE_COLUMNS
from caseload.plans.processed.table import ProcessedTable
from caseload.sinks.catalog import Database
from caseload.sinks.files import write_branches
from caseload.sinks.serving import ServingDatabase
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path

BRANCHES = ("daily", "weekly", "reject")

_COUNTRY_COLUMNS = ("country", *COUNTRY_CODE_COLUMNS, "population")


def normalize_hospital_columns(hospital: DataFrame) -> DataFrame:
    """Rename the raw columns to their processed-zone names and drop the url."""
    renamed = rename(
        hospital, {"date": "reported_date", "year_week": "reported_year_week"}
    )
    return renamed.select(
        "country", "indicator", "reported_date", "reported_year_week", "value", "source"
    )


def _branch_conditions(weekly_indicators: Sequence[str]) -> dict[str, Column]:
    indicator = col("indicator")
    return {"reject": indicator.isNull(), "weekly": indicator.isin(*weekly_indicators)}


def split_reports(
    hospital: DataFrame, weekly_indicators: Sequence[str] = WEEKLY_INDICATORS
) -> dict[str, DataFrame]:
    """Split reports by branch. Null indicators are rejected; other non-weekly ones are daily."""
    return split_by_conditions(
        normalize_hospital_columns(hospital),
        _branch_conditions(weekly_indicators),
        "daily",
    )


def _join_country_attributes(
    sums: DataFrame, lookup: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Join country codes and population to aggregated reports, preserving join fan-out.

    Joining before aggregation would count a report once per duplicate lookup row. Multiplying the
    sums by the number of those rows gives the same result with a much smaller shuffle.
    """
    countries = lookup.groupBy(*_COUNTRY_COLUMNS).agg(count("*").alias("lookup_rows"))
    multiplier = coalesce("lookup_rows", lit(1))
    return lookup_join(sums, countries, "country", costly_facts=True).withColumns(
        {name: col(name) * multiplier for name in measures}
    )


def daily_occupancy(hospital: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return hospital and ICU occupancy per country, source and day, latest day first."""
    keys = ["country", "reported_date", "source"]
    sums = pivot_sum(
        split_reports(hospital)["daily"], keys, "value", OCCUPANCY_MEASURES
    )
    return (
        _join_country_attributes(sums, lookup, OCCUPANCY_MEASURES)
        .select(*_COUNTRY_COLUMNS, "reported_date", "source", *OCCUPANCY_MEASURES)
        .orderBy("country", desc("reported_date"), "source")
    )


def weekly_admissions(
    hospital: DataFrame,
    lookup: DataFrame,
    dim_date: DataFrame,
    *,
    iso_weeks: bool = False,
) -> DataFrame:
    """Return admission rates per country, source and week, latest week first.

    Reports whose week label has no match in the date dimension are dropped.
    """
    keys = ["country", "reported_year_week", "source"]
    sums = pivot_sum(
        split_reports(hospital)["weekly"], keys, "value", ADMISSION_MEASURES
    )
    weeks = rename(
        get_week_bounds(dim_date, iso=iso_weeks), {"year_week": "reported_year_week"}
    )
    with_week_bounds = lookup_join(sums, weeks, "reported_year_week", "inner")
    return (
        _join_country_attributes(with_week_bounds, lookup, ADMISSION_MEASURES)
        .select(
            *_COUNTRY_COLUMNS,
            "reported_year_week",
            "source",
            "reported_week_start_date",
            "reported_week_end_date",
            *ADMISSION_MEASURES,
        )
        .orderBy("country", desc("reported_week_start_date"), "source")
    )


DAILY_HOSPITAL_TABLE = ProcessedTable(
    name="daily_hospital_admissions_delta",
    serving_name="DailyHospitalAdmissions",
    inputs=("hospital_admissions", "country_lookup"),
    transform=daily_occupancy,
)

WEEKLY_HOSPITAL_TABLE = ProcessedTable(
    name="weekly_hospital_admissions_delta",
    serving_name="WeeklyHospitalAdmissions",
    inputs=("hospital_admissions", "country_lookup", "dim_date"),
    transform=weekly_admissions,
)


def process_hospital_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    name: str | None = None,
    serving: ServingDatabase | None = None,
    serving_name: str | None = None,
) -> DataFrame:
    """Build, store and publish daily hospital and ICU occupancy."""
    table = DAILY_HOSPITAL_TABLE.named(name, serving_name)
    return table.build_from_tables(spark, data_dir, database, serving)


def process_hospital_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    iso_weeks: bool = False,
    database: Database | None = None,
    name: str | None = None,
    serving: ServingDatabase | None = None,
    serving_name: str | None = None,
) -> DataFrame:
    """Build, store and publish weekly admission rates with each week's start and end date."""
    table = WEEKLY_HOSPITAL_TABLE.with_options(iso_weeks=iso_weeks)
    return table.named(name, serving_name).build_from_tables(
        spark, data_dir, database, serving
    )


def write_report_branches(
    hospital: DataFrame,
    target: str,
    weekly_indicators: Sequence[str] = WEEKLY_INDICATORS,
) -> dict[str, DataFrame]:
    """Write the branches of `split_reports` to `target/branch=<name>`, reading the input once."""
    branch = first_match(_branch_conditions(weekly_indicators), "daily")
    routed = normalize_hospital_columns(hospital).withColumn("branch", branch)
    return write_branches(routed, "branch", BRANCHES, target)


def route_hospital_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    weekly_indicators: Sequence[str] = WEEKLY_INDICATORS,
    target: str | None = None,
) -> DataFrame:
    """Write each hospital report to the daily, weekly or reject table, and return their union."""
    branches = write_report_branches(
        read_table(spark, data_dir, "hospital_admissions"),
        target or generate_folder_path(spark, "hospital_branches"),
        weekly_indicators,
    )
    return union_all(
        df.select(lit(name).alias("branch"), "*") for name, df in branches.items()
    )
