"""Raw table inspection: previews, column profiles and spot checks of processed output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc

from caseload.indicators import CASE_MEASURES, OCCUPANCY_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.profile import preview, profile_columns
from caseload.operators.reshape import pivot_sum
from caseload.plans.processed.cases import filter_national_reports
from caseload.plans.processed.hospital import normalize_hospital_columns, split_reports
from caseload.sources.tables import read_table


def preview_hospital_reports(
    spark: SparkSession, data_dir: str, *, size: int = 1000
) -> DataFrame:
    """Return a deterministic preview of hospital reports, sorted by country and descending date."""
    sort_order = [
        asc("country"),
        desc("reported_date"),
        *map(asc, ("indicator", "source", "reported_year_week", "value")),
    ]
    reports = normalize_hospital_columns(
        read_table(spark, data_dir, "hospital_admissions")
    )
    return preview(reports, sort_order, size)


def profile_cases_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw cases table: type, null count, distinct count and range."""
    return profile_columns(read_table(spark, data_dir, "cases_deaths"))


def compare_reports_to_totals(
    cases: DataFrame, country_code: str, date: str
) -> DataFrame:
    """Join the raw reports for one country and date to the processed totals they contribute to."""
    group_keys = ["country", "population", "source"]
    reports = (
        filter_national_reports(cases)
        .where((col("country_code") == country_code) & (col("date") == date))
        .select(*group_keys, "indicator", "daily_count")
    )
    totals = pivot_sum(reports, group_keys, "daily_count", CASE_MEASURES)
    return lookup_join(reports, totals, group_keys, "inner", nulls_match=True)


def spot_check_country_day(
    spark: SparkSession,
    data_dir: str,
    *,
    country_code: str = "GBR",
    date: str = "2020-10-25"
) -> DataFrame:
    """Return a European country's raw reports for one date alongside their processed totals."""
    return compare_reports_to_totals(
        read_table(spark, data_dir, "cases_deaths"), country_code, date
    )


def get_occupancy_with_report_counts(hospital: DataFrame, country: str) -> DataFrame:
    """Aggregate one country's occupancy by date and source, with the raw report count per row."""
    group_keys = ["reported_date", "source"]
    daily_reports = split_reports(hospital.where(col("country") == country))["daily"]
    occupancy = pivot_sum(
        daily_reports,
        group_keys,
        "value",
        OCCUPANCY_MEASURES,
        extra=[count("*").alias("report_rows")],
    )
    return occupancy.select(*group_keys, "report_rows", *OCCUPANCY_MEASURES)


def spot_check_hospital_country(
    spark: SparkSession, data_dir: str, *, country: str = "Austria"
) -> DataFrame:
    """Return one country's daily occupancy and the number of raw reports summed into each row."""
    return get_occupancy_with_report_counts(
        read_table(spark, data_dir, "hospital_admissions"), country
    )
