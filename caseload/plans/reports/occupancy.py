"""Hospital occupancy reports: weekly aggregates, peaks and forward-filled daily series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from caseload.functions.rates import per_100k, ratio
from caseload.indicators import HOSPITAL_OCCUPANCY, OCCUPANCY_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.series import forward_fill
from caseload.plans.dimensions import get_country_attributes, get_week_labels
from caseload.plans.figures import aggregate_daily_occupancy, filter_hospital_reports
from caseload.sources.tables import read_table


def aggregate_weekly_occupancy(hospital: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate hospital and ICU occupancy per country and calendar week.

    Each measure gets a count of days with data, a mean and a maximum.
    """
    calendar = get_week_labels(dim_date).select(
        col("date").cast("date").alias("reported_date"),
        col("year_week").alias("reported_year_week"),
    )
    agg_exprs = []
    for ward, measure in zip(("hospital", "icu"), OCCUPANCY_MEASURES, strict=True):
        agg_exprs += [
            count(measure).cast("int").alias(f"{ward}_days"),
            avg(measure).alias(f"mean_{ward}"),
            F.max(measure).alias(f"max_{ward}"),
        ]
    daily_occupancy = aggregate_daily_occupancy(hospital, *OCCUPANCY_MEASURES)
    joined = lookup_join(daily_occupancy, calendar, "reported_date", "inner")
    return joined.groupBy("country", "reported_year_week").agg(*agg_exprs)


def weekly_hospital_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily hospital and ICU occupancy by the date dimension's reporting weeks."""
    return aggregate_weekly_occupancy(
        read_table(spark, data_dir, "hospital_admissions"),
        read_table(spark, data_dir, "dim_date"),
    )


def find_occupancy_peaks(hospital: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find each country's earliest peak occupancy day, with its ICU share and rate per 100,000."""
    occupancy = col("hospital_occupancy_count")
    sort_key = struct(
        (-occupancy).alias("fewer_beds"), "reported_date", "icu_occupancy_count"
    )
    peaks = (
        aggregate_daily_occupancy(hospital, *OCCUPANCY_MEASURES)
        .where(occupancy.isNotNull())
        .groupBy("country")
        .agg(F.min(sort_key).alias("peak"), F.max(occupancy).alias("peak_occupancy"))
    )
    return peaks.join(
        get_country_attributes(lookup, "population"), "country", "left"
    ).select(
        "country",
        col("peak.reported_date").alias("peak_date"),
        "peak_occupancy",
        ratio("peak.icu_occupancy_count", "peak_occupancy").alias("icu_share"),
        "population",
        per_100k("peak_occupancy", "population").alias("peak_per_100k"),
    )


def peak_hospital_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's peak hospital occupancy relative to its ICU use and population."""
    return find_occupancy_peaks(
        read_table(spark, data_dir, "hospital_admissions"),
        read_table(spark, data_dir, "country_lookup"),
    )


def forward_fill_occupancy(hospital: DataFrame) -> DataFrame:
    """Return daily occupancy over each source's date range, forward-filling missing days."""
    reported = (
        filter_hospital_reports(hospital, [HOSPITAL_OCCUPANCY])
        .where("source IS NOT NULL")
        .groupBy("country", "source", "reported_date")
        .agg(F.sum("value").alias("hospital_occupancy_count"))
    )
    return forward_fill(reported, ["country", "source"])


def fill_occupancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each source's hospital occupancy into a continuous daily series."""
    return forward_fill_occupancy(read_table(spark, data_dir, "hospital_admissions"))
