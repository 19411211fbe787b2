"""Per-country case and death time series, and the metrics derived directly from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    lead,
    least,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from caseload.functions.calendar import month_label
from caseload.functions.rates import per_100k, ratio
from caseload.indicators import CASE_MEASURES, CASES, DEATHS
from caseload.operators.reshape import pivot_sum
from caseload.operators.series import (
    daily_window,
    day_range_window,
    add_day_number,
    so_far,
)
from caseload.plans.dimensions import get_country_attributes
from caseload.plans.figures import (
    COUNTRY_DAY_KEYS,
    filter_case_reports,
    aggregate_daily_counts,
)
from caseload.plans.reports.world import compute_weekly_incidence
from caseload.sources.tables import read_table


def add_running_totals(daily: DataFrame) -> DataFrame:
    """Add total_cases and total_deaths up to and including each day; 0 before the first count."""
    totals = {
        total_column: coalesce(
            F.sum(count_column).over(so_far(daily_window("country"))), lit(0)
        )
        for total_column, count_column in (
            ("total_cases", "cases_count"),
            ("total_deaths", "deaths_count"),
        )
    }
    return add_day_number(daily).withColumns(totals).drop("_day_no")


def cumulative_cases_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of cases and deaths per country and reported day."""
    return add_running_totals(
        aggregate_daily_counts(
            read_table(spark, data_dir, "cases_deaths"), *CASE_MEASURES
        )
    )


def compute_seven_day_incidence(
    daily: DataFrame, country_lookup: DataFrame
) -> DataFrame:
    """Compute rolling 7-day cases, week-over-week growth and incidence per 100,000 people."""
    current_week = day_range_window(-6, 0, "country")
    previous_week = day_range_window(-13, -7, "country")
    rolling_sums = add_day_number(daily).select(
        *COUNTRY_DAY_KEYS,
        F.sum("cases_count").over(current_week).alias("cases_7_day"),
        count("*").over(current_week).cast("int").alias("reported_days"),
        F.sum("cases_count").over(previous_week).alias("previous_7_day"),
    )
    return (
        rolling_sums.join(
            get_country_attributes(country_lookup, "population"), "country", "left"
        )
        .withColumn("growth_ratio", ratio("cases_7_day", "previous_7_day"))
        .withColumn("incidence_per_100k", per_100k("cases_7_day", "population"))
        .drop("population")
    )


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 7-day incidence per 100,000 people and week-over-week growth."""
    return compute_seven_day_incidence(
        aggregate_daily_counts(
            read_table(spark, data_dir, "cases_deaths"), "cases_count"
        ),
        read_table(spark, data_dir, "country_lookup"),
    )


def redistribute_negative_counts(daily: DataFrame) -> DataFrame:
    """Add `adjusted_count`: zero each negative count and deduct it from the latest prior days.

    Two running minima give the same result as applying the corrections sequentially. The forward
    minimum offsets the running sum by any excess corrections, keeping it non-negative. The
    backward minimum caps that total at the lowest total of any later day. The adjusted count is
    the day-over-day difference of the capped total.
    """
    forward_window = so_far(daily_window("country"))
    backward_window = Window.partitionBy("country").orderBy(desc("_day_no"))
    excess_correction = -least(F.min("running").over(forward_window), lit(0))
    adjusted = col("surviving") - lead("surviving", 1, 0).over(backward_window)
    return (
        add_day_number(daily)
        .withColumn("running", F.sum("cases_count").over(forward_window))
        .withColumn("standing", col("running") + excess_correction)
        .withColumn("surviving", F.min("standing").over(so_far(backward_window)))
        .select(*COUNTRY_DAY_KEYS, "cases_count", adjusted.alias("adjusted_count"))
    )


def absorb_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove negative daily case counts by deducting each correction from the preceding days."""
    return redistribute_negative_counts(
        aggregate_daily_counts(
            read_table(spark, data_dir, "cases_deaths"), "cases_count"
        )
    )


def compute_monthly_case_fatality(cases: DataFrame, lag_days: int = 14) -> DataFrame:
    """Divide monthly deaths by cases reported `lag_days` earlier, allowing for time to death."""
    offset_days = when(col("indicator") == CASES, lag_days).otherwise(0)
    monthly_totals = pivot_sum(
        filter_case_reports(cases, (CASES, DEATHS)),
        [
            "country",
            trunc(date_add("reported_date", offset_days), "month").alias("month"),
        ],
        "daily_count",
        {"deaths_count": DEATHS, "lagged_cases": CASES},
    )
    return monthly_totals.where("deaths_count IS NOT NULL").select(
        "country",
        month_label("month").alias("report_month"),
        "deaths_count",
        "lagged_cases",
        ratio("deaths_count", "lagged_cases").alias("fatality_ratio"),
    )


def lagged_case_fatality(
    spark: SparkSession, data_dir: str, *, lag_days: int = 14
) -> DataFrame:
    """Return the monthly case fatality ratio per country, with cases lagged by `lag_days`."""
    return compute_monthly_case_fatality(
        read_table(spark, data_dir, "cases_deaths"), lag_days
    )


def detect_waves(
    cases: DataFrame, country_lookup: DataFrame, threshold_per_100k: int = 100
) -> DataFrame:
    """Find each country's runs of consecutive weeks at or above the threshold, with peak weeks."""
    high_incidence_weeks = compute_weekly_incidence(cases, country_lookup).where(
        col("cases_count") * 100_000
        >= col("population").cast("bigint") * threshold_per_100k
    )
    # Gaps and islands: week_start minus 7 * row_number is constant across consecutive weeks.
    row_number = F.row_number().over(
        Window.partitionBy("country").orderBy("week_start")
    )
    peak_sort_key = struct(-col("cases_count"), "week_start")
    return (
        high_incidence_weeks.withColumn("run", date_sub("week_start", row_number * 7))
        .groupBy("country", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("week_count"),
            F.sum("cases_count").alias("cases_count"),
            min_by("week_start", peak_sort_key).alias("peak_week"),
        )
        .drop("run")
    )


def high_incidence_episodes(
    spark: SparkSession, data_dir: str, *, threshold_per_100k: int = 100
) -> DataFrame:
    """Return each country's outbreak waves: consecutive weeks of high case incidence."""
    return detect_waves(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "country_lookup"),
        threshold_per_100k,
    )
