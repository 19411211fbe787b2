"""Plausibility checks on well-formed reports: gaps, spikes and inconsistencies between feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    floor,
    get,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    weekday,
)

from caseload.functions.calendar import iso_week
from caseload.functions.parsing import to_count, to_plain_decimal
from caseload.functions.rates import per_100k, ratio
from caseload.indicators import AGE_BANDS, CASES, ICU_OCCUPANCY, OCCUPANCY_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import (
    first_match,
    pivot_sum,
    union_all,
    filter_valid_dates,
)
from caseload.operators.series import daily_window, day_range_window, add_day_number
from caseload.operators.sizes import estimate_num_partitions
from caseload.operators.skew import transform_with_skew_handling
from caseload.plans.dimensions import unpivot_age_bands
from caseload.plans.figures import (
    aggregate_daily_counts,
    filter_hospital_reports,
    aggregate_weekly_counts,
)
from caseload.schemas import POPULATION_YEARS
from caseload.sources.tables import read_table
from caseload.storage import materialize

_REPORTER_KEYS = ("country", "source")


def _filter_valid_case_reports(cases: DataFrame) -> DataFrame:
    """Keep case reports that have a country, a source and a valid date."""
    reports = cases.where(col("indicator") == CASES)
    return filter_valid_dates(
        reports.where("country IS NOT NULL AND source IS NOT NULL")
    )


def reporting_gaps(cases: DataFrame) -> DataFrame:
    """Find date ranges with no case count between two reported dates, per country and source."""
    reported_dates = (
        _filter_valid_case_reports(cases)
        .where("daily_count IS NOT NULL")
        .select(*_REPORTER_KEYS, "reported_date")
        .distinct()
    )
    next_date = lead("reported_date").over(daily_window(*_REPORTER_KEYS))
    return (
        add_day_number(reported_dates)
        .select(
            *_REPORTER_KEYS,
            date_add("reported_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .where("gap_days > 0")
    )


def find_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a source reported no case count."""
    return reporting_gaps(read_table(spark, data_dir, "cases_deaths"))


def detect_case_spikes(
    daily_counts: DataFrame,
    *,
    window_days: int = 28,
    min_days: int = 14,
    min_cases: int = 50,
    factor: float = 4,
) -> DataFrame:
    """Find days whose cases exceed `factor` times the median of the preceding window.

    Only reported days count. Unlike the mean, the median is robust to earlier spikes.
    """
    preceding_counts = collect_list("cases_count").over(
        day_range_window(-window_days, -1, "country")
    )
    baseline_days = col("baseline_days")
    lower_median = get("earlier", floor((baseline_days - 1) / 2).cast("int"))
    upper_median = get("earlier", floor(baseline_days / 2).cast("int"))
    return (
        add_day_number(daily_counts)
        .withColumn("earlier", preceding_counts)
        .withColumn("baseline_days", size("earlier"))
        .where((baseline_days >= min_days) & (col("cases_count") >= min_cases))
        .where(col("cases_count") > factor * array_min("earlier"))
        .withColumn("earlier", sort_array("earlier"))
        .withColumn("baseline", (lower_median + upper_median) / 2)
        .where(col("cases_count") > factor * col("baseline"))
        .select("country", "reported_date", "cases_count", "baseline", "baseline_days")
    )


def detect_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a country's cases far exceed the baseline, e.g. due to backlogs or typos."""
    return detect_case_spikes(
        aggregate_daily_counts(
            read_table(spark, data_dir, "cases_deaths"), "cases_count"
        )
    )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return reports.distinct().select(
        *_REPORTER_KEYS, "reported_date", "daily_count", "population", "rate_14_day"
    )


def _add_14_day_sum(reports: DataFrame) -> DataFrame:
    rolling_sum = F.sum("daily_count").over(day_range_window(-13, 0, *_REPORTER_KEYS))
    return add_day_number(reports).withColumn(
        "count_14_day", coalesce(rolling_sum, lit(0))
    )


def _compute_14_day_sums_by_window(reports: DataFrame, tasks: int) -> DataFrame:
    return _add_14_day_sum(
        _deduplicate_reports(reports.repartition(tasks, *_REPORTER_KEYS))
    ).drop("_day_no")


def _compute_14_day_sums_by_join(reports: DataFrame) -> DataFrame:
    """Compute rolling sums on daily totals and join them back, for keys too large for one window."""
    daily_keys = [*_REPORTER_KEYS, "reported_date"]
    reports = materialize(_deduplicate_reports(reports))
    daily_counts = reports.groupBy(*daily_keys).agg(
        F.sum("daily_count").alias("daily_count")
    )
    rolling_sums = _add_14_day_sum(daily_counts).select(*daily_keys, "count_14_day")
    return lookup_join(reports, rolling_sums, daily_keys, "inner")


def find_case_rate_mismatches(cases: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find reports whose published 14-day rate differs from the rate computed from source counts.

    Exact duplicates are counted once. Reports whose population or rate is not a plain number
    cannot be validated, but still contribute to the rolling sums.
    """
    compute_by_window = partial(
        _compute_14_day_sums_by_window, tasks=estimate_num_partitions(cases)
    )
    reports = transform_with_skew_handling(
        _filter_valid_case_reports(cases),
        _REPORTER_KEYS,
        compute_by_window,
        _compute_14_day_sums_by_join,
    )
    return reports.select(
        *_REPORTER_KEYS,
        "reported_date",
        "count_14_day",
        to_plain_decimal("rate_14_day").alias("published_rate"),
        per_100k("count_14_day", to_count("population")).alias("computed_rate"),
    ).where(F.abs(col("published_rate") - col("computed_rate")) > tolerance)


def verify_rate_14_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case reports whose published 14-day rate is inconsistent with the daily counts."""
    return find_case_rate_mismatches(read_table(spark, data_dir, "cases_deaths"))


def compare_weekly_cases(cases: DataFrame, testing: DataFrame) -> DataFrame:
    """Compare cases per country and ISO week between the daily feed and the testing feed."""
    daily_feed = aggregate_weekly_counts(cases, "cases_count").select(
        "country", iso_week("week_start").alias("year_week"), "cases_count"
    )
    testing_feed = testing.select("country", "year_week", "new_cases").dropna()
    daily_feed_cases = col("daily_feed_cases")
    testing_feed_cases = col("testing_feed_cases")
    status = first_match(
        {
            "daily_only": testing_feed_cases.isNull(),
            "testing_only": daily_feed_cases.isNull(),
            "equal": daily_feed_cases == testing_feed_cases,
        },
        "different",
    )
    return (
        union_all([daily_feed, testing_feed])
        .groupBy("country", "year_week")
        .agg(
            F.sum("cases_count").alias("daily_feed_cases"),
            F.sum("new_cases").alias("testing_feed_cases"),
        )
        .withColumns(
            {"difference": testing_feed_cases - daily_feed_cases, "status": status}
        )
    )


def reconcile_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly case counts in the testing feed with the sums of the daily feed."""
    return compare_weekly_cases(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "testing"),
    )


def find_testing_rate_mismatches(
    testing: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return one row per published testing or positivity rate that differs from the computed rate."""
    tests_done = to_count("tests_done")
    computed_rates = {
        "testing_rate": per_100k(tests_done, "population"),
        "positivity_rate": ratio(col("new_cases") * 100.0, tests_done),
    }
    rate_structs = [
        struct(
            lit(name).alias("rate"),
            col(name).alias("published"),
            value.alias("computed"),
        )
        for name, value in computed_rates.items()
    ]
    return testing.select(
        "country", "year_week", "testing_data_source", inline(array(*rate_structs))
    ).where(F.abs(col("published") - col("computed")) > tolerance)


def audit_testing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published testing and positivity rates inconsistent with the counts in the same row."""
    return find_testing_rate_mismatches(read_table(spark, data_dir, "testing"))


def find_icu_occupancy_violations(hospital: DataFrame) -> DataFrame:
    """Find days on which a source's ICU occupancy exceeds its total hospital occupancy.

    If `icu_reports` is above 1, the likely cause is a duplicate report summed during processing.
    """
    daily_occupancy = pivot_sum(
        filter_hospital_reports(hospital, OCCUPANCY_MEASURES.values()),
        [*_REPORTER_KEYS, "reported_date"],
        "value",
        OCCUPANCY_MEASURES,
        extra=[count_if(col("indicator") == ICU_OCCUPANCY).alias("icu_reports")],
    )
    return daily_occupancy.where("icu_occupancy_count > hospital_occupancy_count")


def audit_icu_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when ICU occupancy exceeds the hospital occupancy that should include it."""
    return find_icu_occupancy_violations(
        read_table(spark, data_dir, "hospital_admissions")
    )


def find_invalid_age_shares(population: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Find countries and years whose six age bands do not form a valid age distribution.

    The processed table silently sums duplicate bands and leaves missing bands null.
    """
    failure_reason = first_match(
        {
            "repeated_bands": col("share_count") > col("band_count"),
            "missing_bands": col("band_count") < len(AGE_BANDS),
            "bad_total": F.abs(col("share_total") - 100) > tolerance,
        }
    )
    return (
        unpivot_age_bands(population, POPULATION_YEARS)
        .groupBy("country_code", "year")
        .agg(
            size(collect_set("age_group")).alias("band_count"),
            count("*").alias("share_count"),
            F.round(F.sum("share"), 6).alias("share_total"),
        )
        .withColumn("problem", failure_reason)
        .where("problem IS NOT NULL")
    )


def audit_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age distributions with duplicate or missing bands, or shares that do not sum to 100."""
    return find_invalid_age_shares(read_table(spark, data_dir, "population_by_age"))


def compute_weekday_factors(daily_counts: DataFrame) -> DataFrame:
    """Compute the ratio of cases to the centered 7-day average per country and weekday (1 = Monday).

    Only days with a complete 7-day window are used, so that reporting gaps and the epidemic's
    trend are not mistaken for day-of-week seasonality.
    """
    centered_window = day_range_window(-3, 3, "country")
    return (
        add_day_number(daily_counts)
        .withColumns(
            {
                "days": count("*").over(centered_window),
                "week": F.sum("cases_count").over(centered_window),
            }
        )
        .where("days = 7")
        .groupBy("country", (weekday("reported_date") + 1).alias("weekday"))
        .agg(
            count("*").alias("day_count"),
            ratio(7 * F.sum("cases_count"), F.sum("week")).alias("weekday_factor"),
        )
    )


def weekday_reporting_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-of-week seasonality in each country's case counts."""
    return compute_weekday_factors(
        aggregate_daily_counts(
            read_table(spark, data_dir, "cases_deaths"), "cases_count"
        )
    )
