"""Predict surges in a country's hospital occupancy two weeks ahead."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
)

from caseload.operators.series import day_range_window, add_day_number
from caseload.plans.figures import COUNTRY_DAY_KEYS, union_reports
from caseload.plans.models.linear import LinearModel, assemble_features
from caseload.sources.tables import read_table
from caseload.storage import materialize

LEAD_DAYS = 14
SURGE_FACTOR = 1.25
MIN_OCCUPANCY = 20
WEDNESDAY = 2

FEATURES = [
    "case_growth",
    "earlier_case_growth",
    "bed_growth",
    "earlier_bed_growth",
    "beds_against_week",
    "cases_ahead_of_beds",
]

_OCCUPANCY_COLUMN = "hospital_occupancy_count"


def aggregate_weeks_ending_wednesday(
    cases: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Return each country's Wednesday `occupancy` and daily means for the week ending that day."""
    weekday = F.weekday("reported_date")
    week_end = date_add("reported_date", pmod(WEDNESDAY - weekday, lit(7)))
    weekday_bit = call_function("shiftleft", lit(1), weekday)

    def daily_mean(measure: str) -> Column:
        # Count reported days with a weekday bitmask to avoid an extra shuffle for daily totals.
        day_count = bit_count(bit_or(when(col(measure).isNotNull(), weekday_bit)))
        return F.sum(measure) / day_count

    return (
        union_reports(cases, hospital, "cases_count", _OCCUPANCY_COLUMN)
        .groupBy("country", week_end.alias("reported_date"))
        .agg(
            daily_mean("cases_count").alias("mean_cases"),
            daily_mean(_OCCUPANCY_COLUMN).alias("mean_beds"),
            F.sum(when(weekday == WEDNESDAY, col(_OCCUPANCY_COLUMN))).alias(
                "occupancy"
            ),
        )
    )


def build_surge_features(weekly: DataFrame) -> DataFrame:
    """Build point-in-time features for Wednesdays with sufficient occupancy and a known outcome.

    Features are log ratios, so one model fits countries of any size. They are clipped so that
    data entry errors cannot dominate the fit, and default to 0 when an input is missing.
    """

    def value_at_offset(column: str, offset_days: int) -> Column:
        return F.max(column).over(day_range_window(offset_days, offset_days, "country"))

    def clipped_log_ratio(current: Column, baseline: Column) -> Column:
        log_ratio = coalesce(log1p(current) - log1p(baseline), lit(0.0))
        return greatest(least(log_ratio, lit(1.0)), lit(-1.0))

    occupancy = col("occupancy")
    cases = [value_at_offset("mean_cases", -7 * lag) for lag in range(3)]
    beds = [value_at_offset("mean_beds", -7 * lag) for lag in range(3)]
    beds_per_case = try_divide(beds[0] + beds[1], cases[1] + cases[2])
    features = (
        clipped_log_ratio(cases[0], cases[1]),
        clipped_log_ratio(cases[1], cases[2]),
        clipped_log_ratio(beds[0], beds[1]),
        clipped_log_ratio(beds[1], beds[2]),
        clipped_log_ratio(occupancy, beds[0]),
        clipped_log_ratio(cases[0] * beds_per_case, occupancy),
    )
    return (
        add_day_number(weekly)
        .select(
            *COUNTRY_DAY_KEYS,
            occupancy,
            (value_at_offset("occupancy", LEAD_DAYS) >= SURGE_FACTOR * occupancy).alias(
                "surged"
            ),
            *(
                value.alias(name)
                for name, value in zip(FEATURES, features, strict=True)
            ),
        )
        .where((occupancy >= MIN_OCCUPANCY) & col("surged").isNotNull())
    )


def fit_surge_model(training: DataFrame) -> LinearModel:
    """Fit surge log-odds by logistic regression, or use the base rate if a class is absent."""
    surge_count, row_count = training.agg(count_if("surged"), count("*")).first()
    if surge_count in (0, row_count):
        return LinearModel(
            {}, math.log((surge_count + 1) / (row_count - surge_count + 1))
        )
    labelled = assemble_features(training, FEATURES).withColumn(
        "label", col("surged").cast("double")
    )
    return LinearModel.of(
        LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled), FEATURES
    )


def predict_surges(
    cases: DataFrame, hospital: DataFrame, first_day: date | str
) -> DataFrame:
    """Train on outcomes known before `first_day` and predict surge probabilities from then on."""
    examples = materialize(
        build_surge_features(aggregate_weeks_ending_wednesday(cases, hospital))
    )
    first_day = lit(str(first_day)).cast("date")
    model = fit_surge_model(
        examples.where(date_add("reported_date", LEAD_DAYS) < first_day)
    )
    return examples.where(col("reported_date") >= first_day).select(
        *COUNTRY_DAY_KEYS,
        "occupancy",
        "surged",
        (1 / (1 + exp(-model.score()))).alias("surge_probability"),
    )


def predict_hospital_surge(
    spark: SparkSession, data_dir: str, *, first_day: date | str = date(2020, 12, 1)
) -> DataFrame:
    """For each Wednesday, predict the probability that occupancy is up 25% or more in two weeks."""
    return predict_surges(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "hospital_admissions"),
        first_day,
    )
