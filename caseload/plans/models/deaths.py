"""Forecast next week's deaths from the previous three weeks of deaths and cases."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    unix_date,
)

from caseload.indicators import CASE_MEASURES
from caseload.plans.figures import aggregate_weekly_counts
from caseload.plans.models.linear import LinearModel
from caseload.sources.tables import read_table
from caseload.storage import materialize

HISTORY_WEEKS = 3
FATALITY_WEEKS = 8
FEATURES = [f"{prefix}_{lag}" for prefix in ("deaths", "expected") for lag in (1, 2, 3)]
NAIVE_BASELINE = LinearModel({"deaths_1": 1.0})

_IRLS_ITERATIONS = 3
# Strength of the shrinkage towards the naive baseline, measured in average training rows.
_PRIOR_WEEKS = 2


def build_death_features(weekly: DataFrame) -> DataFrame:
    """Build lag features for each country and week preceded by three complete weeks.

    `deaths_k` is the death count k weeks earlier. `expected_k` is that week's case count times the
    country's recent case fatality rate, which puts all countries on the same scale.
    """
    country_window = Window.partitionBy("country").orderBy("week_no")

    def lagged_sum(column: str, max_lag: int, min_lag: int) -> Column:
        return F.sum(greatest(column, lit(0))).over(
            country_window.rangeBetween(-max_lag, -min_lag)
        )

    cases_at_risk = lagged_sum("cases_count", FATALITY_WEEKS + 2, 3)
    fatality_rate = least(
        lagged_sum("deaths_count", FATALITY_WEEKS, 1) / (cases_at_risk + 1), lit(1)
    )
    features = {}
    for lag in range(1, HISTORY_WEEKS + 1):
        features[f"deaths_{lag}"] = lagged_sum("deaths_count", lag, lag).cast("double")
        features[f"expected_{lag}"] = (
            lagged_sum("cases_count", lag, lag) * fatality_rate
        )
    return (
        weekly.dropna(subset=list(CASE_MEASURES))
        .withColumn("week_no", floor(unix_date("week_start") / 7))
        .select(
            "country",
            "week_start",
            col("deaths_count").alias("actual_deaths"),
            F.lag("deaths_count").over(country_window).alias("previous_deaths"),
            *(value.alias(name) for name, value in features.items()),
        )
        .dropna(subset=FEATURES)
    )


def fit_death_model(training: DataFrame) -> LinearModel:
    """Fit a least absolute deviations model using iteratively reweighted least squares (IRLS).

    Backlogs and corrections create outlier weeks that would dominate ordinary least squares. A
    ridge penalty shrinks the weights towards the naive baseline (last week's deaths), so the fit
    works with any number of rows: the fewer there are, the closer it stays to the baseline.
    """
    model = NAIVE_BASELINE
    for _ in range(_IRLS_ITERATIONS):
        # Floor residuals at the Poisson noise level, since smaller values are unreliable.
        noise_floor = sqrt(col("deaths_1") + 1)
        abs_residual = greatest(
            F.abs(col("actual_deaths") - model.score()), noise_floor
        )
        model = _fit_ridge(training.withColumn("weight", 1 / abs_residual))
    return model


def _fit_ridge(weighted: DataFrame) -> LinearModel:
    """Aggregate the weighted normal equations and solve them with a ridge penalty."""
    terms = [*FEATURES, "actual_deaths"]
    sum_exprs = (
        f"coalesce(sum(weight * {feature} * {term}), 0)"
        for feature in FEATURES
        for term in terms
    )
    row_count, *products = weighted.selectExpr("count(*)", *sum_exprs).first()
    gram, moments = np.hsplit(
        np.reshape(products, (len(FEATURES), -1)), [len(FEATURES)]
    )
    penalty = _PRIOR_WEEKS * (gram.diagonal() + 1) / (row_count + 1)
    prior = np.array([NAIVE_BASELINE.weights.get(name, 0) for name in FEATURES])
    weights = np.linalg.solve(
        gram + np.diag(penalty), moments.ravel() + penalty * prior
    )
    return LinearModel.rounded(FEATURES, weights)


def forecast_deaths(cases: DataFrame, first_week: date | str) -> DataFrame:
    """Train on weeks ending before `first_week` and forecast every week from then on."""
    examples = materialize(
        build_death_features(aggregate_weekly_counts(cases, *CASE_MEASURES))
    )
    first_week = lit(str(first_week)).cast("date")
    model = fit_death_model(examples.where(date_add("week_start", 7) <= first_week))
    return examples.where(col("week_start") >= first_week).select(
        "country",
        "week_start",
        "actual_deaths",
        "previous_deaths",
        greatest(model.score(), lit(0.0)).alias("predicted_deaths"),
    )


def forecast_weekly_deaths(
    spark: SparkSession, data_dir: str, *, first_week: date | str = date(2021, 1, 4)
) -> DataFrame:
    """Return each country's one-week-ahead death forecasts alongside the actual counts."""
    return forecast_deaths(read_table(spark, data_dir, "cases_deaths"), first_week)
