"""Reproduction numbers and infection curves estimated from reported cases."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    date_add,
    date_sub,
    first,
    get,
    greatest,
    lit,
    posexplode,
)

from caseload.functions.rates import ratio
from caseload.operators.series import (
    collect_series_arrays,
    daily_window,
    day_range_window,
    add_day_number,
    weighted_lag_sum,
)
from caseload.plans.figures import COUNTRY_DAY_KEYS, aggregate_daily_counts
from caseload.sources.tables import read_table

# Relative probability of transmission 1, 2, ... 9 days after infection.
SERIAL_INTERVAL = (1, 2, 3, 4, 5, 4, 3, 2, 1)
# Minimum and maximum days from infection to report; the delay is uniform over this range.
REPORTING_DELAY = (3, 9)


def _read_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_counts(
        read_table(spark, data_dir, "cases_deaths"), "cases_count"
    )


def _clip_negative_counts(daily: DataFrame) -> DataFrame:
    return daily.withColumn("cases_count", greatest("cases_count", lit(0)))


def estimate_reproduction_numbers(
    daily: DataFrame, serial_interval: Sequence[int] = SERIAL_INTERVAL
) -> DataFrame:
    """Estimate R as 7-day cases divided by the 7-day infection pressure from earlier cases.

    This is the renewal-equation estimate of Cori et al. (2013) without a prior. Missing and
    negative counts are treated as 0. A country's first days lack a full history and are dropped.
    """
    # Convolving the weights with a 7-day window gives the weekly pressure in one weighted sum.
    weights = np.convolve(serial_interval, np.ones(7, dtype=int)).tolist()
    infection_pressure = weighted_lag_sum(col("cases_count"), weights, "country") / sum(
        serial_interval
    )
    first_day = first("_day_no").over(daily_window("country"))
    return (
        add_day_number(_clip_negative_counts(daily))
        .select(
            *COUNTRY_DAY_KEYS,
            F.sum("cases_count")
            .over(day_range_window(-6, 0, "country"))
            .alias("cases_7_day"),
            infection_pressure.alias("pressure_7_day"),
            (col("_day_no") - first_day).alias("history_days"),
        )
        .where(col("history_days") >= len(weights))
        .drop("history_days")
        .withColumn("reproduction_number", ratio("cases_7_day", "pressure_7_day"))
    )


def estimate_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's daily reproduction number using a fixed serial interval."""
    return estimate_reproduction_numbers(_read_daily_cases(spark, data_dir))


def estimate_infection_curves(
    daily: DataFrame,
    delay_range: tuple[int, int] = REPORTING_DELAY,
    iterations: int = 10,
) -> DataFrame:
    """Estimate daily infections per country by Richardson-Lucy deconvolution of reported cases.

    Each iteration predicts the reports from the current curve, then scales each infection day
    by the mean observed-to-predicted ratio of the report days it contributes to. A country's curve
    is a single array with at most one element per day, so the iterations need no extra shuffle.
    """
    min_delay, max_delay = delay_range
    kernel = np.ones(max_delay - min_delay + 1)

    @arrow_udf("array<double>")
    def deconvolve(days: pa.Array, counts: pa.Array) -> pa.Array:
        curves = []
        for day_list, count_list in zip(days, counts, strict=True):
            day_numbers = day_list.values.cast(pa.int32()).to_numpy()
            observed = np.bincount(
                day_numbers - day_numbers[0], count_list.values.to_numpy()
            )
            normalization = np.convolve(np.ones(len(observed)), kernel)
            curve = np.ones(len(normalization))
            for _ in range(iterations):
                predicted = np.convolve(curve, kernel, "valid") / len(kernel)
                correction = np.divide(
                    observed, predicted, np.zeros(len(observed)), where=predicted > 0
                )
                curve *= np.convolve(correction, kernel) / normalization
            curves.append(curve)
        return pa.array(curves, pa.list_(pa.float64()))

    return (
        collect_series_arrays(_clip_negative_counts(daily), ["country"], "cases_count")
        .select(
            "country",
            date_sub(get("days", 0), max_delay).alias("first_day"),
            posexplode(deconvolve("days", "values")).alias("day_no", "infections"),
        )
        .select(
            "country",
            date_add("first_day", "day_no").alias("infection_date"),
            "infections",
        )
    )


def backproject_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-project reported cases to their estimated infection dates."""
    return estimate_infection_curves(_read_daily_cases(spark, data_dir))
