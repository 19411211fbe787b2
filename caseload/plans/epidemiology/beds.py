"""Hospital occupancy trends and the relationship between occupancy and case counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    get,
    greatest,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    when,
)

from caseload.functions.rates import ratio, has_multiple_values
from caseload.operators.series import (
    collect_series_arrays,
    day_range_window,
    add_day_number,
)
from caseload.plans.figures import aggregate_daily_occupancy, aggregate_daily_measures
from caseload.sources.tables import read_table

_OCCUPANCY_COLUMN = "hospital_occupancy_count"


def _read_cases_and_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_measures(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "hospital_admissions"),
        "cases_count",
        _OCCUPANCY_COLUMN,
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Pearson correlation aggregate; null if either column is constant, where `corr` can fail."""
    correlation = ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), correlation)


def compute_lag_correlations(
    daily: DataFrame, max_lag: int = 21, min_pairs: int = 30
) -> DataFrame:
    """Correlate daily cases with later hospital occupancy, per country and lag.

    Each day is paired using a window over the next `max_lag` days, so pairing and aggregation
    both reuse the partitioning by country.
    """
    occupancy_point = when(
        col(_OCCUPANCY_COLUMN).isNotNull(),
        struct(col("_day_no").alias("day_no"), _OCCUPANCY_COLUMN),
    )
    future_occupancy = collect_list("measured").over(
        day_range_window(0, max_lag, "country")
    )
    return (
        add_day_number(daily)
        .withColumn("measured", occupancy_point)
        .select("country", "_day_no", "cases_count", future_occupancy.alias("ahead"))
        .where("cases_count IS NOT NULL")
        .select("country", "_day_no", "cases_count", inline("ahead"))
        .groupBy("country", (col("day_no") - col("_day_no")).alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            _safe_correlation("cases_count", _OCCUPANCY_COLUMN).alias("correlation"),
        )
        .where(col("pair_count") >= min_pairs)
    )


def cases_to_hospital_lag(
    spark: SparkSession, data_dir: str, *, max_lag: int = 21
) -> DataFrame:
    """Return each country's case-to-occupancy correlation for lags of up to `max_lag` days."""
    return compute_lag_correlations(_read_cases_and_occupancy(spark, data_dir), max_lag)


def fit_occupancy_regressions(
    daily: DataFrame, window_days: int = 14, min_points: int = 30
) -> DataFrame:
    """Fit a per-country least-squares regression of occupancy on `window_days` rolling cases."""
    rolling_cases = F.sum("cases_count").over(
        day_range_window(1 - window_days, 0, "country")
    )
    return (
        add_day_number(daily)
        .withColumn("recent_cases", rolling_cases)
        .dropna(subset=["cases_count", _OCCUPANCY_COLUMN])
        .groupBy("country")
        .agg(
            count("*").alias("point_count"),
            regr_slope(_OCCUPANCY_COLUMN, "recent_cases").alias("slope"),
            regr_intercept(_OCCUPANCY_COLUMN, "recent_cases").alias("intercept"),
            (_safe_correlation("recent_cases", _OCCUPANCY_COLUMN) ** 2).alias(
                "r_squared"
            ),
            has_multiple_values("recent_cases").alias("has_line"),
        )
        .where((col("point_count") >= min_points) & col("has_line"))
        .drop("has_line")
    )


def fit_occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per country that predicts occupancy from the last two weeks' cases."""
    return fit_occupancy_regressions(_read_cases_and_occupancy(spark, data_dir))


def forecast_occupancy(
    occupancy: DataFrame, level_gain: float = 0.3, trend_gain: float = 0.03
) -> DataFrame:
    """Return each country's final level, daily trend and 7-day forecast (Holt's linear smoothing).

    The recurrence runs over the country's reported days. Across gaps, the level is extrapolated
    using the current trend.
    """

    def build_state(day: Column, level: Column, trend: Column) -> Column:
        return struct(
            day.alias("last_date"), level.alias("level"), trend.alias("trend")
        )

    def update_state(state: Column, point: Column) -> Column:
        elapsed_days = datediff(point["days"], state["last_date"])
        predicted = state["level"] + state["trend"] * elapsed_days
        residual = point["values"] - predicted
        return build_state(
            point["days"],
            predicted + level_gain * residual,
            state["trend"] + trend_gain * residual,
        )

    # The state is initialized from the first point, so that point's residual is zero.
    initial_state = build_state(get("days", 0), get("values", 0), lit(0.0))
    final_state = aggregate(arrays_zip("days", "values"), initial_state, update_state)
    return (
        collect_series_arrays(occupancy, ["country"], _OCCUPANCY_COLUMN)
        .select("country", inline(array(final_state)))
        .withColumn(
            "forecast_7_day", greatest(col("level") + 7 * col("trend"), lit(0.0))
        )
    )


def smooth_occupancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level and trend of each country's occupancy and forecast one week ahead."""
    return forecast_occupancy(
        aggregate_daily_occupancy(
            read_table(spark, data_dir, "hospital_admissions"), _OCCUPANCY_COLUMN
        )
    )
