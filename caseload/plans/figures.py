"""Daily per-country aggregates shared by all reports, audits and models.

Aggregating to one row per country and day also bounds the input to downstream steps: a country
has at most one row per calendar day, however many sources it reports through.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caseload.functions.calendar import week_start
from caseload.functions.rates import is_finite
from caseload.indicators import CASE_MEASURES, OCCUPANCY_MEASURES
from caseload.operators.reshape import (
    pivot_sum,
    pivot_columns,
    union_all,
    filter_valid_dates,
)
from caseload.operators.sizes import estimate_num_partitions
from caseload.operators.skew import aggregate_in_partitions

COUNTRY_DAY_KEYS = ("country", "reported_date")


def filter_case_reports(cases: DataFrame, indicators: Iterable[str]) -> DataFrame:
    """Return valid country-level case reports for `indicators`, with a typed `reported_date`.

    Regional totals have no country_code and are excluded to avoid double counting.
    """
    country_reports = cases.where(col("indicator").isin(*indicators)).where(
        "country IS NOT NULL AND country_code IS NOT NULL AND daily_count IS NOT NULL"
    )
    return filter_valid_dates(country_reports)


def filter_hospital_reports(
    hospital: DataFrame, indicators: Iterable[str]
) -> DataFrame:
    """Return hospital reports that have a country, a date (`reported_date`) and a finite value."""
    return (
        hospital.where(col("indicator").isin(*indicators))
        .where("country IS NOT NULL AND date IS NOT NULL")
        .where(is_finite("value"))
        .withColumnRenamed("date", "reported_date")
    )


def aggregate_daily_counts(cases: DataFrame, *measures: str) -> DataFrame:
    """Sum cases_count, deaths_count or both per country and day, across all sources.

    The result is partitioned by country into partitions of bounded size, so a per-country window
    needs no further shuffle.
    """
    indicator_map = {name: CASE_MEASURES[name] for name in measures}

    def sum_counts(df: DataFrame) -> DataFrame:
        return pivot_sum(
            filter_case_reports(df, indicator_map.values()),
            COUNTRY_DAY_KEYS,
            "daily_count",
            indicator_map,
        )

    return aggregate_in_partitions(
        cases, ["country"], estimate_num_partitions(cases), sum_counts
    )


def aggregate_weekly_counts(cases: DataFrame, *measures: str) -> DataFrame:
    """Sum the case measures per country and week, identified by its Monday (`week_start`)."""
    indicator_map = {name: CASE_MEASURES[name] for name in measures}
    keys = ["country", week_start("reported_date").alias("week_start")]
    return pivot_sum(
        filter_case_reports(cases, indicator_map.values()),
        keys,
        "daily_count",
        indicator_map,
    )


def aggregate_daily_occupancy(hospital: DataFrame, *measures: str) -> DataFrame:
    """Sum hospital_occupancy_count, icu_occupancy_count or both per country and day."""
    indicator_map = {name: OCCUPANCY_MEASURES[name] for name in measures}
    return pivot_sum(
        filter_hospital_reports(hospital, indicator_map.values()),
        COUNTRY_DAY_KEYS,
        "value",
        indicator_map,
    )


def union_reports(cases: DataFrame, hospital: DataFrame, *measures: str) -> DataFrame:
    """Union the case and hospital reports, with one column per measure.

    Aggregating the result avoids a full outer join of the two feeds.
    """
    case_measures = {
        name: CASE_MEASURES[name] for name in measures if name in CASE_MEASURES
    }
    occupancy_measures = {
        name: OCCUPANCY_MEASURES[name] for name in measures if name not in case_measures
    }
    feeds = (
        (
            filter_case_reports(cases, case_measures.values()),
            pivot_columns("daily_count", case_measures),
        ),
        (
            filter_hospital_reports(hospital, occupancy_measures.values()),
            pivot_columns("value", occupancy_measures),
        ),
    )
    return union_all(
        df.withColumns(columns).select(*COUNTRY_DAY_KEYS, *columns)
        for df, columns in feeds
    )


def aggregate_daily_measures(
    cases: DataFrame, hospital: DataFrame, *measures: str
) -> DataFrame:
    """Sum case and hospital measures for every country and day that has at least one of them."""
    sums = (F.sum(name).alias(name) for name in measures)
    return (
        union_reports(cases, hospital, *measures).groupBy(*COUNTRY_DAY_KEYS).agg(*sums)
    )
