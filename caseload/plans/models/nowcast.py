"""Estimate final case counts for recent days whose reporting is still incomplete.

Recent counts are underreported for two reasons: the initial report may not have arrived, and
initial reports are often revised upwards, especially those well below the source's usual count.
Days old enough to be settled show how much was still outstanding for each reporting status and
age, as in an actuarial run-off triangle. These rates are pooled across all sources and then
scaled by each source's own history of delays and revisions, with longer histories given more
weight.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log10,
    max_by,
    percentile_approx,
    sequence,
    stack,
    weekday,
    when,
)

from caseload.functions.rates import ratio
from caseload.indicators import CASES
from caseload.operators.reshape import first_match, union_all, filter_valid_dates
from caseload.operators.series import daily_window, add_day_number
from caseload.operators.versions import update_version
from caseload.sources.tables import read_table
from caseload.storage import materialize

RECENT_DAYS = 7
SETTLED_AFTER_DAYS = 14
# A source's baseline level is its mean over this many prior days, as of the report date plus one.
LEVEL_DAYS = 7
# Lookback for weekday seasonality: whether a source reports on a given weekday, and how much.
SEASONALITY_WEEKS = 6
# Upper bounds for classifying a report by its ratio to the usual count.
LOW_REPORT_THRESHOLDS = {"very_low": 0.6, "low": 0.75, "slightly_low": 0.9}
# Number of settled days at which a source's own history gets a credibility weight of 0.5.
CREDIBILITY_DAYS = 60
QUANTILES = (0.05, 0.5, 0.95)
# The feed is active on days whose source count exceeds this fraction of the daily maximum.
ACTIVE_SHARE = 1 / 3

_SERIES_KEYS = ("country", "source")
_RECORD_KEYS = (*_SERIES_KEYS, "reported_date")
_STRATUM_KEYS = ("age_days", "standing")
_AGES = range(1, SETTLED_AFTER_DAYS + 1)


class _ObservationPeriod(NamedTuple):
    """The range of report dates covered by the update feed, and its last load date."""

    first_day: date
    last_day: date
    last_load: date


def _prepare_case_counts(df: DataFrame) -> DataFrame:
    counts = df.where(col("indicator") == CASES).dropna(
        subset=[*_SERIES_KEYS, "daily_count"]
    )
    return filter_valid_dates(counts)


def _prepare_case_updates(updates: DataFrame) -> DataFrame:
    """Add `load_day` and `age` to case updates, dropping any loaded before their report date."""
    return (
        _prepare_case_counts(updates)
        .withColumn("load_day", col("created_date").cast("date"))
        .withColumn("age", datediff("load_day", "reported_date"))
        .where("age >= 0")
    )


def _infer_observation_period(
    case_updates: DataFrame, as_of: date | None
) -> _ObservationPeriod:
    """Infer the period from days with enough active sources, so outlier rows cannot shift it."""
    stacked_days = stack(lit(2), lit(True), "load_day", lit(False), "reported_date")
    # Safe to collect: at most two rows per calendar day.
    source_counts = (
        case_updates.select(*_SERIES_KEYS, stacked_days.alias("is_load", "day"))
        .groupBy("is_load", "day")
        .agg(count_distinct(*_SERIES_KEYS))
        .collect()
    )

    def get_active_days(by_load_day: bool) -> list[date]:
        counts = {
            day: count
            for is_load, day, count in source_counts
            if is_load == by_load_day
        }
        threshold = ACTIVE_SHARE * max(counts.values(), default=0)
        return [day for day, count in counts.items() if count > threshold] or [
            date(1970, 1, 1)
        ]

    load_days = get_active_days(True)
    one_day = timedelta(days=1)
    last_day = as_of - one_day if as_of else max(get_active_days(False))
    return _ObservationPeriod(
        min(load_days) - one_day, last_day, as_of or max(load_days)
    )


def _build_count_vintages(
    cases: DataFrame, case_updates: DataFrame, first_day: date
) -> DataFrame:
    """Return each record's `latest` count, counts `known` at each age, and `delay` (feed only)."""
    history_bounds = (
        first_day - timedelta(LEVEL_DAYS + 7 * SEASONALITY_WEEKS),
        first_day - timedelta(1),
    )
    extract_vintages = (
        _prepare_case_counts(
            cases.where(col("date").between(*map(str, history_bounds)))
        )
        .groupBy(*_RECORD_KEYS)
        .agg(F.sum("daily_count").alias("latest"))
        .withColumn("known", array_repeat("latest", len(_AGES)))
    )
    counts_by_age = [
        max_by("daily_count", when(col("age") <= age, update_version()))
        for age in _AGES
    ]
    feed_vintages = (
        case_updates.where(col("reported_date") >= first_day)
        .groupBy(*_RECORD_KEYS)
        .agg(
            max_by("daily_count", update_version()).cast("bigint").alias("latest"),
            array(*counts_by_age).alias("known"),
            F.min("age").alias("delay"),
            F.max("load_day").alias("last_load"),
        )
    )
    return union_all([extract_vintages, feed_vintages])


def _fill_missing_days(records: DataFrame) -> DataFrame:
    """Fill date gaps with null-count rows for up to `LEVEL_DAYS` days after each record."""
    next_day_no = lead("_day_no").over(daily_window(*_SERIES_KEYS))
    gap_days = least(next_day_no - col("_day_no") - 1, lit(LEVEL_DAYS))
    is_original = col("days_on") == 0
    return (
        add_day_number(records)
        .withColumn("silent_days", gap_days)
        .withColumn("days_on", explode(sequence(lit(0), "silent_days")))
        .select(
            *_SERIES_KEYS,
            date_add("reported_date", "days_on").alias("reported_date"),
            "last_load",
            *(
                when(is_original, col(name)).alias(name)
                for name in ("latest", "known", "delay")
            ),
        )
    )


def _baseline_level() -> Column:
    """Return the trailing mean of counts as they were known when this day's report was due.

    Using final counts would leak information into training that is unavailable at prediction time.
    """
    lagged_counts = [
        F.lag(get("known", min(lag, RECENT_DAYS - 1)), lag).over(
            daily_window(*_SERIES_KEYS)
        )
        for lag in range(1, LEVEL_DAYS + 1)
    ]
    total = sum(greatest(count, lit(0)) for count in lagged_counts)
    return ratio(
        total, sum(when(count >= 0, 1).otherwise(0) for count in lagged_counts)
    )


def _add_weekday_seasonality(daily: DataFrame) -> DataFrame:
    """Add `due` (whether a report is expected on this weekday) and `usual` (its typical count).

    This distinguishes late reports from ones that will never arrive, such as Sundays for a source
    that does not report at weekends. `due` is null for a source's first two weeks, which also
    covers the short-lived series created by misspelled names.
    """
    valid_count = when(col("latest") >= 0, col("latest"))
    weekday_window = (
        Window.partitionBy(*_SERIES_KEYS, weekday("reported_date"))
        .orderBy("_day_no")
        .rangeBetween(-7 * SEASONALITY_WEEKS, -1)
    )

    def smoothed_weekday_sum(value: Column) -> Column:
        is_comparable = valid_count.isNotNull() & col("level").isNotNull()
        return (
            coalesce(F.sum(when(is_comparable, value)).over(weekday_window), lit(0)) + 1
        )

    week_count = F.count("*").over(weekday_window)
    weekday_factor = smoothed_weekday_sum(valid_count) / smoothed_weekday_sum(
        col("level")
    )
    return (
        add_day_number(daily)
        .withColumn("level", _baseline_level())
        .withColumns(
            {
                "due": when(
                    week_count > 1,
                    2 * F.count("latest").over(weekday_window) >= week_count,
                ),
                "usual": col("level") * weekday_factor,
            }
        )
        .drop("_day_no", "level")
    )


def _build_reporting_triangle(
    cases: DataFrame, case_updates: DataFrame, period: _ObservationPeriod
) -> DataFrame:
    """Build one row per source and day in the period, plus any later days the source reported.

    Sources that appear only in the extract are not on the feed, so they are excluded, not late.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    reported_date = col("reported_date")
    as_of = greatest(F.max("last_load").over(series_window), lit(period.last_load))
    return (
        _add_weekday_seasonality(
            _fill_missing_days(
                _build_count_vintages(cases, case_updates, period.first_day)
            )
        )
        .withColumn("mean_delay_days", avg("delay").over(series_window))
        .withColumn("age_now", datediff(as_of, reported_date))
        .where(col("mean_delay_days").isNotNull() & (reported_date >= period.first_day))
        .where((reported_date <= period.last_day) | col("delay").isNotNull())
    )


def _snapshot_at_age(triangle: DataFrame, age: Column, count: Column) -> DataFrame:
    """Return each day's state at `age`, deriving `basis` from `count` or else the usual count."""
    reported = col("reported_count")
    report_status = first_match(
        {
            "overdue": reported.isNull() & col("due"),
            "not_due": reported.isNull() & ~col("due"),
            "new_source": reported.isNull(),
            "correction": reported < 0,
            **{
                name: reported < threshold * col("usual")
                for name, threshold in LOW_REPORT_THRESHOLDS.items()
            },
        },
        "usual",
    )
    return (
        triangle.withColumn("age_days", age)
        .withColumn("reported_count", count.cast("bigint"))
        .withColumns(
            {
                "standing": report_status,
                "missing": reported.isNull(),
                "in_hand": coalesce(reported, lit(0)),
                "basis": F.abs(coalesce(reported, "usual", lit(0.0))) + 1,
            }
        )
        # Small counts are noisier, so prediction intervals are estimated per order of magnitude.
        .withColumn("size", floor(log10("basis")))
    )


def nowcast(
    cases: DataFrame, updates: DataFrame, as_of: date | str | None = None
) -> DataFrame:
    """Estimate each source's final counts for the last seven days covered by the feed.

    All updates are used by default. With `as_of`, the nowcast covers the seven days before that
    date and uses only updates loaded by then. `median_count` is the best point estimate for a
    single record; use `expected_count` when aggregating. `lower_count` and `upper_count` form a
    nominal 90% prediction interval.
    """
    case_updates = _prepare_case_updates(updates)
    if as_of:
        as_of = date.fromisoformat(str(as_of))
        case_updates = case_updates.where(col("load_day") <= as_of)
    period = _infer_observation_period(case_updates, as_of)
    triangle = materialize(_build_reporting_triangle(cases, case_updates, period))
    recent = _snapshot_at_age(
        triangle.where(col("reported_date") > period.last_day - timedelta(RECENT_DAYS)),
        greatest(least("age_now", lit(SETTLED_AFTER_DAYS)), lit(1)),
        col("latest"),
    )
    settled = _snapshot_at_age(
        triangle.where(
            col("reported_date") <= period.last_load - timedelta(SETTLED_AFTER_DAYS)
        ),
        explode(lit(list(_AGES))),
        get("known", col("age_days") - 1),
    ).withColumn("outstanding", coalesce("latest", lit(0)) - col("in_hand"))

    # Safe to broadcast: rates and intervals have a few rows per age, regardless of data volume.
    rates = broadcast(
        settled.groupBy(*_STRATUM_KEYS).agg(
            (F.sum("outstanding") / F.sum("basis")).alias("rate")
        )
    )
    intervals = broadcast(
        settled.groupBy(*_STRATUM_KEYS, "size").agg(
            percentile_approx(col("outstanding") / col("basis"), QUANTILES).alias(
                "band"
            )
        )
    )
    source_stats = (
        settled.join(rates, list(_STRATUM_KEYS))
        .groupBy(*_SERIES_KEYS, "missing")
        .agg(
            ratio(F.sum("outstanding"), F.sum(col("basis") * col("rate"))).alias(
                "own_scale"
            ),
            count_distinct("reported_date").alias("own_days"),
        )
    )

    credibility = col("own_days") / (col("own_days") + CREDIBILITY_DAYS)
    scale = coalesce(1 + credibility * (col("own_scale") - 1), lit(1.0))
    # Without settled history, impute missing counts with the usual count and keep reported ones.
    fallback_rate = when(col("missing"), 1 - 1 / col("basis")).otherwise(0.0)

    def estimate_count(rate: Column) -> Column:
        return col("in_hand") + col("basis") * coalesce(rate, "rate", fallback_rate)

    lower, median, upper = (
        estimate_count(get("band", index)) for index in range(len(QUANTILES))
    )
    expected = F.round(estimate_count(col("rate") * scale), 2)
    return (
        recent.join(source_stats, [*_SERIES_KEYS, "missing"], "left")
        .join(rates, list(_STRATUM_KEYS), "left")
        .join(intervals, [*_STRATUM_KEYS, "size"], "left")
        .select(
            *_RECORD_KEYS,
            col("age_now").alias("age_days"),
            "standing",
            "mean_delay_days",
            "reported_count",
            expected.alias("expected_count"),
            F.round(median).cast("bigint").alias("median_count"),
            floor(least(lower, expected)).alias("lower_count"),
            ceil(greatest(upper, expected)).alias("upper_count"),
        )
    )


def nowcast_case_counts(
    spark: SparkSession, data_dir: str, *, as_of: date | str | None = None
) -> DataFrame:
    """Estimate each source's final case counts for the last week, with prediction intervals."""
    cases = read_table(spark, data_dir, "cases_deaths")
    return nowcast(cases, read_table(spark, data_dir, "case_updates"), as_of)


def score_nowcast(estimates: DataFrame, updates: DataFrame) -> DataFrame:
    """Evaluate the estimates and the counts reported at the time against final counts, by age."""
    final_counts = (
        _prepare_case_updates(updates)
        .groupBy(*_RECORD_KEYS)
        .agg(max_by("daily_count", update_version()).alias("final_count"))
    )
    actual = coalesce("final_count", lit(0))
    in_interval = actual.between(col("lower_count"), col("upper_count"))
    return (
        estimates.join(final_counts, list(_RECORD_KEYS), "left")
        .groupBy("age_days")
        .agg(
            F.count("*").alias("figure_count"),
            F.sum(actual).alias("final_total"),
            coalesce(F.sum("reported_count"), lit(0)).alias("reported_total"),
            F.sum("expected_count").alias("expected_total"),
            avg(F.abs(actual - coalesce("reported_count", lit(0)))).alias(
                "reported_error"
            ),
            avg(F.abs(actual - col("median_count"))).alias("median_error"),
            avg(in_interval.cast("double")).alias("band_coverage"),
        )
    )


def backtest_case_nowcast(
    spark: SparkSession, data_dir: str, *, as_of: date | str = date(2021, 3, 29)
) -> DataFrame:
    """Score the nowcast for a past date against the counts that arrived later."""
    estimates = nowcast_case_counts(spark, data_dir, as_of=as_of)
    return score_nowcast(estimates, read_table(spark, data_dir, "case_updates"))
