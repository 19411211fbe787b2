"""Case update history: point-in-time totals, change feed, revisions and reporting delays."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    median,
    when,
)

from caseload.functions.calendar import timestamp_ntz_literal
from caseload.functions.parsing import to_day
from caseload.indicators import CASES, DEATHS
from caseload.operators.reshape import union_all
from caseload.operators.sieve import (
    MAY_MATCH,
    add_bloom_filter_flag,
    should_use_bloom_filter,
)
from caseload.operators.versions import build_change_history, update_version
from caseload.plans.incremental.upsert import RECORD_KEYS, normalize_case_records
from caseload.sources.tables import read_table


def _flag_update_candidates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Flag extract rows that may have an update as `MAY_MATCH`; false positives are possible."""
    extract = normalize_case_records(cases)
    update_keys = normalize_case_records(updates).select(*RECORD_KEYS)
    if should_use_bloom_filter(extract, update_keys):
        return add_bloom_filter_flag(extract, update_keys, RECORD_KEYS)
    return extract.withColumn(MAY_MATCH, lit(True))


def _combine_extract_and_updates(
    extract: DataFrame, updates: DataFrame, **views: Column
) -> DataFrame:
    """Return `in_extract`, `extract_count` and the latest state in each view, per record key.

    Each view is a filter condition on the updates. It produces `<view>_count` from the latest
    matching update, and `<view>_updated` to distinguish a null count from no update. The tables
    are unioned and aggregated instead of joined, so null keys match and duplicate keys are
    partially aggregated before the shuffle.
    """
    aggregations = {}
    for view, condition in views.items():
        aggregations[f"{view}_count"] = max_by(
            "daily_count", when(condition, update_version())
        )
        aggregations[f"{view}_updated"] = bool_or(condition)
    latest_updates = (
        normalize_case_records(updates)
        .groupBy(*RECORD_KEYS)
        .agg(*(v.alias(k) for k, v in aggregations.items()))
    )
    extract_rows = extract.select(
        *RECORD_KEYS, MAY_MATCH, "daily_count", lit(True).alias("in_extract")
    )
    return (
        union_all([extract_rows, latest_updates.withColumn(MAY_MATCH, lit(True))])
        .groupBy(*RECORD_KEYS, MAY_MATCH)
        .agg(
            (count("in_extract") > 0).alias("in_extract"),
            F.sum("daily_count").alias("extract_count"),
            *(F.max(name).alias(name) for name in aggregations),
        )
    )


def compare_totals_as_of(
    cases: DataFrame, updates: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Return each country's totals with updates created up to `as_of`, and with all updates."""
    indicators = {"cases": CASES, "deaths": DEATHS}
    indicator_filter = col("indicator").isin(*indicators.values())
    cases = cases.where(indicator_filter)
    updates = updates.where(indicator_filter)
    # Null out date and source where no update can match, leaving one row per country and indicator.
    masked_keys = {
        name: when(col(MAY_MATCH), col(name)) for name in ("reported_date", "source")
    }
    records = _combine_extract_and_updates(
        _flag_update_candidates(cases, updates).withColumns(masked_keys),
        updates,
        then=col("created_date") <= timestamp_ntz_literal(as_of),
        now=lit(True),
    )

    def sum_indicator(indicator: str, view: str) -> Column:
        restated = when(col(f"{view}_updated"), col(f"{view}_count"))
        value = restated.otherwise(col("extract_count"))
        return F.sum(when(col("indicator") == indicator, value))

    return records.groupBy("country").agg(
        *(
            sum_indicator(indicator, view).alias(f"{name}_{view}")
            for name, indicator in indicators.items()
            for view in ("then", "now")
        )
    )


def cases_as_of(
    spark: SparkSession, data_dir: str, *, then: datetime | str = datetime(2021, 3, 20)
) -> DataFrame:
    """Return each country's case and death totals as of `then`, alongside the current totals."""
    cases = read_table(spark, data_dir, "cases_deaths")
    return compare_totals_as_of(
        cases, read_table(spark, data_dir, "case_updates"), then
    )


def compute_net_changes(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return records whose latest update is new to the extract ('insert') or differs ('update')."""
    candidates = _flag_update_candidates(cases, updates).where(col(MAY_MATCH))
    records = _combine_extract_and_updates(candidates, updates, new=lit(True))
    is_unchanged = col("in_extract") & col("extract_count").eqNullSafe(col("new_count"))
    return records.where(col("new_updated") & ~is_unchanged).select(
        *RECORD_KEYS,
        when(col("in_extract"), "update").otherwise("insert").alias("change_type"),
        col("extract_count").alias("old_count"),
        "new_count",
    )


def case_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and updates, for consumers that already have the extract."""
    return compute_net_changes(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "case_updates"),
    )


def build_revision_history(updates: DataFrame) -> DataFrame:
    """Return every version that changed a record's count, with its validity period."""
    versions = updates.withColumnRenamed("date", "reported_date").select(
        "update_id", *RECORD_KEYS, "daily_count", "created_date"
    )
    return build_change_history(versions, RECORD_KEYS, "daily_count").drop(
        "created_date"
    )


def case_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every updated case record."""
    return build_revision_history(read_table(spark, data_dir, "case_updates"))


def compute_delivery_delays(
    updates: DataFrame, since: date | str, on_time_days: int = 1
) -> DataFrame:
    """Summarize each country's delay to first delivery for report dates on or after `since`.

    Earlier dates were in the full extract, so their updates are restatements, not first reports.
    """
    first_reports = (
        updates.where((col("indicator") == CASES) & col("country").isNotNull())
        .withColumn("day", to_day("date"))
        .where(col("day") >= lit(str(since)).cast("date"))
        .groupBy("country", "source", "day")
        .agg(datediff(F.min("created_date").cast("date"), "day").alias("delay"))
    )
    # An exact median keeps one counter per distinct delay, not the rows themselves.
    return first_reports.groupBy("country").agg(
        count("*").alias("figure_count"),
        median("delay").alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"),
        count_if(col("delay") > on_time_days).alias("late_figures"),
    )


def reporting_delay(
    spark: SparkSession, data_dir: str, *, since: date | str = date(2021, 3, 1)
) -> DataFrame:
    """Return how many days each country takes to deliver a new daily case count."""
    return compute_delivery_delays(read_table(spark, data_dir, "case_updates"), since)
