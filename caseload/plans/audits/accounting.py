"""Reconciliation of raw rows that processing drops, leaves without codes or double-counts.

Each audit aggregates row counts by key first, so joins run on distinct keys rather than raw rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when, xxhash64

from caseload.functions.calendar import iso_week
from caseload.functions.parsing import extract_key_part
from caseload.indicators import WEEKLY_INDICATORS
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import first_match, union_all
from caseload.operators.sieve import split_by_bloom_filter, should_use_bloom_filter
from caseload.plans.dimensions import get_week_bounds
from caseload.plans.incremental.upsert import RECORD_KEYS
from caseload.plans.processed.cases import DEFAULT_CONTINENT
from caseload.sources.tables import read_table
from caseload.storage import materialize

REPORT_TABLES = ("cases_deaths", "hospital_admissions", "testing")


def read_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three report tables that have a country name column."""
    return {name: read_table(spark, data_dir, name) for name in REPORT_TABLES}


def _count_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def _population_country_code() -> Column:
    return extract_key_part("indic_de_geo_time", 1).alias("country_code_2_digit")


def count_row_outcomes(
    reports: Mapping[str, DataFrame],
    population: DataFrame,
    lookup: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Count, per dataset, the rows that processing keeps and the rows that each rule drops."""
    weeks = get_week_bounds(dim_date).select("year_week", lit(True).alias("known"))
    country_codes = lookup.select(
        "country_code_2_digit", lit(True).alias("known")
    ).distinct()
    is_unmatched = col("known").isNull()

    case_counts = _count_by_keys(
        reports["cases_deaths"],
        col("continent").eqNullSafe(DEFAULT_CONTINENT).alias("at_home"),
        col("country_code").isNull().alias("uncoded"),
    )
    hospital_counts = _count_by_keys(
        reports["hospital_admissions"],
        col("indicator").isin(*WEEKLY_INDICATORS).alias("weekly"),
        "year_week",
    )
    testing_counts = _count_by_keys(reports["testing"], "year_week")
    drop_rules = {
        "cases_deaths": (
            case_counts,
            {"other_continent": ~col("at_home"), "no_code": col("uncoded")},
        ),
        "hospital_admissions": (
            hospital_counts.join(weeks, "year_week", "left"),
            {
                "no_indicator": col("weekly").isNull(),
                "unknown_week": col("weekly") & is_unmatched,
            },
        ),
        "testing": (
            testing_counts.join(weeks, "year_week", "left"),
            {"unknown_week": is_unmatched},
        ),
        "population_by_age": (
            _count_by_keys(population, _population_country_code()).join(
                country_codes, "country_code_2_digit", "left"
            ),
            {"unknown_country": is_unmatched},
        ),
    }
    outcomes = union_all(
        counts.withColumns(
            {"dataset": lit(dataset), "outcome": first_match(rules, "kept")}
        )
        for dataset, (counts, rules) in drop_rules.items()
    )
    return outcomes.groupBy("dataset", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )


def reconcile_processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by processing outcome: kept, or dropped for a specific reason."""
    return count_row_outcomes(
        read_reports(spark, data_dir),
        read_table(spark, data_dir, "population_by_age"),
        read_table(spark, data_dir, "country_lookup"),
        read_table(spark, data_dir, "dim_date"),
    )


def _union_report_countries(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(dataset).alias("dataset"), "country")
        for dataset, df in reports.items()
    )


def find_unmatched_countries(
    reports: Mapping[str, DataFrame], lookup: DataFrame
) -> DataFrame:
    """Find country names missing from the lookup, with their row count and share per dataset."""
    counts = materialize(
        _count_by_keys(_union_report_countries(reports), "dataset", "country")
    )
    totals = counts.groupBy("dataset").agg(F.sum("row_count").alias("all_rows"))
    unmatched = counts.join(lookup.select("country").distinct(), "country", "anti")
    row_share = col("row_count") / col("all_rows")
    # Safe to broadcast: the totals have one row per dataset.
    return unmatched.join(broadcast(totals), "dataset").select(
        "dataset", "country", "row_count", row_share.alias("row_share")
    )


def audit_unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report country names that get no country codes because they are missing from the lookup."""
    lookup = read_table(spark, data_dir, "country_lookup")
    return find_unmatched_countries(read_reports(spark, data_dir), lookup)


def find_duplicate_lookup_keys(
    lookup: DataFrame, reports: Mapping[str, DataFrame], population: DataFrame
) -> DataFrame:
    """Find duplicate names and two-letter codes in the lookup and count the rows joining to each."""
    sources_by_join_key = {
        "country": _union_report_countries(reports),
        "country_code_2_digit": population.select(_population_country_code()),
    }
    lookup_counts = _count_by_keys(lookup, *lookup.columns)

    def find_duplicates(key: str) -> DataFrame:
        duplicate_keys = (
            lookup_counts.where(col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.sum("row_count").alias("lookup_rows"),
                count("*").alias("distinct_rows"),
            )
            .where("lookup_rows > 1")
        )
        return duplicate_keys.join(
            _count_by_keys(sources_by_join_key[key], key), key, "left"
        ).select(
            lit(key).alias("key_column"),
            col(key).alias("key_value"),
            "lookup_rows",
            "distinct_rows",
            coalesce("row_count", lit(0)).alias("affected_rows"),
        )

    return union_all(map(find_duplicates, sources_by_join_key))


def audit_lookup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lookup keys and the number of rows that fan out in the enrichment join."""
    return find_duplicate_lookup_keys(
        read_table(spark, data_dir, "country_lookup"),
        read_reports(spark, data_dir),
        read_table(spark, data_dir, "population_by_age"),
    )


def find_duplicate_reports(cases: DataFrame) -> DataFrame:
    """Find record keys with multiple rows, with their totals before and after deduplication.

    Equal totals indicate partial reports; different totals indicate resent rows. Most keys have
    one row, so key hashes are counted first to limit full-row comparison to candidate duplicates.
    """
    reports = cases.withColumnRenamed("date", "reported_date")
    candidates = reports.withColumn("figure_hash", xxhash64(*RECORD_KEYS))
    duplicate_hashes = materialize(
        _count_by_keys(candidates, "figure_hash").where("row_count > 1")
    )
    if should_use_bloom_filter(candidates, duplicate_hashes):
        candidates, _ = split_by_bloom_filter(
            candidates, duplicate_hashes, ["figure_hash"]
        )
    return (
        candidates.groupBy(*reports.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*RECORD_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(col("daily_count") * col("copies")).alias("summed_count"),
            F.sum("daily_count").alias("deduplicated_count"),
        )
        .where("row_count > 1")
    )


def audit_repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report case records with duplicate keys and how much exact duplicates inflate their totals."""
    return find_duplicate_reports(read_table(spark, data_dir, "cases_deaths"))


def find_week_label_mismatches(hospital: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count, per week label, reports dated outside its calendar bounds or in another ISO week."""
    weeks = get_week_bounds(dim_date).select(
        "year_week",
        col("reported_week_start_date").cast("date").alias("week_start"),
        col("reported_week_end_date").cast("date").alias("week_end"),
    )
    report_date = col("date")
    is_outside_week = ~report_date.between(col("week_start"), col("week_end"))
    is_iso_mismatch = report_date.isNotNull() & ~col("year_week").eqNullSafe(
        iso_week(report_date)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    return (
        lookup_join(_count_by_keys(hospital, "year_week", "date"), weeks, "year_week")
        .groupBy("year_week", "week_start", "week_end")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_rows_where(is_outside_week).alias("outside_rows"),
            count_rows_where(is_iso_mismatch).alias("not_iso_rows"),
        )
    )


def audit_week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the hospital reports' week labels against the date dimension and ISO weeks."""
    return find_week_label_mismatches(
        read_table(spark, data_dir, "hospital_admissions"),
        read_table(spark, data_dir, "dim_date"),
    )
