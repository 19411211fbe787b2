"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from caseload.functions.calendar import month_label
from caseload.functions.parsing import to_day
from caseload.indicators import CASE_MEASURES
from caseload.sinks.files import write_parquet
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path

# 2**14 hashes per sketch: exact up to that many reporters, with a 0.8% standard error above it.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Frequency sketches are first merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256


def _add_report_month(cases: DataFrame) -> DataFrame:
    valid_cases = cases.where(to_day("date").isNotNull())
    return valid_cases.withColumn("report_month", month_label("date"))


def build_reporter_sketches(cases: DataFrame) -> DataFrame:
    """Count rows and build a Theta sketch of (country, source) pairs per continent and month."""
    return (
        _add_report_month(cases.where("country IS NOT NULL AND source IS NOT NULL"))
        .groupBy("continent", "report_month")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64("country", "source"), SKETCH_LOG_SIZE).alias(
                "reporters"
            ),
        )
    )


def estimate_distinct_reporters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporters per continent and month, with an 'all' rollup per continent.

    A sketch union retains the smallest hashes, so the estimate depends only on the set of
    reporters, not on duplicates or partitioning.
    """
    periods = explode(array("report_month", lit("all")))
    estimate = theta_sketch_estimate(theta_union_agg("reporters", SKETCH_LOG_SIZE))
    return (
        sketches.withColumn("report_month", periods)
        .groupBy("continent", "report_month")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("reporter_estimate"))
    )


def approx_distinct_reporters(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write monthly reporter sketches to Parquet and estimate distinct reporters from them."""
    sketches = build_reporter_sketches(read_table(spark, data_dir, "cases_deaths"))
    return estimate_distinct_reporters(
        write_parquet(sketches, target or generate_folder_path(spark, "reporters"))
    )


def estimate_count_quantiles(cases: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of reported daily counts per indicator and month."""
    valid_reports = cases.where(col("indicator").isin(*CASE_MEASURES.values())).where(
        "country_code IS NOT NULL AND daily_count IS NOT NULL"
    )
    quantiles = percentile_approx(
        "daily_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _add_report_month(valid_reports)
        .groupBy("indicator", "report_month")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of daily counts for use as plausibility check thresholds."""
    return estimate_count_quantiles(read_table(spark, data_dir, "cases_deaths"))


def find_frequent_values(
    df: DataFrame, columns: list[str], min_share: float = 0.01
) -> DataFrame:
    """Find values in at least `min_share` of the rows per string column, using frequency sketches.

    Top-k counts are computed per group of input partitions and then summed. A group omits only
    values below `min_share` / 8, and its error is below `min_share` / 10. The threshold of
    0.75 * `min_share` therefore includes every value above `min_share` and excludes every value
    below `min_share` / 2.
    """
    top_k = lit(math.ceil(8 / min_share))
    max_items_tracked = lit(math.ceil(40 / min_share))
    top_k_aggs = [
        call_function("approx_top_k", col(name), top_k, max_items_tracked).alias(name)
        for name in columns
    ]
    group_summaries = (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *top_k_aggs)
    )
    # The unpartitioned window is safe because it holds only one row per group.
    return (
        group_summaries.withColumn(
            "_all_rows", F.sum("_rows").over(Window.partitionBy())
        )
        .unpivot("_all_rows", columns, "column_name", "leaders")
        .select(
            "_all_rows", "column_name", inline("leaders").alias("column_value", "count")
        )
        .where("column_value IS NOT NULL")
        .groupBy("_all_rows", "column_name", "column_value")
        .agg(F.sum("count").alias("row_estimate"))
        .where(col("row_estimate") >= 0.75 * min_share * col("_all_rows"))
        .drop("_all_rows")
    )


def approx_dominant_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which countries and sources account for at least 1% of all case reports."""
    return find_frequent_values(
        read_table(spark, data_dir, "cases_deaths"), ["country", "source"]
    )
