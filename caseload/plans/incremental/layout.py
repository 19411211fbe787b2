"""Storage layout for case reports: monthly partitioning and schema evolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from caseload.functions.calendar import written_month_partition
from caseload.sinks.files import append_with_schema_evolution, write_parquet
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path


def write_partitioned_by_month(cases: DataFrame, target: str) -> DataFrame:
    """Write reports partitioned by month ('unknown' without a valid date) and return the table."""
    reports = cases.withColumn("report_month", written_month_partition("date"))
    table = PartitionedTable(
        cases.sparkSession, target, reports.schema, ["report_month"]
    )
    table.overwrite(table.clustered(reports))
    return table.read()


def filter_date_range(
    reports: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Filter `write_partitioned_by_month` output to an inclusive date range, pruning partitions."""
    start_date, end_date = (
        date.fromisoformat(str(day)).isoformat() for day in (start_date, end_date)
    )
    # Dates in a month partition are valid, so string order matches chronological order.
    return reports.where(
        col("report_month").between(start_date[:7], end_date[:7])
    ).where(col("date").between(start_date, end_date))


def write_partitioned_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | str = date(2020, 10, 15),
    last: date | str = date(2020, 12, 15),
    target: str | None = None,
) -> DataFrame:
    """Write case reports by month, then aggregate a date range per month, country and indicator."""
    stored = write_partitioned_by_month(
        read_table(spark, data_dir, "cases_deaths"),
        target or generate_folder_path(spark, "cases_by_month"),
    )
    return (
        filter_date_range(stored, first, last)
        .groupBy("report_month", "country", "indicator")
        .agg(count("*").alias("row_count"), F.sum("daily_count").alias("total_count"))
    )


def merge_table_schema(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the cases extract, append updates with their two extra columns, and aggregate both."""
    target = target or generate_folder_path(spark, "growing_cases")
    write_parquet(read_table(spark, data_dir, "cases_deaths"), target)
    merged = append_with_schema_evolution(
        read_table(spark, data_dir, "case_updates"), target
    )
    return merged.groupBy("country", "indicator").agg(
        count("*").alias("row_count"),
        count("created_date").alias("stamped_rows"),
        F.sum("daily_count").alias("total_count"),
        F.max("update_id").alias("last_update_id"),
        F.max("created_date").alias("last_created_date"),
    )
