"""Resumable full refresh of the processed database."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from caseload.ledger import JobRun
from caseload.operators.reshape import union_all
from caseload.plans.processed.cases import CASES_DEATHS_TABLE
from caseload.plans.processed.hospital import (
    DAILY_HOSPITAL_TABLE,
    WEEKLY_HOSPITAL_TABLE,
)
from caseload.plans.processed.population import POPULATION_TABLE
from caseload.plans.processed.table import ProcessedTable
from caseload.plans.processed.weekly_tests import TESTING_TABLE
from caseload.session import run_concurrently
from caseload.sinks.catalog import Database
from caseload.sinks.serving import ServingDatabase
from caseload.sources.extracts import EXTRACTS, as_files

PROCESSED_TABLES = (
    CASES_DEATHS_TABLE,
    DAILY_HOSPITAL_TABLE,
    WEEKLY_HOSPITAL_TABLE,
    TESTING_TABLE,
    POPULATION_TABLE,
)


def rename_tables(
    tables: Sequence[ProcessedTable],
    names: Mapping[str, str] | None = None,
    serving_names: Mapping[str, str] | None = None,
) -> list[ProcessedTable]:
    """Apply name overrides to the tables; both mappings are keyed by default table name."""
    names, serving_names = names or {}, serving_names or {}
    unknown = sorted({*names, *serving_names} - {table.name for table in tables})
    if unknown:
        raise ValueError(f"cannot rename unknown tables: {', '.join(unknown)}")
    return [
        table.named(names.get(table.name), serving_names.get(table.name))
        for table in tables
    ]


def refresh_tables(
    paths: Mapping[str, str],
    database: Database,
    serving: ServingDatabase | None = None,
    tables: Sequence[ProcessedTable] = PROCESSED_TABLES,
) -> DataFrame:
    """Rebuild the processed tables from the files in `paths`, and return a summary of each.

    The tables are independent, so they are built concurrently. Completed tables are recorded
    under the database's location: after an interruption or failure, the next call builds only the
    remaining ones. After a complete run, the next call rebuilds everything.
    """
    spark = database.spark
    database.create()
    run = JobRun(spark, f"{database.location}/_refresh_runs")

    def build_once(table: ProcessedTable) -> None:
        run.once(table.name, lambda: table.build(paths, database, serving))

    run_concurrently(spark, build_once, tables)
    run.close()
    return union_all(
        _summarize_table(table.name, database.read(table.name)) for table in tables
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("country").alias("country_count"),
        count_if(col("country_code_3_digit").isNull()).alias("uncoded_rows"),
    )


def refresh_processed_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    names: Mapping[str, str] | None = None,
    serving: ServingDatabase | None = None,
    serving_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild all five processed tables, and count their rows, countries and null country codes."""
    with as_files(spark, data_dir, EXTRACTS) as paths:
        return refresh_tables(
            paths,
            database or Database.fresh(spark, "processed"),
            serving or ServingDatabase.configured(spark),
            rename_tables(PROCESSED_TABLES, names, serving_names),
        )
