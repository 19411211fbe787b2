"""Hospital reports partitioned by month, where a restatement replaces all rows with its key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructField, StructType

from caseload import schemas
from caseload.functions.calendar import month_partition
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.versions import newest_rows
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.tables import read_table
from caseload.storage import WorkFolder, materialize, generate_folder_path

_RECORD_KEYS = ("country", "indicator", "date", "source")
_MONTH_INDICATOR_KEYS = ("report_month", "indicator")

MONTHLY_REPORTS_SCHEMA = StructType(
    [*schemas.HOSPITAL_ADMISSIONS.fields, StructField("report_month", schemas.STRING)]
)


def _add_report_month(df: DataFrame) -> DataFrame:
    return df.withColumn("report_month", month_partition("date"))


class HospitalReportsTable:
    """A table of all hospital reports, partitioned by report month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, path, MONTHLY_REPORTS_SCHEMA, ["report_month"]
        )

    def load(self, hospital: DataFrame) -> None:
        self.table.overwrite(_add_report_month(hospital))

    def restate(self, updates: DataFrame) -> DataFrame:
        """Replace each updated key's rows with its latest update, ignoring updates with no date.

        An overwrite replaces the whole partition, so unchanged rows in each affected month are
        rewritten with the new ones. Returns a row count reconciliation per month and indicator.
        """
        self.table.recover()
        with WorkFolder(self.table.spark, "restatements") as work_folder:
            latest_updates = newest_rows(
                updates.where("date IS NOT NULL"), _RECORD_KEYS
            )
            restatements = materialize(
                _add_report_month(latest_updates).select(MONTHLY_REPORTS_SCHEMA.names),
                work_folder,
            )
            counts = [
                _count(self.table.read(), "earlier_rows"),
                _count(restatements, "written_rows"),
            ]
            counts_before = materialize(union_all(counts))
            self.table.revise(restatements, _RECORD_KEYS, _apply_restatements)
        return _reconcile_row_counts(counts_before, self.table.read())


def _apply_restatements(stored: DataFrame, winners: DataFrame) -> DataFrame:
    unchanged = lookup_join(
        stored, winners.select(*_RECORD_KEYS), _RECORD_KEYS, "anti", nulls_match=True
    )
    return unchanged.unionByName(winners)


def _count(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*_MONTH_INDICATOR_KEYS).agg(count("*").alias(count_column))


def _reconcile_row_counts(counts_before: DataFrame, stored: DataFrame) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    rows_after = stored.select(*_MONTH_INDICATOR_KEYS, "value", lit(1).alias("rows"))
    return (
        union_all([counts_before, rows_after])
        .groupBy(*_MONTH_INDICATOR_KEYS)
        .agg(
            sum_or_zero("rows").alias("row_count"),
            (
                sum_or_zero("earlier_rows")
                + sum_or_zero("written_rows")
                - sum_or_zero("rows")
            ).alias("removed_rows"),
            sum_or_zero("written_rows").alias("written_rows"),
            F.sum("value").alias("value_total"),
        )
    )


def restate_hospital_partitions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write hospital reports by month, apply their restatements, and reconcile the row counts."""
    reports = HospitalReportsTable(
        spark, target or generate_folder_path(spark, "hospital_reports")
    )
    reports.load(read_table(spark, data_dir, "hospital_admissions"))
    return reports.restate(read_table(spark, data_dir, "hospital_updates"))
