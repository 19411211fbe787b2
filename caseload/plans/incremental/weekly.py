"""Incrementally apply restatements to weekly admission rates without a full rebuild."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caseload import schemas
from caseload.functions.calendar import month_label
from caseload.indicators import ADMISSION_MEASURES, WEEKLY_INDICATORS
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import pivot_sum, rename
from caseload.operators.versions import (
    VERSION_TYPE,
    base_version,
    newest_figures,
    version_column_name,
    pivot_versioned_measures,
)
from caseload.plans.dimensions import get_week_bounds
from caseload.plans.incremental.loads import DEFAULT_BATCH_BOUNDARIES, load_then_merge
from caseload.sinks.partitioned import PartitionedTable
from caseload.sources.tables import read_table
from caseload.storage import generate_folder_path

_WEEK_KEYS = ("country", "reported_year_week", "source", "reported_week_start_date")
_VERSION_COLUMNS = [version_column_name(name) for name in ADMISSION_MEASURES]

WEEKLY_ADMISSIONS_SCHEMA = schemas.columns(
    **dict.fromkeys(_WEEK_KEYS, schemas.STRING),
    **dict.fromkeys(ADMISSION_MEASURES, schemas.DOUBLE),
    created_date=schemas.TIMESTAMP_NTZ,
    **dict.fromkeys(_VERSION_COLUMNS, VERSION_TYPE),
    week_month=schemas.STRING,
)


class WeeklyAdmissionsTable:
    """A table with one row per country, week and source, partitioned by the week's start month.

    Each rate has its own version column, so rates can be restated independently and stale,
    late-arriving updates can be detected.
    """

    def __init__(self, spark: SparkSession, path: str, dim_date: DataFrame):
        self.table = PartitionedTable(
            spark, path, WEEKLY_ADMISSIONS_SCHEMA, ["week_month"]
        )
        self._weeks = get_week_bounds(dim_date).withColumn(
            "week_month", month_label("reported_week_start_date")
        )

    def load(self, hospital: DataFrame) -> None:
        """Overwrite the table with the weekly totals of a full extract."""
        totals = pivot_sum(
            self._weekly_rows(hospital),
            [*_WEEK_KEYS, "week_month"],
            "value",
            ADMISSION_MEASURES,
        )
        base_versions = dict.fromkeys(_VERSION_COLUMNS, base_version())
        null_timestamp = lit(None).cast(schemas.TIMESTAMP_NTZ)
        records = totals.withColumns({**base_versions, "created_date": null_timestamp})
        self.table.overwrite(self.table.clustered(records))

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates, rewriting only the affected month partitions."""
        changes = self._weekly_rows(updates).select(
            *_WEEK_KEYS,
            "week_month",
            "created_date",
            *pivot_versioned_measures("value", ADMISSION_MEASURES),
        )
        self.table.merge(changes, _WEEK_KEYS, newest_figures)

    def read(self) -> DataFrame:
        return self.table.read().drop("week_month", *_VERSION_COLUMNS)

    def _weekly_rows(self, df: DataFrame) -> DataFrame:
        weekly = df.where(col("indicator").isin(*WEEKLY_INDICATORS))
        with_week_bounds = lookup_join(weekly, self._weeks, "year_week", "inner")
        return rename(with_week_bounds, {"year_week": "reported_year_week"})


def refresh_hospital_weekly_incrementally(
    spark: SparkSession,
    data_dir: str,
    *,
    borders: Sequence[datetime | str] = DEFAULT_BATCH_BOUNDARIES,
    target: str | None = None,
) -> DataFrame:
    """Store weekly admission rates, apply their updates in batches, and return the table."""
    target = target or generate_folder_path(spark, "weekly_admissions")
    dim_date = read_table(spark, data_dir, "dim_date")
    admissions = WeeklyAdmissionsTable(spark, f"{target}/table", dim_date)
    load_then_merge(
        f"{target}/runs",
        lambda: admissions.load(read_table(spark, data_dir, "hospital_admissions")),
        admissions.merge,
        read_table(spark, data_dir, "hospital_updates"),
        borders,
    )
    return admissions.read()
