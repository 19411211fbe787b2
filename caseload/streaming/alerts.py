"""Alerts on hospital occupancy spikes. Restatements can both trigger and retract alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, explode, lit

from caseload import schemas
from caseload.functions.calendar import month_label
from caseload.functions.rates import is_finite
from caseload.indicators import HOSPITAL_OCCUPANCY
from caseload.operators.versions import (
    newest_figures,
    newest_rows,
    pivot_versioned_measures,
)
from caseload.sinks.partitioned import PartitionedTable, list_partition_values
from caseload.storage import WorkFolder, materialize, generate_folder_path
from caseload.streaming.job import StreamingJob
from caseload.streaming.views import SOURCE_DAY_KEYS

ALERTS_SCHEMA = schemas.columns(
    country=schemas.STRING,
    source=schemas.STRING,
    reported_date=schemas.DATE,
    occupancy=schemas.DOUBLE,
    previous_occupancy=schemas.DOUBLE,
    stands=schemas.BOOLEAN,
    batch_id=schemas.BIGINT,
    report_month=schemas.STRING,
)

# Each value is used twice: as the occupancy for its own date, and as the baseline a week later.
_DAY_OFFSETS = {"occupancy": 0, "previous_occupancy": 7}


def with_previous_week_occupancy(updates: DataFrame) -> DataFrame:
    """Return the latest `occupancy` per source and day, with `previous_occupancy` 7 days earlier."""
    comparisons = (
        updates.where(col("indicator") == HOSPITAL_OCCUPANCY)
        .where("country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL")
        .withColumn("days_later", explode(lit(list(_DAY_OFFSETS.values()))))
        .withColumn("reported_date", date_add("date", "days_later"))
        .select(
            *SOURCE_DAY_KEYS,
            *pivot_versioned_measures("value", _DAY_OFFSETS, on="days_later"),
        )
    )
    return newest_figures(comparisons, SOURCE_DAY_KEYS)


def is_sharp_rise(factor: float, min_beds: float) -> Column:
    """Check whether occupancy is at least `factor` times a baseline of `min_beds` or more.

    Evaluates to false if either value is null or not finite.
    """
    current = col("occupancy")
    previous = col("previous_occupancy")
    is_spike = (
        is_finite(current)
        & is_finite(previous)
        & (previous >= min_beds)
        & (current >= factor * previous)
    )
    return coalesce(is_spike, lit(False))


class OccupancyAlerts(StreamingJob):
    """Maintains a table of all triggered alerts; retracted ones are kept with `stands` set to false.

    The state store holds the latest values and emits only the dates affected by a batch. The cost
    of a batch is therefore its own size plus a merge into the affected month partitions.
    """

    feeds = ("hospital_updates",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, factor: float = 1.25, min_beds: float = 10
    ):
        super().__init__(spark, path)
        self._stands = is_sharp_rise(factor, min_beds)
        self.alerts = PartitionedTable(
            spark, f"{path}/alerts", ALERTS_SCHEMA, ["report_month"]
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        return with_previous_week_occupancy(updates).withColumns(
            {"stands": self._stands, "report_month": month_label("reported_date")}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.recover()
        with WorkFolder(self.spark, "comparisons") as work_dir:
            batch_df = materialize(batch_df, work_dir)
            existing_alerts = self.alerts.read(
                list_partition_values(batch_df, "report_month")
            )
            existing_keys = existing_alerts.select(
                *SOURCE_DAY_KEYS, lit(True).alias("raised_before")
            )
            alert_updates = (
                batch_df.join(existing_keys, list(SOURCE_DAY_KEYS), "left")
                .where("stands OR raised_before")
                .withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            self.alerts.merge(
                alert_updates, SOURCE_DAY_KEYS, partial(newest_rows, order=["batch_id"])
            )

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .where("stands")
            .drop("stands", "batch_id", "report_month")
        )


def stream_occupancy_alerts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Trigger and retract alerts from a stream of occupancy updates, and return the active ones."""
    return OccupancyAlerts(
        spark, target or generate_folder_path(spark, "alerts")
    ).replay(data_dir)
