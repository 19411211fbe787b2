"""Case feed monitoring: daily load volumes and per-country outage detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lead, lit

from caseload import schemas
from caseload.functions.calendar import hours_between, month_label
from caseload.operators.versions import newest_rows
from caseload.sinks.partitioned import PartitionedTable
from caseload.storage import generate_folder_path
from caseload.streaming.job import StreamingJob

LOAD_COUNTS_SCHEMA = schemas.columns(
    load_day=schemas.DATE,
    continent=schemas.STRING,
    update_count=schemas.BIGINT,
    null_count=schemas.BIGINT,
    negative_count=schemas.BIGINT,
    last_created_date=schemas.TIMESTAMP_NTZ,
    batch_id=schemas.BIGINT,
    load_month=schemas.STRING,
)

DELIVERY_DAYS_SCHEMA = schemas.columns(
    country=schemas.STRING,
    load_day=schemas.DATE,
    first_moment=schemas.TIMESTAMP_NTZ,
    last_moment=schemas.TIMESTAMP_NTZ,
    load_month=schemas.STRING,
)


def _with_load_day(updates: DataFrame) -> DataFrame:
    return updates.withColumn("load_day", col("created_date").cast("date"))


def _merge_counts_idempotently(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a batch's counts to the stored totals, unless that batch_id was already applied."""
    return (
        newest_rows(rows, [*keys, "batch_id"], ["update_count"])
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("update_count", "null_count", "negative_count")
            ),
            *(F.max(name).alias(name) for name in ("last_created_date", "batch_id")),
        )
    )


class LoadCounts(StreamingJob):
    """Counts deduplicated updates per load day and continent.

    Duplicates can arrive at any time, so the state store retains every update. Deduplication uses
    an aggregation, which combines duplicates before the shuffle; streaming `dropDuplicates` would
    send all copies of an update to one task.
    """

    feeds = ("case_updates",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = PartitionedTable(
            spark, f"{path}/table", LOAD_COUNTS_SCHEMA, ["load_month"]
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        """Deduplicate updates, emitting each only in the first batch that contains it."""
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        return (
            updates.withColumn("batch_time", current_timestamp())
            .groupBy("update_id", "continent", "daily_count", "created_date")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["load_day", "continent"]
        counts = (
            _with_load_day(batch_df)
            .groupBy(*keys)
            .agg(
                count("*").alias("update_count"),
                count_if(col("daily_count").isNull()).alias("null_count"),
                count_if(col("daily_count") < 0).alias("negative_count"),
                F.max("created_date").alias("last_created_date"),
                lit(batch_id).cast("bigint").alias("batch_id"),
                month_label("load_day").alias("load_month"),
            )
        )
        self.table.merge(counts, keys, _merge_counts_idempotently)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id", "load_month")


def stream_daily_load_counts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count the case feed's updates by load day and continent as they stream in."""
    return LoadCounts(
        spark, target or generate_folder_path(spark, "load_counts")
    ).replay(data_dir)


def _merge_time_ranges(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("first_moment").alias("first_moment"),
        F.max("last_moment").alias("last_moment"),
    )


class FeedOutages(StreamingJob):
    """Detects gaps longer than `max_gap_hours` between a country's updates.

    Such a gap cannot fit within one day, so only the first and last timestamp of each day are
    stored. A late row extends a day's range or adds a day, and outages are derived on read.
    """

    feeds = ("case_updates",)

    def __init__(self, spark: SparkSession, path: str, max_gap_hours: int = 48):
        if max_gap_hours < 24:
            raise ValueError(
                "silences shorter than a day cannot be told from daily spans"
            )
        super().__init__(spark, path)
        self._max_hours = max_gap_hours
        self.days = PartitionedTable(
            spark, f"{path}/days", DELIVERY_DAYS_SCHEMA, ["load_month"]
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        return _with_load_day(updates.where("country IS NOT NULL")).select(
            "country",
            "load_day",
            col("created_date").alias("first_moment"),
            col("created_date").alias("last_moment"),
            month_label("load_day").alias("load_month"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(batch_df, ["country", "load_day"], _merge_time_ranges)

    def result(self) -> DataFrame:
        resumed_at = lead("first_moment").over(
            Window.partitionBy("country").orderBy("load_day")
        )
        return (
            self.days.read()
            .withColumnRenamed("last_moment", "silent_from")
            .select("country", "silent_from", resumed_at.alias("resumed_at"))
            .withColumn("silent_hours", hours_between("silent_from", "resumed_at"))
            .where(col("silent_hours") > self._max_hours)
        )


def stream_feed_outages(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Monitor the case feed for gaps of more than two days between a country's updates."""
    return FeedOutages(
        spark, target or generate_folder_path(spark, "feed_outages")
    ).replay(data_dir)
