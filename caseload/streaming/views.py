"""Incrementally maintained materialized views that reflect the latest version of each report."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caseload import schemas
from caseload.functions.calendar import month_partition, written_month_partition
from caseload.indicators import CASE_MEASURES, CASES, HOSPITAL_OCCUPANCY
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all, filter_valid_dates
from caseload.operators.versions import (
    VERSION_TYPE,
    newest_figures,
    newest_rows,
    version_column_name,
    pivot_versioned_measures,
)
from caseload.plans.dimensions import get_country_attributes
from caseload.plans.figures import COUNTRY_DAY_KEYS
from caseload.plans.processed.cases import filter_national_reports
from caseload.sinks.buffered import BufferedTable
from caseload.sinks.partitioned import PartitionedTable, list_partition_values
from caseload.sources.tables import read_table
from caseload.storage import materialize, generate_folder_path
from caseload.streaming.job import StreamingJob

SOURCE_DAY_KEYS = ("country", "reported_date", "source")
OCCUPANCY_COLUMN = "hospital_occupancy_count"

_CASE_VERSION_COLUMNS = [version_column_name(name) for name in CASE_MEASURES]

PROCESSED_CASES_SCHEMA = schemas.columns(
    **dict.fromkeys((*SOURCE_DAY_KEYS, "country_code_2_digit"), schemas.STRING),
    **dict.fromkeys(CASE_MEASURES, schemas.BIGINT),
    created_date=schemas.TIMESTAMP_NTZ,
    **dict.fromkeys(_CASE_VERSION_COLUMNS, VERSION_TYPE),
    report_month=schemas.STRING,
)

SOURCE_METRICS_SCHEMA = schemas.columns(
    country=schemas.STRING,
    reported_date=schemas.DATE,
    source=schemas.STRING,
    cases_count=schemas.INT,
    cases_count_version=VERSION_TYPE,
    hospital_occupancy_count=schemas.DOUBLE,
    hospital_occupancy_count_version=VERSION_TYPE,
    report_month=schemas.STRING,
)

OVERVIEW_SCHEMA = schemas.columns(
    country=schemas.STRING,
    reported_date=schemas.DATE,
    cases_count=schemas.BIGINT,
    hospital_occupancy_count=schemas.DOUBLE,
    batch_id=schemas.BIGINT,
    report_month=schemas.STRING,
)


class LiveCases(StreamingJob):
    """Upserts the latest European case and death counts per country, day and source.

    The version of each count is stored in the table rather than in streaming state, so memory
    does not limit how late a restatement can arrive.
    """

    feeds = ("case_updates",)
    static_inputs = ("country_lookup",)

    def __init__(self, spark: SparkSession, path: str, lookup_df: DataFrame):
        super().__init__(spark, path)
        self._lookup = lookup_df
        self.table = PartitionedTable(
            spark, f"{path}/table", PROCESSED_CASES_SCHEMA, ["report_month"]
        )

    @cached_property
    def _codes(self) -> DataFrame:
        return materialize(get_country_attributes(self._lookup, "country_code_2_digit"))

    def transform(self, updates: DataFrame) -> DataFrame:
        return (
            filter_national_reports(updates)
            .where(col("indicator").isin(*CASE_MEASURES.values()))
            .withColumn("daily_count", col("daily_count").cast("bigint"))
            .select(
                "country",
                col("date").alias("reported_date"),
                "source",
                "created_date",
                *pivot_versioned_measures("daily_count", CASE_MEASURES),
                written_month_partition("date").alias("report_month"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = newest_figures(batch_df, ["report_month", *SOURCE_DAY_KEYS])
        self.table.merge(
            lookup_join(latest_df, self._codes, "country"),
            SOURCE_DAY_KEYS,
            newest_figures,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("report_month", *_CASE_VERSION_COLUMNS)


def stream_process_cases(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain the processed European cases and deaths table from a stream of updates."""
    lookup_df = read_table(spark, data_dir, "country_lookup")
    return LiveCases(
        spark, target or generate_folder_path(spark, "live_cases"), lookup_df
    ).replay(data_dir)


def _to_versioned_occupancy(updates: DataFrame) -> DataFrame:
    """Convert hospital occupancy updates to versioned measures with a month partition column.

    Rows with a null country or date are dropped.
    """
    return (
        updates.where(col("indicator") == HOSPITAL_OCCUPANCY)
        .where("country IS NOT NULL AND date IS NOT NULL")
        .select(
            "country",
            col("date").alias("reported_date"),
            "source",
            *pivot_versioned_measures("value", {OCCUPANCY_COLUMN: HOSPITAL_OCCUPANCY}),
            month_partition("date").alias("report_month"),
        )
    )


class CountryDayOverview(StreamingJob):
    """Aggregates cases and occupancy per country and day from two streams.

    A stream-stream join cannot retract a restated row, so both streams are merged into one table
    of the latest measures per source. Each batch writes its own measures and recomputes totals
    only for the affected countries and days.
    """

    feeds = ("case_updates", "hospital_updates")

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        super().__init__(spark, path)
        metrics_table = PartitionedTable(
            spark, f"{path}/figures", SOURCE_METRICS_SCHEMA, ["report_month"]
        )
        overview_table = PartitionedTable(
            spark, f"{path}/overview", OVERVIEW_SCHEMA, ["report_month"]
        )
        get_latest_totals = partial(newest_rows, order=["batch_id"])
        self.figures = BufferedTable(
            metrics_table, SOURCE_DAY_KEYS, newest_figures, compact_every
        )
        self.overview = BufferedTable(
            overview_table, COUNTRY_DAY_KEYS, get_latest_totals, compact_every
        )

    def transform(
        self, case_updates: DataFrame, hospital_updates: DataFrame
    ) -> DataFrame:
        confirmed_cases = case_updates.where(
            (col("indicator") == CASES) & col("country").isNotNull()
        )
        versioned_cases = filter_valid_dates(confirmed_cases).select(
            *SOURCE_DAY_KEYS,
            *pivot_versioned_measures("daily_count", {"cases_count": CASES}),
            month_partition("reported_date").alias("report_month"),
        )
        return union_all([versioned_cases, _to_versioned_occupancy(hospital_updates)])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["report_month", *COUNTRY_DAY_KEYS]
        affected_keys = self.figures.add(batch_df, batch_id).select(key_cols).distinct()
        versions = self.figures.versions(
            list_partition_values(affected_keys, "report_month")
        )
        totals = (
            newest_figures(
                lookup_join(versions, affected_keys, key_cols, "semi"),
                [*key_cols, "source"],
            )
            .groupBy(key_cols)
            .agg(
                F.sum("cases_count").alias("cases_count"),
                F.sum(OCCUPANCY_COLUMN).alias(OCCUPANCY_COLUMN),
            )
        )
        self.overview.add(
            totals.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return self.overview.read().drop("batch_id", "report_month")


def stream_country_day_overview(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Combine the case and hospital streams into a materialized view keyed by country and day."""
    return CountryDayOverview(
        spark, target or generate_folder_path(spark, "overview")
    ).replay(data_dir)
