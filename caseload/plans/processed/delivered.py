"""Validate delivered files and their lines, merge them, and rebuild the processed tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from caseload import schemas
from caseload.functions.calendar import (
    timestamp_ntz_literal,
    month_partition,
    written_month_partition,
)
from caseload.functions.delimited import field_at, split_fields
from caseload.functions.parsing import matches, to_type
from caseload.ledger import JobRun
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.sizes import RowCounter, estimate_num_partitions
from caseload.operators.skew import detect_hot_keys
from caseload.operators.versions import newest_rows
from caseload.plans.processed.cases import CASES_DEATHS_TABLE
from caseload.plans.processed.hospital import (
    DAILY_HOSPITAL_TABLE,
    WEEKLY_HOSPITAL_TABLE,
)
from caseload.plans.processed.refresh import rename_tables
from caseload.plans.processed.weekly_tests import TESTING_TABLE
from caseload.plans.rawzone.inventory import (
    compute_content_digests,
    detect_header_drift,
    find_duplicates_by_digest,
)
from caseload.plans.rawzone.quarantine import ACCEPTED, write_validated_lines
from caseload.session import run_concurrently
from caseload.sinks.catalog import Database
from caseload.sinks.partitioned import PartitionedTable, list_partition_values
from caseload.sinks.serving import ServingDatabase
from caseload.sources.definitions import DatasetDefinition, load_definitions
from caseload.sources.deliveries import Deliveries, add_fields_array
from caseload.sources.tables import read_table
from caseload.storage import WorkFolder, materialize, generate_folder_path

# Row lineage, with fields in the order used to pick the latest line; null for extract rows.
LINEAGE_SCHEMA = schemas.columns(
    created_date=schemas.TIMESTAMP_NTZ, file_id=schemas.BIGINT, line_no=schemas.BIGINT
)

SCREENED_FILES_SCHEMA = StructType(
    [
        *schemas.RAW_FILES,
        *schemas.columns(
            line_count=schemas.BIGINT,
            digest=schemas.STRING,
            skip_reason=schemas.STRING,
            run_no=schemas.INT,
        ),
    ]
)


@dataclass(frozen=True)
class _FeedConfig:
    """A dataset's merge keys and the expression for its `period` partition column."""

    keys: tuple[str, ...]
    period: Callable[[], Column]


def _year_partition() -> Column:
    has_week_format = matches("year_week", "[0-9]{4}-W[0-9]{2}")
    return when(has_week_format, substring("year_week", 1, 4)).otherwise("unknown")


_REPORTER_KEYS = ("country", "source")
_RECORD_KEYS = ("country", "indicator", "date", "source")
_FEED_CONFIGS = {
    "cases_deaths": _FeedConfig(_RECORD_KEYS, partial(written_month_partition, "date")),
    "hospital_admissions": _FeedConfig(
        (*_RECORD_KEYS, "year_week"), partial(month_partition, "date")
    ),
    "testing": _FeedConfig(
        ("country", "year_week", "testing_data_source"), _year_partition
    ),
}
# Maps each job name to its table and the measure column to sum.
_JOBS = {
    "process_cases_deaths": (CASES_DEATHS_TABLE, "cases_count"),
    "process_hospital_daily": (DAILY_HOSPITAL_TABLE, "hospital_occupancy_count"),
    "process_hospital_weekly": (WEEKLY_HOSPITAL_TABLE, "new_hospital_occupancy_count"),
    "process_testing": (TESTING_TABLE, "new_cases"),
}


class MergedReports:
    """The case, hospital and testing reports with all deliveries merged in.

    `files` records every ingested file, with a `skip_reason` if its lines were not used. The lines
    of run n are stored under `lines/run_no=n`, split into accepted and quarantined.
    """

    def __init__(self, spark: SparkSession, path: str, definitions: DataFrame):
        self._spark = spark
        self._path = path
        self._definitions = definitions
        metadata = schemas.columns(origin=LINEAGE_SCHEMA, period=schemas.STRING)
        self.files = PartitionedTable(
            spark, f"{path}/files", SCREENED_FILES_SCHEMA, ["run_no"]
        )
        self.tables = {
            name: PartitionedTable(
                spark,
                f"{path}/{name}",
                StructType([*schemas.TABLES[name], *metadata]),
                ["period"],
            )
            for name in _FEED_CONFIGS
        }

    def current_run(self) -> JobRun:
        return JobRun(self._spark, f"{self._path}/runs")

    def take(self, deliveries: Deliveries, extracts: Mapping[str, DataFrame]) -> None:
        """Merge the files not yet ingested. The first run does an initial load from `extracts`.

        A run records its files first and every later step is idempotent, so after an interruption
        the next call resumes the same run.
        """
        run = self.current_run()
        run.once(
            "screen_files",
            lambda: self._screen(deliveries.of(*_FEED_CONFIGS), run.number),
        )
        valid_files = self.files.read([run.number]).where(col("skip_reason").isNull())
        definitions = {
            d.dataset: d for d in load_definitions(self._definitions) if d.columns
        }
        accepted = write_validated_lines(
            Deliveries(valid_files, deliveries.lines),
            [definitions[name] for name in _FEED_CONFIGS if name in definitions],
            f"{self._path}/lines/run_no={run.number}",
        )[ACCEPTED]
        lines = lookup_join(
            accepted, valid_files.select("file_id", "created_date"), "file_id", "inner"
        )

        def update_table(name: str) -> None:
            if run.number == 1:
                run.once(f"load_{name}", lambda: self._load(name, extracts[name]))
            if name in definitions:
                run.once(
                    f"merge_{name}",
                    lambda: self._merge(
                        name, _parse_accepted_lines(lines, definitions[name])
                    ),
                )

        run_concurrently(self._spark, update_table, _FEED_CONFIGS)
        run.close()

    def read(self) -> dict[str, DataFrame]:
        """Return each dataset's rows in the schema of its extract."""
        return {
            name: table.read().drop("origin", "period")
            for name, table in self.tables.items()
        }

    def _screen(self, deliveries: Deliveries, run_no: int) -> None:
        previous_files = self.files.read().where(col("run_no") < run_no)
        with WorkFolder(self._spark, "screening") as work_dir:
            new_files = materialize(
                deliveries.files.join(previous_files, "file_id", "anti"), work_dir
            )
            lines = lookup_join(
                deliveries.lines, new_files.select("file_id"), "file_id", "semi"
            )
            headers = detect_header_drift(
                Deliveries(new_files, deliveries.lines), self._definitions
            )
            file_info = new_files.join(
                compute_content_digests(lines), "file_id", "left"
            )
            file_info = materialize(
                file_info.join(headers.drop("dataset"), "file_id"), work_dir
            )
            duplicates = find_duplicates_by_digest(
                union_all([previous_files, file_info]).dropna(subset="digest")
            )
            skip_reason = coalesce(
                when(col("status") != "ok", concat(lit("header: "), "status")),
                concat(lit("copy of file "), col("original_file_id").cast("string")),
            )
            screened = file_info.join(
                duplicates.select("file_id", "original_file_id"), "file_id", "left"
            )
            self.files.write_partition(
                run_no, screened.withColumn("skip_reason", skip_reason)
            )

    def _load(self, name: str, extract: DataFrame) -> None:
        metadata = {
            "origin": lit(None).cast(LINEAGE_SCHEMA),
            "period": _FEED_CONFIGS[name].period(),
        }
        self.tables[name].overwrite(extract.withColumns(metadata))

    def _merge(self, name: str, df: DataFrame) -> None:
        """Upsert the latest line per key, replacing all its stored rows unless one is newer."""
        table = self.tables[name]
        keys = _FEED_CONFIGS[name].keys

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            # Parquet can skip row groups by a field of a struct, but not by the struct itself.
            is_from_extract = isnull("origin.file_id")
            extract_rows = existing.where(is_from_extract)
            updated_keys = updates.select(*keys)
            unchanged = lookup_join(
                extract_rows, updated_keys, keys, "anti", nulls_match=True
            )
            candidates = existing.where(~is_from_extract).unionByName(updates)
            return unchanged.unionByName(newest_rows(candidates, keys, ["origin"]))

        with WorkFolder(self._spark, "delivered") as work_dir:
            latest = newest_rows(df, keys, ["origin"]).withColumn(
                "period", _FEED_CONFIGS[name].period()
            )
            table.revise(materialize(latest, work_dir), keys, upsert)


def _parse_accepted_lines(lines: DataFrame, definition: DatasetDefinition) -> DataFrame:
    """Parse a dataset's accepted lines into its extract schema; undeclared columns are null."""
    parsed = {
        name: to_type(field_at("fields", index), data_type)
        for index, (name, data_type) in enumerate(definition.columns)
    }
    dataset_lines = lines.where(col("dataset") == definition.dataset)
    return add_fields_array(
        dataset_lines, split_fields("line_text", definition.dialect)
    ).select(
        *(
            parsed.get(column.name, lit(None))
            .try_cast(column.dataType)
            .alias(column.name)
            for column in schemas.TABLES[definition.dataset]
        ),
        struct(*LINEAGE_SCHEMA.names).alias("origin"),
    )


def _repartition_by_reporter(reports: DataFrame) -> DataFrame:
    """Repartition by reporter into size-bounded partitions, so daily sums need no further shuffle.

    If any reporter is a hot key, skip repartitioning and rely on map-side aggregation instead.
    """
    counter = RowCounter(reports.select(*_REPORTER_KEYS))
    if detect_hot_keys(counter.rows, _REPORTER_KEYS):
        return reports
    return reports.repartition(
        estimate_num_partitions(reports, counter.total()), *_REPORTER_KEYS
    )


def process_delivered_files(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_runs: Sequence[datetime | str] = (datetime(2021, 4, 1),),
    target: str | None = None,
    database: Database | None = None,
    names: Mapping[str, str] | None = None,
    serving: ServingDatabase | None = None,
    serving_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate and merge delivered files, rebuild four processed tables, and return country totals.

    Files are ingested in one batch per cutoff in `earlier_runs`, then a final batch for the rest.
    Calling again with the same `target` resumes from the pending run.
    """
    deliveries = Deliveries.read(spark, data_dir)
    definitions = read_table(spark, data_dir, "dataset_definitions")
    reports = MergedReports(
        spark, target or generate_folder_path(spark, "merged_reports"), definitions
    )
    batches = [
        deliveries.where(col("created_date") < timestamp_ntz_literal(cutoff))
        for cutoff in earlier_runs
    ]
    for batch in reports.current_run().rest_of([*batches, deliveries]):
        reports.take(
            batch, {name: read_table(spark, data_dir, name) for name in _FEED_CONFIGS}
        )

    database = database or Database.fresh(spark, "processed")
    serving = serving or ServingDatabase.configured(spark)
    tables, measures = zip(*_JOBS.values())
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("country_lookup", "dim_date")
    }
    sources |= reports.read()
    sources["hospital_admissions"] = _repartition_by_reporter(
        sources["hospital_admissions"]
    )
    database.create()
    outputs = run_concurrently(
        spark,
        lambda table: table.build_from_rows(sources, database, serving),
        rename_tables(tables, names, serving_names),
    )
    return union_all(
        df.groupBy(lit(job).alias("job_name"), "country").agg(
            count("*").alias("row_count"), F.sum(measure).cast("double").alias("total")
        )
        for job, df, measure in zip(_JOBS, outputs, measures)
    )
