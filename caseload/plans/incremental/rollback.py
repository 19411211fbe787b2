"""Roll back faulty loads from the case reports table."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, isnull, lit

from caseload.ledger import JobRun
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import first_match, union_all
from caseload.plans.incremental.loads import DEFAULT_BATCH_BOUNDARIES
from caseload.plans.incremental.upsert import (
    CASE_REPORTS_SCHEMA,
    DEFAULT_LOAD_TIME,
    RECORD_KEYS,
    CaseReportsTable,
    LoadPeriod,
    build_initial_load,
    standing_rows,
    upsert_case_reports,
)
from caseload.sinks.files import write_parquet
from caseload.sinks.partitioned import (
    AFFECTED_COLUMN,
    list_partition_values,
    batch_changes_by_partition,
)
from caseload.sources.tables import read_table
from caseload.storage import WorkFolder, materialize, generate_folder_path


def roll_back_updates(
    reports: CaseReportsTable,
    period: LoadPeriod,
    initial_load: DataFrame,
    updates: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Restore the table to the state it would have without the updates created in `period`.

    `initial_load` is the table's first load, and `updates` is every update it has received. The
    period is recorded first, so later merges cannot reapply its updates, and the withdrawn rows
    are saved next. If interrupted, repeat the call to finish the rollback. Only files containing
    withdrawn rows are rewritten. Returns the withdrawn rows and the current rows for their keys.
    """
    table = reports.table
    rollback_folder = reports.record_withdrawal(period)
    table.recover()
    is_withdrawn = col("update_id").isNotNull() & period.holds_update()
    file_observation = Observation()

    def find_withdrawn_rows(stored: DataFrame) -> DataFrame:
        return table.noting_files(stored.where(is_withdrawn), file_observation)

    run = JobRun(table.spark, f"{rollback_folder}/steps")
    is_retry = run.has_finished("rows")
    run.once(
        "rows",
        lambda: write_parquet(
            find_withdrawn_rows(table.read()), f"{rollback_folder}/rows"
        ),
    )
    withdrawn = table.spark.read.schema(CASE_REPORTS_SCHEMA).parquet(
        f"{rollback_folder}/rows"
    )
    months = list_partition_values(withdrawn, "report_month")

    with WorkFolder(table.spark, "withdrawal") as work_folder:
        pending_rows, pending_months = withdrawn, months
        if is_retry:
            remaining = find_withdrawn_rows(table.read(months))
            pending_rows = materialize(
                remaining.select(*RECORD_KEYS, "report_month"), work_folder
            )
            pending_months = list_partition_values(pending_rows, "report_month")
        versions = _filter_by_record_keys(
            pending_rows,
            initial_load.unionByName(reports.in_force(updates)),
            work_folder,
        )
        restored = materialize(table.clustered(standing_rows(versions, RECORD_KEYS)))
        table.rewrite(
            pending_months,
            lambda stored: stored.where(~is_withdrawn).unionByName(restored),
            only_files=file_observation.get["files"] if pending_months else [],
        )
    # On a retry, read the table to include rows restored by an earlier call or loaded since.
    return withdrawn, (
        _filter_by_record_keys(withdrawn, table.read(months)) if is_retry else restored
    )


def _filter_by_record_keys(
    keys_df: DataFrame, df: DataFrame, work_folder: str | None = None
) -> DataFrame:
    """Semi-join `df` to `keys_df` on the record keys, dropping most non-matches before shuffling."""
    batches = batch_changes_by_partition(keys_df, "report_month", RECORD_KEYS)
    if not batches:
        return df.limit(0)
    subsets = [batch.split(df).where(AFFECTED_COLUMN) for batch in batches]
    if len(batches) > 1 and not batches[-1].is_light:
        # The large batch uses no broadcast, so it can share a scan with a small batch.
        small_batch, large_batch = batches[-2:]
        flagged = replace(small_batch, holds=lit(True)).split(df)
        subsets[-2:] = [
            flagged.where(
                (col(AFFECTED_COLUMN) & small_batch.holds) | large_batch.holds
            )
        ]
    candidates = union_all(
        materialize(subset.drop(AFFECTED_COLUMN), work_folder) for subset in subsets
    )
    return lookup_join(
        candidates, keys_df.select(*RECORD_KEYS), RECORD_KEYS, "semi", nulls_match=True
    )


def compare_rolled_back_rows(withdrawn: DataFrame, current: DataFrame) -> DataFrame:
    """Join each withdrawn row to the current row for its key and label the rollback action."""
    before = withdrawn.select(
        *RECORD_KEYS,
        col("update_id").alias("withdrawn_update_id"),
        col("daily_count").alias("withdrawn_count"),
    )
    action_conditions = {
        "deleted": col("created_date").isNull(),
        "initial_row": isnull("update_id"),
    }
    return lookup_join(before, current, RECORD_KEYS, nulls_match=True).select(
        *RECORD_KEYS,
        first_match(action_conditions, "earlier_update").alias("action"),
        "withdrawn_update_id",
        "withdrawn_count",
        "update_id",
        "daily_count",
    )


def roll_back_case_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | str = datetime(2021, 3, 22),
    end: datetime | str = datetime(2021, 3, 25),
    loaded_at: datetime | str = DEFAULT_LOAD_TIME,
    borders: Sequence[datetime | str] = DEFAULT_BATCH_BOUNDARIES,
    target: str | None = None,
) -> DataFrame:
    """Roll back the case updates created from `start` up to `end` and return the affected records.

    `target` is the path used by `upsert_case_reports`, which runs first unless it completed there.
    """
    target = target or generate_folder_path(spark, "case_reports")
    if JobRun(spark, f"{target}/runs").number == 1:
        upsert_case_reports(
            spark, data_dir, loaded_at=loaded_at, borders=borders, target=target
        )
    reports = CaseReportsTable(spark, f"{target}/table")
    withdrawn, current = roll_back_updates(
        reports,
        LoadPeriod.of(start, end),
        build_initial_load(read_table(spark, data_dir, "cases_deaths"), loaded_at),
        read_table(spark, data_dir, "case_updates"),
    )
    return compare_rolled_back_rows(withdrawn, current)
