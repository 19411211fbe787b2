"""Versioned measures: latest-version selection and change history with validity intervals.

Versions are ordered by created_date, then update_id. The latest is selected with an aggregate,
which allows partial aggregation before the shuffle and is unaffected by row order or duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from caseload import schemas
from caseload.functions import ColumnOrName
from caseload.operators.joins import lookup_join
from caseload.operators.skew import transform_with_skew_handling
from caseload.storage import materialize

VERSION_ORDER = ("created_date", "update_id")
VERSION_TYPE = schemas.columns(
    created_date=schemas.TIMESTAMP_NTZ, update_id=schemas.BIGINT
)


def update_version() -> Column:
    """Return an update row's version as a sortable struct."""
    return struct(*VERSION_ORDER)


def base_version() -> Column:
    """Return the version for measures from a full extract, which sorts before every update."""
    return struct(
        *(lit(None).cast(field.dataType).alias(field.name) for field in VERSION_TYPE)
    )


def newest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row for each key, as ranked by `order`. Nulls sort lowest."""
    non_key_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*non_key_cols), struct(*order))
    return (
        rows.groupBy(*keys).agg(latest_row.alias("_winner")).select(*keys, "_winner.*")
    )


def version_column_name(measure: str) -> str:
    return f"{measure}_version"


def pivot_versioned_measures(
    value_col: str, measures: Mapping[str, str | int], on: str = "indicator"
) -> list[Column]:
    """Build columns that pivot an update from long to wide, with a version column per measure."""
    return [
        when(col(on) == indicator, expr).alias(name)
        for measure, indicator in measures.items()
        for name, expr in (
            (measure, col(value_col)),
            (version_column_name(measure), update_version()),
        )
    ]


def newest_figures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, selecting the latest value of each measure independently.

    A measure is any column with a matching version column (see `version_column_name`). Its latest
    value is kept even if null. All other columns, including the versions, take their maximum.
    """

    def aggregate_column(name: str) -> Column:
        if version_column_name(name) in rows.columns:
            return max_by(name, version_column_name(name))
        return F.max(name)

    non_key_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(aggregate_column(name).alias(name) for name in non_key_cols)
    )


def build_change_history(
    updates: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the updates that changed `value_col`, with `version_no`, `valid_from` and `valid_to`.

    Non-skewed keys are sorted in a single window. Keys with too many updates for one task are
    range-partitioned into blocks, which are processed separately and then merged.
    """
    return transform_with_skew_handling(
        updates,
        keys,
        ordinary=lambda df: _detect_changes(df, keys, value_col),
        oversized=lambda df: _detect_changes_in_blocks(df, keys, value_col),
    )


def _detect_changes(
    updates: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    # A duplicate update sorts next to the original, so it is filtered out as unchanged.
    version_window = Window.partitionBy(*keys).orderBy(*VERSION_ORDER)
    has_changed = (row_number().over(version_window) == 1) | ~lag(value_col).over(
        version_window
    ).eqNullSafe(col(value_col))
    return (
        updates.withColumn("_changed", has_changed)
        .where("_changed")
        .withColumns(
            {
                "version_no": row_number().over(version_window),
                "valid_from": col("created_date"),
                "valid_to": lead("created_date").over(version_window),
            }
        )
        .drop("_changed")
    )


def _detect_changes_in_blocks(
    updates: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    block_keys = [*keys, "_block"]
    num_partitions = int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_updates = (
        updates.distinct()
        .repartitionByRange(num_partitions, *keys, *VERSION_ORDER)
        .withColumn("_block", spark_partition_id())
        # The window's default hash partitioning could put several blocks in the same partition.
        .repartitionById(num_partitions, "_block")
    )
    # Range boundaries are sampled, so materialize to ensure both reads see the same blocks.
    changes = materialize(_detect_changes(partitioned_updates, block_keys, value_col))

    block_summaries = changes.groupBy(*block_keys).agg(
        min_by(value_col, "version_no").alias("_first_value"),
        max_by(value_col, "version_no").alias("_last_value"),
        F.max("version_no").alias("_versions"),
        F.min("valid_from").alias("_first_start"),
        F.min("valid_to").alias("_second_start"),
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    # A block's first version is redundant if its value equals the previous block's last value.
    continues_previous = (row_number().over(block_window) > 1) & lag(
        "_last_value"
    ).over(block_window).eqNullSafe(col("_first_value"))
    redundant_count = col("_surplus")
    first_change_time = when(redundant_count == 1, col("_second_start")).otherwise(
        col("_first_start")
    )
    following_window = block_window.rowsBetween(1, Window.unboundedFollowing)
    block_adjustments = block_summaries.withColumn(
        "_surplus", continues_previous.cast("int")
    ).select(
        *block_keys,
        redundant_count,
        (
            F.sum(col("_versions") - redundant_count).over(block_window)
            - col("_versions")
        ).alias("_offset"),
        first(first_change_time, ignorenulls=True)
        .over(following_window)
        .alias("_next_start"),
    )
    return (
        lookup_join(changes, block_adjustments, block_keys, "inner", nulls_match=True)
        .where(col("version_no") > redundant_count)
        .withColumns(
            {
                "version_no": (col("version_no") + col("_offset")).cast("int"),
                "valid_to": coalesce("valid_to", "_next_start"),
            }
        )
        .drop("_block", "_surplus", "_offset", "_next_start")
    )
