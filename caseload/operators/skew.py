"""Data skew handling: detect keys with too many rows for one task and process them separately."""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    inline,
    lit,
    xxhash64,
)

ROWS_PER_TASK_SETTING = "spark.caseload.hotKeyRows"
DEFAULT_ROWS_PER_TASK = 100_000
MAX_HOT_KEYS = 10_000
# Expected sample count for a key that just fills a task, giving a sampling error of about 10%.
SAMPLES_PER_TASK = 100
_MIN_HOT_KEY_ROWS = 1_000

Transform = Callable[[DataFrame], DataFrame]


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets to spread its rows across.

    Key frequencies are estimated from a sample of the key columns, so that a high-cardinality table
    is not shuffled just to be measured. A key outside the top MAX_HOT_KEYS has under 1/MAX_HOT_KEYS
    of the rows and is not split. Whether a key is reported as hot affects only partitioning, never
    results. If the total `row_count` is provided, a key is also hot when it alone exceeds the
    average number of rows per shuffle partition.
    """
    conf = rows.sparkSession.conf
    rows_per_task = int(conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if row_count is not None:
        rows_per_task = min(
            rows_per_task, max(row_count // num_partitions, _MIN_HOT_KEY_ROWS)
        )
    max_buckets = 4 * num_partitions
    samples_per_task = min(SAMPLES_PER_TASK, rows_per_task)
    top_keys = (
        rows.select(*keys)
        .sample(fraction=samples_per_task / rows_per_task, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
        .where(col("count") > samples_per_task)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key: min(math.ceil(count / samples_per_task), max_buckets)
        for key, count in top_keys
    }


def add_salt_bucket_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int]
) -> DataFrame:
    """Add `_ways`, the salt bucket count from `detect_hot_keys`, or 1 for keys that are not hot."""
    hot_keys_json = json.dumps(
        [{"_hash": key, "_ways": num_buckets} for key, num_buckets in hot_keys.items()]
    )
    hot_keys_df = rows.sparkSession.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(hot_keys_json), "array<struct<_hash bigint, _ways int>>"))
    )
    return (
        rows.join(broadcast(hot_keys_df), xxhash64(*keys) == col("_hash"), "left")
        .withColumn("_ways", coalesce("_ways", lit(1)))
        .drop("_hash")
    )


def transform_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    oversized: Transform,
    row_count: int | None = None,
) -> DataFrame:
    """Apply `oversized` to hot keys and the cheaper equivalent `ordinary` to the rest, then union."""
    hot_keys = detect_hot_keys(rows, keys, row_count)
    if not hot_keys:
        return ordinary(rows)
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    return ordinary(rows.where(~is_hot)).unionByName(oversized(rows.where(is_hot)))


def aggregate_in_partitions(
    rows: DataFrame, keys: Sequence[str], tasks: int, aggregate: Transform
) -> DataFrame:
    """Aggregate by `keys` and additional columns, partitioning by `keys` into `tasks` partitions.

    When groups are small, map-side partial aggregation saves little and holds a whole input split
    in memory, so only hot keys are aggregated before the shuffle.
    """
    return transform_with_skew_handling(
        rows,
        keys,
        ordinary=lambda df: aggregate(df.repartition(tasks, *keys)),
        oversized=lambda df: aggregate(df).repartition(tasks, *keys),
    )
