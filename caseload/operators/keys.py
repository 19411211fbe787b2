"""Integer surrogate keys for dimension members, stable across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from caseload import schemas
from caseload.operators.joins import lookup_join
from caseload.storage import materialize

UNKNOWN_KEY = 0

# Maps every name ever seen to its member and key; `in_use` marks those in the latest load.
KEY_MAPPING_SCHEMA = schemas.columns(
    name=schemas.STRING,
    member=schemas.STRING,
    key=schemas.BIGINT,
    in_use=schemas.BOOLEAN,
)


def assign_surrogate_keys(names_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Build the next `KEY_MAPPING_SCHEMA` table from rows of a unique `name` and its `member`.

    A member reuses a key previously assigned to one of its names, so its key survives a rename.
    When members merge or split, the one whose own name is unchanged takes precedence. Names missing
    from this load are retained as inactive, so they get the same key if they reappear.
    """
    previous_keys_df = previous_df.select("name", col("member").alias("former"), "key")
    is_renamed = col("member") != col("former")
    reused_keys_df = (
        names_df.join(previous_keys_df, "name")
        .groupBy("key")
        .agg(F.min(struct(is_renamed.alias("renamed"), "member")).alias("heir"))
        .groupBy("heir.member")
        .agg(min_by("key", struct("heir.renamed", "key")).alias("key"))
    )
    next_key = (previous_df.agg(F.max("key")).first()[0] or UNKNOWN_KEY) + 1
    key = coalesce("key", monotonically_increasing_id() + next_key)
    members_df = (
        names_df.select("member").distinct().join(reused_keys_df, "member", "left")
    )
    # New keys depend on partitioning and row order, so materialize them before joining to names.
    members_df = materialize(members_df.withColumn("key", key))
    current_df = lookup_join(names_df, members_df, "member", "inner").withColumn(
        "in_use", lit(True)
    )
    inactive_df = previous_df.join(current_df, ["name", "key"], "anti").withColumn(
        "in_use", lit(False)
    )
    return current_df.unionByName(inactive_df.select(KEY_MAPPING_SCHEMA.names))
