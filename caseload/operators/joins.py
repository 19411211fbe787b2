"""Skew-aware joins between a fact table and a lookup table of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from caseload.operators.sizes import fits_broadcast, exceeds_decoded_size_limit
from caseload.operators.skew import detect_hot_keys, add_salt_bucket_count
from caseload.storage import materialize

_FACT_SIDE_JOINS = ("inner", "left", "semi", "anti")


def cast_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[str, Column]:
    """Return the join keys cast to common types, as equal values hash differently across types."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return {key: col(key) for key in keys}
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return {key: col(key).cast(common_schema[key].dataType) for key in keys}


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    costly_facts: bool = False,
) -> DataFrame:
    """Equi-join `facts` to `lookup` without concentrating a hot key in a single task.

    A lookup that passes the size check is broadcast. A larger one is shuffled, with each hot key's
    fact rows salted across several tasks and only that key's lookup rows replicated to each. Both
    strategies return the same rows as a regular join: duplicate lookup keys fan out the fact rows.

    Keys with mismatched types are returned in the wider type, and non-key lookup columns that also
    exist in `facts` get the prefix `lookup_`. Set `nulls_match` for null-safe equality. Hot key
    detection scans the key columns of `facts` again; set `costly_facts` to materialize it first.
    """
    if how not in _FACT_SIDE_JOINS:
        raise ValueError(
            f"how must be one of {', '.join(_FACT_SIDE_JOINS)}, not {how!r}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    conflicting_cols = [
        name for name in lookup.columns if name in facts.columns and name not in keys
    ]
    lookup = lookup.withColumnsRenamed(
        {name: f"lookup_{name}" for name in conflicting_cols}
    )
    key_casts = cast_join_keys(facts, lookup, keys)
    facts, lookup = facts.withColumns(key_casts), lookup.withColumns(key_casts)

    is_estimated_small = fits_broadcast(lookup)
    if is_estimated_small and not exceeds_decoded_size_limit(lookup):
        return _equi_join(facts, broadcast(lookup), keys, how, nulls_match)
    if costly_facts:
        facts = materialize(facts)
    salt_cols = []
    if hot_keys := detect_hot_keys(facts, keys):
        facts, lookup, salt_cols = *_salt_hot_keys(facts, lookup, keys, hot_keys), [
            "_salt"
        ]
    if is_estimated_small:
        # Force a sort-merge join: Spark uses the same size estimate and would auto-broadcast.
        lookup = lookup.hint("merge")
    return _equi_join(facts, lookup, keys + salt_cols, how, nulls_match).drop(
        *salt_cols
    )


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str], hot_keys: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    # Row content and partition ID are stable across task retries, so the salt is deterministic.
    # The partition ID also spreads exact duplicates, which would otherwise all get the same salt.
    hashable_cols = [
        name for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    salt = pmod(F.hash(*hashable_cols, spark_partition_id()), col("_ways"))
    all_salts = explode(sequence(lit(0), col("_ways") - 1))
    salted_facts = (
        add_salt_bucket_count(facts, keys, hot_keys)
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    salted_lookup = (
        add_salt_bucket_count(lookup, keys, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return salted_facts, salted_lookup


def _equi_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return facts.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
