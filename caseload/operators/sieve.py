"""Prefilter a table, without shuffling it, to find rows that cannot match a smaller table's keys.

The smaller table's keys populate a blocked Bloom filter (Putze et al., 2007). The filter has a
fixed maximum size, so it is safe to broadcast: more keys only raise the false positive rate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from caseload.operators.joins import cast_join_keys
from caseload.operators.sizes import broadcast_limit, estimate_plan_bytes

MAY_MATCH = "_may_match"

_BITS_PER_KEY = 3
_BYTES_PER_WORD = 24
# A table this many times the filter's size has roughly enough keys to saturate it.
_SATURATION_FACTOR = 16


def should_use_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> bool:
    """Return whether `build_df` is small enough for the filter to prune most of `probe_df`."""
    max_bytes = _SATURATION_FACTOR * broadcast_limit(probe_df.sparkSession)
    return estimate_plan_bytes(build_df) < min(max_bytes, estimate_plan_bytes(probe_df))


def add_bloom_filter_flag(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `MAY_MATCH` column that is false only if no row of `build_df` has matching keys.

    Key comparison is null-safe. False positives are possible, so flagged rows need an exact check.
    """
    key_hash = xxhash64(*cast_join_keys(probe_df, build_df, keys).values())
    num_words = max(broadcast_limit(probe_df.sparkSession) // _BYTES_PER_WORD, 1)
    bloom_df = (
        _add_bloom_bits(build_df.select(*keys), key_hash, num_words)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set_bits"))
    )
    all_bits_set = col("_set_bits").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    return (
        _add_bloom_bits(probe_df, key_hash, num_words)
        .join(broadcast(bloom_df), "_word", "left")
        .select(*probe_df.columns, all_bits_set.alias(MAY_MATCH))
    )


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows that may match a key in `build_df` and rows that cannot."""
    flagged_df = add_bloom_filter_flag(probe_df, build_df, keys)
    may_match = col(MAY_MATCH)
    return flagged_df.where(may_match).drop(MAY_MATCH), flagged_df.where(
        ~may_match
    ).drop(MAY_MATCH)


def _add_bloom_bits(df: DataFrame, key_hash: Column, num_words: int) -> DataFrame:
    # Six hash bits select each bit position within a word, and the remaining bits select the word.
    masks = [
        expr(f"shiftleft(1L, int((_hash >> {6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    ]
    word_index = pmod(shiftright("_hash", 6 * _BITS_PER_KEY), lit(num_words))
    return df.withColumn("_hash", key_hash).withColumns(
        {
            "_word": word_index,
            "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), masks),
        }
    )
