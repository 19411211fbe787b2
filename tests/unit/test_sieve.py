import pytest
from pyspark.sql.functions import col, floor, lit, nullif, when

from caseload.operators.sieve import split_by_bloom_filter, should_use_bloom_filter
from tests.support import to_multiset, make_df

KEYS = ["name", "number"]


def make_keyed_df(spark, start: int, end: int):
    return spark.range(start, end).select(
        when(col("id") % 7 > 0, (col("id") % 7).cast("string")).alias("name"),
        nullif(floor(col("id") / 7), lit(0)).alias("number"),
        "id",
    )


@pytest.mark.parametrize(("limit", "most_let_through"), [("10m", 1_010), ("5k", 2_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, settings, limit, most_let_through
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    candidates, unmatched = split_by_bloom_filter(
        make_keyed_df(spark, 0, 20_000), make_keyed_df(spark, 0, 1_000), KEYS
    )
    assert to_multiset(candidates.union(unmatched).select("id")) == to_multiset(
        spark.range(20_000)
    )
    assert unmatched.where("id < 1000").isEmpty()
    assert candidates.count() <= most_let_through


def test_saturated_bloom_filter_passes_all_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    candidates, unmatched = split_by_bloom_filter(
        make_keyed_df(spark, 0, 3_000), make_keyed_df(spark, 0, 1_000), KEYS
    )
    assert (candidates.count(), unmatched.count()) == (3_000, 0)


def test_bloom_filter_is_used_only_for_small_build_side(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert should_use_bloom_filter(spark.range(10**9), spark.range(100))
    assert not should_use_bloom_filter(spark.range(10), spark.range(100))
    assert not should_use_bloom_filter(spark.range(10**9), spark.range(10**6))


def test_bloom_filter_matches_equal_keys_of_different_types(spark):
    candidates, _ = split_by_bloom_filter(
        spark.range(3), make_df(spark, "id int", [(2,)]), ["id"]
    )
    assert to_multiset(candidates) == to_multiset([(2,)])
