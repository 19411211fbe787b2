import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from caseload.operators import skew
from caseload.operators.joins import lookup_join
from caseload.operators.sizes import measure_decoded_bytes, fits_broadcast
from caseload.storage import materialize
from tests.support import to_multiset, make_df, get_executed_plan

FACTS = (
    [("hot", n) for n in range(40)] + [("hot", 1)] * 9 + [(None, n) for n in range(12)]
)
FACTS += [("cold", 1), ("unknown", 2)]
LOOKUP = [
    ("hot", "a"),
    ("hot", "a"),
    ("hot", "b"),
    ("cold", None),
    (None, "c"),
    ("unused", "d"),
]


def reference_join(how: str, nulls_match: bool) -> list:
    rows = []
    for key, number in FACTS:
        matches = [
            label
            for k, label in LOOKUP
            if k == key and (nulls_match or key is not None)
        ]
        if how in ("semi", "anti"):
            rows += [(key, number)] if bool(matches) == (how == "semi") else []
        else:
            rows += [
                (key, number, label) for label in matches or [None] * (how == "left")
            ]
    return rows


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("size", ["small", "huge"])
def test_all_strategies_match_reference_join(spark, request, size, how, nulls_match):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    facts = make_df(spark, "key string, number int", FACTS)
    lookup = make_df(spark, "key string, label string", LOOKUP)
    joined = lookup_join(facts, lookup, "key", how, nulls_match=nulls_match)
    assert ("_salt" in get_executed_plan(joined)) == (size == "huge")
    assert to_multiset(joined) == to_multiset(reference_join(how, nulls_match))


def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, settings):
    settings({skew.ROWS_PER_TASK_SETTING: "500"})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(30_000).withColumn("key", key)
    lookup = spark.range(30_000).select(col("id").alias("key"), lit("x").alias("label"))
    joined = lookup_join(facts, lookup, "key")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_huge, settings):
    settings({skew.ROWS_PER_TASK_SETTING: "500"})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(0, 30_000, 1, 32).select(key.alias("key"))
    joined = lookup_join(facts, spark.range(30_000).toDF("key"), "key", "inner")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5


def test_detects_only_skewed_key_and_estimates_salt_buckets(spark, settings):
    settings({skew.ROWS_PER_TASK_SETTING: "10000"})
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    (salt_buckets,) = skew.detect_hot_keys(
        spark.range(300_000).select(key.alias("key")), ["key"]
    ).values()
    assert 9 <= salt_buckets <= 12


def test_keys_beyond_max_hot_keys_are_still_joined(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    facts = make_df(spark, "key string, number int", FACTS)
    assert len(skew.detect_hot_keys(facts, ["key"])) == 1
    lookup = make_df(spark, "key string, label string", LOOKUP)
    joined = lookup_join(facts, lookup, "key", nulls_match=True, costly_facts=True)
    assert to_multiset(joined) == to_multiset(reference_join("left", nulls_match=True))


def test_broadcast_depends_on_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    assert fits_broadcast(materialize(spark.range(0, 10, 1, 1)))
    assert not fits_broadcast(materialize(spark.range(100_000)))


@pytest.mark.parametrize("rows_per_task", ["3", "100000"])
@pytest.mark.parametrize(("label_bytes", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_is_broadcast_only_if_decoded_size_fits(
    spark, settings, rows_per_task, label_bytes, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    settings({skew.ROWS_PER_TASK_SETTING: rows_per_task})
    lookup = materialize(
        spark.range(0, 2000, 1, 1).withColumn("label", lit("x" * label_bytes))
    )
    facts = spark.range(50_000).select((col("id") % 4000 * 100).alias("id"))
    joined = lookup_join(facts, lookup, "id")
    assert (
        fits_broadcast(lookup)
        and ("SortMergeJoin" not in get_executed_plan(joined)) == is_broadcast
    )
    assert joined.agg(count("*"), count("label")).first() == (50_000, 13 * 20)


def test_decoded_bytes_count_nested_values_and_nulls(spark):
    schema = "`a.b` string, lists array<array<int>>, notes map<string, binary>, pair struct<x int>"
    populated_row = "größe", [[1, 2], None], [("key", b"12345")], {"x": 1}
    assert measure_decoded_bytes(make_df(spark, schema, [])) == 0
    assert measure_decoded_bytes(make_df(spark, schema, [(None,) * 4])) == 8 * 8
    assert (
        measure_decoded_bytes(make_df(spark, schema, [populated_row]))
        == 14 * 8 + 7 + 3 + 5
    )


def test_conflicting_lookup_columns_are_prefixed(spark):
    facts = make_df(spark, "country string, population string", [("A", "ours")])
    lookup = make_df(spark, "country string, population int", [("A", 5)])
    assert lookup_join(facts, lookup, "country").first().asDict() == {
        "country": "A",
        "population": "ours",
        "lookup_population": 5,
    }


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("size", ["small", "huge"])
def test_all_strategies_widen_mismatched_join_key_types(spark, request, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    facts = make_df(spark, "id int", [(0,)] * 30 + [(1,), (7,)])
    joined = lookup_join(facts, spark.range(2), "id", "inner")
    assert ("_salt" in get_executed_plan(joined)) == (size == "huge")
    assert joined.dtypes == [("id", "bigint")] and to_multiset(joined) == to_multiset(
        [(0,)] * 30 + [(1,)]
    )
