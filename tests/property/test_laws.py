"""Property-based tests of operators against brute force. Each example batches many cases in one job."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from caseload.functions.delimited import CSV, TSV, split_fields
from caseload.operators.components import connected_components
from caseload.operators.reshape import pivot_sum, split_by_conditions, union_all
from caseload.operators.spelling import find_fuzzy_matches
from caseload.operators.versions import build_change_history
from caseload.plans.epidemiology.curves import redistribute_negative_counts
from caseload.sinks.files import write_delimited
from caseload.sources.files import read_delimited
from caseload.storage import generate_folder_path
from tests.support import assert_same_rows, to_multiset, make_df

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def lists_of(element, size: int = 60):
    return st.lists(element, min_size=size, max_size=2 * size)


def nullable(values):
    return st.none() | st.sampled_from(values)


LONG_ROWS = lists_of(
    st.tuples(nullable("abc"), nullable("xyz"), nullable(range(-5, 6)))
)
LONG_SCHEMA = "key string, indicator string, value int"


@few_examples
@given(LONG_ROWS)
def test_pivot_sum_matches_builtin_pivot(spark, rows):
    long_df = make_df(spark, LONG_SCHEMA, rows)
    assert_same_rows(
        pivot_sum(long_df, ["key"], "value", {"x": "x", "y": "y"}),
        long_df.groupBy("key").pivot("indicator", ["x", "y"]).sum("value"),
    )


@few_examples
@given(LONG_ROWS)
def test_split_assigns_each_row_to_exactly_one_branch(spark, rows):
    conditions = {"x": col("indicator") == "x", "positive": col("value") > 0}
    branches = split_by_conditions(
        make_df(spark, LONG_SCHEMA, rows), conditions, "rest"
    )
    assert to_multiset(union_all(branches.values())) == to_multiset(rows)


FIELD = st.none() | st.text(' a,"\\\t#é😀', min_size=1, max_size=5)


@few_examples
@pytest.mark.parametrize("dialect", [CSV, TSV], ids=["csv", "tsv"])
@given(lists_of(st.tuples(FIELD, st.just("-"), FIELD), 150))
def test_delimited_files_round_trip_arbitrary_text(spark, dialect, rows):
    folder = generate_folder_path(spark, "round_trip")
    write_delimited(
        make_df(spark, "a string, b string, c string", rows), folder, dialect
    )
    assert to_multiset(read_delimited(spark, folder, dialect=dialect)) == to_multiset(
        rows
    )


@pytest.mark.parametrize("dialect", [CSV, TSV], ids=["csv", "tsv"])
def test_delimited_files_round_trip_all_short_special_character_sequences(
    spark, dialect
):
    texts = [
        "".join(chars)
        for size in range(1, 6)
        for chars in product(' a,"\\\t#\0', repeat=size)
    ]
    df = make_df(
        spark, "a string, b string, c string", [(text, "-", text) for text in texts]
    )
    folder = generate_folder_path(spark, "round_trip")
    write_delimited(df, folder, dialect)
    assert_same_rows(read_delimited(spark, folder, dialect=dialect), df)


@few_examples
@given(lists_of(st.lists(st.text(' a,"é', max_size=4), min_size=1, max_size=4)))
def test_split_fields_unquotes_values(spark, records):
    def quote_field(field: str) -> str:
        return (
            '"' + field.replace('"', '\\"') + '"' if set(field) & set(',"') else field
        )

    lines_df = make_df(
        spark,
        "line string",
        [(",".join(map(quote_field, fields)),) for fields in records],
    )
    assert [
        row[0] for row in lines_df.select(split_fields("line")).collect()
    ] == records


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


NAMES = lists_of(st.text(" aAbÉé😀", max_size=5)).map(set)


@few_examples
@given(NAMES, NAMES)
def test_fuzzy_matching_finds_all_candidates(spark, queries, candidates):
    expected = []
    for text in queries:
        normalized = text.strip().lower()
        distances = (
            (edit_distance(normalized, c.strip().lower()), c) for c in candidates
        )
        matches = sorted(pair for pair in distances if pair[0] <= 1)
        distance, best_match = matches[0] if matches else (None, None)
        expected.append((text, best_match, distance, len(matches)))
    dfs = (
        make_df(spark, "name string", [(n,) for n in names])
        for names in (queries, candidates)
    )
    assert to_multiset(find_fuzzy_matches(*dfs)) == to_multiset(expected)


def reference_component_roots(edges: list) -> list:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


@settings(few_examples, max_examples=2)
@given(lists_of(st.tuples(st.integers(0, 150), st.integers(0, 150))))
def test_connected_components_of_random_graphs(spark, edges):
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert to_multiset(components_df) == to_multiset(reference_component_roots(edges))


def test_connected_components_of_path_and_star_graphs(spark, as_if_huge):
    path_edges = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(40)]
    edges = path_edges + [(999, n) for n in range(500, 560)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert to_multiset(components_df) == to_multiset(reference_component_roots(edges))


@few_examples
@given(
    lists_of(
        st.tuples(nullable("ab"), st.integers(0, 9), nullable([1, 1, 1, 1, 2])), 80
    )
)
def test_change_history_of_hot_keys_is_merged_across_blocks(spark, as_if_huge, samples):
    updates = [
        (key, datetime(2021, 3, 1 + day), update_id, value)
        for update_id, (key, day, value) in enumerate(samples)
    ]
    expected = []
    for key in {update[0] for update in updates}:
        key_updates = sorted(update for update in updates if update[0] == key)
        changes = [
            next(run) for _, run in groupby(key_updates, key=lambda update: update[3])
        ]
        end_times = [change[1] for change in changes[1:]] + [None]
        expected += [
            (*c, version, c[1], end)
            for version, (c, end) in enumerate(zip(changes, end_times), start=1)
        ]
    schema = "key string, created_date timestamp_ntz, update_id bigint, value int"
    history_df = build_change_history(
        make_df(spark, schema, updates + updates[::3]), ["key"], "value"
    )
    columns = [
        "key",
        "created_date",
        "update_id",
        "value",
        "version_no",
        "valid_from",
        "valid_to",
    ]
    assert to_multiset(history_df.select(columns)) == to_multiset(expected)


def absorbed_one_by_one(counts: list[int]) -> list[int]:
    adjusted = []
    for count in counts:
        deficit = max(-count, 0)
        for day in reversed(range(len(adjusted))):
            deduction = min(deficit, adjusted[day])
            adjusted[day] -= deduction
            deficit -= deduction
        adjusted.append(max(count, 0))
    return adjusted


@few_examples
@given(lists_of(st.lists(st.integers(-9, 9), min_size=1, max_size=12), 30))
def test_negative_counts_are_deducted_from_most_recent_days(spark, series):
    series = [[5, 3, -4, 2], *series]
    rows = [
        (str(country), date(2020, 3, 1) + timedelta(days=2 * day), count)
        for country, counts in enumerate(series)
        for day, count in enumerate(counts)
    ]
    daily_df = make_df(
        spark, "country string, reported_date date, cases_count bigint", rows
    )
    adjusted = defaultdict(list)
    for row in (
        redistribute_negative_counts(daily_df).orderBy("reported_date").collect()
    ):
        adjusted[int(row.country)].append(row.adjusted_count)
    assert adjusted[0] == [4, 0, 0, 2]
    assert adjusted == dict(enumerate(map(absorbed_one_by_one, series)))
