import pytest
from pyspark.sql.functions import col, desc

from caseload import schemas
from caseload.operators.profile import preview, profile_columns, describe_schema
from caseload.operators.reshape import (
    convert_types,
    pivot_sum,
    rename,
    split_by_conditions,
)
from caseload.plans.dimensions import get_week_bounds
from tests.awkward import OLD_DAYS, make_calendar_rows
from tests.support import to_multiset, make_df, table


def test_pivot_sum_returns_null_for_missing_values_and_keeps_all_keys(spark):
    df = make_df(
        spark,
        "key string, indicator string, value int",
        [
            ("a", "x", 2**31 - 1),
            ("a", "x", 1),
            ("a", "y", None),
            ("b", "z", 1),
            (None, "y", -2),
        ],
    )
    assert to_multiset(
        pivot_sum(df, ["key"], "value", {"xs": "x", "ys": "y"})
    ) == to_multiset([("a", 2**31, None), ("b", None, None), (None, None, -2)])


def test_split_by_conditions_routes_rows_to_first_match(spark):
    df = make_df(spark, "n int", [(1,), (5,), (50,), (None,)])
    branches = split_by_conditions(
        df, {"small": col("n") < 2, "modest": col("n") < 10}, "other"
    )
    assert {name: to_multiset(branch) for name, branch in branches.items()} == {
        "small": to_multiset([(1,)]),
        "modest": to_multiset([(5,)]),
        "other": to_multiset([(50,), (None,)]),
    }


def test_rename_allows_case_only_changes_and_rejects_missing_columns(spark):
    df = make_df(spark, "ICU int", [(1,)])
    assert rename(df, {"ICU": "icu"}).columns == ["icu"]
    with pytest.raises(ValueError, match="beds"):
        rename(df, {"beds": "b"})


def test_convert_types_reports_columns_that_fail_to_cast(spark):
    schema = schemas.columns(n=schemas.INT, text=schemas.STRING, x=schemas.DOUBLE)
    df = make_df(
        spark,
        "n string, text string, x string",
        [("1", "a", None), ("1.0", "b", "3,5")],
    )
    assert to_multiset(convert_types(df, schema)) == to_multiset(
        [(1, "a", None, None), (None, "b", None, "n,x")]
    )


def test_calendar_and_iso_week_labels_differ_at_year_boundary(spark):
    dim_date = table(spark, "dim_date", make_calendar_rows(sorted(set(OLD_DAYS))))

    def get_week_53_bounds(iso: bool):
        return to_multiset(
            get_week_bounds(dim_date, iso=iso).where("year_week LIKE '%W53'")
        )

    assert get_week_53_bounds(iso=True) == to_multiset(
        [("2020-W53", "2020-12-28", "2021-01-03")]
    )
    assert get_week_53_bounds(iso=False) == to_multiset(
        [
            ("2020-W53", "2020-12-28", "2020-12-31"),
            ("2021-W53", "2021-01-01", "2021-01-03"),
        ]
    )


def test_profile_and_schema_handle_special_characters_in_column_names(spark):
    df = make_df(spark, "`a.b` int, `2019 ` string", [(10, None), (9, None), (9, None)])
    assert to_multiset(describe_schema(df)) == to_multiset(
        [(1, "a.b", "int", True), (2, "2019 ", "string", True)]
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [
            ("a.b", "int", 0, 2, "9", "10", 2),
            ("2019 ", "string", 3, 0, None, None, None),
        ]
    )


def test_preview_assigns_distinct_row_numbers_to_duplicates(spark):
    df = make_df(spark, "n int", [(1,), (3,), (3,), (None,), (2,)])
    assert to_multiset(preview(df, [desc("n")], 3)) == to_multiset(
        [(1, 3), (2, 3), (3, 2)]
    )
