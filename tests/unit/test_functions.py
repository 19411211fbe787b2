from datetime import date, datetime

import pytest

from caseload.functions import calendar, parsing, rates
from caseload.functions.delimited import CSV, Dialect, split_fields
from tests.support import make_df


def evaluate_function(spark, function, cases: dict, data_type: str = "string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(df.select("value", function("value")).collect())


PARSING_CASES = {
    parsing.to_int: {
        "12": 12,
        "+007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "12.0", " 12", "12\n", "1e3", "٣", "", None]),
    },
    parsing.to_double: {
        "-1.5e2": -150.0,
        ".5": 0.5,
        "3": 3.0,
        **dict.fromkeys(
            ["3,5", "<5", "NaN", "Infinity", "2d", "0x1p3", " 1", "1e", "."]
        ),
    },
    parsing.to_plain_decimal: {
        "-1.25": -1.25,
        "3": 3.0,
        **dict.fromkeys(["+1", "1e2", "1.", ".5"]),
    },
    parsing.to_count: {
        "0": 0,
        "9" * 12: 10**12 - 1,
        **dict.fromkeys(["9" * 13, "812.0", "-1"]),
    },
    parsing.to_grouped_count: {
        "1,234,567": 1234567,
        **dict.fromkeys(["1234", "3,5", "1,2345"]),
    },
    parsing.to_day: {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2020-7-9", "2020-07-09 ", "2020-07", "0000-01-01", "x"]
        ),
    },
    parsing.to_day_first: {
        "7/9/2020": date(2020, 9, 7),
        **dict.fromkeys(["9/31/2020", "7/9/20"]),
    },
    parsing.leading_number: {
        "16.9 p": 16.9,
        " -3 ": -3.0,
        **dict.fromkeys([": ", "p 1", None]),
    },
    parsing.trailing_flag: {
        "16.9 ep ": "ep",
        ": c": "c",
        "x": "x",
        "1.0 ": None,
        ": ": None,
    },
    parsing.ascii_lower: {"CountrÝ": "countrÝ"},
}


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_strict_parsing(spark, function):
    assert (
        evaluate_function(spark, function, PARSING_CASES[function])
        == PARSING_CASES[function]
    )


def test_to_type_rejects_unknown_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        parsing.to_type("value", "decimal")


def test_extract_key_part_returns_null_for_missing_part(spark):
    cases = {
        "PC_Y0_14,AT": "AT",
        "PC_Y0_14, AT,x": " AT",
        "PC_Y0_14": None,
        "PC_Y0_14,": None,
    }
    assert (
        evaluate_function(spark, lambda key: parsing.extract_key_part(key, 1), cases)
        == cases
    )


def test_split_fields(spark):
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say \\"hi\\", ok",""': ["a,b", 'say "hi", ok', ""],
        '"back\\slash",c\\': ["back\\slash", "c\\"],
        'un"even,"open,x': ['un"even', '"open', "x"],
        '"' + "long, " * 20_000 + '",end': ["long, " * 20_000, "end"],
    }
    assert (
        evaluate_function(spark, lambda line: split_fields(line, CSV), cases) == cases
    )


@pytest.mark.parametrize(
    ("dialect", "line"),
    [(Dialect("|", "'", "^"), "a|'b|^'c'|"), (Dialect(".", "'", "'"), "a.'b.''c'.")],
)
def test_split_fields_with_custom_dialects(spark, dialect, line):
    cases = {line: ["a", f"b{dialect.delimiter}'c", ""]}
    assert (
        evaluate_function(spark, lambda text: split_fields(text, dialect), cases)
        == cases
    )


def test_iso_weeks_at_year_boundary(spark):
    weeks = {date(2021, 1, 1): "2020-W53", date(2019, 12, 30): "2020-W01", None: None}
    assert evaluate_function(spark, calendar.iso_week, weeks, "date") == weeks
    week_starts = {
        date(2021, 1, 3): date(2020, 12, 28),
        date(2021, 1, 4): date(2021, 1, 4),
    }
    assert (
        evaluate_function(spark, calendar.week_start, week_starts, "date")
        == week_starts
    )


def test_week_label_zero_pads_and_preserves_nulls(spark):
    df = make_df(
        spark,
        "year string, week string",
        [("2021", "3"), ("2021", "53"), ("2021", None)],
    )
    labels = df.select(calendar.week_label("year", "week")).collect()
    assert [row[0] for row in labels] == ["2021-W03", "2021-W53", None]


def test_month_partition(spark):
    months = {date(2020, 3, 31): "2020-03", None: "unknown"}
    assert evaluate_function(spark, calendar.month_partition, months, "date") == months


def test_hours_between_ignores_dst_in_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Vienna"})
    start = calendar.timestamp_ntz_literal(datetime(2021, 3, 27, 2, 30))
    hours = calendar.hours_between(
        start, calendar.timestamp_ntz_literal("2021-03-29 03:00")
    )
    assert spark.range(1).select(hours).first()[0] == 48.5


def test_rates(spark):
    values = [(value,) for value in (2.0, 0.0, -1.0, float("inf"), float("nan"))]
    df = make_df(spark, "x double", values).select(
        rates.is_finite("x"), rates.per_100k("x", "x")
    )
    assert [tuple(row) for row in df.take(3)] == [
        (True, 100_000),
        (True, None),
        (True, None),
    ]
    assert [row[0] for row in df.tail(2)] == [False, False]
