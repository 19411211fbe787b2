"""Check per-source backlog redistribution and population history against hand-computed series."""

from datetime import date

from caseload.indicators import CASES
from caseload.plans.audits.coverage import build_population_history
from caseload.plans.reports.backlogs import redistribute_backlogs
from tests.support import to_multiset, table


def may(day: int) -> date:
    return date(2020, 5, day)


def make_source_series(
    country: str, column: str, values: dict, source: str | None = "s"
) -> list[dict]:
    """Build one source's reports from a mapping of day in May to `column` value."""
    report = {
        "country": country,
        "country_code": "C",
        "indicator": CASES,
        "source": source,
    }
    return [
        {**report, "date": str(may(day)), column: value}
        for day, value in values.items()
    ]


def test_redistributes_only_backlogs_and_preserves_totals(spark):
    rows = [
        *make_source_series("lump", "daily_count", {1: 10, 4: 32}, source=None),
        *make_source_series("lump", "daily_count", {2: 100}),
        *make_source_series("lost", "daily_count", {1: 10, 4: 12}),
        *make_source_series("corrected", "daily_count", {1: 0, 3: -5}),
        *make_source_series("restarted", "daily_count", {1: 1, 9: 900}),
    ]
    assert to_multiset(
        redistribute_backlogs(table(spark, "cases_deaths", rows), longest_silence=6)
    ) == to_multiset(
        [
            ("lump", may(1), 10, 10),
            ("lump", may(2), 100, 110),
            ("lump", may(3), None, 11),
            ("lump", may(4), 32, 11),
            ("lost", may(1), 10, 10),
            ("lost", may(4), 12, 12),
            ("corrected", may(1), 0, 0),
            ("corrected", may(3), -5, -5),
            ("restarted", may(1), 1, 1),
            ("restarted", may(9), 900, 900),
        ]
    )


def test_redistributes_backlog_after_gap_of_any_length(spark):
    first, backlog = make_source_series("A", "daily_count", {1: 10, 2: 620})
    result = redistribute_backlogs(
        table(spark, "cases_deaths", [first, {**backlog, "date": "2020-07-02"}])
    )
    assert to_multiset(result.select("spread_count")) == to_multiset([(10,)] * 63)


def test_population_reverting_to_earlier_value_starts_new_period(spark):
    raw_populations = {
        1: "1200",
        2: "1,200",
        3: "unknown",
        5: "1200",
        6: "900",
        7: None,
        8: "1200",
    }
    reports = table(
        spark,
        "cases_deaths",
        make_source_series("A", "population", raw_populations) * 2,
    )
    assert to_multiset(
        build_population_history(reports).drop("country", "source")
    ) == to_multiset(
        [
            (1, 1200, None, may(1), may(5), 3),
            (2, 900, 1200, may(6), may(6), 1),
            (3, 1200, 900, may(8), may(8), 1),
        ]
    )
