from datetime import date

from caseload.plans.processed.cleaning import clean_reports
from tests.support import to_multiset, table


def test_clean_reports_normalizes_then_deduplicates_without_data_loss(spark):
    reports = [
        ("Norland", "NOR", "Europe", "1200", "deaths", 3, "2020-09-07", "1.50", "s"),
        (" NORLAND", "NOR", "europe", "1,200", "Deaths ", 3, "7/9/2020", "1.5", "s"),
        ("Norland", "NOR", "Europe", "1200", "deaths", 3, "2020-09-07", "2.5", "s"),
        ("Elsewhere", None, None, "unknown", None, None, "pending", "n/a", None),
        ("Elsewhere", None, None, None, None, None, "2020-09-31", None, None),
    ]
    lookup_df = table(spark, "country_lookup", [{"country": "Norland"}])
    norland = ("Norland", "NOR", "Europe", 1200, "deaths", 3, date(2020, 9, 7))
    elsewhere = ("Elsewhere", *[None] * 8)
    assert to_multiset(
        clean_reports(table(spark, "cases_deaths", reports), lookup_df)
    ) == to_multiset(
        [
            (
                *norland,
                1.5,
                "s",
                None,
                2,
                "country,continent,indicator,population,date",
            ),
            (*norland, 2.5, "s", None, 1, None),
            (*elsewhere, "population=unknown; date=pending; rate_14_day=n/a", 1, None),
            (*elsewhere, "date=2020-09-31", 1, None),
        ]
    )
