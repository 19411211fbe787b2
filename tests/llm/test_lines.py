"""Tests for boilerplate line removal, on synthetic sites and pages."""

import re

import pytest
from pyspark.sql.functions import lit

from caseload.llm.lines import extract_host, remove_boilerplate
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df, get_executed_plan

SCHEMA = "site string, text string"
# (site, input text, expected text, n_lines, n_dropped) with max_ratio=0.5.
PAGES = [
    ("a", "Menu\none\n\nHalf", "one\n\nHalf", 4, 1),
    ("a", " Menu\r\ntwo\n\nHalf\nMenu", "two\n\nHalf", 5, 2),
    (
        "a",
        "Half\n\nmenu\nLoop\nLoop\nLoop\nLoop",
        "Half\n\nmenu\nLoop\nLoop\nLoop\nLoop",
        7,
        0,
    ),
    ("a", "Menu", "", 1, 1),
    ("a", "Menu", "", 1, 1),
    ("a", None, None, 0, 0),
    ("b", "Menu\nsmall site", "Menu\nsmall site", 2, 0),
    ("b", "Menu\n", "Menu\n", 2, 0),
    ("c", "", "", 1, 0),
    *[(None, "Menu", "Menu", 1, 0)] * 4,
]


@pytest.mark.parametrize("size", ["small", "huge"])
def test_removes_only_lines_above_per_site_ratio(spark, request, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    pages_df = make_df(spark, SCHEMA, [page[:2] for page in PAGES])
    cleaned_df = remove_boilerplate(pages_df, "site", max_ratio=0.5)
    assert to_multiset(cleaned_df) == to_multiset(
        (site, *expected) for site, _, *expected in PAGES
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned_df))


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(map(str, range(50_000)))
    pages_df = make_df(
        spark, SCHEMA, [("a", f"{boilerplate}\nown {n}") for n in range(3)]
    )
    assert to_multiset(
        remove_boilerplate(pages_df, "site").select("text", "n_dropped")
    ) == to_multiset((f"own {n}", 50_000) for n in range(3))


def test_preserves_extra_columns(spark, as_if_huge):
    pages_df = make_df(spark, SCHEMA, [("a", "Menu\nMenu")] * 9)
    pages_df = with_conflicting_columns(
        pages_df, "host", "page", "line", "boilerplate", "kept", "n_lines"
    )
    row = remove_boilerplate(pages_df, "site").first().asDict()
    assert row == {
        **pages_df.first().asDict(),
        "text": "",
        "n_lines": 2,
        "n_dropped": 2,
    }


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://WWW.a.example:8080/x?y=http://b.example": "www.a.example",
        "//user@b.example#top": "b.example",
        "http://[::1]/": "[::1]",
        "no url": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected_hosts])
    assert dict(urls_df.select("url", extract_host("url")).collect()) == expected_hosts
    assert (
        remove_boilerplate(
            urls_df.withColumn("text", lit("x")), extract_host("url")
        ).count()
        == 5
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_df(spark, SCHEMA, []), "site").collect() == []
