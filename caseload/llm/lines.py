"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from caseload.llm.columns import sorted_contains
from caseload.operators.joins import lookup_join
from caseload.storage import materialize

_TRIM_CHARS = " \t\r"


def extract_host(url: Column | str) -> Column:
    """The lower-cased host of a URL; null if it names none."""
    host = regexp_extract(
        url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str,
    *,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Drop from `text` every line that more than `max_ratio` of its host's pages contain.

    A line must also be on `min_pages` pages, or a small site would lose everything. Lines end at
    line feeds and are compared without surrounding spaces, tabs and carriage returns. A line counts
    once per page, and one exactly at the ratio stays, as do blank lines.

    Every row comes back with all of its columns. `with_counts` adds `n_lines` and `n_dropped`, in
    place of any of those names. Repeated rows count as pages each. A null text stays null with no
    lines, a page with a null host is left as it is, and a page of only boilerplate becomes empty.
    """
    host = col(host) if isinstance(host, str) else host
    # The caller's columns travel in a struct, so that their names cannot clash with ours.
    rows = pages.select(host.alias("host"), struct("*").alias("page"))
    lines = split("page.text", "\n")
    known = materialize(_find_boilerplate_by_host(rows, lines, max_ratio, min_pages))

    def is_content(line: Column) -> Column:
        return ~sorted_contains(col("boilerplate"), xxhash64(_trim_line(line)))

    sifted = lookup_join(rows, known, "host").select(
        "page",
        array_size(lines).alias("n_lines"),
        F.filter(lines, is_content).alias("kept"),
    )
    cleaned = col("page").withField("text", array_join("kept", "\n"))
    counts = {
        "n_lines": col("n_lines"),
        "n_dropped": col("n_lines") - array_size("kept"),
    }
    for name, count in counts.items() if with_counts else ():
        cleaned = cleaned.withField(name, coalesce(count, lit(0)))
    return sifted.select(cleaned.alias("page")).select("page.*")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _find_boilerplate_by_host(
    rows: DataFrame, lines: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """The sorted hashes of each host's boilerplate lines.

    However many pages a host has, its list is shorter than 1 / `max_ratio` of its average pages,
    because each listed line takes up room on more than that share of them.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    rows = rows.where(col("host").isNotNull())
    distinct_lines = array_distinct(array_remove(transform(lines, _trim_line), ""))
    repeated = (
        rows.select("host", explode(distinct_lines).alias("line"))
        .groupBy("host", xxhash64("line").alias("line"))
        .agg(F.count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    totals = rows.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        lookup_join(repeated, materialize(totals), "host", "inner", costly_facts=True)
        .where(col("pages") / col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )
