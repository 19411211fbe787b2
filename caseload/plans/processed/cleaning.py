"""A cleaned copy of the case reports, for analyses that need to retain dirty rows.

The processed tables use exact string matching, so values like 'europe' or '7/9/2020' cause a
report to be silently dropped or grouped separately. Only unambiguous errors are repaired here,
and each repair is recorded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    trim,
    when,
)

from caseload.functions.parsing import (
    ascii_lower,
    null_if_empty,
    to_count,
    to_day,
    to_day_first,
    to_double,
    to_grouped_count,
)
from caseload.indicators import CASE_MEASURES
from caseload.operators.joins import lookup_join
from caseload.operators.sizes import estimate_num_partitions
from caseload.operators.skew import transform_with_skew_handling
from caseload.plans.processed.cases import CONTINENTS
from caseload.sinks.catalog import Database
from caseload.sources.tables import read_table

_REPORTER_KEYS = ("country", "source")


def _canonicalize_spelling(column: str, spellings: tuple[str, ...]) -> Column:
    """Return the canonical spelling if the value differs only in case or padding, else null."""
    normalized = ascii_lower(trim(column))
    canonical = coalesce(
        *(when(normalized == value.lower(), value) for value in spellings)
    )
    return when(~col(column).isin(*spellings), canonical)


def clean_reports(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Parse, repair and deduplicate case reports, counting occurrences in `copies`.

    Country, continent and indicator are trimmed and converted to their canonical case; a country
    only if it matches exactly one lookup name. Day-first dates and populations with thousands
    separators are parsed. `repairs` lists the columns repaired in any of the duplicates. A field
    that fails to parse becomes null, and `unreadable` records its name and raw text, e.g.
    'population=n/a; date=pending'. Reports that differ in that raw text are not duplicates.
    """
    name_key = lower(trim("country")).alias("name_key")
    canonical_names = (
        lookup.groupBy(name_key)
        .agg(F.min("country").alias("proper_name"), F.max("country").alias("last_name"))
        .where("proper_name = last_name")
        .drop("last_name")
    )
    canonical_values = {
        "country": col("proper_name"),
        "continent": _canonicalize_spelling("continent", CONTINENTS),
        "indicator": _canonicalize_spelling("indicator", tuple(CASE_MEASURES.values())),
    }
    fallbacks = {
        "population": to_grouped_count("population"),
        "date": to_day_first("date"),
    }
    parsed = {
        "population": coalesce(to_count("population"), fallbacks["population"]),
        "date": coalesce(to_day("date"), fallbacks["date"]),
        "rate_14_day": to_double("rate_14_day"),
    }
    repair_flags = {
        name: value != col(name) for name, value in canonical_values.items()
    }
    repair_flags |= {name: value.isNotNull() for name, value in fallbacks.items()}
    parse_errors = [
        when(value.isNull(), concat(lit(f"{name}="), name))
        for name, value in parsed.items()
    ]
    reports = lookup_join(
        cases.select("*", name_key), canonical_names, "name_key"
    ).withColumns(
        {
            **{name: coalesce(value, name) for name, value in canonical_values.items()},
            **parsed,
            **{f"{name}_repaired": flag for name, flag in repair_flags.items()},
            "unreadable": null_if_empty(concat_ws("; ", *parse_errors)),
        }
    )
    repairs = concat_ws(
        ",", *(when(bool_or(f"{name}_repaired"), name) for name in repair_flags)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*cases.columns, "unreadable")
            .agg(count("*").alias("copies"), null_if_empty(repairs).alias("repairs"))
            .withColumnRenamed("date", "reported_date")
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        # Aggregating before the shuffle would hold nearly every row of an input split in memory.
        return deduplicate(
            df.repartition(estimate_num_partitions(cases), *_REPORTER_KEYS)
        )

    return transform_with_skew_handling(
        reports, _REPORTER_KEYS, repartition_and_deduplicate, deduplicate
    )


def clean_case_reports(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Write the case reports with duplicates removed and unambiguous errors repaired."""
    cleaned = clean_reports(
        read_table(spark, data_dir, "cases_deaths"),
        read_table(spark, data_dir, "country_lookup"),
    )
    return (database or Database.fresh(spark, "processed")).overwrite(
        "clean_case_reports", cleaned
    )
