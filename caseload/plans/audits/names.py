"""Fuzzy matching and alias resolution for country names missing from the lookup."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from caseload.operators.components import connected_components
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.spelling import find_fuzzy_matches
from caseload.plans.audits.accounting import read_reports
from caseload.sources.tables import read_table
from caseload.storage import materialize


def suggest_country_matches(
    reports: Iterable[DataFrame], lookup: DataFrame
) -> DataFrame:
    """Match each unknown name to a lookup name within one edit, ignoring case and padding."""
    lookup_names = lookup.select("country").dropna().distinct()
    reported_names = (
        union_all(df.select("country") for df in reports).dropna().distinct()
    )
    return find_fuzzy_matches(
        reported_names.join(lookup_names, "country", "anti"), lookup_names
    ).toDF("country", "matched_country", "edit_distance", "candidate_count")


def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lookup country within edit distance 1 for each unmatched name in the reports."""
    lookup = read_table(spark, data_dir, "country_lookup")
    return suggest_country_matches(read_reports(spark, data_dir).values(), lookup)


def group_country_aliases(reports: Iterable[DataFrame], lookup: DataFrame) -> DataFrame:
    """Group country names that are transitively linked by shared three-letter codes.

    Each name is linked only to the smallest name with the same code, so the number of edges is
    linear in the number of names per code.
    """
    lookup_pairs = lookup.select(
        "country",
        col("country_code_3_digit").alias("country_code"),
        lit(True).alias("listed"),
    )
    name_code_pairs = materialize(
        union_all(
            [lookup_pairs, *(df.select("country", "country_code") for df in reports)]
        )
        .where("country IS NOT NULL")
        .groupBy("country", "country_code")
        .agg(F.max("listed").alias("listed"))
    )
    names_with_code = name_code_pairs.where("country_code IS NOT NULL")
    min_name_by_code = names_with_code.groupBy("country_code").agg(
        F.min("country").alias("first_name")
    )
    edges = lookup_join(
        names_with_code, min_name_by_code, "country_code", "inner"
    ).select("country", "first_name")
    roots = connected_components(edges).toDF("country", "root")

    members = (
        name_code_pairs.groupBy("country")
        .agg(F.max("listed").alias("listed"))
        .join(roots, "country", "left")
        .withColumn("group_name", coalesce("root", "country"))
    )
    groups = members.groupBy("group_name").agg(
        count("*").alias("name_count"),
        F.min(when(col("listed"), col("country"))).alias("lookup_country"),
    )
    return lookup_join(
        members.select("country", "group_name"), groups, "group_name"
    ).select("country", "group_name", "name_count", "lookup_country")


def resolve_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the former, misspelled and current names of each country by their shared codes."""
    reports = [
        read_table(spark, data_dir, name) for name in ("cases_deaths", "testing")
    ]
    return group_country_aliases(reports, read_table(spark, data_dir, "country_lookup"))
