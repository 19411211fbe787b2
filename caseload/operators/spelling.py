"""Fuzzy string matching within edit distance 1, without pairwise comparison.

Two strings are one edit apart if and only if they are equal after deleting the same position from
both (substitution), or one character from one of them (insertion or deletion). Each string is
therefore indexed by itself and by each deletion variant. Candidates are aggregated per variant
before the join, so large groups of similar strings cannot cause a join explosion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    endswith,
    explode,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    sequence,
    trim,
    unhex,
    when,
)

from caseload.operators.joins import lookup_join
from caseload.storage import materialize

# How the query string relates to a candidate. Substitutions use their 1-based position instead.
_EQUAL = 0
_ONE_LONGER = -1
_ONE_SHORTER = -2


def find_fuzzy_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each query's closest candidate within one edit, ignoring case and surrounding spaces.

    Both inputs must have one column of distinct, non-null strings. Returns `text`, `match`,
    `distance` and `candidate_count`. The search is exhaustive; ties go to the smallest candidate.
    """
    queries = assign_text_ids(queries)
    candidates = assign_text_ids(candidates)
    join_keys = ["relation", "variant"]
    # Materialize for accurate size statistics: the optimizer's estimate ignores variant fan-out.
    candidate_index = materialize(
        generate_deletion_variants(
            candidates, shortened_is=_ONE_SHORTER, whole_is=_ONE_LONGER
        )
        .groupBy(*join_keys)
        .agg(F.min("number").alias("match"), count("*").alias("candidates"))
    )
    query_variants = generate_deletion_variants(
        queries, shortened_is=_ONE_LONGER, whole_is=_ONE_SHORTER
    )
    is_equal = col("relation") == _EQUAL
    best_matches = (
        lookup_join(query_variants, candidate_index, join_keys)
        .groupBy("number")
        .agg(
            coalesce(F.min(when(is_equal, col("match"))), F.min("match")).alias("best"),
            F.sum(when(is_equal, col("candidates"))).alias("equal_hits"),
            F.sum("candidates").alias("hits"),
        )
        .fillna(0, ["equal_hits", "hits"])
    )
    candidate_texts = candidates.select(
        col("number").alias("best"), col("text").alias("match")
    )
    # An exact match is also counted once per substitution position.
    duplicate_hits = col("equal_hits") * length(_normalize_text("text"))
    return lookup_join(
        queries.join(best_matches, "number"), candidate_texts, "best"
    ).select(
        "text",
        "match",
        when(col("equal_hits") > 0, 0).when(col("hits") > 0, 1).alias("distance"),
        (col("hits") - duplicate_hits).alias("candidate_count"),
    )


def assign_text_ids(texts: DataFrame) -> DataFrame:
    """Assign each `text` an order-preserving surrogate key, `number`, and materialize the result."""
    sorted_texts = texts.toDF("text").orderBy("text")
    return materialize(sorted_texts.withColumn("number", monotonically_increasing_id()))


def _normalize_text(col_name: str) -> Column:
    return lower(trim(col_name))


def generate_deletion_variants(
    texts: DataFrame, shortened_is: int, whole_is: int
) -> DataFrame:
    """Explode `assign_text_ids` output into fixed-width variant rows, up to two per character."""
    normalized = col("plain")
    position = col("position")
    prefix = normalized.substr(lit(1), position - 1)
    suffix = normalized.substr(position + 1, length(normalized))
    is_full_text = position == 0
    # Deleting any character in a run of repeats gives the same variant, so count only the first.
    is_run_start = ~endswith(prefix, normalized.substr(position, lit(1)))
    relations = array(
        position,
        when(is_full_text, lit(whole_is)).when(is_run_start, lit(shortened_is)),
    )
    digest = unhex(
        md5(when(is_full_text, normalized).otherwise(concat(prefix, suffix)))
    )
    return (
        texts.withColumn("plain", _normalize_text("text"))
        .withColumn("position", explode(sequence(lit(0), length(normalized))))
        .select("number", digest.alias("variant"), relations.alias("relations"))
        .select("number", "variant", explode("relations").alias("relation"))
        .where("relation IS NOT NULL")
    )
