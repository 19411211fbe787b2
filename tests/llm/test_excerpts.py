"""Tests for excerpt fetching, broadcast sizes and pruning before alignment, on synthetic text."""

import random
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit

from caseload.llm import holders, substrings
from caseload.llm.batches import map_batches
from caseload.llm.chaining import MatchConfig, align_chain, edit_distance
from caseload.operators.sizes import hint_shuffle_if_oversized
from caseload.storage import materialize
from tests.llm.corpus import make_documents_df, make_text
from tests.support import make_df

LOW_BROADCAST_THRESHOLD_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "64k"}


def broadcast_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the row count of each broadcast exchange."""

    def walk_plan(node) -> Iterator[int]:
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_broadcast_size_stays_bounded_as_excerpts_grow(spark, settings, monkeypatch):
    settings(LOW_BROADCAST_THRESHOLD_CONFIG)
    docs_df = make_documents_df(
        spark, [(n, make_text(3000, 0, 10**9)) for n in range(11)]
    )
    schema = "doc_id bigint, words binary, sketch binary"
    words_df = materialize(map_batches(docs_df, substrings._hash_words, schema))
    chains = [
        (n, pos, 0, [pos], [pos]) for n in range(1, 11) for pos in (0, 1500, 1510, 2996)
    ]
    schema = "doc_id bigint, chain int, source_doc_id bigint, ours array<int>, theirs array<int>"
    chains_df = materialize(make_df(spark, schema, chains).coalesce(1))
    counts = [0]

    def materialize_spy(df: DataFrame) -> DataFrame:
        counts.extend(broadcast_row_counts(df))
        return materialize(df)

    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    actual = substrings._align_with_growing_excerpts(
        words_df, chains_df, MatchConfig()
    ).collect()
    assert sorted(actual) == [(n, 0, 3000, 0, 0, 3000, 0) for n, *_ in chains]
    assert max(counts) <= 2 * len(chains)


@pytest.mark.parametrize(("length", "broadcasts"), [(1, [200]), (5000, [])])
def test_large_compressible_arrays_are_not_broadcast(
    spark, settings, length, broadcasts
):
    settings(LOW_BROADCAST_THRESHOLD_CONFIG)
    arrays_df = spark.range(200, numPartitions=1).withColumn(
        "places", array_repeat(lit(0), length)
    )
    joined_df = spark.range(10**5).join(
        hint_shuffle_if_oversized(materialize(arrays_df)), "id"
    )
    assert broadcast_row_counts(joined_df.select(F.hash("places"))) == broadcasts


def test_multi_pass_shuffle_matches_single_pass(spark, monkeypatch):
    passage = make_text(200, 0, 10**9).split()
    fragments = [
        " ".join(passage[start : start + 45]) for start in range(0, 200, 25)
    ] * 8
    texts = [
        f"{make_text(9, 1 + n, 10**9)} {fragment}"
        for n, fragment in enumerate(fragments)
    ]
    edited = [
        "other" if n % 6 == 5 and n < 195 else word for n, word in enumerate(passage)
    ]
    docs_df = make_documents_df(
        spark, enumerate([*texts, " ".join(passage), " ".join(edited)], -5)
    )
    original_fn = holders._lots_in_turn
    shuffle_counts = []

    def shuffle_spy(*args) -> DataFrame:
        batches_df = original_fn(*args)
        shuffle_counts.append(batches_df.count())
        return batches_df

    monkeypatch.setattr(holders, "_lots_in_turn", shuffle_spy)
    monkeypatch.setattr(holders, "HOLDERS_PER_LOT", 10)
    single_pass = substrings.find_repeated_passages(docs_df).collect()
    (total,) = shuffle_counts
    monkeypatch.setattr(holders, "_MIN_RUNS_PER_TURN", 1)
    multi_pass = substrings.find_repeated_passages(docs_df).collect()
    assert multi_pass == single_pass == [(60, 0, 200, 59, 0, 200, 32)]
    assert sum(shuffle_counts[1:]) == total and max(shuffle_counts[1:]) < total / 2


def test_edit_distance_detects_single_edit_at_any_position():
    tokens = list(range(150))
    for pos in range(len(tokens)):
        for replacement in ([], [999], [999, tokens[pos]]):
            assert (
                edit_distance(tokens, tokens[:pos] + replacement + tokens[pos + 1 :], 5)
                == 1
            )


def test_shared_bigram_counts_are_exact_with_candidate_limit():
    rows = np.random.default_rng(0).zipf(1.5, (70, 80)).clip(1, 999).astype(np.uint32)
    bigrams = [Counter(pairwise(row)) for row in rows.tolist()]
    expected = [
        [(query & candidate).total() for candidate in bigrams[10:35]]
        for query in bigrams[:10]
    ]
    assert holders._BigramIndex(rows[10:]).shared(rows[:10], 25).tolist() == expected


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(min_words=30, patience=4)]
)
@pytest.mark.parametrize("longest_stutter", [1, 15])
def test_lcs_filter_has_no_false_negatives(matching, longest_stutter):
    rng = random.Random(0)
    radius = sum(holders._get_alignment_limits(matching))

    def random_tokens(size: int) -> list[int]:
        sampled = rng.choices(range(2, 10**6), k=size)
        return [
            word for word in sampled for _ in range(rng.randint(1, longest_stutter))
        ][:size]

    def mutate(context: list[int]) -> list[int]:
        edit_rate = rng.uniform(0, 0.3)
        start = rng.randrange(30)
        mutated = []
        context = (
            context[:start]
            + [1] * rng.randrange(11)
            + context[start + rng.randrange(11) :]
        )
        for word in context[: rng.randrange(radius)]:
            mutated += (
                rng.choice([[], [1], [1, word]]) if rng.random() < edit_rate else [word]
            )
        return (mutated + [1] * radius)[:radius]

    queries = [random_tokens(2 * radius + matching.seed_words) for _ in range(50)]
    query_indices = rng.choices(range(len(queries)), k=1000)
    candidates = [
        mutate(query[radius - 1 :: -1])[::-1]
        + query[radius:-radius]
        + mutate(query[-radius:])
        for query in (queries[i] for i in query_indices)
    ]
    seed = [(radius, radius)]
    aligns = [
        any(align_chain(queries[i], candidate, seed, matching))
        for i, candidate in zip(query_indices, candidates)
    ]
    passes = holders._passes_lcs_filter(
        *map(np.array, (queries, query_indices, candidates)), matching
    )
    outcomes = Counter(zip(aligns, passes))
    assert (
        not outcomes[True, False]
        and min(outcomes[True, True], outcomes[False, False]) > 100
    )
