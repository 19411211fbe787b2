"""Tests for run-level pruning before individual seeds are compared, on synthetic text."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from caseload.llm import holders
from caseload.llm.chaining import MatchConfig, align_chain
from caseload.llm.mosaics import find_duplicate_windows
from caseload.llm.runs import assess_anchors
from caseload.llm.seeds import Anchors
from caseload.llm.stutters import find_alignable_repeats
from caseload.llm.substrings import find_repeated_passages
from caseload.storage import bucketed
from tests.llm.corpus import make_documents_df, make_text
from tests.support import make_df, get_executed_plan

MATCHING_CONFIGS = [
    MatchConfig(),
    MatchConfig(min_words=33, words_per_edit=6, patience=4),
]


def make_unique_text(num_words: int, seed: int) -> str:
    return make_text(num_words, seed, vocabulary=10**9)


@pytest.fixture
def shuffled_runs(monkeypatch) -> list[int]:
    """Record how many runs each pass shuffles, with their context words, for comparison."""
    original_fn, counts = holders._lots_in_turn, []

    def shuffle_spy(*args) -> DataFrame:
        batches_df = original_fn(*args)
        counts.append(batches_df.count())
        return batches_df

    monkeypatch.setattr(holders, "_lots_in_turn", shuffle_spy)
    return counts


def test_scattered_common_phrases_are_pruned_before_shuffle(spark, shuffled_runs):
    texts = [
        " ".join(
            f"{make_unique_text(4, phrase)} {make_unique_text(9, 100 * n + phrase)}"
            for phrase in range(12)
        )
        for n in range(1, 21)
    ]
    assert find_repeated_passages(make_documents_df(spark, enumerate(texts))).isEmpty()
    assert sum(shuffled_runs) == 0


def test_consecutive_repeated_words_are_shuffled_as_one_run(spark, shuffled_runs):
    texts = [
        f"{make_unique_text(30, n)} {'the ' * 36}{make_unique_text(30, 100 + n)}"
        for n in range(20)
    ]
    assert find_repeated_passages(make_documents_df(spark, enumerate(texts))).isEmpty()
    assert 0 < sum(shuffled_runs) <= 2 * len(texts)


@pytest.mark.parametrize("matching", MATCHING_CONFIGS)
def test_alignable_seeds_are_not_pruned_and_have_a_representative(matching):
    rng = random.Random(0)
    outcomes = Counter()
    query = list(range(1, 70))
    for _ in range(400):
        candidate, gaps = list(query), rng.choices([3, 4, 4, 5, 6, 7], k=30)
        for edit_pos in reversed(
            [edit_pos for edit_pos in np.cumsum(gaps) if edit_pos < len(query)]
        ):
            candidate[edit_pos : edit_pos + 1] = rng.choice(
                [[], [0], [0, query[edit_pos]]]
            )
        ngram_index = {
            tuple(candidate[pos : pos + 4]): pos for pos in range(len(candidate) - 3)
        }
        seeds = [
            (pos, ngram_index[ngram])
            for pos in range(66)
            if (ngram := tuple(query[pos : pos + 4])) in ngram_index
        ]
        positions = np.array(seeds)[:, 0]
        source_ids = np.array(rng.choices(range(3), k=len(seeds)))
        anchors = Anchors(np.full(len(seeds), 9), positions, source_ids, positions)
        assessment = assess_anchors(anchors, np.ones(len(seeds), bool), matching)
        for i in rng.sample(range(len(seeds)), 2):
            passage = next(align_chain(query, candidate, [seeds[i]], matching), None)
            outcomes[bool(passage), assessment.possible[i]] += 1
            if passage:
                in_passage = (passage.start <= positions) & (
                    positions + 4 <= passage.end
                )
                assert assessment.speaks[in_passage].any()
                assert assessment.with_origin[
                    in_passage & (source_ids == source_ids[in_passage].max())
                ].all()
    assert (
        not outcomes[True, False]
        and min(outcomes[True, True], outcomes[False, False]) > 30
    )


@pytest.mark.parametrize("matching", MATCHING_CONFIGS)
def test_repeat_filter_has_no_false_negatives_and_bigram_counts_are_exact(matching):
    rng = random.Random(0)
    outcomes = Counter()
    radius = sum(holders._get_alignment_limits(matching))

    def make_context(vocab_size: int) -> list[int]:
        sampled = rng.choices(range(1, vocab_size), k=radius)
        return [word for word in sampled for _ in range(rng.randint(1, 25))][:radius]

    for size in [3, 5, 20] * 50:
        repeats = rng.randint(1, 30), rng.randint(1, 30)
        query, candidate = (
            make_context(size) + [1] * (count + 3) + make_context(size)
            for count in repeats
        )
        buffers = (
            np.array(tokens, np.uint32).tobytes() for tokens in (query, candidate)
        )
        runs = holders._SegmentRuns(
            [(0, 0, 0, False, buffer, 0, 0, 0, 0, False) for buffer in buffers],
            matching,
        )
        repeat_runs = runs.stutters(np.arange(2), 0)
        passes = len(
            find_alignable_repeats(
                repeat_runs.take(0),
                repeat_runs.take([1]),
                *holders._min_words_and_matches(matching),
                matching,
            )
        )
        seeds = [
            (radius + x, radius + y)
            for x, y in product(*map(range, repeats))
            if not x * y
        ]
        outcomes[
            any(any(align_chain(query, candidate, [seed], matching)) for seed in seeds),
            passes,
        ] += 1

        bigrams = sorted(set(pairwise(query)))
        contexts = runs.around(runs.spots(np.arange(2), 0)).tolist()
        expected = [
            [counts[bigram] for bigram in bigrams]
            for counts in map(Counter, map(pairwise, contexts))
        ]
        bigram_keys = np.array([first << 32 | second for first, second in bigrams])
        assert runs.pair_counts(np.arange(2), 0, bigram_keys).T.tolist() == expected
    assert (
        not outcomes[True, False]
        and min(outcomes[True, True], outcomes[False, False]) > 20
    )


def test_skips_only_windows_contained_in_a_longer_known_passage(spark):
    rows = [(doc_id, make_unique_text(52, 0), [0, 2]) for doc_id in range(3)]
    candidates_df = make_df(
        spark, "doc_id bigint, text string, starts array<int>", rows
    )
    known_passages_df = make_df(
        spark, "doc_id bigint, start int, end int", [(1, 0, 51), (2, 0, 50)]
    )
    actual = sorted(
        find_duplicate_windows(
            candidates_df, MatchConfig(), known_passages_df
        ).collect()
    )
    assert actual == [
        (1, 2, 52, 0, 2, 52, 0),
        (2, 0, 50, 0, 0, 50, 0),
        (2, 2, 52, 0, 2, 52, 0),
    ]


def test_bucketed_side_joins_without_shuffle_and_table_is_dropped(spark, as_if_huge):
    tables_before = spark.catalog.listTables()
    with bucketed(spark.range(100), "id", 4) as bucketed_df:
        joined_df = bucketed_df.join(spark.range(90, 200), "id")
        assert (
            get_executed_plan(joined_df).count("Exchange") == 1
            and joined_df.count() == 10
        )
    assert spark.catalog.listTables() == tables_before
