import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, spark_partition_id

from caseload.llm import holders
from caseload.llm.chaining import MatchConfig, align_chain, chain_anchors, edit_distance
from caseload.llm.mosaics import find_duplicate_windows
from caseload.llm.substrings import find_repeated_passages, remove_repeated_passages
from caseload.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan

sequences = st.lists(st.integers(0, 2), max_size=12)


def make_unique_words(count: int, seed: int) -> list[str]:
    return words(count, seed, vocabulary=10**9)


def levenshtein(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(sequences, sequences, st.integers(0, 12))
def test_edit_distance_matches_reference_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@given(st.dictionaries(st.integers(0, 60), st.integers(0, 60), min_size=1, max_size=25))
def test_first_chain_score_matches_quadratic_search(positions):
    anchors = sorted(positions.items())
    best_scores = {}
    for x, y in anchors:
        predecessor_scores = [
            score - (x - a) - (y - b) for (a, b), score in best_scores.items() if b < y
        ]
        best_scores[x, y] = 20 + max([0, *predecessor_scores])
    chains = list(chain_anchors(anchors, max_gap=10))
    assert 20 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in zip(chain, chain[1:])
    )


@pytest.mark.parametrize("size", ["small", "huge"])
def test_finds_exact_boundaries_of_duplicates_of_at_least_fifty_words(
    spark, request, size
):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    rows, expected = [], []
    for length in (49, 50, 51, 400):
        passage = make_unique_words(length, length)
        source_id = 100 * length
        for i in range(12):
            prefix = make_unique_words(i * 13, source_id + i)
            suffix = make_unique_words(i % 3 * 40, source_id + i + 50)
            rows.append((source_id + i, " ".join(prefix + passage + suffix)))
            if i and length >= 50:
                expected.append(
                    (source_id + i, i * 13, i * 13 + length, source_id, 0, length, 0)
                )
    assert (
        sorted(find_repeated_passages(make_documents_df(spark, rows)).collect())
        == expected
    )


def test_finds_full_near_duplicate_but_ignores_rewrite(spark):
    source = make_unique_words(300, 0)
    edited = [
        *source[20:27],
        "changed",
        *source[28:100],
        "two",
        "added",
        *source[100:170],
    ]
    edited += source[173:250]
    rewritten = [word if n < 25 or n % 3 else "other" for n, word in enumerate(source)]
    texts = [
        source,
        make_unique_words(33, 1) + edited + make_unique_words(70, 2),
        rewritten,
    ]
    matches = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert matches == [
        (1, 33, 33 + len(edited), 0, 20, 250, levenshtein(edited, source[20:250]))
    ]


def replace_words_at(passage: list[str], positions) -> list[str]:
    return [f"not-{word}" if n in positions else word for n, word in enumerate(passage)]


def removed_counts(
    spark, texts: list[list[str]], config: MatchConfig = MatchConfig()
) -> list[int]:
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts))), config
    )
    return [
        count for _, count in sorted(deduped_df.select("doc_id", "n_removed").collect())
    ]


def test_removes_passages_with_evenly_spaced_edits(spark):
    texts = []
    for step in (5, 7, 10):
        passage = make_unique_words(20 * step - 1, step)
        texts += [
            passage,
            replace_words_at(passage, range(step - 1, len(passage), step)),
        ]
    assert removed_counts(spark, texts) == [0, 99, 0, 139, 0, 199]


def test_removes_all_near_duplicates_within_edit_distance_threshold(spark):
    # Synthetic near-duplicates: random substitutions, insertions and deletions of interior words.
    rng = random.Random(0)
    texts = []
    similarities = []
    for percent, length, trial in product((80, 85, 90, 95), (50, 60, 100), range(50)):
        duplicate = make_unique_words(length, len(texts))
        source = list(duplicate)
        edit_positions = rng.sample(
            range(1, length - 1), length * (100 - percent) // 100
        )
        for pos in sorted(edit_positions, reverse=True):
            new_word = f"not-{duplicate[pos]}"
            replacements = (
                [[new_word], [], [new_word, duplicate[pos]]]
                if trial % 2
                else [[new_word]]
            )
            source[pos : pos + 1] = rng.choice(replacements)
        assert 5 * levenshtein(duplicate, source) <= length
        for passage in (source, duplicate):
            texts.append(
                make_unique_words(20, 10**6 + len(texts))
                + passage
                + make_unique_words(20, 10**7 + len(texts))
            )
        similarities.append(percent)
    removed = removed_counts(spark, texts)
    missed = Counter(
        percent for percent, count in zip(similarities, removed[1::2]) if count < 50
    )
    assert not missed and not any(removed[::2])


def test_match_extends_arbitrarily_far_beyond_seeds(spark):
    # Every ninth word is replaced, so ten-word seeds only match in the unedited regions.
    texts = []
    for length, unedited_starts in (
        (600, [0]),
        (601, [570]),
        (1500, [0, 1470]),
        (5001, [2500]),
    ):
        passage = make_unique_words(length, length)
        unedited_positions = {
            pos for start in unedited_starts for pos in range(start, start + 30)
        }
        texts += [
            passage,
            replace_words_at(
                passage, set(range(8, length - 4, 9)) - unedited_positions
            ),
        ]
    removed = removed_counts(spark, texts, MatchConfig(seed_words=10, seeded_run=21))
    assert removed == [0, 600, 0, 601, 0, 1500, 0, 5001]


def test_preserves_unique_text_between_and_around_passages(spark):
    passage_a = " ".join(make_unique_words(60, 1))
    passage_b = "\n".join(make_unique_words(70, 2))
    unique_text = " ".join(make_unique_words(25, 3))
    rows = [
        (1, f"{passage_a} {make_text(25, 4)} {passage_b}"),
        (2, f"Größe\t {passage_a.upper()}\n{unique_text} {passage_b}  🙂"),
        (3, f"{passage_b} swapped {passage_a}"),
    ]
    assert sorted(
        remove_repeated_passages(make_documents_df(spark, rows)).collect()
    ) == [
        (*rows[0], 0, []),
        (2, f"Größe\t \n{unique_text}   🙂", 130, [1]),
        (3, " swapped ", 130, [1]),
    ]


def test_finds_passage_when_its_middle_occurs_earlier(spark):
    passage = make_unique_words(80, 0)
    rows = enumerate(map(" ".join, [passage[25:55], passage, passage]))
    assert find_repeated_passages(make_documents_df(spark, rows)).collect() == [
        (2, 0, 80, 1, 0, 80, 0)
    ]


def test_removes_duplicate_when_all_its_fragments_occur_earlier(spark):
    passage = make_unique_words(70, 0)
    texts = [
        passage[:45],
        passage[25:],
        make_unique_words(30, 1) + passage,
        [*passage, "end"],
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert deduped_df.where("n_removed > 0").collect() == [(3, " end", 70, [2])]


def test_removes_near_duplicate_when_all_its_fragments_occur_earlier(spark):
    passage = make_unique_words(70, 0)
    texts = [
        passage[:45],
        passage[25:],
        make_unique_words(30, 1) + passage,
        replace_words_at(passage, [35]),
    ]
    assert removed_counts(spark, texts) == [0, 0, 0, 70]


@pytest.mark.parametrize("holders_per_lot", [3, holders.HOLDERS_PER_LOT])
def test_removes_near_duplicate_preceded_by_many_fragments(
    spark, monkeypatch, holders_per_lot
):
    monkeypatch.setattr(holders, "HOLDERS_PER_LOT", holders_per_lot)
    passage = make_unique_words(400, 0)
    fragments = [passage[start : start + 45] for start in range(0, 400, 25)] * 8
    texts = [
        make_unique_words(9, 10 + n) + fragment + make_unique_words(9, 1000 + n)
        for n, fragment in enumerate(fragments)
    ]
    texts += [passage, replace_words_at(passage, range(5, 395, 6))]
    assert removed_counts(spark, texts) == [0] * (len(texts) - 1) + [400]


def test_alignment_prefilters_have_no_false_negatives():
    rng = random.Random(0)
    config = MatchConfig()
    outcomes = Counter()
    radius = sum(holders._get_alignment_limits(config))
    query = list(range(1, 2 * radius + config.seed_words + 1))

    def apply_random_edits(context: list[int]) -> list[int]:
        edit_rate, edited = rng.uniform(0, 0.4), []
        for word in context[: rng.randrange(radius)]:
            edited += (
                rng.choice([[], [999], [999, word]])
                if rng.random() < edit_rate
                else [word]
            )
        return (edited + [999] * radius)[:radius]

    for _ in range(1000):
        prefix = apply_random_edits(query[radius - 1 :: -1])[::-1]
        suffix = apply_random_edits(query[-radius:])
        candidate = prefix + query[radius:-radius] + suffix
        aligns = any(align_chain(query, candidate, [(radius, radius)], config))
        may_align = holders._may_align(np.array(query), np.array([candidate]), config)[
            0
        ]
        shared_bigrams = len(set(pairwise(query)) & set(pairwise(candidate)))
        outcomes[
            aligns, may_align and shared_bigrams >= holders._min_shared_bigrams(config)
        ] += 1
    assert (
        not outcomes[True, False]
        and min(outcomes[True, True], outcomes[False, False]) > 100
    )


def test_randomly_combined_fragments_have_no_missed_duplicates_or_false_matches(spark):
    rng = random.Random(0)
    fragments = [make_unique_words(rng.randrange(5, 45), seed) for seed in range(12)]
    fragments += [
        make_unique_words(period, 99 + period) * (40 // period)
        for period in (1, 2, 3, 7, 13)
    ]
    texts = [sum(rng.choices(fragments, k=rng.randrange(8)), []) for _ in range(300)]
    matches = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()

    masked_texts = [list(text) for text in texts]
    for row in matches:
        passage = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert row.source_doc_id < row.doc_id and len(passage) >= max(50, 5 * row.edits)
        assert edit_distance(passage, source, row.edits) is not None
        masked_texts[row.doc_id][row.start : row.end] = [None] * len(passage)
    windows_by_doc = [
        {tuple(text[n : n + 50]) for n in range(len(text) - 49)}
        for text in masked_texts
    ]
    unmasked_windows = [
        window for windows in windows_by_doc for window in windows if None not in window
    ]
    assert len(matches) > 100 and len(unmasked_windows) == len(set(unmasked_windows))


def test_hot_window_is_distributed_across_partitions(spark, as_if_huge):
    columns = "id", lit(" ".join(make_unique_words(50, 0))), array(lit(0))
    docs_df = spark.range(3000).select(*columns).toDF("doc_id", "text", "starts")
    counts_df = (
        find_duplicate_windows(docs_df, MatchConfig())
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 2999 and max(partition_sizes) < 2000


def test_words_made_adjacent_by_removal_are_not_rematched(spark):
    passage = make_unique_words(60, 0)
    prefix = make_unique_words(30, 1)
    suffix = make_unique_words(30, 2)
    texts = [passage, prefix + passage + suffix, prefix + suffix]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert dict(deduped_df.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 60,
        2: 0,
    }


def test_texts_are_shuffled_once(spark, as_if_huge):
    docs_df = materialize(
        make_documents_df(
            spark, [(n, "the " * 99 + make_text(99, 0)) for n in range(3)]
        )
    )
    deduped_df = remove_repeated_passages(docs_df)
    deduped_df.collect()
    final_plan = get_executed_plan(deduped_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1


def test_handles_edge_case_long_repetitive_and_duplicate_rows(spark):
    long_text = make_text(120_000, 0)
    repetitive_text = "the " * 500
    originals = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (30, repetitive_text),
    ]
    duplicates = [(21, long_text), (21, long_text), (31, repetitive_text)]
    docs_df = make_documents_df(spark, [*originals, *duplicates, (None, long_text)])
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(docs_df, "seed", "spans", "chain", "n_removed")
    )
    expected = [(*row, 0, []) for row in originals]
    expected += [(21, "", 120_000, [20]), (21, "", 120_000, [20]), (31, " ", 500, [30])]
    assert deduped_df.orderBy("doc_id").collect() == sorted(
        expected, key=lambda row: row[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
