import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from caseload.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from caseload.llm.vantage import VantageTree, build_level_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONFIG, to_multiset, make_df


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_component_labels(
    fingerprints: np.ndarray, max_distance: int = 4
) -> list[int]:
    adjacency = hamming_adjacency_matrix(fingerprints, max_distance)
    labels = np.arange(len(fingerprints))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate short bit-flip random walks from random fingerprints, plus one dense cluster."""
    rng, fingerprints = np.random.default_rng(0), []

    def flip_random_bits(value: int, flip_limit: int) -> int:
        bits = rng.choice(64, rng.integers(flip_limit), replace=False).tolist()
        return value ^ sum(1 << bit for bit in bits)

    for i in range(count):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], 7)
            if i % 6
            else int.from_bytes(rng.bytes(8))
        )
    fingerprints += [flip_random_bits(fingerprints[0], 5) for _ in range(count // 2)]
    return rng.permutation(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_tree_finds_exactly_the_pairs_within_hamming_distance(distance):
    fingerprints = make_clustered_fingerprints(1200)
    tree = VantageTree(fingerprints, build_level_masks(len(fingerprints), 4), 4)
    actual = np.zeros((1800, 1800), bool)
    for queries, points in tree.pairs(
        fingerprints, np.zeros(len(fingerprints), np.int8), distance, block=500
    ):
        actual[queries, points] = actual[points, queries] = True
    assert np.array_equal(actual, hamming_adjacency_matrix(fingerprints, distance))


def test_fraction_of_pairs_compared_decreases_with_tree_size():
    def fraction_compared(count: int) -> float:
        fingerprints = np.random.default_rng(0).integers(
            2**64, size=count, dtype=np.uint64
        )
        tree = VantageTree(fingerprints, build_level_masks(count, 16), 16)
        leaf_visits = tree.overlaps(fingerprints[:200], np.zeros(200, np.int8), 4)
        return (
            sum(
                len(tree.leaves[n].members) * len(query_indices)
                for n, query_indices, _ in leaf_visits
            )
            / 200
            / count
        )

    assert fraction_compared(32_000) < 0.4 * fraction_compared(1_000)


@pytest.mark.parametrize("count", [0, 10**3, 10**7, 10**11])
def test_level_masks_do_not_overlap(count):
    masks = build_level_masks(count, 64)
    assert sum(masks).bit_count() == sum(mask.bit_count() for mask in masks) in (63, 64)


@pytest.mark.parametrize("shard_size", [50, 10_000])
def test_sharding_preserves_connected_components(spark, shard_size):
    fingerprints = make_clustered_fingerprints(900)
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        enumerate(fingerprints.view("i8").tolist()),
    )
    actual = (
        group_fingerprints(fingerprints_df, 4, shard_size).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == reference_component_labels(
        fingerprints
    )


def test_near_duplicate_groups_match_brute_force(spark, as_if_huge):
    long_text = make_text(20_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        long_text,
        long_text.upper(),
        f"{long_text} more",
        *[make_text(30, 1)] * 9,
    ]
    fingerprints = np.array(list(map(simhash, texts)), np.uint64)
    expected = list(
        zip(
            range(len(texts)),
            fingerprints.view("i8").tolist(),
            reference_component_labels(fingerprints),
        )
    )
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (3, texts[3]), (None, "lost")]
    )
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(docs_df, "fingerprint", "component_id", "node")
    )
    assert to_multiset(groups_df) == to_multiset([*expected, expected[3]])
    assert [label for *_, label in expected[:3] + expected[9:12]] == [0, 0, 0, 9, 9, 9]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(5, "same old text"), *[(2, "Same  OLD text")] * 2, (7, None), (None, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "row", "copy")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], rows[3]]
    )


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"])
def test_breaks_id_and_text_ties_using_remaining_columns(spark, settings, plan):
    settings(plan)
    tied_rows = [
        (1, "one text", f"site{n % 7}", [("seen", n % 7)]) for n in range(60, 0, -1)
    ]
    other_rows = [(2, "One TEXT", "site0", None), (3, make_text(40, 3), None, None)]
    schema = "doc_id int, text string, source string, notes map<string, int>"
    docs_df = make_df(spark, schema, tied_rows + other_rows).repartition(3)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "source")) == to_multiset(
        [(1, "site0"), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
