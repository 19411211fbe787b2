import math
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseload.llm.packing import assemble_sequences, minimum_slack_bins, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset


@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_holds_longest_remaining_chunk_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for contents, repeats in minimum_slack_bins(Counter(lengths), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert contents <= remaining and longest in contents
            assert sum(contents.elements()) == max(subset_sums)
            remaining -= contents
    assert not remaining


def test_beats_first_fit_decreasing():
    # First-fit decreasing needs three bins: 5+4, 3+3+3 and 2.
    assert sum(n for _, n in minimum_slack_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(0)
    counts = {n: rng.randrange(1, 10**10 // (n + 50)) for n in range(1, 513)}
    plan = list(minimum_slack_bins(counts, 512))
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    assert (
        len(plan) < 1500 and sum(repeats for _, repeats in plan) < 1.001 * lower_bound
    )


def test_every_token_is_packed_once_without_gaps(spark):
    texts = [*EDGE_CASE_TEXTS, make_text(5000, 0), "a " * 63, "a " * 64, *["tie"] * 90]
    rows = list(enumerate(texts + [make_text(seed % 9, seed) for seed in range(150)]))
    rows += rows[3:5]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "lost")]), "length", "rank", "offset"
    )
    packed_df = pack_documents(docs_df, end_id=1, capacity=64)
    actual = packed_df.orderBy("sequence_id", "offset").collect()

    expected = []
    for doc_id, text in rows:
        ids = [*token_ids(text), 1]
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 64, start, len(chunk), checksum, *chunk))
    assert to_multiset((*row[:5], *row.token_ids) for row in actual) == to_multiset(
        expected
    )

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) <= math.ceil(sum(row.length for row in actual) / 64) + 1
    for sequence in sequences:
        sequence_rows = [
            row for row in actual if row.sequence_id == sequence.sequence_id
        ]
        *offsets, total_length = accumulate(
            (row.length for row in sequence_rows), initial=0
        )
        assert sequence.offsets == offsets and total_length <= 64
        assert sequence.token_ids == [n for row in sequence_rows for n in row.token_ids]


@pytest.mark.parametrize("end_id", [65_535, 65_536, -100])
def test_preserves_out_of_vocabulary_end_id(spark, end_id):
    rows = list(enumerate([None, "zebra crossing", make_text(30, 1)]))
    packed_df = pack_documents(make_documents_df(spark, rows), end_id=end_id)
    actual = dict(packed_df.select("doc_id", "token_ids").collect())
    assert actual == {doc_id: [*token_ids(text), end_id] for doc_id, text in rows}


def test_packing_is_independent_of_input_order(spark):
    rows = [(seed, make_text(seed % 5, seed)) for seed in range(100)]
    forward_df, reversed_df = (
        pack_documents(
            make_documents_df(spark, ordered_rows),
            end_id=1,
            capacity=32,
            keep_tokens=False,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, []), end_id=1).collect() == []
