import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from caseload.llm.batches import group_sorted_batches, split_by_bytes
from caseload.llm.columns import search_sorted_right, sorted_contains
from caseload.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df

short_texts = st.lists(st.sampled_from("a b c dd".split()), max_size=30).map(" ".join)


def test_words_have_correct_byte_spans_and_distinct_hashes():
    texts = [
        *EDGE_CASE_TEXTS,
        *("y" * size + suffix for size in range(42) for suffix in "ab"),
    ]
    words = Words(pa.array(["sliced away", *texts]).slice(1))
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts
    ]
    word_indices = np.arange(words.bounds[-1])
    actual = words.joined(word_indices, word_indices + 1)

    assert actual == [word.lower() for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )
    for doc_index, doc_words in enumerate(expected):
        spans = [words.byte_span(doc_index, n, n + 1) for n in range(len(doc_words))]
        assert [
            texts[doc_index].encode()[start:end] for start, end in spans
        ] == doc_words


@settings(deadline=None)
@given(short_texts, short_texts, short_texts, st.integers(1, 6), st.integers(0, 6))
def test_winnowing_selects_common_fingerprint_for_shared_span(
    prefix, shared, suffix, ngram_size, extra_words
):
    words = Words(pa.array([f"{prefix} {shared}", f"{shared} {suffix}"]))
    starts, _ = words.winnowed(ngram_size, ngram_size + extra_words)
    assert (words.owners[starts] == words.owners[starts + ngram_size - 1]).all()
    if len(shared.split()) >= ngram_size + extra_words:
        first_doc_offsets = set(starts[words.owners[starts] == 0] - len(prefix.split()))
        assert first_doc_offsets & set(
            starts[words.owners[starts] == 1] - words.bounds[1]
        )


def test_splitting_and_grouping_batches_preserves_rows_and_order():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 3], "text": ["a" * 9, None, "b" * 25, "c"]}
    )
    chunks = list(split_by_bytes([batch, batch.slice(0, 0)], max_bytes=10))
    assert [len(chunk) for chunk in chunks] == [3, 1] and pa.concat_batches(
        chunks
    ) == batch
    grouped = group_sorted_batches([batch.slice(0, 1), batch.slice(1)], "key")
    assert [(key, sum(map(len, batches))) for key, batches in grouped] == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_binary_search_matches_linear_scan(spark, size):
    values = list(range(0, 2 * size, 2))
    df = make_df(
        spark, "haystack array<int>, needle int", [(values, n) for n in range(-1, 17)]
    )
    columns = col("haystack"), col("needle")
    actual = df.select(
        "needle", search_sorted_right(*columns), sorted_contains(*columns)
    ).collect()
    assert actual == [
        (n, sum(value <= n for value in values), n in values) for n in range(-1, 17)
    ]
