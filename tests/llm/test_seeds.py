"""Tests for matching seeds to their first and later occurrences, on synthetic text."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter

from caseload.llm import holders
from caseload.llm.chaining import MatchConfig, align_chain
from caseload.llm.seeds import map_anchors
from caseload.llm.substrings import find_repeated_passages
from tests.llm.corpus import make_documents_df, make_text, words


def test_repeated_seeds_map_to_first_occurrence(spark):
    doc_ids = [-(2**63), -1, *range(40), 2**40, 2**63 - 1]
    tokens_by_doc = {
        doc_id: words(3 * n + 2, n, vocabulary=5) for n, doc_id in enumerate(doc_ids)
    }
    first_occurrences, expected = {}, []
    for doc_id, tokens in tokens_by_doc.items():
        for pos in range(len(tokens) - 3):
            first = first_occurrences.setdefault(
                tuple(tokens[pos : pos + 4]), (doc_id, pos)
            )
            if first != (doc_id, pos):
                expected.append((doc_id, pos, *first))
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in tokens_by_doc.items()]
    )
    schema = "doc_id bigint, at bigint, source bigint, source_at bigint"
    anchors_df = map_anchors(docs_df, MatchConfig(), lambda anchors: [anchors], schema)
    assert sorted(anchors_df.collect()) == expected


def test_does_not_materialize_per_word_or_per_seed_rows(spark, monkeypatch):
    write_parquet = DataFrameWriter.parquet
    row_counts = []

    def parquet_spy(writer, path, **options):
        write_parquet(writer, path, **options)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    shared_text = make_text(35, 0, 10**9)
    rows = [
        (n, f"{make_text(99, n, 10**9)} {shared_text} {make_text(99, n + 999, 10**9)}")
        for n in range(1, 61)
    ]
    assert find_repeated_passages(make_documents_df(spark, rows)).isEmpty()
    assert max(row_counts) <= 3 * len(rows)


def test_common_and_rare_bigram_counts_are_exact():
    rows = np.random.default_rng(0).zipf(1.5, (70, 80)).clip(1, 999).astype(np.uint32)
    bigrams = [Counter(pairwise(row)) for row in rows.tolist()]
    expected = [
        [(query & candidate).total() for candidate in bigrams[10:]]
        for query in bigrams[:10]
    ]
    assert holders._BigramIndex(rows[10:]).shared(rows[:10]).tolist() == expected


def test_batched_prefilter_has_no_false_negatives_with_one_byte_hashes():
    rng = random.Random(0)
    match_config = MatchConfig()
    radius = sum(holders._get_alignment_limits(match_config))

    def mutate(context: list[int]) -> list[int]:
        edit_rate, mutated = rng.uniform(0, 0.3), []
        start = rng.randrange(30)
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

    queries = [rng.choices(range(2, 10**6), k=2 * radius + 4) for _ in range(1000)]
    candidates = [
        mutate(query[radius - 1 :: -1])[::-1]
        + query[radius:-radius]
        + mutate(query[-radius:])
        for query in queries
    ]
    aligns = [
        any(align_chain(*pair, [(radius, radius)], match_config))
        for pair in zip(queries, candidates)
    ]
    queries, candidates = (
        np.maximum(np.array(batch).astype(np.uint8), 1)
        for batch in (queries, candidates)
    )
    outcomes = Counter(
        zip(aligns, holders._may_align(queries.T, candidates, match_config))
    )
    assert (
        not outcomes[True, False]
        and min(outcomes[True, True], outcomes[False, False]) > 100
    )
