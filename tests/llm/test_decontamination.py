import re

import pytest

from caseload.llm import decontamination
from caseload.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, item_words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    results = []
    for doc_id, doc_words in ((doc_id, split(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted_ids,
                tuple(sorted(hit_positions)),
            )
        )
    return results


def summarize_matches(matches) -> list[tuple]:
    rows = matches.collect()
    assert all(
        a.end < b.start for row in rows for a, b in zip(row.spans, row.spans[1:])
    )
    return [
        (
            *row[:3],
            tuple(row.item_ids),
            tuple(n for span in row.spans for n in range(*span)),
        )
        for row in rows
    ]


@pytest.mark.parametrize("size", ["small", "huge"])
def test_two_word_vocabulary_matches_brute_force(spark, request, monkeypatch, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    items = [(n, make_text(5 + n % 12, n, vocabulary=2)) for n in range(24)] + [
        (99, "w0 " * 30)
    ]
    rows = [(n, make_text(n % 60, 1000 + n, vocabulary=2)) for n in range(240)] + [
        (999, "w0 " * 200)
    ]
    matches = find_contamination(
        make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert to_multiset(summarize_matches(matches)) == to_multiset(
        brute_force_contamination(rows, items)
    )


def test_detects_ten_word_overlaps_but_not_nine_word_overlaps(spark):
    item_words = words(40, 0, vocabulary=10**9)
    rows = [
        (
            100 * size + start,
            f"{make_text(start, 1)} {', '.join(item_words[start : start + size]).upper()}!",
        )
        for size in (9, 10)
        for start in range(31)
    ]
    matches = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))]),
    )
    assert dict(matches.select("doc_id", "n_hit").collect()) == {
        n: 10 * (n >= 1000) for n, _ in rows
    }


def test_handles_edge_cases_in_documents_and_items(spark):
    leaked_text = make_text(15, 5)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, leaked_text),
        (20, leaked_text),
        (20, "one"),
        (None, "words"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (50, f"{make_text(200_000, 6)} {leaked_text}"),
    ]
    matches = find_contamination(
        with_conflicting_columns(
            make_documents_df(spark, [*rows, (None, leaked_text)]),
            "n_words",
            "prints",
            "item_id",
        ),
        with_conflicting_columns(
            make_df(spark, ITEMS_SCHEMA, items), "doc_id", "window"
        ),
    )
    assert to_multiset(summarize_matches(matches)) == to_multiset(
        brute_force_contamination(rows, items)
    )


def test_clean_documents_are_unchanged(spark):
    rows = [
        (1, "the secret answer"),
        (2, "secret"),
        (2, "secret"),
        (3, None),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows), "row", "n_hit")
    clean_documents = drop_contaminated(
        documents, make_df(spark, ITEMS_SCHEMA, [(1, "Secret answer?")])
    )
    assert to_multiset(clean_documents) == to_multiset(documents.where("doc_id > 1"))


def test_empty_tables(spark):
    documents = make_documents_df(spark, [(1, "a b")])
    empty_items = make_df(spark, ITEMS_SCHEMA, [])
    assert find_contamination(documents, empty_items).collect() == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            make_documents_df(spark, []), documents.toDF("item_id", "text")
        ).collect()
        == []
    )
