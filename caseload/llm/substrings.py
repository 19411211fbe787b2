"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are the k-mers of all documents. Each is joined to its first occurrence, so the number of
   matches is linear, not quadratic, in the number of documents sharing a passage; see `seeds`.
2. Matches (anchors) are chained for each document pair. Most chains are only a short phrase, and
   are pruned by an edit distance bound computed from nearby seeds (see `runs`) or, failing that,
   from a one-byte-per-word sketch of the surrounding text.
3. Neighbouring chains are aligned on excerpts fetched from both documents. If an alignment reaches
   the edge of an excerpt, it is retried with larger excerpts until it terminates.
4. Regions whose seeds all point to other sources are also compared with each other; see `mosaics`.
5. Seeds that are still uncovered are compared with all their earlier occurrences; see `holders`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
)

from caseload.llm.batches import (
    Batches,
    to_column_batches,
    to_list_array,
    iter_tuples,
    map_batches,
    split_by_bytes,
    is_run_start,
)
from caseload.llm.chaining import (
    NOT_FETCHED,
    ExcerptTooShort,
    MatchConfig,
    align_chain,
    chain_anchors,
    split_at_gaps,
)
from caseload.llm.holders import (
    SEEDS_PER_SEGMENT,
    WORD_BYTES,
    match_candidate_sources,
    filter_alignable_probes,
)
from caseload.llm.mosaics import find_duplicate_windows, find_mosaic_starts
from caseload.llm.runs import AnchorFeasibility, assess_anchors
from caseload.llm.seeds import Anchors, map_anchors
from caseload.llm.tables import select_texts_with_id
from caseload.llm.words import Words
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.sizes import hint_shuffle_if_oversized
from caseload.session import with_defaults
from caseload.storage import WorkFolder, bucketed, materialize

PASSAGE_SCHEMA = (
    "doc_id bigint, start int, end int, source_doc_id bigint, source_start int, source_end int,"
    " edits int"
)

_FLANK_GROWTH = 16
# Sentinel chain id for the row that lists a document's candidate mosaic start positions.
_MOSAIC_CHAIN_ID = -1
# Sentinel chain id for a run of previously seen seeds. The row holds the run's first and last
# positions, both in this document and at the seeds' first occurrence.
_RUN_CHAIN_ID = -2
# `probes` holds the indices of the anchors to check before aligning a chain; null skips the check.
# `speaks` flags a representative run (see `AnchorFeasibility`); it is null if the run cannot be
# part of any passage in its own document.
_CANDIDATE_SCHEMA = (
    "doc_id bigint, chain int, source_doc_id bigint, ours array<int>, theirs array<int>,"
    " probes array<int>, speaks boolean"
)
_MAX_PROBES = 4
# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the passages each document shares with one of smaller doc_id, as `PASSAGE_SCHEMA`.

    Offsets are in words, with `end` exclusive. Text is split on ASCII whitespace, and A-Z is
    lowercased. Passages may overlap, and repeats within a single document are not detected.
    With the default seed settings, the allowed edits always leave some of a passage's seeds intact.

    Null and short texts have no passages. Rows with a null doc_id are dropped, rows that share a
    doc_id are deduplicated, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    if not texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = texts.repartition(num_buckets, "doc_id")
    hashed = map_batches(
        partitioned, _hash_words, "doc_id bigint, words binary, sketch binary"
    )
    with (
        with_defaults(spark, _SHUFFLE_CLEANUP_CONF),
        WorkFolder(spark, "passages") as folder,
        bucketed(hashed, "doc_id", num_buckets) as words,
    ):
        candidates = materialize(
            map_anchors(
                texts,
                matching,
                partial(_generate_candidates, matching),
                _CANDIDATE_SCHEMA,
            ),
            folder,
        )
        chains = materialize(
            _filter_alignable_chains(words, candidates.where("chain >= 0"), matching),
            folder,
        )
        aligned = _align_with_growing_excerpts(words, chains, matching)
        mosaics = candidates.where(col("chain") == _MOSAIC_CHAIN_ID).selectExpr(
            "doc_id", "ours AS starts"
        )
        mosaics = hint_shuffle_if_oversized(materialize(mosaics, folder))
        exact_matches = find_duplicate_windows(
            texts.join(mosaics, "doc_id"), matching, aligned
        )
        passages = materialize(_drop_nested_passages(aligned.union(exact_matches)))
        return _add_uncovered_passages(
            words, candidates.where(col("chain") == _RUN_CHAIN_ID), passages, matching
        )


def remove_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, keeping their first occurrence.

    Returns `doc_id`, the remaining `text`, the number of words removed (`n_removed`), and their
    sorted `source_doc_ids`. Text outside the passages is unchanged, and a null text stays null.
    Words that become adjacent after a removal are not compared again. Duplicate rows each get the
    same result, and empty input returns no rows.
    """
    spans_by_doc = (
        find_repeated_passages(documents, matching)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(array("start", "end"))).alias("spans"),
            sort_array(collect_set("source_doc_id")).alias("sources"),
        )
    )
    texts_with_spans = select_texts_with_id(documents).join(
        spans_by_doc, "doc_id", "left"
    )
    return map_batches(
        texts_with_spans.withColumn("sources", coalesce("sources", array())),
        _remove_spans,
        "doc_id bigint, text string, n_removed bigint, source_doc_ids array<bigint>",
    )


def _hash_words(batches: Batches) -> Iterator:
    """Encode each text as four-byte word hashes and as a sketch of one nonzero byte per word."""

    def pack_by_document(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

    for batch in split_by_bytes(batches):
        words = Words(batch["text"])
        hashes = words.hashes.astype(np.uint32)
        sketch = np.maximum(hashes.astype(np.uint8), 1)
        yield batch["doc_id"], pack_by_document(hashes, words.bounds), pack_by_document(
            sketch, words.bounds
        )


def _generate_candidates(matching: MatchConfig, anchors: Anchors) -> Iterator:
    """Yield the mosaics, runs and chains for a batch of documents, as `_CANDIDATE_SCHEMA`."""
    doc_ids, starts = find_mosaic_starts(anchors, matching)
    nulls = pa.nulls(len(doc_ids))
    yield doc_ids, np.full(
        len(doc_ids), _MOSAIC_CHAIN_ID
    ), nulls, starts, nulls, nulls, nulls

    is_dense = _has_enough_nearby_seeds(anchors.positions(), matching)
    feasibility = assess_anchors(anchors, is_dense, matching)
    yield _build_run_columns(
        anchors.take(is_dense),
        AnchorFeasibility(*(column[is_dense] for column in feasibility)),
    )

    order = np.lexsort((anchors.sources, anchors.doc_ids))
    is_dense, is_feasible, anchors = (
        is_dense[order],
        feasibility.with_origin[order],
        anchors.take(order),
    )
    same_pair = ~(is_run_start(anchors.doc_ids) | is_run_start(anchors.sources))
    step, source_step = (
        np.diff(positions, prepend=0)
        for positions in (anchors.places, anchors.source_places)
    )
    continues_run = same_pair & (step == 1) & (source_step == 1)
    run_ids = np.cumsum(~continues_run)
    # In repetitive text, a whole run of seeds maps to one source position and cannot be chained.
    is_repeat = same_pair & (source_step == 0) & (step <= matching.seed_spacing)
    # Downsample the interior of an exact-match run, where most anchors add no information.
    is_redundant = (
        continues_run
        & np.roll(continues_run, -1)
        & (anchors.places % matching.min_words > 0)
    )
    keep_mask = (
        is_dense & ~is_repeat & ~is_redundant & (anchors.sources != anchors.doc_ids)
    )
    keep_mask &= np.logical_or.reduceat(is_feasible, np.flatnonzero(~same_pair))[
        np.cumsum(~same_pair) - 1
    ]
    chains = enumerate(
        _build_chains_by_source(
            anchors.take(keep_mask),
            run_ids[keep_mask],
            is_feasible[keep_mask],
            matching,
        )
    )
    yield from to_column_batches(
        (doc_id, chain_id, *chain, None) for chain_id, (doc_id, *chain) in chains
    )


def _has_enough_nearby_seeds(
    positions: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Flag repeated seeds with enough neighbours for a passage. `positions` must be ascending."""
    min_seeds = matching.min_seeds
    if len(positions) < min_seeds:
        return np.zeros(len(positions), bool)
    spans = positions[min_seeds - 1 :] - positions[: len(positions) - min_seeds + 1]
    return np.convolve(spans < 2 * matching.min_words, np.ones(min_seeds)) > 0


def _build_run_columns(anchors: Anchors, feasibility: AnchorFeasibility) -> tuple:
    """Split runs at source segment boundaries, into rows of at most `SEEDS_PER_SEGMENT` seeds."""
    is_start = is_run_start(feasibility.runs) | is_run_start(
        anchors.source_places // SEEDS_PER_SEGMENT
    )
    is_start |= np.diff(anchors.places, prepend=0) != 1
    indices = np.arange(len(is_start))
    is_start = (
        indices - np.maximum.accumulate(indices * is_start)
    ) % SEEDS_PER_SEGMENT == 0
    bounds = np.stack(
        [np.flatnonzero(is_start), np.flatnonzero(np.roll(is_start, -1))], axis=1
    )
    first_anchors = anchors.take(is_start)
    endpoints = anchors.take(bounds.ravel())
    count = len(bounds)
    position_columns = (
        to_list_array(2 * np.arange(count + 1), positions)
        for positions in (endpoints.places, endpoints.source_places)
    )
    is_representative = pa.array(
        feasibility.speaks[is_start], mask=~feasibility.possible[is_start]
    )
    return (
        first_anchors.doc_ids,
        np.full(count, _RUN_CHAIN_ID),
        first_anchors.sources,
        *position_columns,
        pa.nulls(count),
        is_representative,
    )


def _build_chains_by_source(
    anchors: Anchors,
    run_ids: np.ndarray,
    is_feasible: np.ndarray,
    matching: MatchConfig,
) -> Iterator[tuple]:
    """Yield the chains of each document pair that contain a feasible run.

    A chain of at most `_MAX_PROBES` runs gets one probe per feasible run.
    """
    max_gap = 2 * matching.flank
    feasible_runs = set(run_ids[is_feasible].tolist())
    rows = zip(*(column.tolist() for column in (*anchors, run_ids)))
    for pair, group in groupby(rows, itemgetter(0, 2)):
        run_by_anchor = {
            (pos, source_pos): run_id for _, pos, _, source_pos, run_id in group
        }
        for chain in chain_anchors(list(run_by_anchor), max_gap):
            for subchain in split_at_gaps(chain, max_gap):
                anchor_runs = [run_by_anchor[anchor] for anchor in subchain]
                run_starts = [
                    i
                    for i, run_id in enumerate(anchor_runs)
                    if not i or run_id != anchor_runs[i - 1]
                ]
                if probes := [i for i in run_starts if anchor_runs[i] in feasible_runs]:
                    yield *pair, *zip(*subchain), (
                        probes if len(run_starts) <= _MAX_PROBES else None
                    )


def _filter_alignable_chains(
    words: DataFrame, chains: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Filter out chains whose probes rule out a passage."""
    probes = chains.withColumn("probe", explode("probes")).selectExpr(
        "* EXCEPT (probe, probes)", "ours[probe] AS at", "theirs[probe] AS source_at"
    )
    # The words of a chain's first seed count towards its edit budget, which allows one more edit.
    passing_probes = filter_alignable_probes(
        words, probes, replace(matching, patience=matching.patience + 1)
    )
    unprobed_chains = chains.where(col("probes").isNull()).drop("probes")
    return unprobed_chains.union(
        passing_probes.select(*unprobed_chains.columns).distinct()
    )


def _add_uncovered_passages(
    words: DataFrame, runs: DataFrame, passages: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Extend `passages` by matching uncovered seeds against occurrences other than their first.

    For a document without passages, the first pass queries only representative runs. A search stops
    at a seed's first passage, which may not cover the other seeds it represents. The second pass
    therefore queries each seed that is still uncovered in documents that gained passages. In
    documents with only near misses and no passage yet, it queries the non-representative runs.
    """
    runs = runs.selectExpr(
        "doc_id",
        "ours[0] AS first",
        "ours[1] AS last",
        "source_doc_id AS origin",
        "theirs[0] AS origin_at",
        "theirs[1] AS origin_last",
        "speaks",
    )
    candidate_runs = runs.where("speaks IS NOT NULL")
    first = col("first")
    last = col("last")

    def is_uncovered(first_pos: Column, last_pos: Column) -> Column:
        end = last_pos + matching.seed_words
        is_covered = exists(
            "spans", lambda span: (span.start <= first_pos) & (end <= span.end)
        )
        return ~coalesce(is_covered, lit(False))

    chain_id = row_number().over(
        Window.partitionBy("doc_id").orderBy("at", "source_doc_id", "source_at")
    )
    chain_columns = {
        "chain": chain_id,
        "ours": array("at"),
        "theirs": array("source_at"),
    }
    for by_runs in (True, False):
        spans = passages.groupBy("doc_id").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        queries = materialize(
            candidate_runs.join(spans, "doc_id", "left")
            .where(col("speaks") | col("spans").isNotNull() | lit(not by_runs))
            .where(is_uncovered(first, last))
            .withColumn(
                "asking",
                F.filter(sequence(first, last), lambda pos: is_uncovered(pos, pos)),
            )
            .where(size("asking") > 0)
            .drop("spans")
        )
        if queries.isEmpty():
            break
        matches = match_candidate_sources(words, runs, queries, matching, by_runs)
        new_passages = matches.where(col("start").isNotNull()).select(*passages.columns)
        if not (unfinished := matches.where("unfinished")).isEmpty():
            chains = unfinished.withColumns(chain_columns).select(
                "doc_id", "source_doc_id", *chain_columns
            )
            new_passages = new_passages.union(
                _align_with_growing_excerpts(words, materialize(chains), matching)
            )
        if matches.isEmpty():
            break
        passages = materialize(_drop_nested_passages(passages.union(new_passages)))
        near_misses = matches.join(passages, "doc_id", "anti")
        deferred_runs = candidate_runs.where("NOT speaks").join(
            near_misses, "doc_id", "semi"
        )
        candidate_runs = candidate_runs.join(new_passages, "doc_id", "semi").union(
            deferred_runs
        )
    return passages


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document."""
    order = [
        "start",
        desc("end"),
        "edits",
        "source_doc_id",
        "source_start",
        desc("source_end"),
    ]
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("covered", F.max("end").over(preceding_rows))
        .where(col("end") > coalesce("covered", lit(0)))
        .drop("covered")
    )


def _align_with_growing_excerpts(
    words: DataFrame, chains: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Align chains into passages, retrying with wider excerpts until every alignment finishes."""
    passage_dfs = []
    flank = matching.flank
    align_batches = partial(_align_chains, matching)
    while True:
        flank *= _FLANK_GROWTH
        excerpts = _fetch_excerpts(words, chains, matching, flank)
        results = materialize(
            map_batches(excerpts, align_batches, f"{PASSAGE_SCHEMA}, chain int")
        )
        passage_dfs.append(results.where(col("start").isNotNull()).drop("chain"))
        unfinished = results.where(col("start").isNull())
        if unfinished.isEmpty():
            return union_all(passage_dfs)
        chains = materialize(
            chains.join(unfinished.hint("merge"), ["doc_id", "chain"], "semi")
        )


def _fetch_excerpts(
    words: DataFrame, chains: DataFrame, matching: MatchConfig, flank: int
) -> DataFrame:
    """Fetch source and target excerpts for each group of chains that start close together.

    Each group has exactly two rows for any `flank`: the source row, then the target row, which also
    carries the chains. A row holds its document's word hashes within `flank` of the chains, the
    position of the `first` of those words, and whether `more` follow.
    """
    positions = col("ours")
    source_positions = col("theirs")
    regions = {
        "region": floor(positions[0] / flank),
        "source_region": floor(source_positions[0] / flank),
    }
    group_keys = ["doc_id", "source_doc_id", *regions]

    def build_request(
        id_column: str, anchor_positions: Column, group_chains: Column
    ) -> Column:
        return struct(
            col(id_column).alias("holder"),
            greatest(F.min(array_min(anchor_positions)) - flank, lit(0)).alias("first"),
            (F.max(array_max(anchor_positions)) + matching.seed_words + flank).alias(
                "end"
            ),
            group_chains.alias("chains"),
        )

    target_request = build_request(
        "doc_id", positions, collect_list(struct("chain", positions, source_positions))
    )
    requests = (
        chains.withColumns(regions)
        .groupBy(*group_keys)
        .agg(
            array(
                build_request("source_doc_id", source_positions, lit(None)),
                target_request,
            ).alias("sides")
        )
        .select(*group_keys, inline("sides"))
    )
    word_lookup = words.selectExpr("doc_id AS holder", "words")
    start, end = (col(name) * WORD_BYTES for name in ("first", "end"))
    excerpt_columns = {
        "words": substring("words", start + 1, end - start),
        "more": length("words") > end,
    }
    return (
        lookup_join(hint_shuffle_if_oversized(requests), word_lookup, "holder", "inner")
        .withColumns(excerpt_columns)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, col("chains").isNotNull())
        .select("holder", "first", "words", "more", "chains")
    )


def _align_chains(matching: MatchConfig, batches: Batches) -> Iterator:
    """Yield each chain's passages with its id, or one null passage if an excerpt is too short."""

    def unpack_excerpt(
        first_pos: int, packed: bytes, has_more: bool
    ) -> tuple[int, list[int]]:
        words = np.frombuffer(packed, np.uint32).tolist()
        if has_more:
            words.append(NOT_FETCHED)
        return (first_pos - 1, [NOT_FETCHED, *words]) if first_pos else (0, words)

    def iter_passages() -> Iterator[tuple]:
        rows = iter_tuples(batches)
        for (source_doc_id, *source_excerpt, _), (
            doc_id,
            *target_excerpt,
            chain_records,
        ) in zip(rows, rows):
            (offset, target_words), (source_offset, source_words) = unpack_excerpt(
                *target_excerpt
            ), unpack_excerpt(*source_excerpt)
            for record in chain_records:
                chain = [
                    (pos - offset, source_pos - source_offset)
                    for pos, source_pos in zip(record["ours"], record["theirs"])
                ]
                try:
                    alignments = list(
                        align_chain(target_words, source_words, chain, matching)
                    )
                except ExcerptTooShort:
                    yield doc_id, None, None, None, None, None, None, record["chain"]
                    continue
                for start, end, source_start, source_end, edits in alignments:
                    source_span = (
                        source_doc_id,
                        source_offset + source_start,
                        source_offset + source_end,
                    )
                    yield doc_id, offset + start, offset + end, *source_span, edits, record[
                        "chain"
                    ]

    return to_column_batches(iter_passages())


def _remove_spans(batches: Batches) -> Iterator:
    for batch in split_by_bytes(batches):
        has_spans = batch["spans"].is_valid()
        texts = batch["text"].filter(has_spans)
        words, removed_counts, cleaned_texts = (
            Words(texts),
            np.zeros(len(batch), np.int64),
            [],
        )
        for text_index, row_index in enumerate(
            pc.indices_nonzero(has_spans).to_pylist()
        ):
            spans = _merge_spans(
                batch["spans"][row_index].as_py(), words.counts[text_index]
            )
            removed_counts[row_index] = sum(end - start for start, end in spans)
            byte_bounds = [
                0,
                *(
                    offset
                    for span in spans
                    for offset in words.byte_span(text_index, *span)
                ),
                None,
            ]
            data = (texts[text_index].as_py() or "").encode()
            cleaned_texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
                )
            )
        text = pc.replace_with_mask(
            batch["text"], has_spans, pa.array(cleaned_texts, texts.type)
        )
        yield batch["doc_id"], text, removed_counts, batch["sources"]


def _merge_spans(sorted_spans: Iterable[list[int]], limit: int) -> list[list[int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = min(max(merged[-1][1], end), limit)
        elif start < limit:
            merged.append([start, min(end, limit)])
    return merged
