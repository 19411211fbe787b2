"""Exact-match fallback for duplicate passages that seed matching misses.

A seed is matched only to its first occurrence. If a passage is a mosaic, meaning each of its
fragments occurs earlier somewhere else, none of its seeds points to another copy of the passage.
Such spans can be identified from their seeds alone, and are rare enough to compare using a 64-bit
hash of every sliding window in them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from caseload.llm.batches import (
    Batches,
    to_list_array,
    split_by_bytes,
    concat_ranges,
    is_run_start,
)
from caseload.llm.chaining import MatchConfig
from caseload.llm.seeds import Anchors, map_repeats
from caseload.llm.words import Words, hash_ngrams

_WINDOWS_PER_BUCKET = 500_000


def find_mosaic_starts(
    anchors: Anchors, config: MatchConfig
) -> tuple[np.ndarray, pa.ListArray]:
    """Find windows of `min_words` words whose seeds all occur earlier, but not in a single span.

    Returns the ids of the documents with such windows, and the window start offsets in each.
    """
    spacing = config.seed_spacing
    positions = anchors.positions()
    doc_starts = positions - anchors.places

    def get_window_starts(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return concat_ranges(
            span_starts, np.maximum(span_ends - config.min_words + 1 - span_starts, 0)
        )

    is_start = np.diff(positions, prepend=0) > spacing
    span_starts = np.maximum(positions - spacing + 1, doc_starts)[is_start]
    candidates = get_window_starts(
        span_starts, positions[np.roll(is_start, -1)] + config.seeded_run
    )

    order = np.lexsort((anchors.sources, anchors.doc_ids))
    order = order[(anchors.sources != anchors.doc_ids)[order]]
    cross_doc = anchors.take(order)
    cross_doc_pos = positions[order]
    is_start = is_run_start(cross_doc.sources) | is_run_start(
        cross_doc_pos - cross_doc.source_places
    )
    is_start |= np.diff(cross_doc_pos, prepend=0) > spacing
    aligned = get_window_starts(
        cross_doc_pos[is_start],
        cross_doc_pos[np.roll(is_start, -1)] + config.seed_words,
    )

    starts = np.setdiff1d(candidates, aligned, assume_unique=True)
    anchor_indices = doc_starts.searchsorted(starts, "right") - 1
    bounds = np.flatnonzero(is_run_start(anchor_indices))
    starts_by_doc = to_list_array(
        np.append(bounds, len(starts)), starts - doc_starts[anchor_indices]
    )
    return anchors.doc_ids[anchor_indices[bounds]], starts_by_doc


def find_duplicate_windows(
    mosaics: DataFrame, config: MatchConfig, known_passages: DataFrame | None = None
) -> DataFrame:
    """Find the windows in `mosaics` (`doc_id`, `text`, `starts`) that also occur in an earlier row.

    Columns follow the passage schema by position: the window's location, its location in the
    source, and an edit count of 0. Windows contained in a longer passage in `known_passages` may
    be omitted.
    """
    size = config.min_words
    num_windows = mosaics.agg(F.sum(F.size("starts"))).first()[0] or 0
    runs = map_repeats(
        mosaics,
        partial(_hash_windows, size),
        num_windows // _WINDOWS_PER_BUCKET,
        _merge_consecutive_windows,
        "doc_id bigint, first int, last int, source_doc_id bigint, shift int",
    ).repartition("doc_id")
    if known_passages is not None:
        spans = known_passages.where(f"end - start > {size}").selectExpr(
            "doc_id AS owner", "start", "end"
        )
        is_contained = expr(
            f"owner = doc_id AND start <= first AND last + {size} <= end"
        )
        runs = runs.join(spans, is_contained, "anti")
    start = F.col("start")
    source_start = F.col("start") + F.col("shift")
    return runs.withColumn("start", explode(sequence("first", "last"))).select(
        "doc_id",
        start,
        start + size,
        "source_doc_id",
        source_start,
        source_start + size,
        lit(0),
    )


def _merge_consecutive_windows(anchors: Anchors) -> Iterator:
    """Emit one row per run of consecutive windows that are also consecutive in another document."""
    anchors = anchors.take(anchors.sources != anchors.doc_ids)
    shifts = anchors.source_places - anchors.places
    is_start = is_run_start(anchors.sources) | is_run_start(shifts)
    is_start |= np.diff(anchors.positions(), prepend=0) > 1
    run_starts = anchors.take(is_start)
    last_offsets = anchors.places[np.roll(is_start, -1)]
    yield run_starts.doc_ids, run_starts.places, last_offsets, run_starts.sources, shifts[
        is_start
    ]


def _hash_windows(size: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches):
        words = Words(batch["text"])
        starts = batch["starts"].flatten().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), batch["starts"].value_lengths())
        in_bounds = starts + size <= words.counts[doc_indices]
        doc_indices = doc_indices[in_bounds]
        starts = starts[in_bounds]
        hashes = hash_ngrams(words.hashes, size)[
            words.bounds[doc_indices] + starts
        ].view(np.int64)
        order = np.lexsort((hashes, doc_indices))
        doc_indices = doc_indices[order]
        hashes = hashes[order]
        starts = starts[order]
        # When identical windows overlap, as in repetitive text, the first and last cover the rest.
        is_start = (
            is_run_start(doc_indices)
            | is_run_start(hashes)
            | is_run_start(starts // size)
        )
        is_endpoint = is_start | np.roll(is_start, -1)
        columns = (
            hashes,
            batch["doc_id"].to_numpy()[doc_indices],
            starts.astype(np.int64),
        )
        if len(starts):
            yield pa.record_batch(
                [col[is_endpoint] for col in columns], names=["window", "doc_id", "at"]
            )
