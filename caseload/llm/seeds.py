"""Join every seed in a corpus to its first occurrence, shuffling only a few bytes per word.

There is one seed per word, so one row per seed would be many times larger than the text. Instead,
seeds are shuffled in packed arrays from corpus chunks (`piece`) to hash buckets, and repeats are
shuffled back. Each chunk deduplicates its seeds first, so frequent seeds do not skew the buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from caseload.llm.batches import (
    Batches,
    coalesce_batches,
    group_sorted_batches,
    map_batches,
    split_by_bytes,
    is_run_start,
)
from caseload.llm.chaining import MatchConfig
from caseload.llm.words import Words

_TEXT_BYTES_PER_BUCKET = 4 << 20
_SEED_BYTES_PER_CHUNK = 12 << 20
# A receiving task holds one chunk's matches at a time, so fewer tasks than buckets are needed.
_BUCKETS_PER_RECEIVER = 4
# Hash bits that identify a seed within its bucket. Alignment later compares the actual words.
_SEED_BITS = 40
_PLACE_BITS = 32


class Anchors(NamedTuple):
    """Repeat occurrences of seeds, each with the doc_id and offset of the first occurrence."""

    doc_ids: np.ndarray
    places: np.ndarray
    sources: np.ndarray
    source_places: np.ndarray

    def take(self, indices: np.ndarray) -> "Anchors":
        return Anchors(*(column[indices] for column in self))

    def positions(self) -> np.ndarray:
        """Return global positions with large gaps between documents. Anchors must be sorted."""
        return np.cumsum(is_run_start(self.doc_ids)) << _PLACE_BITS | self.places


def map_anchors(
    texts: DataFrame,
    matching: MatchConfig,
    function: Callable[[Anchors], Iterator],
    schema: str,
) -> DataFrame:
    """Apply `function` to batches of anchors sorted by doc_id and offset, like `map_batches`.

    Each batch holds all anchors of its documents. `doc_id` must be unique in `texts`.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    seeds_of = partial(_extract_seeds, matching)
    buckets = total_bytes // _TEXT_BYTES_PER_BUCKET
    return map_repeats(
        texts, seeds_of, buckets, function, schema, (1 << _SEED_BITS) - 1
    )


def map_repeats(
    documents: DataFrame,
    seeds_of: Callable[[Batches], Batches],
    buckets: int,
    function: Callable[[Anchors], Iterator],
    schema: str,
    mask: int = -1,
) -> DataFrame:
    """Apply `function` to batches of anchors like `map_anchors`, with a custom seed extractor.

    `seeds_of` yields batches of 64-bit hashes, doc_ids and offsets that cover whole documents.
    Within each of at least `buckets` buckets, hashes are compared on the bits in `mask`.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(buckets, num_partitions)
    bucketed = map_batches(
        documents,
        partial(_partition_seeds, seeds_of, buckets, mask),
        "bucket int, packed binary, piece bigint, answered boolean",
    )
    matches = map_batches(
        bucketed.repartitionById(buckets, "bucket"),
        _match_bucket_seeds,
        "piece bigint, packed binary",
    )
    num_partitions = max(buckets // _BUCKETS_PER_RECEIVER, num_partitions)
    sorted_matches = matches.repartition(num_partitions, "piece").sortWithinPartitions(
        "piece"
    )
    return map_batches(sorted_matches, partial(_apply_to_anchors, function), schema)


def _extract_seeds(matching: MatchConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches):
        words = Words(batch["text"])
        starts, hashes = words.winnowed(matching.seed_words, matching.seeded_run)
        doc_idx = words.owners[starts]
        columns = [
            hashes,
            batch["doc_id"].to_numpy()[doc_idx],
            starts - words.bounds[doc_idx],
        ]
        if len(starts):
            yield pa.record_batch(columns, names=["seed", "doc_id", "at"])


def _partition_seeds(
    seeds_of: Callable[[Batches], Batches], buckets: int, mask: int, batches: Batches
) -> Iterator:
    """Bucket each chunk's first seed occurrences, and resolve its repeats against them locally."""
    for batch in coalesce_batches(seeds_of(batches), _SEED_BYTES_PER_CHUNK):
        hashes, doc_ids, offsets = (
            column.to_numpy().view(np.int64) for column in batch.columns
        )
        chunk_id, (repeat_idx, anchors) = int(doc_ids[0]), _find_repeat_occurrences(
            hashes, doc_ids, offsets
        )
        if len(repeat_idx):
            chunk_ids, packed = _pack_columns(
                np.full(len(repeat_idx), chunk_id), anchors
            )
            yield [chunk_id % buckets], packed, chunk_ids, [True]
        first_idx = np.delete(np.arange(len(hashes)), repeat_idx)
        bucket_ids = ((hashes[first_idx] >> _SEED_BITS) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        first_idx = first_idx[order]
        seeds = hashes[first_idx] & mask
        keys, packed = _pack_columns(
            bucket_ids[order], (seeds, doc_ids[first_idx], offsets[first_idx])
        )
        yield keys, packed, [chunk_id] * len(keys), [False] * len(keys)


def _match_bucket_seeds(batches: Batches) -> Iterator:
    """Yield each chunk's anchors for seeds in this bucket that occur earlier in another chunk."""
    chunk_ids, packed = [], []
    for batch in batches:
        is_resolved = batch["answered"].to_numpy(zero_copy_only=False)
        yield batch.filter(is_resolved).select(["piece", "packed"]).columns
        chunk_ids += batch["piece"].filter(~is_resolved).to_pylist()
        packed += batch["packed"].filter(~is_resolved).to_pylist()
    if packed:
        columns, row_counts = _unpack_columns(packed, 3)
        repeat_idx, anchors = _find_repeat_occurrences(*columns)
        yield _pack_columns(np.repeat(chunk_ids, row_counts)[repeat_idx], anchors)


def _apply_to_anchors(
    function: Callable[[Anchors], Iterator], batches: Batches
) -> Iterator:
    for _, chunk_batches in group_sorted_batches(batches, "piece"):
        packed = [
            block for batch in chunk_batches for block in batch["packed"].to_pylist()
        ]
        anchors = Anchors(*_unpack_columns(packed, len(Anchors._fields))[0])
        anchors = anchors.take(np.lexsort((anchors.places, anchors.doc_ids)))
        doc_ids, offsets, source_ids, source_offsets = anchors
        # A chunk's first occurrence may itself be anchored to the global first occurrence.
        positions = anchors.positions()
        last_idx = len(offsets) - 1
        source_bases = (positions - offsets)[
            np.minimum(doc_ids.searchsorted(source_ids), last_idx)
        ]
        parent_idx = np.minimum(
            positions.searchsorted(source_bases + source_offsets), last_idx
        )
        has_parent = (doc_ids[parent_idx] == source_ids) & (
            offsets[parent_idx] == source_offsets
        )
        for column in source_ids, source_offsets:
            column[has_parent] = column[parent_idx[has_parent]]
        yield from function(anchors)


def _find_repeat_occurrences(
    seeds: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Anchors]:
    """Return the sorted indices and the anchors of all occurrences after each seed's first."""
    order = _find_duplicate_candidates(seeds)
    order = order[np.argsort(seeds[order])]
    is_start = is_run_start(seeds[order])
    is_duplicate = ~(is_start & np.roll(is_start, -1))
    order = order[is_duplicate]
    is_start = is_start[is_duplicate]
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    doc_ids, offsets = doc_ids[order], offsets[order]
    source_ids = np.minimum.reduceat(doc_ids, starts)[group_ids]
    masked_offsets = np.where(doc_ids == source_ids, offsets, 1 << _PLACE_BITS)
    source_offsets = np.minimum.reduceat(masked_offsets, starts)[group_ids]
    repeat_idx = np.flatnonzero(masked_offsets != source_offsets)
    repeat_idx = repeat_idx[np.argsort(order[repeat_idx])]
    return order[repeat_idx], Anchors(
        doc_ids, offsets, source_ids, source_offsets
    ).take(repeat_idx)


def _find_duplicate_candidates(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate seeds, plus the few that match only in their low bits.

    Sorting the seeds with their indices packed in is several times faster than `argsort`.
    """
    index_bits = len(seeds).bit_length()
    sort_keys = np.sort(seeds << index_bits | np.arange(len(seeds)))
    is_start = is_run_start(sort_keys >> index_bits)
    return sort_keys[~(is_start & np.roll(is_start, -1))] & (1 << index_bits) - 1


def _pack_columns(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[list[int], list[bytes]]:
    """Serialize 64-bit columns into one block per run of equal `keys`. Return the keys and blocks.

    A block starts with each column's byte width, followed by each column's byte planes (all first
    bytes, then all second bytes, and so on), because that order compresses best.
    """
    widths = [
        (int(col.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
        for col in columns
    ]
    by_byte = (
        col.view(np.uint8).reshape(-1, 8).T[:width]
        for col, width in zip(columns, widths)
    )
    planes = np.array([plane for col_planes in by_byte for plane in col_planes])
    starts = np.flatnonzero(is_run_start(keys))
    header = bytes(widths)
    blocks = (
        planes[:, start:end].copy()
        for start, end in pairwise([*starts.tolist(), len(keys)])
    )
    return keys[starts].tolist(), [header + block.tobytes() for block in blocks]


def _unpack_columns(packed: list[bytes], num_cols: int) -> tuple[np.ndarray, list[int]]:
    """Deserialize blocks into `num_cols` concatenated columns and the row count of each block."""
    row_counts = [(len(block) - num_cols) // sum(block[:num_cols]) for block in packed]
    columns = np.zeros((num_cols, sum(row_counts), 8), np.uint8)
    start = 0
    for widths, blocks in groupby(packed, lambda block: block[:num_cols]):
        bodies = (np.frombuffer(block, np.uint8, offset=num_cols) for block in blocks)
        planes = np.concatenate(
            [body.reshape(sum(widths), -1) for body in bodies], axis=1
        )
        end = start + planes.shape[1]
        targets = (
            (column, byte)
            for column in range(num_cols)
            for byte in range(widths[column])
        )
        for (column, byte), plane in zip(targets, planes):
            columns[column, start:end, byte] = plane
        start = end
    return columns.view(np.int64)[..., 0], row_counts
