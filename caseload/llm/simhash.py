"""Near-duplicate detection with SimHash (Charikar, 2002) and vantage-point trees.

The top levels of a tree, built from a small sample, partition the distinct fingerprints into
shards. Each fingerprint is indexed in one shard and also queries shards whose boundary is within
the search radius. Each task builds the subtree for its shard. The sample only affects load
balancing: every matching pair is found.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from caseload.llm.batches import (
    Batches,
    to_list_array,
    coalesce_batches,
    group_sorted_batches,
    map_batches,
    sizes_to_offsets,
    split_by_bytes,
)
from caseload.llm.tables import select_texts_with_id
from caseload.llm.vantage import VantageTree, build_level_masks
from caseload.llm.words import Words
from caseload.operators.components import connected_components
from caseload.operators.joins import lookup_join
from caseload.storage import WorkFolder, materialize

HASH_SEED = 42

_LEAF_SIZE = 64
_SAMPLE_PER_SHARD = 48
_MIN_SHARD_SIZE = 1000
_BUFFER_BYTES = 1 << 23
_BUFFER_PAIRS = 1 << 19
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_VISITS = (
    "shard int, visiting boolean, ids array<bigint>, fingerprints array<bigint>,"
    " spent array<tinyint>"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest doc_id.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Text
    is split on ASCII whitespace, with A-Z lowercased. A text of fewer than `shingle_words` words is
    one shingle. Tied bits are 0, so a null or blank text has fingerprint 0, which is matched like
    any other. Rows with a null doc_id are dropped, duplicate rows get the same result, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(fingerprint_documents(documents, shingle_words))
    return group_fingerprints(fingerprints, max_distance, shard_size)


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Deduplicate each group to one row with its smallest doc_id, preserving all columns.

    Ties on that id are broken by text and then by the other columns. Rows with a null doc_id are
    dropped. Texts are shuffled only if there are too many excluded ids to broadcast.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    duplicate_ids = materialize(
        find_near_duplicate_groups(documents, **options)
        .groupBy("doc_id")
        .agg(is_canonical.alias("leads"), count("*").alias("rows"))
        .where(~col("leads") | (col("rows") > 1))
        .drop("rows")
    )
    repeated_canonical_ids = materialize(duplicate_ids.where("leads").select("doc_id"))
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    rows = rows.dropna(subset="doc_id")
    unique_rows = lookup_join(rows, duplicate_ids.select("doc_id"), "doc_id", "anti")
    deduplicated_rows = (
        lookup_join(rows, repeated_canonical_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text", to_json("row"))).alias("row"))
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` of its full text as a signed 64-bit integer."""

    def fingerprint(batches: Batches) -> Iterator:
        for batch in split_by_bytes(batches):
            yield batch["doc_id"], compute_simhashes(batch["text"], shingle_words)

    texts = select_texts_with_id(documents)
    return map_batches(texts, fingerprint, "doc_id bigint, fingerprint bigint")


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = Words(texts)
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    starts = np.concatenate(
        [words.gram_starts(shingle_words), words.bounds[:-1][is_short]]
    )
    doc_idx = words.owners[starts]
    shingles = words.joined(
        starts, np.minimum(starts + shingle_words, words.bounds[doc_idx + 1])
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    shingle_counts = np.bincount(doc_idx, minlength=len(texts))[:, None]
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            doc_idx * 256 + byte, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits.append(2 * (byte_counts @ _BYTE_BITS) > shingle_counts)
    return (
        np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows. The input is read more than once."""
    with WorkFolder(fingerprints.sparkSession, "simhash") as folder:
        # Deduplicate first so that identical fingerprints are searched only once.
        nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        nodes = materialize(nodes, folder)
        roots = connected_components(_links(nodes, max_distance, shard_size))
        labels = nodes.join(roots, "node", "left")
        labels = materialize(
            labels.select("fingerprint", coalesce("root", "node").alias("component_id"))
        )
    return lookup_join(fingerprints, labels, "fingerprint").select(
        "doc_id", *labels.columns
    )


def _links(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Return edges that form the same connected components as all pairs within `max_distance`."""
    sc = nodes.sparkSession.sparkContext
    num_nodes = nodes.count()
    num_shards = max(
        math.ceil(num_nodes / shard_size),
        min(sc.defaultParallelism, num_nodes // _MIN_SHARD_SIZE),
        1,
    )
    sample_interval = max(num_nodes // (num_shards * _SAMPLE_PER_SHARD), 2)
    sampled_nodes = nodes.where(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    )
    sample = np.sort(
        sampled_nodes.select("fingerprint").toArrow()[0].to_numpy().view(np.uint64)
    )
    masks = build_level_masks(num_nodes, min(_LEAF_SIZE, shard_size))
    top = sc.broadcast(VantageTree(sample, masks, max(len(sample) // num_shards, 1)))

    visits = map_batches(nodes, partial(_route_to_shards, top, max_distance), _VISITS)
    visits = visits.repartitionById(len(top.value.leaves), "shard")
    search = partial(_search_shards, top, masks, max_distance)
    return map_batches(
        visits.sortWithinPartitions("shard", "visiting"),
        search,
        "node bigint, root bigint",
    )


def _route_to_shards(top: Broadcast, max_distance: int, batches: Batches) -> Iterator:
    """Yield rows of packed fingerprints per shard, either to index or query-only (`visiting`)."""
    for batch in batches:
        ids, fingerprints = batch["node"].to_numpy(), batch["fingerprint"].to_numpy()
        initial_distances = np.zeros(len(batch), np.int8)
        rows = [
            (shard, query_only, shard_indices[mask], distances[mask])
            for shard, shard_indices, distances in top.value.overlaps(
                fingerprints.view("u8"), initial_distances, max_distance
            )
            for query_only in (False, True)
            if (mask := (distances > 0) == query_only).any()
        ]
        shards, query_only, indices, distances = zip(*rows)
        offsets, indices = sizes_to_offsets(list(map(len, indices))), np.concatenate(
            indices
        )
        columns = ids[indices], fingerprints[indices], np.concatenate(distances)
        yield shards, query_only, *(
            to_list_array(offsets, column) for column in columns
        )


def _search_shards(
    top: Broadcast, masks: Sequence[int], max_distance: int, batches: Batches
) -> Iterator:
    buffer, num_pairs = [], 0
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        for pairs in _find_pairs_in_shard(
            shard_batches, masks[top.value.leaves[shard].depth :], max_distance
        ):
            buffer.append(pairs)
            num_pairs += pairs.shape[1]
            if num_pairs >= _BUFFER_PAIRS:
                yield _to_star_edges(np.hstack(buffer))
                buffer, num_pairs = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _find_pairs_in_shard(
    batches: Batches, masks: Sequence[int], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield near-duplicate id pairs. Only indexed rows, which sort first, are held in memory."""
    batches = coalesce_batches(batches, _BUFFER_BYTES)
    index_batches = []
    for batch in batches:
        index_batches.append(batch)
        if batch["visiting"][-1].as_py():
            break
    buffered = pa.concat_batches(index_batches)
    indexed_ids, indexed_fingerprints, _ = _unpack_fingerprints(
        buffered.slice(0, buffered["visiting"].false_count)
    )
    tree = VantageTree(indexed_fingerprints, masks, _LEAF_SIZE)
    for ids, fingerprints, distances in map(
        _unpack_fingerprints, chain(index_batches, batches)
    ):
        for query_idx, match_idx in tree.pairs(fingerprints, distances, max_distance):
            pairs = np.stack([ids[query_idx], indexed_ids[match_idx]])
            yield pairs[:, pairs[0] != pairs[1]]


def _unpack_fingerprints(
    visits: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, fingerprints, distances = (
        column.flatten().to_numpy() for column in visits.columns[2:]
    )
    return ids, fingerprints.view(np.uint64), distances


def _to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]
