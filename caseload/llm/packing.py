"""Pack documents into training sequences with minimal padding.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002), which needs only
a histogram of chunk lengths. A single plan therefore covers the whole corpus, and its size depends
on the sequence length rather than the number of documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from caseload.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    split_by_bytes,
    concat_ranges,
)
from caseload.llm.columns import int_array_literal
from caseload.llm.tables import select_texts_with_id
from caseload.llm.tokenizer import compute_checksums, broadcast_encoder
from caseload.storage import materialize

CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACEMENT_SCHEMA = f"{CHUNK_SCHEMA}, sequence_id bigint, offset bigint"

# Chunks of the same length are ranked in hash buckets so that common lengths do not cause skew.
_MIN_BUCKETS = 64
_TOKENS_PER_BUCKET = 1 << 24


def pack_documents(
    documents: DataFrame,
    *,
    end_id: int,
    capacity: int = 4096,
    tokenizer_path: str | None = None,
    keep_tokens: bool = True,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and pack into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split, into full chunks and a remainder. Returns one
    row per chunk: the `CHUNK_SCHEMA` columns (`start` is the chunk's offset in its document),
    `sequence_id`, `offset` and, if `keep_tokens` is set, `token_ids`. Chunks of equal length are
    assigned in a deterministic order.

    Null or empty text is encoded as just `end_id`. Rows with a null doc_id are dropped, duplicate
    rows are each packed, and other columns are ignored. Empty input produces no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    # Keep token ids as binary until placement, since it is smaller and cheaper to shuffle than arrays.
    id_type = encoder.value.narrowest_type(end_id) if keep_tokens else None
    schema = f"{CHUNK_SCHEMA}, ids binary" if keep_tokens else CHUNK_SCHEMA
    tokenize = partial(_tokenize_and_chunk, encoder, end_id, capacity, id_type)
    chunks = materialize(map_batches(select_texts_with_id(documents), tokenize, schema))
    # Safe to collect: there are at most `capacity` distinct lengths.
    counts = dict(chunks.groupBy("length").count().collect())
    plan = chunks.sparkSession.sparkContext.broadcast(
        _build_slot_plan(counts, capacity)
    )
    return map_batches(
        _rank_within_length(chunks, counts).select(*chunks.columns, "rank"),
        partial(_assign_slots, plan, id_type),
        (
            f"{PLACEMENT_SCHEMA}, token_ids array<int>"
            if keep_tokens
            else PLACEMENT_SCHEMA
        ),
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `token_ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        placements.groupBy("sequence_id")
        .agg(chunks.alias("members"))
        .select(
            "sequence_id",
            flatten("members.token_ids").alias("token_ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Bin-pack chunks from their counts per length, yielding each bin pattern and its repeat count.

    Each bin takes the longest remaining chunk plus the combination that best fills the space left.
    That pattern remains the best choice until one of its lengths runs low, so it repeats until then.
    """
    remaining = {length: counts[length] for length in sorted(counts, reverse=True)}
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = _solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum with a bitset, where bit `n` is set if some chunk lengths sum to `n`.

    Lengths are tried longest first and the search stops at the first exact fit, which saves short
    chunks for gaps that nothing else can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, copies in _binary_split_counts(available, capacity):
        steps.append((reachable, length, copies))
        reachable |= (reachable << length * copies) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for prev_reachable, length, copies in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected[length] += copies
            remaining -= length * copies
    return selected


def _binary_split_counts(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into groups of 1, 2, 4... that can sum to any count that fits."""
    for length, count in available.items():
        if length <= capacity:
            usable, copies = min(count, capacity // length), 1
            while usable > 0:
                yield length, min(copies, usable)
                usable, copies = usable - copies, copies * 2


def _tokenize_and_chunk(
    encoder: Broadcast,
    end_id: int,
    capacity: int,
    id_type: np.dtype | None,
    batches: Batches,
) -> Iterator:
    for batch in split_by_bytes(batches):
        encoded = encoder.value.encode(batch["text"], end_id)
        doc_lengths = encoded.value_lengths().to_numpy()
        chunk_counts = (doc_lengths + capacity - 1) // capacity
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        ids = to_list_array(sizes_to_offsets(lengths), encoded.values)
        columns = (
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            chunk_indices * capacity,
            lengths,
            compute_checksums(ids),
        )
        if id_type is not None:
            chunks = np.split(
                ids.values.to_numpy().astype(id_type), np.cumsum(lengths[:-1])
            )
            columns = *columns, [chunk.tobytes() for chunk in chunks]
        yield columns


def _build_slot_plan(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Build plan rows of (length, first sequence, first offset, slots per sequence, total slots)."""
    runs, sequence_id = [], 0
    for pattern, repeats in minimum_slack_bins(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, copies, copies * repeats))
            offset += length * copies
        sequence_id += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _rank_within_length(chunks: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` among chunks of the same length."""
    token_totals = (
        length * counts.get(length, 0) for length in range(max(counts, default=0) + 1)
    )
    buckets_by_length = int_array_literal(
        max(total // _TOKENS_PER_BUCKET, _MIN_BUCKETS) for total in token_totals
    )
    bucket = pmod(xxhash64("doc_id", "piece"), buckets_by_length[col("length")])
    chunks = chunks.withColumn("lot", bucket)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    buckets = chunks.groupBy("length", "lot").count()
    buckets = buckets.select(
        "length", "lot", (running_count - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    return (
        chunks.withColumn("rank", row_number().over(bucket_window) - 1)
        .join(buckets, ["length", "lot"])
        .withColumn("rank", col("rank") + col("before"))
    )


def _assign_slots(
    plan: Broadcast, id_type: np.dtype | None, batches: Batches
) -> Iterator:
    """Assign the n-th chunk of each length to the plan's n-th slot for that length."""
    lengths, sequence_ids, offsets, slots_per_sequence, slot_counts = plan.value.T
    run_starts = sizes_to_offsets(slot_counts)
    for batch in batches if id_type is None else split_by_bytes(batches, "ids"):
        length = batch["length"].to_numpy()
        slot = run_starts[np.searchsorted(lengths, length)] + batch["rank"].to_numpy()
        run = np.searchsorted(run_starts, slot, "right") - 1
        repeat, local_slot = np.divmod(slot - run_starts[run], slots_per_sequence[run])
        chunk_columns = (
            batch[name] for name in batch.column_names if name not in ("ids", "rank")
        )
        columns = (
            *chunk_columns,
            sequence_ids[run] + repeat,
            offsets[run] + local_slot * length,
        )
        if id_type is not None:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
            columns = *columns, to_list_array(
                sizes_to_offsets(length), ids.astype(np.int32)
            )
        yield columns
