"""Detect benchmark contamination in training documents using winnowing fingerprints.

Both sides keep the minimum n-gram hash of each word window, so a shared window produces the same
fingerprint on both. Fingerprints are joined, and each match is expanded to the few full windows
that contain it. Hashes only generate candidates, which are verified against the actual words, so
results are exact. Matches are joined to benchmark items only after expansion, so a common phrase
does not cause a cross product of documents and items.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from caseload.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    split_by_bytes,
)
from caseload.llm.tables import select_texts_with_id
from caseload.llm.words import Words, make_translation_table
from caseload.operators.joins import lookup_join
from caseload.storage import materialize

_ALPHANUMERIC_TABLE = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_FINGERPRINT_FIELDS = ("fingerprint", "window", "position", "context")
_FINGERPRINT_SCHEMA = "fingerprint bigint, window int, position bigint, context string"
# Cap the Bloom filter that prunes non-matching fingerprints at 32 MB.
_MAX_FILTER_WORDS = 1 << 22
_BLOOM_BIT_SHIFTS = (0, 6, 12)
_BLOOM_WORD_SHIFT = 18


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Flag every document word covered by a window that also occurs in a benchmark item.

    Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z. A window is
    `window_words` consecutive words of an item; a shorter item is a single window. Returns one row
    per document with `doc_id`, `n_words`, `n_hit`, the sorted `item_ids` that matched, and the
    matched `spans` as word offsets from `start` (inclusive) to `end` (exclusive).

    Null and empty texts have no words. Rows with the same item_id count as one item. Items with a
    null id flag words but are omitted from `item_ids`. Documents with a null doc_id are dropped,
    duplicates each get the same result, and other columns are ignored. An empty benchmark produces
    no matches.
    """
    items_df = map_batches(
        benchmark.select("item_id", "text"),
        partial(_fingerprint_items, window_words),
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}",
    )
    items_df = materialize(items_df.drop("position").distinct())
    counts_by_window = dict(items_df.groupBy("window").count().collect())
    bloom_filter = _broadcast_bloom_filter(items_df, sum(counts_by_window.values()))
    fingerprinted_df = map_batches(
        select_texts_with_id(documents),
        partial(
            _fingerprint_documents,
            sorted(counts_by_window) or [window_words],
            bloom_filter,
        ),
        f"doc_id bigint, n_words bigint, prints array<struct<{_FINGERPRINT_SCHEMA}>>",
    )
    fingerprinted_df = materialize(fingerprinted_df)
    hits_df = _aggregate_hits_by_document(
        _find_window_matches(
            fingerprinted_df.select("doc_id", inline("prints")), items_df
        )
    )
    return (
        fingerprinted_df.drop("prints")
        .join(hits_df, "doc_id", "left")
        .fillna(0, "n_hit")
        .withColumns({name: coalesce(name, array()) for name in ("item_ids", "spans")})
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return rows with a non-null doc_id and no contaminated words, preserving all columns."""
    contamination_df = find_contamination(documents, benchmark, **options)
    contaminated_ids_df = materialize(
        contamination_df.where(col("n_hit") > 0).select("doc_id")
    )
    keyed_df = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    return lookup_join(
        keyed_df.dropna(subset="doc_id"), contaminated_ids_df, "doc_id", "anti"
    ).select("row.*")


def _choose_ngram_size(window_size: int) -> int:
    """Choose an n-gram size that is selective but still leaves several n-grams per window."""
    return window_size // 2 + 1


def _build_fingerprint_columns(
    words: Words, window_size: int, ngram_starts: np.ndarray, hashes: np.ndarray
) -> list:
    """Build the `_FINGERPRINT_FIELDS` columns for the selected n-grams.

    Each context spans all windows that contain the n-gram.
    """
    text_starts, text_ends = (
        words.bounds[words.owners[ngram_starts] + offset] for offset in (0, 1)
    )
    context_starts = np.maximum(
        ngram_starts + _choose_ngram_size(window_size) - window_size, text_starts
    )
    return [
        pa.array(hashes.view(np.int64)),
        pa.array(np.full(len(ngram_starts), window_size, np.int32)),
        pa.array(context_starts - text_starts),
        pa.array(
            words.joined(
                context_starts, np.minimum(ngram_starts + window_size, text_ends)
            ),
            pa.string(),
        ),
    ]


def _fingerprint_items(window_words: int, batches: Batches) -> Iterator:
    for batch in split_by_bytes(batches):
        words = Words(batch["text"], _ALPHANUMERIC_TABLE)
        window_sizes = np.minimum(words.counts, window_words)
        for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
            ngram_starts, hashes = words.winnowed(
                _choose_ngram_size(window_size), window_size
            )
            size_mask = window_sizes[words.owners[ngram_starts]] == window_size
            item_ids = batch["item_id"].take(words.owners[ngram_starts[size_mask]])
            yield item_ids, *_build_fingerprint_columns(
                words, window_size, ngram_starts[size_mask], hashes[size_mask]
            )


def _fingerprint_documents(
    windows: Sequence[int], known: Broadcast, batches: Batches
) -> Iterator:
    for batch in split_by_bytes(batches):
        words = Words(batch["text"], _ALPHANUMERIC_TABLE)
        doc_indices, fingerprints = [], []
        for window_size in windows:
            ngram_starts, hashes = words.winnowed(
                _choose_ngram_size(window_size), window_size
            )
            candidate_mask = _bloom_might_contain(known.value, hashes)
            columns = _build_fingerprint_columns(
                words, window_size, ngram_starts[candidate_mask], hashes[candidate_mask]
            )
            fingerprints.append(
                pa.StructArray.from_arrays(columns, _FINGERPRINT_FIELDS)
            )
            doc_indices.append(words.owners[ngram_starts[candidate_mask]])
        doc_indices = np.concatenate(doc_indices)
        fingerprints_by_doc = pa.concat_arrays(fingerprints).take(
            np.argsort(doc_indices)
        )
        offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
        yield batch["doc_id"], words.counts, to_list_array(offsets, fingerprints_by_doc)


def _broadcast_bloom_filter(items_df: DataFrame, n_fingerprints: int) -> Broadcast:
    """Broadcast a Bloom filter of item fingerprints so tasks can drop most non-matches locally."""
    filter_size = min(n_fingerprints + 1, _MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_index = shiftrightunsigned("fingerprint", _BLOOM_WORD_SHIFT) % filter_size
    indices, bitmasks = (
        items_df.groupBy(word_index).agg(bit_or(expr(bitmask_sql))).toArrow().columns
    )
    table = np.zeros(filter_size, np.int64)
    table[indices.to_numpy()] = bitmasks.to_numpy()
    return items_df.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _bloom_might_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    filter_words = table[(hashes >> _BLOOM_WORD_SHIFT) % len(table)]
    return np.all(
        [filter_words >> (hashes >> shift & 63) & 1 for shift in _BLOOM_BIT_SHIFTS],
        axis=0,
    )


def _expand_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Emit one row per full window containing a fingerprint's n-gram, with `words` and `shift`."""
    context = split("context", " ")
    window_size = col("window")
    return fingerprints_df.withColumn(
        "shift", explode(sequence(lit(0), size(context) - window_size))
    ).withColumn(
        "words", array_join(F.slice(context, col("shift") + 1, window_size), " ")
    )


def _find_window_matches(fingerprints_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find benchmark windows in documents, each with all the `item_ids` that contain it."""
    candidates_df = lookup_join(
        fingerprints_df,
        items_df.select("fingerprint").distinct(),
        "fingerprint",
        "semi",
    )
    item_windows_df = (
        _expand_windows(items_df)
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    start = col("position") + col("shift")
    doc_windows_df = _expand_windows(candidates_df).select(
        "doc_id", "words", "window", start.alias("start")
    )
    return lookup_join(
        doc_windows_df,
        materialize(item_windows_df),
        "words",
        "inner",
        costly_facts=True,
    )


def _aggregate_hits_by_document(matches_df: DataFrame) -> DataFrame:
    """Merge each document's window matches into contiguous spans.

    At most one match per window size starts at each word, regardless of how many items match.
    """
    distinct_matches = collect_set(struct("start", "window"))
    position_ranges = transform(
        distinct_matches, lambda x: sequence(x.start, x.start + x.window - 1)
    )
    nested_arrays = {"hit": position_ranges, "item_ids": collect_set("item_ids")}
    hit_positions = col("hit")
    first_positions = F.filter(
        hit_positions, lambda pos, i: ~get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        hit_positions, lambda pos, i: ~get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        first_positions,
        last_positions,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return (
        matches_df.groupBy("doc_id")
        .agg(
            *(
                sort_array(array_distinct(flatten(nested_arrays[name]))).alias(name)
                for name in nested_arrays
            )
        )
        .select(
            "doc_id",
            size(hit_positions).cast("bigint").alias("n_hit"),
            "item_ids",
            spans.alias("spans"),
        )
    )
