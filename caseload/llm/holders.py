"""Match each seed not yet covered by a passage against all earlier documents that contain it.

A seed's first occurrence may be only a fragment, such as a boilerplate line, while a later source
shares a whole passage around it. The contexts of all occurrences are therefore compared. Three
filters prune most pairs with no false negatives: shared bigram count (Ukkonen, 1992), longest
common subsequence (Hyyrö, 2004), and edit distance on either side of the seed.

Seeds are shuffled as runs, keyed by the text segment in which they first occur, so the context of
a boilerplate line is shuffled once instead of once per word. The bigram filter still evaluates
every pair of runs, but as one matrix product; only passing pairs are compared seed by seed.
A tandem repeat is also a single run, and most pairs of them are pruned whole; see `stutters`.
The contexts can be many times the size of the corpus, so buckets are shuffled in rounds.
"""

from collections.abc import Generator, Iterator
from functools import cached_property, partial
from itertools import compress, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from caseload.llm.batches import (
    Batches,
    to_column_batches,
    iter_tuples,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    split_by_rows,
    is_run_start,
)
from caseload.llm.chaining import NOT_FETCHED, ExcerptTooShort, MatchConfig, align_chain
from caseload.llm.stutters import Stutters, find_alignable_repeats, bincount_last_axis
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.sizes import hint_shuffle_if_oversized
from caseload.storage import WorkFolder, materialize

# A segment's source runs are hashed into buckets of about this size. Every bucket is searched.
HOLDERS_PER_LOT = 5_000
# Segment length. A run must not cross a segment boundary in its origin document.
SEEDS_PER_SEGMENT = 64
# Each word is encoded as this many bytes of its hash.
WORD_BYTES = 4

_PAD_WORD = 0
_QUERY_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 2_000
_LCS_BATCH_SIZE = 12_000
_TANDEM_REPEAT_BATCH_SIZE = 256
_MAX_PENDING_CANDIDATES = 2_000_000
_RUNS_PER_TASK = 50_000
# At one run per this many corpus words, a round shuffles about the size of the encoded corpus.
_WORDS_PER_RUN = 40
_MIN_RUNS_PER_TURN = 600_000
# Bigrams above this frequency in a bucket are counted by matrix product, others by posting list.
_COMMON_FRACTION = 1 / 32
# Large and odd, so that a bigram's numbered repeats do not collide with other bigrams.
_REPEAT_HASH_STEP = 0x1E3779B97F4A7C15
_BIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CONTEXT_SCHEMA = (
    "origin bigint, stretch int, lots int, doc_id bigint, at int, low int, high int, asks boolean,"
    " follows boolean, words binary"
)
# Field accessors for the context rows passed to the bucket search.
_LOT, _ASKS, _WORDS, _PLACES = map(itemgetter, (slice(3), 3, 4, slice(5, None)))
_MATCH_SCHEMA = (
    "doc_id bigint, start int, end int, source_doc_id bigint, source_start int, source_end int,"
    " edits int, at int, source_at int, unfinished boolean"
)


def match_candidate_sources(
    words: DataFrame,
    source_runs: DataFrame,
    query_runs: DataFrame,
    matching: MatchConfig,
    by_runs: bool,
) -> DataFrame:
    """Find a passage through each query seed and one of `source_runs` in an earlier document.

    A run covers the seeds from `first` to `last` in its `doc_id`, which first occur from
    `origin_at` to `origin_last` in the document `origin`. Rows of `query_runs` list their query
    positions in `asking`. Each result has the passage columns, the seed positions `at` and
    `source_at`, and an `unfinished` flag, set if the alignment ran out of context; the passage may
    then be null. It is also null for a seed that passed every filter but failed to align. With
    `by_runs`, consecutive shared seeds are represented by the first. `words` is joined once per
    shuffle round, so it should ideally be bucketed by doc_id.
    """
    spark = words.sparkSession
    segment_key = ["origin", "stretch"]
    is_query = col("asking").isNotNull()
    # One bit per seed in the run. Shift amounts are taken modulo 64, which is the segment length.
    seed_mask = expr(
        "shiftleft(-1L, origin_at) & shiftrightunsigned(-1L, 63 - origin_last % 64)"
    )
    all_runs = source_runs.unionByName(query_runs, allowMissingColumns=True).withColumn(
        "stretch", floor(col("origin_at") / SEEDS_PER_SEGMENT)
    )
    segments = all_runs.groupBy(*segment_key).agg(
        ceil(count_if(~is_query) / HOLDERS_PER_LOT).alias("lots"),
        bit_or(when(is_query, seed_mask)).alias("asked"),
        F.min("doc_id").alias("first_holder"),
        F.max(when(is_query, col("doc_id"))).alias("last_asker"),
        count_if(~is_query).alias("holders"),
        count_if(is_query).alias("askers"),
    )
    with WorkFolder(spark, "holders") as folder:
        segments = materialize(segments.where("first_holder < last_asker"), folder)
        num_runs = segments.selectExpr("sum(holders + askers * lots)").first()[0] or 0
        run = struct(
            "first", "last", "origin_at", "origin_last", *segment_key, "lots", "asking"
        )
        runs_by_doc = (
            lookup_join(
                all_runs, segments.drop("holders", "askers"), segment_key, "inner"
            )
            .where("IF(asking IS NULL, doc_id < last_asker, doc_id > first_holder)")
            .where(seed_mask.bitwiseAND(col("asked")) != 0)
            .groupBy("doc_id")
            .agg(sort_array(collect_list(run)).alias("runs"))
        )
        runs_by_doc = hint_shuffle_if_oversized(materialize(runs_by_doc, folder))
        docs = words.select("doc_id", "words").join(runs_by_doc, "doc_id")
        num_rounds = _count_shuffle_rounds(words, num_runs)
        min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(num_runs // num_rounds // _RUNS_PER_TASK, min_partitions)
        round_dfs = (
            _lots_in_turn(docs, matching, i, num_rounds, num_partitions)
            for i in range(num_rounds)
        )
        search = partial(_search_buckets, matching, by_runs)
        return union_all(
            [materialize(map_batches(df, search, _MATCH_SCHEMA)) for df in round_dfs]
        )


def _count_shuffle_rounds(words: DataFrame, num_runs: int) -> int:
    """Return the number of rounds needed to keep each shuffle within the size of the corpus."""
    if num_runs <= _MIN_RUNS_PER_TURN:
        return 1
    corpus_words = words.agg(F.sum(length("sketch"))).first()[0]
    return -(-num_runs // max(corpus_words // _WORDS_PER_RUN, _MIN_RUNS_PER_TURN))


def _lots_in_turn(
    held: DataFrame, matching: MatchConfig, turn: int, turns: int, tasks: int
) -> DataFrame:
    """Return the run contexts of each bucket in shuffle round `turn`, sources before queries."""
    bucket_key = ["origin", "stretch", "lot"]
    all_buckets = sequence(lit(0), col("lots") - 1)
    hash_bucket = array(pmod(F.hash("doc_id", "at"), col("lots")))
    return (
        map_batches(
            held, partial(_extract_run_contexts, matching, turn, turns), _CONTEXT_SCHEMA
        )
        .withColumn(
            "lot", explode(when(col("asks"), all_buckets).otherwise(hash_bucket))
        )
        .where(
            (pmod("origin", lit(turns)) + col("stretch") + col("lot")) % turns == turn
        )
        .repartition(tasks, *bucket_key)
        .sortWithinPartitions(*bucket_key, "asks", "doc_id", "at")
        .select(*bucket_key, "asks", "words", "doc_id", "at", "low", "high", "follows")
    )


def filter_alignable_probes(
    words: DataFrame, probes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Keep `probes` whose seed (`at` in `doc_id`, `source_at` in `source_doc_id`) may align.

    The filter reads each document's `sketch`, which has one byte per word. Hash collisions can
    only add false positives.
    """
    radius = sum(_get_alignment_limits(matching))
    width = matching.seed_words + 2 * radius
    padding = lit(bytes([_PAD_WORD]) * radius)
    sketches = words.select(
        "doc_id", concat(padding, "sketch", padding).alias("sketch")
    )

    def extract_context(position_col: str) -> Column:
        return substring("sketch", col(position_col) + 1, lit(width)).alias(
            f"around_{position_col}"
        )

    def filter_batches(batches: Batches) -> Iterator:
        for batch in split_by_rows(batches, _PROBE_BATCH_SIZE):
            query_words, source_words = (
                np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)
                for column in batch.columns[-2:]
            )
            yield batch.filter(
                _may_align(query_words.T.copy(), source_words, matching)
            ).columns[:-2]

    # Many probes share a few source positions, so their contexts compress well in the next shuffle.
    sources = sketches.withColumnRenamed("doc_id", "source_doc_id")
    probes_with_context = (
        lookup_join(
            hint_shuffle_if_oversized(probes), sources, "source_doc_id", "inner"
        )
        .select(*probes.columns, extract_context("source_at"))
        .join(sketches, "doc_id")
        .select(*probes.columns, extract_context("at"), "around_source_at")
    )
    return map_batches(probes_with_context, filter_batches, probes.schema.toDDL())


def _get_alignment_limits(matching: MatchConfig) -> tuple[int, int]:
    """Return the flank length the filters inspect and the edit count that ends an alignment."""
    flank_len = 3 * matching.min_words // 2
    return flank_len, flank_len // matching.words_per_edit + matching.patience + 1


def _extract_run_contexts(
    matching: MatchConfig, turn: int, turns: int, batches: Batches
) -> Iterator:
    """Emit each run with its context. `low` and `high` are its bounds in the origin document."""
    radius = sum(_get_alignment_limits(matching))
    padding = np.full(radius, _PAD_WORD, np.uint32)
    width = matching.seed_words + 2 * radius

    def iter_doc_contexts(
        doc_id: int, words: bytes, runs: list[tuple]
    ) -> Iterator[tuple]:
        word_hashes = np.maximum(np.frombuffer(words, np.uint32), 1)
        padded = np.concatenate([padding, word_hashes, padding]).tobytes()
        query_positions = {pos for run in runs for pos in run[-1] or ()}
        seen_contexts = set()
        for (
            start,
            end,
            origin_at,
            origin_last,
            origin,
            segment,
            num_buckets,
            positions,
        ) in runs:
            first_bucket_in_round = (turn - origin - segment) % turns
            if first_bucket_in_round >= num_buckets:
                continue
            is_query = bool(positions)
            shift = origin_at - start
            is_full_run = not is_query or len(positions) == end - start + 1
            for first, last in (
                [(start, end)] if is_full_run else _consecutive_ranges(positions)
            ):
                context = padded[first * WORD_BYTES : (last + width) * WORD_BYTES]
                if not is_query:
                    if context in seen_contexts:
                        continue
                    seen_contexts.add(context)
                bounds = min(first + shift, origin_last), min(last + shift, origin_last)
                yield origin, segment, num_buckets, doc_id, first, *bounds, is_query, first - 1 in query_positions, context

    def iter_all_contexts() -> Iterator[tuple]:
        for batch in batches:
            runs = iter_tuples(
                [pa.RecordBatch.from_struct_array(batch["runs"].flatten())]
            )
            with_run_counts = batch.set_column(
                2, "count", batch["runs"].value_lengths()
            )
            for doc_id, words, count in iter_tuples([with_run_counts]):
                yield from iter_doc_contexts(doc_id, words, list(islice(runs, count)))

    return to_column_batches(iter_all_contexts())


def _consecutive_ranges(positions: list[int]) -> Iterator[tuple[int, int]]:
    """Return (first, last) for each range of consecutive positions."""
    present = set(positions)
    starts, ends = (
        [pos for pos in positions if pos + step not in present] for step in (-1, 1)
    )
    return zip(starts, ends)


def _search_buckets(matching: MatchConfig, by_runs: bool, batches: Batches) -> Iterator:
    def iter_queries() -> Iterator[_SeedQuery]:
        for _, rows in groupby(iter_tuples(batches), _LOT):
            unique_sources = {}
            for is_query, group in groupby(rows, _ASKS):
                if not is_query:
                    # Deduplicate sources by context, keeping the first.
                    for row in group:
                        unique_sources.setdefault(_WORDS(row), row)
                elif unique_sources:
                    yield from _build_bucket_queries(
                        list(unique_sources.values()), group, matching, by_runs
                    )

    def iter_matches() -> Iterator[tuple]:
        pending, num_sources, num_candidates = [], 0, 0
        for query in iter_queries():
            if not pending or query.lot is not pending[-1].lot:
                num_sources += len(query.lot.words)
            pending.append(query)
            num_candidates += len(query.holders)
            is_full = (
                num_sources > 4 * HOLDERS_PER_LOT
                or num_candidates > _MAX_PENDING_CANDIDATES
            )
            if len(pending) == _QUERY_BATCH_SIZE or is_full:
                yield from _resolve_seed_queries(pending, matching)
                pending, num_sources, num_candidates = [], 0, 0
        yield from _resolve_seed_queries(pending, matching)

    return to_column_batches(iter_matches())


class _SegmentRuns:
    """Runs from one segment, ordered by doc_id.

    A seed is identified by its position in the origin document. `repeats` counts its occurrences
    per run and exceeds one only for tandem repeats. Each occurrence is addressed by the offset
    ("spot") at which its context starts in the flattened `words` array.
    """

    def __init__(self, rows: list[tuple], matching: MatchConfig):
        contexts = list(map(_WORDS, rows))
        max_bytes = max(map(len, contexts))
        pad_byte = bytes([_PAD_WORD])
        packed = b"".join(context.ljust(max_bytes, pad_byte) for context in contexts)
        self.words = np.frombuffer(packed, np.uint32).reshape(len(rows), -1)
        fields = np.array(list(map(_PLACES, rows)))
        self.doc_ids, self.places, self.lows, self.highs, self.follows = fields.T.copy()
        self.matching = matching
        self.radius = sum(_get_alignment_limits(matching))
        self._width = matching.seed_words + 2 * self.radius
        seed_counts = np.array(list(map(len, contexts))) // WORD_BYTES - self._width + 1
        self.repeats = seed_counts - (self.highs - self.lows)

    def first_spots(self, runs: np.ndarray, seed: int) -> np.ndarray:
        return runs * self.words.shape[1] + seed - self.lows[runs]

    def spots(self, runs: np.ndarray, seed: int) -> np.ndarray:
        return concat_ranges(self.first_spots(runs, seed), self.repeats[runs])

    def around(self, offsets: np.ndarray) -> np.ndarray:
        return self._windows[offsets]

    def preceding(self, offsets: np.ndarray) -> np.ndarray:
        return self._windows[offsets, self.radius - 1]

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the doc_id and the seed's position in that document."""
        run, offset_in_run = divmod(int(offset), self.words.shape[1])
        return int(self.doc_ids[run]), int(self.places[run]) + offset_in_run

    def stutters(self, runs: np.ndarray, seed: int) -> Stutters:
        """Return the runs as tandem repeats of a seed made up of one repeated word."""
        first_offsets = self.first_spots(runs, seed)
        repeats = self.repeats[runs]
        before = self.around(first_offsets)[:, self.radius :: -1]
        after = self.around(first_offsets + repeats - 1)[:, -self.radius - 1 :]
        words = np.stack([before, after], axis=1)
        words = np.maximum(words.astype(np.uint16), words != _PAD_WORD)
        return Stutters(
            words[:, 0, 0], repeats + self.matching.seed_words - 1, words[..., 1:]
        )

    def pair_counts(
        self, runs: np.ndarray, seed: int, bigrams: np.ndarray
    ) -> np.ndarray:
        """Count each of the sorted `bigrams` in the context of every seed occurrence in `runs`."""
        run_bigrams = _encode_bigrams(self.words[runs])
        repeats = self.repeats[runs]
        bigram_ids = bigrams.searchsorted(run_bigrams)
        bigram_ids[bigrams.take(bigram_ids, mode="clip") != run_bigrams] = len(bigrams)
        starts = seed - self.lows[runs]
        width = self._width - 1
        rows = np.repeat(np.arange(len(runs)), repeats)
        shifts = concat_ranges(starts, repeats)
        # Each step of the sliding window adds one bigram and removes another.
        counts = np.zeros((len(bigrams) + 1, len(rows)), np.int16)
        window_ids = np.arange(len(rows))
        counts[bigram_ids[rows, shifts + width - 1], window_ids] = 1
        counts[bigram_ids[rows, shifts - 1], window_ids] -= 1
        counts = counts.cumsum(axis=1, dtype=np.int16)
        first_windows = sliding_window_view(bigram_ids, width, axis=1)[
            np.arange(len(runs)), starts
        ]
        correction = (
            bincount_last_axis(first_windows, len(counts)).T
            - counts[:, sizes_to_offsets(repeats)[:-1]]
        )
        return (counts + np.repeat(correction.astype(np.int16), repeats, axis=1))[:-1]

    @cached_property
    def _windows(self) -> np.ndarray:
        return sliding_window_view(self.words.ravel(), self._width)


class _SeedQuery(NamedTuple):
    """A seed with the same context at one or more positions, and its untried candidate sources."""

    doc_id: int
    places: list[int]
    words: np.ndarray
    lot: _SegmentRuns
    holders: np.ndarray


class _BigramIndex:
    """Inverted index from each bigram to the rows of words that contain it."""

    def __init__(self, words: np.ndarray):
        bigrams, row_ids = _extract_bigrams(words)
        order = np.argsort(bigrams)
        bigrams = bigrams[order]
        self._holders = row_ids[order]
        self._count = len(words)
        self._starts = np.flatnonzero(is_run_start(bigrams))
        self._pairs, self._sizes = bigrams[self._starts], np.diff(
            self._starts, append=len(bigrams)
        )
        self._is_common = self._sizes > max(self._count * _COMMON_FRACTION, 8)

    def shared(self, words: np.ndarray, limit: int | None = None) -> np.ndarray:
        """Count the bigrams each row shares with each indexed row, or with the first `limit`."""
        limit = self._count if limit is None else limit
        bigrams, query_rows = _extract_bigrams(words)
        order = np.argsort(bigrams)
        bigrams = bigrams[order]
        query_rows = query_rows[order]
        bigram_ids = np.minimum(self._pairs.searchsorted(bigrams), len(self._pairs) - 1)
        is_indexed = self._pairs[bigram_ids] == bigrams
        bigram_ids = bigram_ids[is_indexed]
        query_rows = query_rows[is_indexed]
        is_common = self._is_common[bigram_ids]
        if is_common.any():
            ranks, source_matrix = self._common
            is_new_rank = is_run_start(ranks := ranks[bigram_ids[is_common]])
            query_matrix = np.zeros(
                (len(words), np.count_nonzero(is_new_rank)), np.float32
            )
            query_matrix[query_rows[is_common], np.cumsum(is_new_rank) - 1] = 1
            counts = query_matrix @ source_matrix[ranks[is_new_rank], :limit].astype(
                np.float32
            )
        else:
            counts = np.zeros((len(words), limit), np.float32)
        query_rows, source_rows = self._with_holders(
            query_rows[~is_common] * limit, bigram_ids[~is_common]
        )
        np.add.at(
            counts.reshape(-1),
            (query_rows + source_rows)[source_rows < limit],
            np.float32(1),
        )
        return counts

    def _with_holders(
        self, tags: np.ndarray, bigram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bigrams' posting lists into parallel arrays of bigram tags and row indices."""
        sizes = self._sizes[bigram_ids]
        return (
            np.repeat(tags, sizes),
            self._holders[concat_ranges(self._starts[bigram_ids], sizes)],
        )

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each bigram's rank among the common bigrams, and their bigram-by-row incidence matrix."""
        common_ids = np.flatnonzero(self._is_common)
        incidence = np.zeros((len(common_ids), self._count), np.uint8)
        incidence[self._with_holders(np.arange(len(common_ids)), common_ids)] = 1
        return np.cumsum(self._is_common) - 1, incidence


def _build_bucket_queries(
    holders: list[tuple], askers: Iterator[tuple], matching: MatchConfig, by_runs: bool
) -> Iterator[_SeedQuery]:
    """Yield a bucket's seed queries. With few query runs, prefilter sources to save on indexing."""
    query_batch = list(islice(askers, _QUERY_BATCH_SIZE))
    if len(query_batch) < _QUERY_BATCH_SIZE:
        holders = list(
            compress(
                holders,
                _shared_bigram_upper_bound(holders, query_batch)
                >= _min_shared_bigrams(matching),
            )
        )
    if not holders:
        return
    bucket = _SegmentRuns(holders, matching)
    index = _BigramIndex(bucket.words)
    while query_batch:
        yield from _build_seed_queries(
            _SegmentRuns(query_batch, matching), bucket, index, by_runs
        )
        query_batch = list(islice(askers, _QUERY_BATCH_SIZE))


def _shared_bigram_upper_bound(
    rows: list[tuple], other_rows: list[tuple]
) -> np.ndarray:
    """Return an upper bound on how many of each row's bigrams occur in any of `other_rows`."""
    row_words, other_words = (
        np.frombuffer(b"".join(map(_WORDS, side)), np.uint32)
        for side in (rows, other_rows)
    )
    bits = (64 * len(other_words)).bit_length()
    row_hashes, other_hashes = (
        (words[:-1] * _BIGRAM_HASH_MULTIPLIER + words[1:]) >> 32 - bits
        for words in (row_words, other_words)
    )
    present = np.zeros(1 << bits, bool)
    present[other_hashes] = True
    starts = sizes_to_offsets([len(_WORDS(row)) for row in rows])[:-1] // WORD_BYTES
    return np.add.reduceat(
        present.take(row_hashes) & (row_words[1:] != _PAD_WORD), starts, dtype=np.int32
    )


def _build_seed_queries(
    askers: _SegmentRuns, lot: _SegmentRuns, index: _BigramIndex, by_runs: bool
) -> Iterator[_SeedQuery]:
    """Yield queries for seeds whose earlier sources share enough bigrams, ranked by overlap."""
    if not (num_earlier := lot.doc_ids.searchsorted(askers.doc_ids[-1])):
        return
    shared_counts = index.shared(askers.words, num_earlier)
    min_shared = _min_shared_bigrams(lot.matching)
    is_candidate = shared_counts >= min_shared
    overlap_start = lot.doc_ids.searchsorted(askers.doc_ids[0])
    is_candidate[:, overlap_start:] &= (
        lot.doc_ids[overlap_start:num_earlier] < askers.doc_ids[:, None]
    )
    query_mask = is_candidate.any(axis=1)
    source_mask = is_candidate.any(axis=0)
    if not query_mask.any():
        return
    # The first seed that two runs share is always at the start of one of them.
    seeds = np.union1d(askers.lows[query_mask], lot.lows[:num_earlier][source_mask])
    for seed in seeds if by_runs else range(seeds[0], askers.highs.max() + 1):
        query_runs = np.flatnonzero(
            query_mask & (askers.lows <= seed) & (seed <= askers.highs)
        )
        source_runs = np.flatnonzero(
            source_mask & ((lot.lows <= seed) & (seed <= lot.highs))[:num_earlier]
        )
        pair_mask = is_candidate[query_runs][:, source_runs]
        if not pair_mask.any():
            continue
        has_repeats = (
            max(askers.repeats[query_runs].max(), lot.repeats[source_runs].max()) > 1
        )
        find_pairs = _find_tandem_repeat_pairs if has_repeats else _find_candidate_pairs
        queries = {}
        for offset, candidates, counts in find_pairs(
            askers, query_runs, lot, source_runs, pair_mask, seed, by_runs
        ):
            if not (meets_threshold := counts >= min_shared).any():
                continue
            (doc_id, pos), context, candidates = (
                askers.locate(offset),
                askers.around(offset),
                candidates[meets_threshold],
            )
            # Deduplicate queries, as a repetitive document produces many identical ones.
            if (
                key := (doc_id, context.tobytes(), candidates.tobytes())
            ) not in queries:
                if len(queries) * len(candidates) > _MAX_PENDING_CANDIDATES:
                    yield from queries.values()
                    queries = {}
                ranking = np.argsort(-counts[meets_threshold], kind="stable")
                queries[key] = _SeedQuery(doc_id, [], context, lot, candidates[ranking])
            queries[key].places.append(pos)
        yield from queries.values()


def _find_candidate_pairs(
    askers: _SegmentRuns,
    ours: np.ndarray,
    lot: _SegmentRuns,
    theirs: np.ndarray,
    meet: np.ndarray,
    seed: int,
    by_runs: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query offset with its candidate source offsets and shared bigram counts.

    `ours` indexes the query runs in `askers`, `theirs` indexes the source runs in `lot`, and
    `meet` is the mask of eligible pairs.
    """
    query_offsets = askers.first_spots(ours, seed)
    source_offsets = lot.first_spots(theirs, seed)
    if by_runs:
        is_first_seed = (askers.lows[ours] == seed) & (askers.follows[ours] == 0)
        meet &= is_first_seed[:, None] | (
            askers.preceding(query_offsets)[:, None] != lot.preceding(source_offsets)
        )
    if not (rows := meet.any(axis=1)).any():
        return
    columns = meet.any(axis=0)
    query_offsets = query_offsets[rows]
    source_offsets = source_offsets[columns]
    meet = meet[rows][:, columns]
    counts = _BigramIndex(lot.around(source_offsets)).shared(
        askers.around(query_offsets)
    )
    for offset, row_counts, mask in zip(query_offsets, counts, meet):
        yield offset, source_offsets[mask], row_counts[mask]


def _find_tandem_repeat_pairs(
    askers: _SegmentRuns,
    ours: np.ndarray,
    lot: _SegmentRuns,
    theirs: np.ndarray,
    meet: np.ndarray,
    seed: int,
    by_runs: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like `_find_candidate_pairs`, but expand only the tandem repeats that may share a passage."""
    query_repeats = askers.stutters(ours, seed)
    source_repeats = lot.stutters(theirs, seed)
    thresholds = _min_words_and_matches(lot.matching)
    for row in np.flatnonzero(meet.any(axis=1)):
        query_run, mask = ours[row : row + 1], meet[row]
        source_runs = theirs[mask][
            find_alignable_repeats(
                query_repeats.take(row),
                source_repeats.take(mask),
                *thresholds,
                lot.matching,
            )
        ]
        if not len(source_runs):
            continue
        bigrams = np.setdiff1d(_encode_bigrams(askers.words[query_run]), [_PAD_WORD])
        query_counts = askers.pair_counts(query_run, seed, bigrams).T[:, :, None]
        chunks = np.split(
            source_runs,
            range(
                _TANDEM_REPEAT_BATCH_SIZE, len(source_runs), _TANDEM_REPEAT_BATCH_SIZE
            ),
        )
        overlaps = (
            np.minimum(query_counts, lot.pair_counts(chunk, seed, bigrams))
            for chunk in chunks
        )
        counts = np.hstack(
            [overlap.sum(axis=1, dtype=np.int16) for overlap in overlaps]
        )
        source_offsets = lot.spots(source_runs, seed)
        preceding = lot.preceding(source_offsets)
        is_first_seed = askers.lows[ours[row]] == seed and not askers.follows[ours[row]]
        for offset, row_counts in zip(askers.spots(query_run, seed), counts):
            mask = (
                preceding != askers.preceding(offset)
                if by_runs and not is_first_seed
                else slice(None)
            )
            yield offset, source_offsets[mask], row_counts[mask]
            is_first_seed = False


def _resolve_seed_queries(
    queries: list[_SeedQuery], matching: MatchConfig
) -> Iterator[tuple]:
    """Align each seed with its candidates until a passage is found, filtering pairs in batches."""
    batch_size = _PROBE_BATCH_SIZE
    while queries:
        # If the top-ranked candidates fail, the cheaper LCS filter will reject most of the rest.
        per_query, batch_size = max(batch_size // len(queries), 1), _LCS_BATCH_SIZE
        source_words = [
            query.lot.around(query.holders[:per_query]) for query in queries
        ]
        sizes = list(map(len, source_words))
        source_words = np.concatenate(source_words)
        query_words = np.stack([query.words for query in queries])
        query_ids = np.repeat(np.arange(len(queries)), sizes)
        passed = _passes_lcs_filter(query_words, query_ids, source_words, matching)
        if passed.any():
            passed[passed] = _may_align(
                query_words[query_ids[passed]].T.copy(), source_words[passed], matching
            )
        masks = np.split(passed, np.cumsum(sizes))
        unresolved = []
        for query, mask in zip(queries, masks):
            found = yield from _try_candidates(query, query.holders[:per_query][mask])
            if not found and len(query.holders) > per_query:
                unresolved.append(query._replace(holders=query.holders[per_query:]))
        queries = unresolved


def _try_candidates(
    query: _SeedQuery, holders: np.ndarray
) -> Generator[tuple, None, bool]:
    """Yield match rows until a candidate produces a passage, and return whether one did."""
    doc_id, positions, query_words, bucket, _ = query
    for candidate in holders:
        source_doc_id, source_pos = bucket.locate(candidate)
        for pos in positions:
            sides = (query_words, pos), (bucket.around(candidate), source_pos)
            try:
                passage, unfinished = (
                    _align_seed(sides, [NOT_FETCHED], bucket.matching),
                    False,
                )
            except ExcerptTooShort:
                passage, unfinished = _align_seed(sides, [], bucket.matching), True
            if not (passage or unfinished):
                break
            start, end, *source_fields = passage or [None] * 5
            yield doc_id, start, end, source_doc_id, *source_fields, pos, source_pos, unfinished
        if passage:
            return True
    if len(holders):
        yield doc_id, None, None, source_doc_id, None, None, None, positions[
            0
        ], source_pos, False
    return False


def _align_seed(
    sides: tuple, sentinel: list[int], matching: MatchConfig
) -> tuple | None:
    def build_excerpt(context: np.ndarray, pos: int) -> tuple[list[int], int, int]:
        before, after = (
            sentinel if context[end] != _PAD_WORD else [] for end in (0, -1)
        )
        excerpt_pos = min(pos, sum(_get_alignment_limits(matching))) + len(before)
        return (
            [*before, *context[context != _PAD_WORD].tolist(), *after],
            excerpt_pos,
            pos - excerpt_pos,
        )

    (query_words, query_pos, query_base), (source_words, source_pos, source_base) = (
        build_excerpt(*side) for side in sides
    )
    if not (
        passage := next(
            align_chain(query_words, source_words, [(query_pos, source_pos)], matching),
            None,
        )
    ):
        return None
    start, end, source_start, source_end, edits = passage
    return (
        query_base + start,
        query_base + end,
        source_base + source_start,
        source_base + source_end,
        edits,
    )


def _encode_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:, :-1].astype(np.int64) << 32 | words[:, 1:]


def _extract_bigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams and their row indices. Repeats are numbered so each matches only once."""
    bigrams = np.sort(_encode_bigrams(words))
    positions = np.arange(bigrams.shape[1])
    group_starts = np.zeros_like(bigrams)
    group_starts[:, 1:] = positions[1:] * (bigrams[:, 1:] != bigrams[:, :-1])
    repeat_index = positions - np.maximum.accumulate(group_starts, axis=1)
    is_valid = bigrams != _PAD_WORD
    return (bigrams + repeat_index * _REPEAT_HASH_STEP)[is_valid], np.nonzero(is_valid)[
        0
    ]


def _min_shared_bigrams(matching: MatchConfig) -> int:
    """Return the minimum shared bigrams for a passage or an alignment extending past a flank.

    Each edit breaks up to two bigrams.
    """
    flank_len, edit_limit = _get_alignment_limits(matching)
    passage_bound = matching.min_words - 2 * -(
        -matching.min_words // matching.words_per_edit
    )
    return min(passage_bound, matching.seed_words + flank_len - 2 * edit_limit) - 1


def _min_words_and_matches(matching: MatchConfig) -> tuple[int, int]:
    """Return the minimum words and matches for a passage or an alignment extending past a flank."""
    flank_len, edit_limit = _get_alignment_limits(matching)
    flank_bound = matching.seed_words + flank_len - edit_limit
    min_words = matching.min_words
    return min(min_words, flank_bound), min(
        min_words - min_words // matching.words_per_edit, flank_bound
    )


def _passes_lcs_filter(
    ours: np.ndarray, askers: np.ndarray, theirs: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Apply a cheaper, looser filter than `_may_align`. `askers` maps rows of `theirs` to `ours`.

    Each query word outside a longest common subsequence (LCS) costs one edit. The LCS is computed
    bit-parallel over up to 64 words nearest the seed; words further away count as matches.
    """
    (flank_len, edit_limit), seed_len, edit_cost = (
        _get_alignment_limits(matching),
        matching.seed_words,
        matching.words_per_edit,
    )
    radius = flank_len + edit_limit
    positions = np.arange(min(flank_len, 64))
    bits = np.uint64(1) << positions.astype(np.uint64)
    prefix_masks = np.cumsum(bits)
    max_drift = (positions + 1) // edit_cost + matching.patience + 1
    bands = (bits * (abs(np.arange(radius)[:, None] - positions) <= max_drift)).sum(
        axis=1
    )
    theirs, offsets = np.ascontiguousarray(theirs.astype(np.uint8).T), askers * 256

    def score_flank(side: slice) -> tuple[np.ndarray, np.ndarray]:
        query_words = ours[:, side][:, positions]
        match_masks = np.zeros(len(ours) * 256, np.uint64)
        cells = np.arange(len(ours))[:, None] * 256 + query_words.astype(np.uint8)
        np.add.at(
            match_masks, cells.ravel(), (bits * (query_words != _PAD_WORD)).ravel()
        )
        unmatched = np.full(len(askers), bits.sum())
        for words, band in zip(theirs[side], bands[bands > 0]):
            matches = match_masks.take(offsets + words) & band & unmatched
            unmatched = (unmatched + matches) | (unmatched - matches)
        scores = np.zeros((flank_len + 1, len(askers)), np.float32)
        active = np.ones(len(askers), bool)
        for prefix_len in range(1, flank_len + 1):
            min_edits = np.bitwise_count(
                unmatched & prefix_masks[min(prefix_len, len(bits)) - 1]
            )
            active &= min_edits <= prefix_len // edit_cost + matching.patience + 1
            scores[prefix_len] = np.where(
                active, prefix_len - np.float32(edit_cost) * min_edits, -np.inf
            )
        return scores, active

    before = slice(radius - 1, None, -1)
    after = slice(radius + seed_len, None)
    return _flanks_meet_threshold(score_flank(before), score_flank(after), matching)


def _may_align(
    ours: np.ndarray, theirs: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Return a row mask for `theirs` that is False only if no passage can span the central seed.

    `ours` is either one query context shared by all rows, or one column of words per row.
    """
    (flank_len, edit_limit), seed_len = (
        _get_alignment_limits(matching),
        matching.seed_words,
    )
    radius, theirs = flank_len + edit_limit, np.ascontiguousarray(theirs.T)
    before = slice(radius - 1, None, -1)
    after = slice(radius + seed_len, None)
    flank_scores = (
        _compute_prefix_scores(ours[side][:flank_len], theirs[side], matching)
        for side in (before, after)
    )
    return _flanks_meet_threshold(*flank_scores, matching)


def _flanks_meet_threshold(
    before: tuple, after: tuple, matching: MatchConfig
) -> np.ndarray:
    """Check whether either flank can extend further or the two together form a passage.

    `before` and `after` are the `_compute_prefix_scores` results for the seed's flanks.
    """
    (left, extends_left), (right, extends_right), seed_len = (
        before,
        after,
        matching.seed_words,
    )
    suffix_max = right.copy()
    for prefix_len in reversed(range(len(right) - 1)):
        np.maximum(
            right[prefix_len], suffix_max[prefix_len + 1], out=suffix_max[prefix_len]
        )
    min_right_len = np.maximum(matching.min_words - seed_len - np.arange(len(left)), 0)
    return (
        extends_left
        | extends_right
        | ((left + suffix_max[min_right_len]).max(axis=0) + seed_len >= 0)
    )


def _compute_prefix_scores(
    ours: np.ndarray, theirs: np.ndarray, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Score each prefix that ends in a match, per column of `theirs`, using banded edit distance.

    Also return whether each alignment can extend further.
    """
    edit_cost = matching.words_per_edit
    initial_edits = np.arange(len(theirs) + 1, dtype=np.int16)[:, None]
    edits = np.repeat(initial_edits, theirs.shape[1], axis=1)
    scores = np.full((len(ours) + 1, theirs.shape[1]), -np.inf, np.float32)
    scores[0] = 0
    ours = ours.reshape(len(ours), -1)
    columns = np.arange(theirs.shape[1])
    ours = np.broadcast_to(ours, (len(ours), len(columns)))
    for prefix_len, words in enumerate(ours, 1):
        # Alignments above this edit limit are dropped; it allows for a run of matches offsetting one.
        max_edits, word = (
            prefix_len // edit_cost + matching.patience + 1,
            words[columns],
        )
        low = max(prefix_len - max_edits - 1, 0)
        high = prefix_len + max_edits
        mismatch = (theirs[low:high] != word).astype(np.int16)
        diagonal = edits[low:high] + mismatch
        edits_at_match = (diagonal + mismatch * np.int16(max_edits + 1)).min(axis=0)
        may_end = (edits_at_match <= max_edits) & (word != _PAD_WORD)
        scores[prefix_len, columns] = np.where(
            may_end, prefix_len - edit_cost * edits_at_match, -np.inf
        )
        band = edits[low : high + 1]
        band += 1
        np.minimum(band[1:], diagonal, out=band[1:])
        for gap in (1 << bit for bit in range(max_edits.bit_length())):
            np.minimum(band[gap:], band[:-gap] + gap, out=band[gap:])
        active = (band.min(axis=0) <= max_edits) & (word != _PAD_WORD)
        if not active.any():
            break
        if 2 * np.count_nonzero(active) < len(columns):
            theirs = theirs.compress(active, axis=1)
            edits = edits.compress(active, axis=1)
            columns, active = columns[active], active[active]
    can_extend = np.zeros(scores.shape[1], bool)
    can_extend[columns] = active
    return scores, can_extend
