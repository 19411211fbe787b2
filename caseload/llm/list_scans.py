"""Join queries with the posting lists they probe and select the top-k vectors per query.

Lists with consecutive ids are close in vector space, so they are scanned in bundles. A vector is
shuffled once per bundle, along with its list ids in that bundle, rather than once per list.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from caseload.llm.batches import (
    Batches,
    to_list_array,
    coalesce_batches,
    group_sorted_batches,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
)

_BUNDLES_PER_CORE = 3
_SCORE_BATCH_SIZE = 1 << 18
_SHORTLIST_BYTES = 1 << 22
_MERGE_BYTES = 1 << 24
_TOP_K_SCHEMA = "query_id bigint, found array<struct<negated double, vec_id bigint>>"

# Parallel arrays of queries, vectors and scores.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
# Row indices of the queries that probe a posting list, and of the vectors in that list.
_ScanGroup = tuple[np.ndarray, np.ndarray]


class _Vectors(NamedTuple):
    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> "_Vectors":
        return cls(
            batch["vec_id"].to_numpy(), as_matrix(batch["embedding"], dimensions)
        )


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded or truncated to `dimensions`."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def count_values(df: DataFrame, size: int) -> np.ndarray:
    """Count occurrences of each value in a single-column DataFrame of integers in [0, `size`)."""
    counts = np.zeros(size, np.int64)
    for value, count in df.groupBy(*df.columns).count().collect():
        counts[value] = count
    return counts


def partition_into_blocks(
    postings: DataFrame, probes: DataFrame, list_sizes: np.ndarray, block_rows: int
) -> DataFrame:
    """Shuffle postings and probes into blocks of at most roughly `block_rows` rows per side.

    Each bundle's postings are hashed into `parts` buckets and its queries into `lanes` buckets,
    with one block per (part, lane) pair.
    """
    spark = probes.sparkSession
    # Target two thirds of a block per bundle, so a slightly larger bundle still fits in one part.
    min_bundles = 1.5 * list_sizes.sum() / block_rows
    target_bundles = max(
        min_bundles, _BUNDLES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    width = max(int(len(list_sizes) / target_bundles), 1)
    postings = _explode_by_bundle(postings, width)
    probes = _explode_by_bundle(probes, width)
    posting_counts = np.add.reduceat(list_sizes, np.arange(0, len(list_sizes), width))
    query_counts = count_values(probes.select("bundle"), len(posting_counts))
    parts = -(-posting_counts // block_rows)
    lanes = -(-query_counts // block_rows)
    offsets = sizes_to_offsets(parts * lanes)
    grid = pa.table(
        [np.arange(len(parts)), offsets[:-1], parts, lanes],
        ["bundle", "first", "parts", "lanes"],
    )
    # Safe to broadcast: there is at most one row per list, and the index caps the number of lists.
    grid = broadcast(spark.createDataFrame(grid).where("parts * lanes > 0"))

    def assign_blocks(df: DataFrame, is_query: bool) -> DataFrame:
        hash_col, explode_col = ("lane", "part") if is_query else ("part", "lane")
        block = col("first") + col("part") * col("lanes") + col("lane")
        return (
            df.join(grid, "bundle")
            .withColumn(
                hash_col, pmod(xxhash64("vec_id", "embedding"), col(f"{hash_col}s"))
            )
            .withColumn(
                explode_col, explode(sequence(lit(0), col(f"{explode_col}s") - 1))
            )
            .select(
                block.alias("block"),
                lit(is_query).alias("asks"),
                "vec_id",
                "embedding",
                "lists",
            )
        )

    # Blocks are small but compute-heavy, so distribute them evenly and never coalesce by size.
    num_partitions = min(
        max(int(offsets[-1]), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        assign_blocks(postings, False)
        .unionByName(assign_blocks(probes, True))
        .repartitionById(num_partitions, (col("block") % num_partitions).cast("int"))
        .sortWithinPartitions("block", "asks")
    )


def top_k_in_blocks(blocks: DataFrame, dimensions: int, count: int) -> DataFrame:
    """Return the top `count` vectors per query from the lists it probes.

    The output columns are `query_id`, `rank`, `vec_id` and `score`.
    """
    return _merge_global_top_k(
        map_batches(blocks, partial(_scan_blocks, dimensions, count), _TOP_K_SCHEMA),
        count,
    )


def top_k_brute_force(
    df: DataFrame, query_table: pa.Table, dimensions: int, count: int
) -> DataFrame:
    """Return the top `count` vectors per query from all of `df`, in the `top_k_in_blocks` schema.

    `query_table` must be small because the queries are sent to every task.
    """
    points = as_matrix(query_table["embedding"].combine_chunks(), dimensions)
    queries = _Vectors(query_table["vec_id"].to_numpy(), points)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[_ScoredPairs]:
        full_scan = np.arange(len(queries.ids)), np.arange(len(batch))
        return _select_candidates(
            queries, _Vectors.of(batch, dimensions), [full_scan], count
        )

    def scan_partition(batches: Batches) -> Iterator:
        return _merge_local_top_k(
            (pairs for batch in batches for pairs in scan_batch(batch)), count
        )

    return _merge_global_top_k(map_batches(df, scan_partition, _TOP_K_SCHEMA), count)


def _explode_by_bundle(df: DataFrame, width: int) -> DataFrame:
    """Explode to one row per vector and `bundle` of `width` lists, with its `lists` in that bundle."""
    lists, bounds = col("lists"), col("borders")

    def bundle_at(index: Column) -> Column:
        return floor(get(lists, index) / width)

    indices = sequence(lit(0), F.size(lists))
    change_points = F.filter(
        indices, lambda i: ~bundle_at(i - 1).eqNullSafe(bundle_at(i))
    )
    ends = F.slice(bounds, 2, F.size(bounds))
    runs = transform(
        ends, lambda end, i: F.slice(lists, bounds[i] + 1, end - bounds[i])
    )
    return (
        df.withColumn("lists", sort_array(array_distinct(lists)))
        .withColumn("borders", change_points)
        .select("vec_id", "embedding", explode(runs).alias("lists"))
        .withColumn("bundle", bundle_at(lit(0)))
    )


def _scan_blocks(dimensions: int, count: int, batches: Batches) -> Iterator:
    def scan_block(block: pa.RecordBatch) -> Iterator[_ScoredPairs]:
        num_postings = block["asks"].false_count
        sides = block.slice(num_postings), block.slice(0, num_postings)
        probes, postings = (_group_members_by_list(side["lists"]) for side in sides)
        groups = (
            (probes[list_id], postings[list_id])
            for list_id in probes
            if list_id in postings
        )
        return _select_candidates(
            *(_Vectors.of(side, dimensions) for side in sides), groups, count
        )

    blocks = (
        pa.concat_batches(list(group))
        for _, group in group_sorted_batches(batches, "block")
    )
    return _merge_local_top_k(
        (pairs for block in blocks for pairs in scan_block(block)), count
    )


def _group_members_by_list(lists: pa.ListArray) -> dict[int, np.ndarray]:
    list_ids = lists.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    members = np.repeat(np.arange(len(lists)), lists.value_lengths())[order]
    starts = np.flatnonzero(is_run_start(list_ids[order]))
    return dict(zip(list_ids[order[starts]].tolist(), np.split(members, starts[1:])))


def _select_candidates(
    queries: _Vectors, vectors: _Vectors, groups: Iterable[_ScanGroup], count: int
) -> Iterator[_ScoredPairs]:
    """Yield scored id pairs that include each query's top `count` vectors in its scan groups.

    Each query has a score threshold that rises as lists are scanned. Floating-point rounding in a
    matrix product depends on row position, so the product is only used to filter by threshold. The
    remaining pairs are rescored with a sequential sum, so a pair has the same score in every block.
    """
    max_norm = np.linalg.norm(vectors.points, axis=1).max(initial=0)
    tolerance = 1e-9 * max_norm * np.linalg.norm(queries.points, axis=1)
    thresholds = np.full(len(queries.ids), np.finfo(float).min)

    def update_thresholds(rows: np.ndarray, kth_scores: np.ndarray) -> None:
        thresholds[rows] = np.maximum(thresholds[rows], kth_scores - tolerance[rows])

    def scan_group(
        query_indices: np.ndarray, members: np.ndarray
    ) -> Iterator[_ScoredPairs]:
        ids = vectors.ids[members]
        points = vectors.points[members].T
        step = max(_SCORE_BATCH_SIZE // max(len(members), 1), 1)
        for chunk in np.split(query_indices, range(step, len(query_indices), step)):
            approx_scores = queries.points[chunk] @ points
            approx_scores[queries.ids[chunk, None] == ids] = -np.inf
            if len(members) >= count:
                update_thresholds(chunk, np.partition(approx_scores, -count)[:, -count])
            rows, columns = np.divmod(
                np.flatnonzero(approx_scores >= thresholds[chunk, None]), len(members)
            )
            yield chunk[rows], members[columns], approx_scores[rows, columns]

    candidates = (pairs for group in groups for pairs in scan_group(*group))
    for rows, columns, approx_scores in _coalesce_scores(candidates, _SHORTLIST_BYTES):
        # Deduplicate so that a vector found in several lists counts once towards the threshold.
        distinct = np.unique(rows * len(vectors.ids) + columns, return_index=True)[1]
        distinct = distinct[approx_scores[distinct] >= thresholds[rows[distinct]]]
        order = distinct[np.lexsort((-approx_scores[distinct], rows[distinct]))]
        starts = np.flatnonzero(is_run_start(rows[order]))
        kth_indices = order[
            starts[np.diff(starts, append=len(order)) >= count] + count - 1
        ]
        update_thresholds(rows[kth_indices], approx_scores[kth_indices])
        selected = order[approx_scores[order] >= thresholds[rows[order]]]
        yield _score_pairs(queries, vectors, rows[selected], columns[selected])


def _score_pairs(
    queries: _Vectors, vectors: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> _ScoredPairs:
    scores = np.zeros(len(rows))
    step = max(_SCORE_BATCH_SIZE // queries.points.shape[1], 1)
    for start in range(0, len(rows), step):
        chunk = slice(start, start + step)
        products = queries.points[rows[chunk]] * vectors.points[columns[chunk]]
        scores[chunk] += np.cumsum(products, axis=1)[:, -1]
    return queries.ids[rows], vectors.ids[columns], scores


def _coalesce_scores(
    chunks: Iterable[_ScoredPairs], min_bytes: int
) -> Iterator[_ScoredPairs]:
    batches = (
        pa.record_batch(list(chunk), ["query", "vector", "score"]) for chunk in chunks
    )
    for batch in coalesce_batches(batches, min_bytes):
        yield tuple(column.to_numpy() for column in batch.columns)


def _merge_local_top_k(candidates: Iterator[_ScoredPairs], count: int) -> Iterator:
    """Yield `_TOP_K_SCHEMA` rows, pruned to the top `count` per query before the shuffle."""
    for query_ids, ids, scores in _coalesce_scores(candidates, _MERGE_BYTES):
        order = np.lexsort((ids, -scores, query_ids))
        order = order[
            np.any(
                [is_run_start(key[order]) for key in (query_ids, ids, scores)], axis=0
            )
        ]
        starts = np.flatnonzero(is_run_start(query_ids[order]))
        sizes = np.minimum(np.diff(starts, append=len(order)), count)
        top_k = order[concat_ranges(starts, sizes)]
        results = pa.StructArray.from_arrays(
            [-scores[top_k], ids[top_k]], ["negated", "vec_id"]
        )
        yield query_ids[order[starts]], to_list_array(sizes_to_offsets(sizes), results)


def _merge_global_top_k(local_top_k: DataFrame, count: int) -> DataFrame:
    """Merge and deduplicate per-task results into the overall top `count` for each query."""
    ordered = col("ordered")
    distinct = F.filter(ordered, lambda x, i: ~get(ordered, i - 1).eqNullSafe(x))
    return (
        local_top_k.groupBy("query_id")
        .agg(sort_array(flatten(collect_list("found"))).alias("ordered"))
        .select("query_id", posexplode(F.slice(distinct, 1, count)))
        .select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            "col.vec_id",
            (-col("col.negated")).alias("score"),
        )
    )
