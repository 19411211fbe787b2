import math

import numpy as np
import pytest

from caseload.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from caseload.llm.list_scans import top_k_in_blocks, partition_into_blocks
from caseload.llm.neighbours import IndexConfig, PostingIndex, ProbeConfig
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), "f4").astype("f8")
    rows = []
    for query_id, query in zip(ids[ids % 20 == 0].tolist(), matrix[ids % 20 == 0]):
        scores = np.cumsum(matrix * query, axis=1)[:, -1]
        top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        rows += [(query_id, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)]
    return sorted(rows)


def search(
    vectors_df,
    index_config: IndexConfig,
    k: int,
    probe_config: ProbeConfig | None = None,
) -> tuple:
    index = PostingIndex.build(vectors_df, index_config)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    probe_config = probe_config or index.tune(queries_df, k, sample_size=50)
    return (
        index,
        probe_config,
        sorted(index.search(queries_df, k, probe_config).collect()),
    )


@pytest.mark.parametrize("shape", ["clustered", "even", "unequal lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 16))
    if shape == "clustered":
        points = 0.2 * points + rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "unequal lengths":
        points *= rng.lognormal(sigma=0.7, size=(4000, 1))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, SCHEMA, vectors.items())
    index, probe_config, actual = search(vectors_df, IndexConfig(list_size=50), 10)

    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(vectors, 10)
    }
    assert len(actual) == len(expected) and probe_config.width < len(index.list_sizes)
    assert sum(
        (row.query_id, row.vec_id, row.score) in expected for row in actual
    ) >= 0.9 * len(expected)
    assert index.postings.where("size(lists) BETWEEN 1 AND 4").count() == 4000
    assert index.list_sizes.sum() > 4000


def test_search_is_exact_with_split_lists_duplicates_and_ties(spark):
    points = np.random.default_rng(1).integers(1, 4, size=(600, 3)).tolist()
    vectors = {n: [3, 3, 3] if n % 3 == 0 else point for n, point in enumerate(points)}
    index_config = IndexConfig(list_size=40, block_bytes=200, numbered_copies=6)
    vectors_df = make_df(spark, SCHEMA, [*vectors.items()] * 2)
    assert search(vectors_df, index_config, 5, ProbeConfig(99, math.inf))[
        2
    ] == brute_force_neighbours(vectors, 5)


def test_all_duplicate_vectors_are_indexed_and_retrievable(spark):
    vectors = {n: [5.0, 0.0] if n % 4 else [1.0, n / 100] for n in range(200)}
    vectors_df = make_df(
        spark, SCHEMA, [*vectors.items(), (199, [5.0, -0.0]), (None, [5.0, 0.0])]
    )
    index, probe_config, actual = search(
        vectors_df, IndexConfig(numbered_copies=6), 160, ProbeConfig(99, math.inf)
    )
    assert sorted(row.vec_id for row in index.postings.collect()) == list(vectors)
    assert actual == brute_force_neighbours(vectors, 160)
    boundary_df = index.search(vectors_df.where("vec_id = 1"), 6, probe_config).orderBy(
        "rank"
    )
    assert [row.vec_id for row in boundary_df.collect()] == [2, 3, 5, 6, 7, 9]


def test_partitioned_centroid_fit_gives_balanced_lists_and_high_recall(spark):
    points = np.random.default_rng(6).normal(size=(3000, 12))
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = make_df(spark, SCHEMA, vectors.items())
    index, _, actual = search(
        vectors_df, IndexConfig(list_size=50, sample_bytes=40_000), 10
    )

    sizes = index.list_sizes
    assert 54 <= len(sizes) <= 66 and sizes.max() < 2 * sizes.mean()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 10)
    }
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("block_rows", [8, 10_000])
def test_query_is_shuffled_once_per_list_group_and_scans_only_probed_lists(
    spark, block_rows
):
    rng = np.random.default_rng(4)
    num_lists = 30 * spark.sparkContext.defaultParallelism
    points = rng.integers(-9, 10, size=(300, 4)).astype(float)
    assigned_lists = [
        [first, first + 1] for first in rng.integers(num_lists - 1, size=300).tolist()
    ]
    probed_lists = [
        rng.integers(num_lists, size=num_lists // 2).tolist() for _ in range(20)
    ]
    postings_df, probes_df = (
        make_df(
            spark,
            f"{SCHEMA}, lists array<int>",
            zip(range(300), points.tolist(), list_ids),
        )
        for list_ids in (assigned_lists, probed_lists)
    )
    blocks_df = partition_into_blocks(
        postings_df,
        probes_df,
        np.bincount(np.ravel(assigned_lists), minlength=num_lists),
        block_rows,
    )

    expected = []
    for query_id, list_ids in enumerate(probed_lists):
        candidates = [
            n
            for n in range(300)
            if n != query_id and set(assigned_lists[n]) & set(list_ids)
        ]
        top_k = sorted((-points[n] @ points[query_id], n) for n in candidates)[:3]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    assert sorted(top_k_in_blocks(blocks_df, 4, 3).collect()) == expected
    assert blocks_df.where("asks").count() < sum(map(len, probed_lists))


def test_distinct_vectors_with_same_id_are_separate_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [9.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [1.0, 5.0]),
    ]
    actual = search(make_df(spark, SCHEMA, rows), IndexConfig(), 3)[2]
    assert actual == [(0, 1, 1, 27.0), (0, 2, 1, 18.0), (0, 3, 2, 9.0)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 2.0]), (1, [-3e38, 3e38]), (2, [-1e-40]), (None, [1.0, 1.0])]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "lists", "score", "copy"
    )
    expected = brute_force_neighbours(
        {0: [1.0, 2.0], 1: [-3e38, 3e38], 2: [-1e-40, 0.0]}, 20
    )
    assert search(vectors_df, IndexConfig(), 20)[2] == expected


@pytest.mark.parametrize("count", [0, 400])
def test_index_save_load_round_trip(spark, tmp_path, count):
    points = np.random.default_rng(5).normal(size=(count, 6))
    vectors_df = make_df(spark, SCHEMA, enumerate(points.tolist()))
    index_config = IndexConfig(list_size=20)
    index, probe_config, results = search(
        vectors_df, index_config, 5, ProbeConfig(2, 1.1)
    )
    index.save(str(tmp_path / "index"))
    loaded = PostingIndex.load(spark, str(tmp_path / "index"))
    assert loaded.indexing == index_config and len(results) == count // 20 * 5
    assert (
        sorted(
            loaded.search(
                vectors_df.where("vec_id % 20 = 0"), 5, probe_config
            ).collect()
        )
        == results
    )


def test_empty_input_returns_no_rows(spark):
    assert search(make_df(spark, SCHEMA, []), IndexConfig(), 20)[2] == []


def test_centroids_stay_balanced_with_dense_cluster():
    rng = np.random.default_rng(2)
    sample = np.vstack([rng.normal(size=(2000, 8)), 9 + rng.normal(0, 0.01, (1000, 8))])
    sizes = np.bincount(
        squared_distances(sample, fit_balanced_centroids(sample, 30)).argmin(axis=1)
    )
    assert len(sizes) == 30 and sizes.max() < 200


def test_graph_search_finds_the_nearest_centroids():
    centroids, points = np.split(
        np.random.default_rng(3).normal(size=(2200, 8)), [2000]
    )
    nearest, distances = CentroidGraph(centroids).search(points, 16)
    exact_distances = squared_distances(points, centroids)
    assert (nearest[:, 0] == exact_distances.argmin(axis=1)).mean() > 0.97
    assert distances == pytest.approx(
        np.take_along_axis(exact_distances, nearest, axis=1)
    )
    assert all(len(set(row)) == 16 for row in nearest)
