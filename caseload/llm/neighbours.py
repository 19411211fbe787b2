"""Approximate maximum inner product search over balanced posting lists (Chen et al., "SPANN", 2021).

Clusters are equal in size, and vectors near a boundary are replicated across several of them. A
centroid graph finds the lists near a query, and only those within a distance ratio of the nearest
are probed. For routing, an extra coordinate reduces inner product search to nearest neighbour
search (Bachrach et al., 2014); scores are always computed on the original vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    dense_rank,
    explode,
    lit,
    row_number,
    size,
    sqrt,
)

from caseload.llm import list_scans
from caseload.llm.batches import (
    Batches,
    to_list_array,
    group_sorted_batches,
    map_batches,
    sizes_to_offsets,
    split_by_rows,
)
from caseload.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from caseload.llm.list_scans import as_matrix
from caseload.llm.tables import hash_sample, hash_sample_fraction
from caseload.operators.joins import lookup_join
from caseload.storage import WorkFolder, materialize

_SAMPLE_PER_LIST = 32
_POSTING_WIDTH = 16
_VECTOR_BATCH_SIZE = 1000


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings.

    The index has one posting list per `list_size` vectors, up to `max_lists`. Centroids are fitted
    on 32 vectors per list, which bounds the sample size. A sample larger than `sample_bytes` is
    partitioned into cells of about that size, each fitted in its own task. Every vector is then
    assigned to at most `replicas` lists whose squared distance is within `closure_ratio` of the
    nearest.

    Each search block holds at most roughly `block_bytes` of postings and the same of queries: short
    lists are bundled, and long ones are split but never truncated. The first `numbered_copies`
    duplicates of a vector are ranked, so a search for fewer neighbours can skip the duplicates that
    tie-breaking would always exclude.
    """

    list_size: int = 256
    max_lists: int = 8192
    replicas: int = 4
    closure_ratio: float = 1.2
    block_bytes: int = 1 << 24
    sample_bytes: int = 1 << 25
    numbered_copies: int = 101


@dataclass(frozen=True)
class ProbeConfig:
    """Search settings: of `width` candidate lists, probe those within `ratio` of the nearest."""

    width: int
    ratio: float


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from valid rows.

    Drops rows with a null id, or an embedding that is null, zero, partly null or non-finite.
    """
    norm = _l2_norm("embedding")
    df = df.select(col("vec_id").cast("bigint"), "embedding").dropna()
    return df.where((norm > 0) & (norm < math.inf))


class PostingIndex:
    """An index of stored `postings` (`vec_id`, `embedding`, `copy`, `lists`) and list centroids."""

    def __init__(self, postings: DataFrame, router: Broadcast, indexing: IndexConfig):
        self.postings = postings
        self._router = router
        self.indexing = indexing

    @cached_property
    def list_sizes(self) -> np.ndarray:
        """The number of vectors in each posting list."""
        return self._sizes_of(self.postings)

    @classmethod
    def build(
        cls, vectors: DataFrame, indexing: IndexConfig = IndexConfig()
    ) -> "PostingIndex":
        """Index the rows that pass `filter_valid_vectors`, materializing in the shared folder.

        Shorter vectors are treated as zero-padded, duplicate rows are dropped, and other columns
        are ignored. Distinct vectors with the same id are separate candidates, but share one result
        set when used as queries. An empty table produces an index that returns no results.
        """
        valid_df = filter_valid_vectors(vectors)
        with WorkFolder(vectors.sparkSession, "vectors") as folder:
            ranked = materialize(
                _rank_duplicates(valid_df, indexing.numbered_copies), folder
            )
            router = valid_df.sparkSession.sparkContext.broadcast(
                _Router.fit(ranked, indexing)
            )
            postings = materialize(
                _assign_lists(ranked, partial(_select_posting_lists, router, indexing))
            )
            last_ranked = materialize(
                postings.where(col("copy") == indexing.numbered_copies), folder
            )
            overflow = materialize(_build_overflow_postings(vectors, last_ranked))
        return cls(postings.unionByName(overflow), router, indexing)

    def save(self, folder: str) -> None:
        """Save to a new folder. The header is written last so a partial index cannot be loaded."""
        header = {
            "centroids": list(self._router.value.graph.centroids),
            "longest": self._router.value.longest,
            "indexing": asdict(self.indexing),
        }
        self.postings.write.parquet(f"{folder}/postings")
        spark = self.postings.sparkSession
        spark.createDataFrame(pa.Table.from_pylist([header])).write.parquet(
            f"{folder}/header"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PostingIndex":
        """Load an index written by `save`."""
        (header,) = spark.read.parquet(f"{folder}/header").toArrow().to_struct_array()
        centroids = np.vstack(header["centroids"].values.to_numpy(zero_copy_only=False))
        router = spark.sparkContext.broadcast(
            _Router(centroids, header["longest"].as_py())
        )
        indexing = IndexConfig(**header["indexing"].as_py())
        return cls(spark.read.parquet(f"{folder}/postings"), router, indexing)

    def search(self, queries: DataFrame, count: int, probing: ProbeConfig) -> DataFrame:
        """Return each query's approximate top `count` as `query_id`, `rank`, `vec_id` and `score`.

        Queries have `vec_id` and `embedding` columns, and never match a row with their own id.
        Scores are double-precision inner products, with ties broken by ascending vec_id.
        """
        postings = self._contenders(count)
        sizes = self._sizes_of(postings)
        select_lists = partial(
            _select_probe_lists, self._router, probing, sizes > count
        )
        probes = materialize(
            _assign_lists(filter_valid_vectors(queries).distinct(), select_lists)
        )
        dimensions = self._router.value.dimensions
        block_rows = max(self.indexing.block_bytes // (8 * dimensions), 1)
        blocks = list_scans.partition_into_blocks(postings, probes, sizes, block_rows)
        return list_scans.top_k_in_blocks(blocks, dimensions, count)

    def tune(
        self,
        queries: DataFrame,
        count: int,
        recall: float = 0.96,
        sample_size: int = 256,
    ) -> ProbeConfig:
        """Find the cheapest probe settings that reach `recall` against brute force on a query sample.

        Clustered data needs few probes and uniform data needs many, so no fixed setting suits all.
        """
        router = self._router.value
        sample = hash_sample(
            filter_valid_vectors(queries), "vec_id", sample_size
        ).toArrow()
        ground_truth = broadcast(self.exact_search(sample, count))
        targets = (
            self.postings.join(ground_truth, "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        if not targets:
            return ProbeConfig(_POSTING_WIDTH, math.inf)
        points = router.place_queries(sample["embedding"].combine_chunks())
        distances = squared_distances(points, router.graph.centroids)
        by_query = dict(
            zip(sample["vec_id"].to_pylist(), _relative_distances(distances))
        )
        ratios = [by_query[query_id][lists].min() for query_id, lists in targets]
        ranks = [
            (by_query[row.query_id] <= ratio).sum()
            for row, ratio in zip(targets, ratios)
        ]
        # Allocate three quarters of the recall loss to the ratio and the rest to the search width.
        width = np.quantile(ranks, 1 - (1 - recall) / 4, method="higher")
        ratio = np.quantile(ratios, 1 - (1 - recall) * 3 / 4, method="higher")
        return ProbeConfig(max(int(width), _POSTING_WIDTH), float(ratio) * (1 + 1e-9))

    def exact_search(self, query_table: pa.Table, count: int) -> DataFrame:
        """Compute the ground truth for `search` by brute force, for a small set of queries."""
        candidates = self._contenders(count).drop("lists")
        return list_scans.top_k_brute_force(
            candidates, query_table, self._router.value.dimensions, count
        )

    def _contenders(self, count: int) -> DataFrame:
        """Return the postings that can rank in the top `count`.

        One extra duplicate is kept because one of them may be the query's own row.
        """
        return self.postings.where(col("copy") <= count + 1).drop("copy")

    def _sizes_of(self, postings: DataFrame) -> np.ndarray:
        num_lists = len(self._router.value.graph.centroids)
        return list_scans.count_values(postings.select(explode("lists")), num_lists)


class _Router:
    """A centroid graph with a unit-sphere mapping where larger inner products are closer."""

    def __init__(self, centroids: np.ndarray, longest: float):
        self.graph = CentroidGraph(centroids)
        self.longest = longest
        self.dimensions = centroids.shape[1] - 1

    @classmethod
    def fit(cls, df: DataFrame, indexing: IndexConfig) -> "_Router":
        count, dimensions, max_norm = df.agg(
            F.count("*"), F.max(size("embedding")), F.max(_l2_norm("embedding"))
        ).first()
        base_router = cls(np.zeros((1, (dimensions or 1) + 1)), max_norm or 1.0)
        if not count:
            return base_router
        num_lists = min(math.ceil(count / indexing.list_size), indexing.max_lists)
        sample_size = min(num_lists * _SAMPLE_PER_LIST, count)
        num_cells = min(
            math.ceil(8 * sample_size * (dimensions + 1) / indexing.sample_bytes),
            num_lists,
        )
        sample = hash_sample(df, "vec_id", sample_size // num_cells).toArrow()[
            "embedding"
        ]
        points = base_router.place_vectors(sample.combine_chunks())
        if num_cells == 1:
            return cls(fit_balanced_centroids(points, num_lists), base_router.longest)
        coarse = cls(fit_balanced_centroids(points, num_cells), base_router.longest)
        sample_df = hash_sample_fraction(df, "vec_id", sample_size / count).select(
            "vec_id", "embedding"
        )
        return cls(
            _fit_centroids_by_cell(sample_df, coarse, num_lists / sample_size),
            base_router.longest,
        )

    def place_vectors(self, vectors: pa.ListArray) -> np.ndarray:
        scaled = as_matrix(vectors, self.dimensions) / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate])

    def place_queries(self, vectors: pa.ListArray) -> np.ndarray:
        points = as_matrix(vectors, self.dimensions)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return np.column_stack(
            [points / np.where(norms, norms, 1), np.zeros(len(points))]
        )


def _fit_centroids_by_cell(
    sample: DataFrame, coarse: _Router, lists_per_vector: float
) -> np.ndarray:
    """Fit each coarse cell's centroids in a separate task and return them ordered by cell."""

    def find_nearest_cell(vectors: pa.ListArray) -> tuple:
        distances = squared_distances(
            coarse.place_vectors(vectors), coarse.graph.centroids
        )
        return distances.argmin(axis=1, keepdims=True), np.ones((len(vectors), 1), bool)

    def fit_partition(batches: Batches) -> Iterator:
        for cell, group in group_sorted_batches(batches, "cell"):
            points = np.vstack(
                [coarse.place_vectors(batch["embedding"]) for batch in group]
            )
            centroids = fit_balanced_centroids(
                points, round(len(points) * lists_per_vector)
            )
            yield [cell], [centroids.ravel()]

    by_cell = (
        _assign_lists(sample, find_nearest_cell)
        .select(col("lists")[0].alias("cell"), "vec_id", "embedding")
        .repartitionById(len(coarse.graph.centroids), "cell")
        .sortWithinPartitions("cell", "vec_id", "embedding")
    )
    fitted = map_batches(
        by_cell, fit_partition, "cell int, centroids array<double>"
    ).toArrow()
    values = fitted.sort_by("cell")["centroids"].combine_chunks().flatten()
    return values.to_numpy().reshape(-1, coarse.dimensions + 1)


def _rank_duplicates(df: DataFrame, max_rank: int) -> DataFrame:
    """Keep the first `max_rank` distinct ids per embedding and add their rank as `copy`."""
    window = Window.partitionBy("embedding").orderBy("vec_id")
    is_duplicate_row = row_number().over(window) > F.rank().over(window)
    # Spark also applies the `copy` limit before the shuffle, so duplicates do not cause task skew.
    return (
        df.withColumns(
            {"copy": dense_rank().over(window), "repeated": is_duplicate_row}
        )
        .where((col("copy") <= max_rank) & ~col("repeated"))
        .drop("repeated")
    )


def _build_overflow_postings(vectors: DataFrame, last_ranked: DataFrame) -> DataFrame:
    """Build postings for duplicates beyond the rank limit.

    They all get the next `copy` rank and reuse the lists assigned to their embedding.
    """
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return (
        lookup_join(
            df, last_ranked.withColumnRenamed("vec_id", "last"), "embedding", "inner"
        )
        .where(col("vec_id") > col("last"))
        .select("vec_id", "embedding", (col("copy") + 1).alias("copy"), "lists")
        .distinct()
    )


def _l2_norm(column: str) -> Column:
    sum_of_squares = aggregate(
        column, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return sqrt(sum_of_squares)


def _relative_distances(distances: np.ndarray) -> np.ndarray:
    """Divide each row of distances by its minimum."""
    distances = distances + 1e-12
    return distances / distances.min(axis=1, keepdims=True)


def _assign_lists(
    df: DataFrame, select_lists: Callable[[pa.ListArray], tuple]
) -> DataFrame:
    """Add a `lists` column from the candidate list ids and mask that `select_lists` returns."""

    def append_lists(batches: Batches) -> Iterator:
        for batch in split_by_rows(batches, _VECTOR_BATCH_SIZE):
            lists, mask = select_lists(batch["embedding"])
            yield *batch.columns, to_list_array(
                sizes_to_offsets(mask.sum(axis=1)), lists[mask]
            )

    fields = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return map_batches(df, append_lists, f"{fields}, lists array<int>")


def _select_posting_lists(
    router: Broadcast, indexing: IndexConfig, vectors: pa.ListArray
) -> tuple:
    """Select each vector's nearest list, plus nearly as close lists in other directions."""
    graph = router.value.graph
    lists, distances = graph.search(router.value.place_vectors(vectors), _POSTING_WIDTH)
    mask = _relative_distances(distances) <= indexing.closure_ratio
    for rank in range(1, lists.shape[1]):
        mask[:, rank] &= mask[:, :rank].sum(axis=1) < indexing.replicas
        rows, earlier = np.nonzero(mask[:, :rank] & mask[:, [rank]])
        delta = (
            graph.centroids[lists[rows, earlier]] - graph.centroids[lists[rows, rank]]
        )
        # Prune a centroid just beyond an already selected one, since the same queries probe both.
        redundant = (delta * delta).sum(axis=1) <= distances[rows, rank] - distances[
            rows, earlier
        ]
        mask[rows[redundant], rank] = False
    return lists, mask


def _select_probe_lists(
    router: Broadcast, probing: ProbeConfig, ample: np.ndarray, vectors: pa.ListArray
) -> tuple:
    """Select the lists within the probe ratio, adding more until one can fill the result alone.

    `ample` is a boolean mask of the lists that are large enough to do so.
    """
    points = router.value.place_queries(vectors)
    lists, distances = router.value.graph.search(points, probing.width)
    within_ratio = _relative_distances(distances) <= probing.ratio
    fallback_lists = np.flatnonzero(ample)[:1] if ample.any() else np.arange(len(ample))
    lists = np.hstack([lists, np.tile(fallback_lists, (len(lists), 1))])
    mask = np.cumsum(ample[lists], axis=1) == ample[lists]
    mask[:, : within_ratio.shape[1]] |= within_ratio
    return lists, mask
