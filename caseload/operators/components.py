"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains shrink geometrically, and each step needs only a node's minimum neighbour. That is computed
by aggregation, so no task holds a node's full adjacency list in memory.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from caseload.operators.joins import lookup_join
from caseload.storage import WorkFolder, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the smallest node in its component.

    Returns `node` and `root` for every node that is not its own root.
    """
    src_col, dst_col = edges.columns
    with WorkFolder(edges.sparkSession, "components") as folder:
        links = materialize(_canonicalize_edges(edges, src_col, dst_col), folder)
        steps = cycle((_small_star, _large_star))
        while not _has_converged(links):
            links = materialize(next(steps)(links), folder)
        return materialize(links)


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints_df = links.select(
        stack(lit(2), "node", lit(1), "root", lit(0)).alias("member", "roots")
    )
    return (
        endpoints_df.groupBy("member")
        .agg(F.sum("roots").alias("roots"), count("*").alias("links"))
        .where((col("roots") > 0) & (col("links") > 1))
        .isEmpty()
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the minimum neighbour of its root."""
    root_neighbours_df = _min_neighbours(links).withColumnRenamed("node", "root")
    return (
        lookup_join(links, root_neighbours_df, "root")
        .select("node", coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its minimum root."""
    node_to_relink = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        lookup_join(links, _min_neighbours(links), "node", "inner")
        .select(node_to_relink.alias("node"), col("smallest").alias("root"))
        .distinct()
    )
