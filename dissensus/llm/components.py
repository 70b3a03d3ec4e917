"""Connected components for skewed graphs, where a single node may have a large share of the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dissensus.operators.joins import with_group_aggregates
from dissensus.sources.scratch import IterationStore


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, root), struct(root AS node, node AS root)))"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], F.min(F.least("root", "node")).alias("least"), spread_by="root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "root > node"
    )
    return larger_neighbours.selectExpr("root AS node", "least AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its connected component.

    `edges` has endpoints `node` and `root` in either order. Alternating the large-star and small-star steps
    (Kiveris et al., 2014) takes a number of iterations logarithmic in the length of the longest path.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    checkpoints = IterationStore()
    edges = checkpoints.store(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoints.store(_small_star(_large_star(edges)))
    return edges
