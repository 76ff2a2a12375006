"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.groups import join_groups, materialize_with_stats


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Return `node, root` for a two-column edge list, where `root` is the smallest node in the component.

    Root nodes are omitted. Neighbours are pre-aggregated to their minimum before any shuffle and the joins salt
    high-degree nodes, so no task collects a full adjacency list. The number of iterations is polylogarithmic.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    state = materialize_with_stats(edges.where("node > root"), n_moved="count(*)")
    while state["n_moved"]:
        state = materialize_with_stats(
            _small_star(_large_star(state.rows)), n_moved="count_if(moved)"
        )
    return state.rows.select("node", "root")


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_groups(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        join_groups(edges, _min_neighbours(edges, "node"), ["node"])
        .selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "moved OR root > least AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
