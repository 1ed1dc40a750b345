"""Connected components, computed locally on a bounded batch or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.workspace import materialize_as_parquet


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min("low").alias("lowest")
    return materialize_as_parquet(
        edges.groupBy(F.col("high").alias("node")).agg(min_neighbour)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014). Neighbours are
    only combined in aggregations and joins that Spark can split, so node degree is not limited.
    """
    edges = materialize_as_parquet(edges.filter("high > low").distinct())
    while True:
        large_star = edges.join(
            _min_neighbours(edges), F.expr("low = node"), "left"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = large_star.join(
            _min_neighbours(large_star), F.expr("high = node")
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        edges = materialize_as_parquet(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
