"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.work import Workspace, broadcast_if_small


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `(node, root)` for each non-root node in the two-column `edges`; `root` is its component's minimum.

    Each iteration hooks a node's smaller neighbours to their minimum, then applies one step of pointer jumping,
    until every component is a star. Minima are pre-aggregated before the shuffle and materialized, which lets
    Spark split skewed joins, so no single task holds all neighbours of a high-degree node.
    """
    pointers = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    pointers = pointers.filter("node != root")
    while True:
        min_neighbours = workspace.save(
            pointers.groupBy("node").agg(F.min("root").alias("least"))
        )
        min_neighbours = broadcast_if_small(min_neighbours, row_bytes=64)
        has_smaller_root = F.col("root") != F.col("least")
        hooked_edges = pointers.join(min_neighbours, "node").select(
            F.when(has_smaller_root, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("root"),
            has_smaller_root.alias("moved"),
        )
        with_grandparents = hooked_edges.join(
            min_neighbours.toDF("root", "above"), "root", "left"
        )
        changed = F.max(F.col("moved") | F.col("above").isNotNull()).alias("moved")
        updated = workspace.save(
            with_grandparents.groupBy(
                "node", F.coalesce("above", "root").alias("root")
            ).agg(changed)
        )
        pointers = updated.select("node", "root")
        if updated.filter("moved").count() == 0:
            return pointers
