"""Connected components of an edge table, by alternating star contractions.

Each pass points every node at the smallest neighbour it knows of; passes
repeat, each written to the shared folder, until the edges are stars around the
smallest node of each component. Nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node joins the node's smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours join the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionAll(least.select("node", F.col("least").alias("root"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, root; longs) that is not
    the smallest of its component, which is ``root``. No edges give no rows."""
    edges = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    edges = saved(edges.where("node <> root").distinct(), "components")
    before = _state(edges)
    while before[0]:
        edges = saved(_small_star(_large_star(edges)), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges
