"""Connected components of a graph given as a table of edges.

The edges are rewired until every node points to the smallest one it can reach
(large-star and small-star steps, Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).  The number of rounds grows with the logarithm of the
longest chain, and the number of edges never grows.  A node with very many
neighbours is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.operators.skew import skew_join
from slipwise.sources.storage import checkpoint_dir


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("low").alias("high"), F.col("high").alias("low"))


def _least_neighbours(rows: DataFrame) -> DataFrame:
    """(node, other, least): each neighbour with the smallest id around the node, itself included."""
    least = rows.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return skew_join(rows, least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one."""
    rows = edges.unionByName(_turned(edges)).toDF("node", "other")
    return _least_neighbours(rows).where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    met = _least_neighbours(edges.toDF("node", "other"))
    ends = F.explode(F.array("node", "other")).alias("high")
    return met.select(ends, F.col("least").alias("low")).where("high != low")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns hold ids.

    A component is named by its smallest id.  Repeated edges, both directions of one
    edge and loops are allowed; rows with a null end are left out.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    loops = ends.where("a = b").select(F.col("a").alias("node")).distinct()
    edges = ends.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        edges = _small_star(_large_star(edges).distinct().checkpoint()).distinct().checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    known = edges.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))
    return known.unionByName(loops.join(known, "node", "left_anti").withColumn("component", F.col("node")))
