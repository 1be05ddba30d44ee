"""Connected components of a large undirected graph given as an edge list.

The large-star / small-star alternation (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in a logarithmic
number of rounds whatever the diameter, and every round is a handful of
aggregations and joins keyed by node -- nothing collects a neighbourhood
into one task.  High-degree nodes (an email shared by many accounts) only
feed ``min`` aggregations, which combine before the shuffle.

Nodes are strings; a component is labelled by its smallest node (byte
order).  Each round's edges are written to the shared folder, so the lineage
stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsesync.runtime import new_output_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to that node's smallest
    neighbour (or itself)."""
    sym = _both_ways(edges)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(mins, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _written(edges: DataFrame) -> DataFrame:
    """The edges as a table in the shared folder: one job per round, and a
    lost executor recomputes nothing."""
    path = new_output_dir(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _digest(edges: DataFrame) -> tuple:
    """Size and two hashes of a set of edges: different sets differ in them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node on some edge (``u``/``v`` columns,
    self-loops allowed): ``label`` is the smallest node of its component.

    Rounds go on until one changes nothing."""
    nodes = _both_ways(edges.select("u", "v")).select(F.col("u").alias("node")).distinct()
    current = _written(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    before, now = None, _digest(current)
    while now != before:
        current = _written(small_star(large_star(current)))
        before, now = now, _digest(current)
    # after convergence every component is a star around its smallest node
    parent = current.groupBy("u").agg(F.min("v").alias("_m"))
    labelled = nodes.join(parent, nodes["node"] == parent["u"], "left")
    return labelled.select("node", F.coalesce("_m", "node").alias("label"))
