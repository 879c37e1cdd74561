"""Connected components of graphs of any size and shape.

Alternates two steps on the edge table until it no longer changes.  The large
step links each vertex's larger neighbours to the smallest vertex around it, the
small step its smaller ones.  Both keep components together and shrink paths by
a constant factor, so the rounds grow with the logarithm of the longest path.
In the end every vertex is linked to the smallest one of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import work_root


def _relinked(edges: DataFrame) -> DataFrame:
    """One round; edges: hi, lo with lo < hi."""
    around = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = around.join(smallest, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    large = large.distinct()
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    return large.join(lowest, "hi").select(
        F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
        F.col("m").alias("lo")).distinct()


def smallest_members(edges: DataFrame) -> DataFrame:
    """(v, component) for each vertex with an edge (src, dst) that is not itself its component's smallest.

    Edges with a null end and loops count for nothing.
    """
    work_root(edges.sparkSession)
    edges = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state:
            return edges.select(F.col("hi").alias("v"), F.col("lo").alias("component"))
        state, edges = now, _relinked(edges).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component): component is the smallest vertex id in v's component.

    ``vertices`` has column ``v``; ``edges`` has ``src``, ``dst`` (undirected).
    """
    return vertices.select("v").distinct().join(smallest_members(edges), "v", "left").select(
        "v", F.coalesce("component", "v").alias("component"))
