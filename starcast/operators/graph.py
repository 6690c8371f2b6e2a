"""Components and cores of graphs that are too large for one machine.

Graphs are tables of edges (a, b) without a direction; repeats and loops don't
count.  Every round is written to the shared folder before the next one reads
it, and then replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.session import discard, materialize


def both_ways(edges: DataFrame) -> DataFrame:
    """Each edge once in either direction."""
    edges = edges.where("a <> b")
    return edges.select("a", "b").union(edges.select("b", "a")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root): for each node, the least id in its component.

    Every round a node takes the least root among its neighbours and then its
    root's root, which halves long chains.  No edges give no rows.
    """
    both = materialize(both_ways(edges), "graph-edges")
    roots = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                        .select("id", F.least("id", "near").alias("root")), "graph-roots")
    while True:
        near = (both.join(roots.select(F.col("id").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near")))
        hooked = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        last, roots = roots, materialize(hooked.join(above, "root")
                            .select("id", "old", F.least("root", "above").alias("root")), "graph-roots")
        discard(last)
        if roots.where("old <> root").isEmpty():
            discard(both)
            return roots.select("id", "root")


def core(edges: DataFrame, least_links: int) -> DataFrame:
    """The edges, both ways, of the largest set of nodes with `least_links` or more links within the set.

    Nodes with fewer links are taken off until none is left.  A chain of nodes
    that leads nowhere loses one node a round.
    """
    left = materialize(both_ways(edges), "core-edges")
    while True:
        weak = left.groupBy("a").agg(F.count("*").alias("links")).where(F.col("links") < least_links).select("a")
        if weak.isEmpty():
            return left
        last, left = left, materialize(
            left.join(weak, "a", "left_anti").join(weak.withColumnRenamed("a", "b"), "b", "left_anti").select("a", "b"),
            "core-edges")
        discard(last)
