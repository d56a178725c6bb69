"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest node among itself and its neighbours ``b``.

    Stored, so that the joins on ``a`` read both sides plainly. Adaptive execution
    can then split the edges of a node that has very many.
    """
    return stored(edges.groupBy("a").agg(F.min("b").alias("least"))
                  .select("a", F.least("a", "least").alias("least")), "graph-nodes")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Nodes are of any type that Spark can order. Alternates two steps until nothing
    changes: every node links its larger neighbours, then its smaller ones, to the
    smallest node that it knows. The number of edges never grows, long chains take
    a number of steps that grows with the logarithm of their length, and no group of
    edges is gathered in a task. Edges from a node to itself and those with a null
    end are ignored; without edges there are no rows.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "graph")
    before = None
    while True:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        larger = stored(turned.join(_nearest(edges.unionByName(turned)), "a")
                        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "graph")
        smaller = larger.join(_nearest(larger), "a")
        edges = stored(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(smaller.select("a", F.col("least").alias("b")))
                       .where("a != b").distinct(), "graph")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every edge now leads from a node to its component's smallest node.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
