"""Connected components of a large graph by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, both long, not NULL).

    Nodes of one component share the value of ``component``, which is one of them.  In each
    round every node joins whichever of itself and its neighbours has the smallest hash,
    with another hash each round, and the joined nodes become one.  A constant share of the
    nodes goes in each round, whatever the shape of the graph, so the rounds grow with the
    logarithm of its size.  Neighbours are only ever aggregated, never gathered in a list.
    Loops and repeated edges do no harm.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = both.where("a <> b").distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    turn = 0
    while not rest.isEmpty():
        turn += 1

        def rank(node: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), node).alias("hash"), F.col(node).alias("node"))

        best = rest.groupBy("a").agg(F.min(rank("b")).alias("near"))
        step = best.select("a", F.least("near", rank("a"))["node"].alias("to")).checkpoint()
        labels = labels.join(step, F.col("component") == F.col("a"), "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        moved = rest.join(step, "a").select(F.col("to").alias("from"), "b")
        moved = moved.join(step.select(F.col("a").alias("b"), F.col("to").alias("into")), "b").select(F.col("from").alias("a"), F.col("into").alias("b"))
        rest = moved.where("a <> b").distinct().checkpoint()
    return labels
