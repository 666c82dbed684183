"""Connected components of a graph whose edges fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchboard.plans.ordered import discard, materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): nodes share a root exactly when a path joins them.

    Each pass maps every node to the first of its neighbourhood and contracts the graph
    to those nodes. Nodes are ordered by id in the first pass, which finishes stars
    around their smallest id, and by a new hash in every later one, which shrinks any
    other shape by a constant factor. Every pass is a few joins and grouped minima, and
    its tables are written to the shared folder, and deleted once the next ones are written. An
    empty graph gives an empty table.
    """
    graph = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    both = graph.select(F.col("a").alias("node")).union(graph.select(F.col("b").alias("node")))
    roots = materialize(both.distinct().withColumn("root", F.col("node")), "roots")
    turn = 0
    while not graph.isEmpty():
        rank = (lambda c: F.col(c)) if turn == 0 else (lambda c, turn=turn: F.xxhash64(F.col(c), F.lit(turn)))
        first = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
        near = graph.select(F.col("a").alias("node"), first.alias("to")).union(
            graph.select(F.col("b").alias("node"), first.alias("to"))
        )
        moves = materialize(
            near.groupBy("node").agg(F.min(F.struct(rank("to").alias("rank"), "to")).alias("m")).select("node", "m.to"),
            "moves",
        )
        contracted = materialize(
            graph.join(moves.toDF("a", "to_a"), "a")
            .join(moves.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "edges",
        )
        moved = materialize(
            roots.join(moves.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root")),
            "roots",
        )
        discard(graph, moves, roots)
        graph, roots = contracted, moved
        turn += 1
    discard(graph)
    return roots
