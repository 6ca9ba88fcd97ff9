"""Connected components of a graph given as an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.shared import settled


def _inlined(edges: DataFrame, names: str, *rows: tuple) -> DataFrame:
    """Several rows for each edge, with the values given for each."""
    return edges.select(F.inline(F.array(*[F.struct(*[value.alias(name) for name, value in zip(names.split(), row)]) for row in rows])))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges, each from its larger node ``a`` to its smaller node ``b``."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node has several smaller neighbours, or has both a smaller and a larger one."""
    nodes = _inlined(edges, "node up down", (F.col("a"), F.lit(1), F.lit(0)), (F.col("b"), F.lit(0), F.lit(1)))
    sums = nodes.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not sums.filter("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``a, b`` with the smallest id of its component: ``id, label``.

    Alternates two steps that link the neighbours of each node to the smallest node around it: first the larger
    neighbours, then the smaller ones and the node itself. Rounds end when every node is linked to its label alone, after about
    the logarithm of the longest chain. Each round is written, so a lost executor never costs earlier rounds.
    """
    now = settled(_downward(edges), "edges")
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    while _unfinished(now):
        # The minima are written first, so both join sides are plain shuffles and a node with very many neighbours is split.
        minima = settled(_inlined(now, "b least", (a, b), (b, a)).groupBy("b").agg(F.min("least").alias("least")), "star-minima")
        large = now.join(minima, "b").select("a", F.least("b", "least").alias("b")).distinct()
        small = large.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        now = settled(_downward(_inlined(small, "a b", (a, least), (b, least))), "edges")
    return now.select(F.col("a").alias("id"), F.col("b").alias("label")).union(now.select("b", "b").distinct())
