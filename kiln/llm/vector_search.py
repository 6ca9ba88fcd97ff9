"""Nearest neighbours through low-dimensional random projections and a kd-tree.

Gaussian projections are stable: the squared projected distance of two vectors, divided by their squared true
distance, follows a chi-square distribution. Vectors are therefore visited in the order of their projected distance and
verified by the true one, until the test says that a closer vector would have come by now.

Vectors and queries are cut into blocks that meet pairwise, so memory is bounded by the block sizes.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

PROJECTED = 8  # dimensions; even, so the chi-square distribution has a closed form
CONFIDENCE = 0.98
LEAF = 64
BLOCK_ROWS, QUERY_ROWS = 10_000, 4_000


def chi_square(x: float, dims: int = PROJECTED) -> float:
    """Probability that a chi-square variable with an even number of dimensions is at most ``x``."""
    half = x / 2
    return 1 - exp(-half) * sum(half**i / factorial(i) for i in range(dims // 2)) if half < 700 else 1.0


class ProjectedTree:
    """Projected vectors in the leaves of a kd-tree, each with its bounding box."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, seed: int = 5):
        self.vectors, self.ids = vectors, ids
        self.matrix = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTED))
        points = vectors @ self.matrix
        self.leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            order = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
            todo += [order[: len(rows) // 2], order[len(rows) // 2 :]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def nearest(self, query: np.ndarray, own: int, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors but the query's own, ties to smaller ids."""
        point = query @ self.matrix
        bounds = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        order = np.argsort(bounds, kind="stable")
        ids, far, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(order):
            if len(far) == k:
                bound, worst = bounds[order[at]], far[-1] ** 2
                if bound > 0 and (worst == 0 or chi_square(bound / worst) >= confidence):
                    break
            rows = np.concatenate([self.leaves[i] for i in order[at : at + step]])
            rows = rows[self.ids[rows] != own]
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            ids, far = np.concatenate([ids, self.ids[rows]]), np.concatenate([far, distance])
            best = np.lexsort((ids, far))[:k]
            ids, far, at = ids[best], far[best], at + step
        return ids, far


def usable(vector: str) -> F.Column:
    """Whether a vector is not null, not zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Each true neighbour is found with a probability of about ``confidence``. A query's own row, found by its id, is left
    out. Vectors that are null, zero or not finite take no part; vectors of different lengths are never compared.
    """
    pick = lambda df: df.filter(usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.size(vector_col).alias("dims"))
    data, asked = pick(vectors), pick(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    block = lambda n, other: (F.pmod(F.xxhash64("id"), F.lit(n)), F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
    own, every = block(blocks, query_blocks)
    data = data.select("id", "v", "dims", own.cast("int").alias("block"), every.alias("query_block"))
    own, every = block(query_blocks, blocks)
    asked = asked.select("id", "v", "dims", own.cast("int").alias("query_block"), every.alias("block"))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = ProjectedTree(np.stack(rows["v"]), rows["id"].to_numpy())
        found = [tree.nearest(v, i, k, confidence) for i, v in zip(wanted["id"], wanted["v"])]
        return pd.DataFrame({"query_id": np.repeat(wanted["id"].to_numpy(), [len(f[0]) for f in found]),
                             "vec_id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    keys = ["dims", "block", "query_block"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors for every hundredth row of the embeddings table."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
