"""Exact top-k search by inner product with pivot tables.

A pivot table holds the distance of every vector to a few dozen pivots. By the triangle
inequality ``|d(x, p) - d(q, p)|`` never exceeds ``d(x, q)``; the largest of these over
all pivots bounds a candidate's distance from below and so its inner product with the
query from above. Candidates are evaluated from the best bound down, and the search ends
exactly when no remaining bound reaches the k-th best score.

Queries and candidates are dealt out in blocks; each pair of blocks is one task, which
returns k rows a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.groups import cut
from lakeloom.llm.vectors import finite

#: Pivots, rows they are chosen from, and rows in a block of candidates and of queries.
PIVOTS, PIVOT_SAMPLE, CANDIDATES, QUERIES = 32, 2000, 8192, 1024


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows far apart from each other, one after the other."""
    if not len(sample):
        return sample
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


class PivotTable:
    """Vectors of whole numbers with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots.astype(float)
        self.squares = (vectors.astype(float) ** 2).sum(1)
        self.distances = self._to_pivots(vectors.astype(float))

    def _to_pivots(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in self.pivots])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the k best (ties to the smaller id), and how many candidates were evaluated."""
        at = self._to_pivots(query.astype(float)[None])
        apart = np.abs(self.distances - at).max(0)
        square = float((query.astype(float) ** 2).sum())
        bounds = (self.squares + square - apart**2) / 2
        bounds += 1e-9 * (self.squares + square) + 1e-6  # rounding
        order = np.argsort(-bounds, kind="stable")
        ids, scores, done = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while done < len(order) and (len(scores) < k or bounds[order[done]] >= scores[-1]):
            part = order[done : done + 256]
            done += len(part)
            part = part[self.ids[part] != query_id]
            ids, scores = np.concatenate([ids, self.ids[part]]), np.concatenate([scores, self.vectors[part] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores, done


def top_k(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``; the score is their inner product. Queries are
    the rows whose vec_id is divisible by ``every``. Vectors that are null or hold missing
    or non-finite components take no part, and vectors of different lengths don't meet.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    rows = cut(embeddings.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", vector.alias("v"), F.size("embedding").alias("length")))
    asked = rows.where(F.col("vec_id") % every == 0).dropDuplicates()
    n, m = rows.count(), asked.count()
    blocks, parts = n // CANDIDATES + 1, m // QUERIES + 1
    sample = rows.orderBy(F.xxhash64("vec_id", "v")).limit(PIVOT_SAMPLE).collect()  # a bounded sample; any pivots give exact results
    pivots = {size: choose_pivots(np.array([r["v"] for r in sample if r["length"] == size], np.int64)) for size in {r["length"] for r in sample}}

    def dealt(df: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        return df.withColumn(names[0], F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(own)).cast("int")).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["block", "part", "length"]
    candidates = dealt(rows, blocks, parts, ("block", "part")).groupBy(*keys)
    queries = dealt(asked, parts, blocks, ("part", "block")).groupBy(*keys)

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            vectors = np.stack(candidates["v"].to_numpy()).astype(np.int64)
            found = pivots.get(vectors.shape[1], vectors[:1])
            table = PivotTable(candidates["vec_id"].to_numpy(), vectors, found)
            for query_id, q in zip(queries["vec_id"], queries["v"]):
                ids, scores, _ = table.search(query_id, np.asarray(q, np.int64), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    best = candidates.cogroup(queries).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
