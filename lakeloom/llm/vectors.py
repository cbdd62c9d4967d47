"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random Gaussian directions and each projection is
cut into steps of fixed width (p-stable hashing). A bucket is a run of such steps; every
table has its own directions. Vectors that share a bucket in any table are compared
exactly, by cosine in double precision.

Equal vectors are compared once and counted as often as they occur. The number of steps
in a bucket follows from the number of vectors, so that chance meetings stay rare at any
size, and the number of tables follows from the wanted recall at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.groups import components, cut, forest, with_pair_tasks
from lakeloom.llm.words import mix

#: Width of a projection step, vectors in one block of a large bucket.
WIDTH, BLOCK = 2.0, 2048


def finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def same_step(distance: float, width: float = WIDTH) -> float:
    """Probability that two vectors at this distance fall into the same step of one projection."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Steps per bucket (about one chance partner for unrelated vectors), and tables."""
    steps = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(same_step(math.sqrt(2)))))
    hit = same_step(math.sqrt(2 - 2 * cosine)) ** steps
    return steps, math.ceil(math.log(1 - recall) / math.log(1 - hit))


class Hashes:
    """The random directions of all tables, the same on every machine."""

    def __init__(self, steps: int, tables: int, seed: int = 5):
        self.steps, self.tables, self.seed = steps, tables, seed
        self.made: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """A bucket code for each vector and table."""
        size = unit.shape[1]
        if size not in self.made:
            rng = np.random.default_rng([self.seed, size])
            self.made[size] = rng.normal(size=(size, self.steps * self.tables)), rng.uniform(0, WIDTH, self.steps * self.tables)
        directions, offsets = self.made[size]
        steps = np.floor((unit @ directions + offsets) / WIDTH).astype(np.int64).astype(np.uint64).reshape(len(unit), self.tables, self.steps)
        code = np.broadcast_to(np.arange(self.tables, dtype=np.uint64) + np.uint64(size * 4096), steps.shape[:2])
        for k in range(self.steps):
            code = mix(code * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
        return code.astype(np.int64)


def normalised(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(1, keepdims=True)  # keeps squares of very large and very small components in range
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def near_duplicates(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.998) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Null and zero vectors and those with missing or non-finite components link with
    nothing. Vectors of different lengths never link. Rows that share a vec_id count as
    separate vectors with one name.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = finite(F.col("v")) & F.exists("v", lambda x: x != 0)
    distinct = cut(rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies")))
    n = distinct.count()
    hashes = Hashes(*plan_tables(n, cosine, recall))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, own in batch.groupby(batch["v"].map(len)):
                codes = hashes.buckets(normalised(own["v"]))
                yield pd.DataFrame({"item": np.repeat(own["item"].to_numpy(), hashes.tables), "number": np.tile(np.arange(hashes.tables, dtype=np.int32), len(own)), "bucket": codes.ravel()})

    placed = distinct.mapInPandas(place, "item long, number int, bucket long")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = placed.join(shared, "bucket").join(distinct, "item")
    dealt = with_pair_tasks(members, F.col("bucket"), F.col("size"), F.col("item"), BLOCK, n // 256 + 1)

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, g in task.groupby(["bucket", "left", "right"]):
            g = g.sort_values("own")
            unit, items, copies, number = normalised(g["v"]), g["item"].to_numpy(), g["copies"].to_numpy(), int(g["number"].iloc[0])
            split = int((g["own"] == g["left"]).sum()) if g["left"].iloc[0] != g["right"].iloc[0] else 0
            a, b = np.nonzero(unit[:split] @ unit[split:].T >= cosine) if split else np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
            b = b + split
            if not len(a):
                continue
            codes = hashes.buckets(unit)[:, :number]
            new = np.ones(len(a), bool)  # a pair counts in the first table where it meets
            for k in range(number):
                new &= codes[a, k] != codes[b, k]
            a, b = a[new], b[new]
            links = np.bincount(a, copies[b], len(g)) + np.bincount(b, copies[a], len(g))
            order = np.argsort(items, kind="stable")
            rank = np.argsort(order, kind="stable")
            least = items[order][forest(len(g), rank[a], rank[b])[rank]]
            hit = links > 0
            out.append(pd.DataFrame({"item": items[hit], "links": links[hit].astype(np.int64), "least": least[hit]}))
        return pd.concat(out) if out else pd.DataFrame({"item": [], "links": [], "least": []}).astype("int64")

    found = cut(dealt.select("task", "bucket", "number", "left", "right", "own", "item", "v", "copies").groupBy("task").applyInPandas(compare, "item long, links long, least long"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("item").alias("a"), F.col("least").alias("b")))
    known = distinct.join(links, "item", "left").join(joined, "item", "left").select(
        F.col("v").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, F.col("v") == F.col("known"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
