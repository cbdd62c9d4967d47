"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to repeat or thin out its
documents that meet the target, entropy balancing takes the one closest to taking
every document once: the rate of a document is ``exp(tilt * size)``, never above the
allowed number of repeats. The tilt solves a convex dual problem, one per source, by
Newton's method. The sums that each step needs depend only on how many documents have
each size, so Spark counts sizes once for all steps and each source's steps run in a
task of their own: a source with ``w`` words has at most ``sqrt(2 w)`` different sizes.

Rates are then rounded into whole copies, from the longest documents down, each size
making up for the words that the longer ones left over or under. Which documents of a
size get one copy more is settled by a hash of their id, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.groups import cut

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which the documents of one source and size are cut, so a common size is no single task.
PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Target words of every source: ``source``, ``place``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and divide
    ``share`` times all words. No target exceeds ``repeats`` times its source's size;
    what is over goes to the others by weight until none is above. There is one row
    per source, counted before it is ordered.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = cut(totals.withColumn("place", place).withColumn("weight", weight))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap, level = repeats * F.col("source_size"), 0.0
    while True:
        full = F.col("weight") * level >= cap
        taken, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (taken or 0.0)) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.select("source", "place", "source_size", F.least(F.col("weight") * level, cap).alias("target"))


def tilt(sizes: np.ndarray, counts: np.ndarray, target: float, repeats: float) -> np.ndarray:
    """Rates by size that meet ``target`` words: Newton steps on the dual, kept inside a shrinking bracket."""
    x = sizes / max(sizes.max(initial=1), 1)
    words = counts * sizes
    if target <= 0 or not words.sum():
        return np.zeros(len(sizes))
    low, high, t = -1e6, 1e6, 0.0
    for _ in range(200):
        rates = np.minimum(np.exp(np.minimum(t * x, 50.0)), repeats)
        miss = words @ rates - target
        if abs(miss) <= 1e-9 * target:
            break
        low, high = (low, t) if miss > 0 else (t, high)
        slope = (words * x * rates) @ (rates < repeats)
        step = t - miss / slope if slope > 0 else np.inf
        t = step if low < step < high else (low + high) / 2
    return rates


def round_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, repeats: int) -> np.ndarray:
    """Whole copies for all documents of each size together, longest first, carrying the missing words on."""
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i]:
            owed += counts[i] * rates[i] * sizes[i]
            copies[i] = min(max(int(np.floor(owed / sizes[i] + 0.5)), 0), repeats * int(counts[i]))
            owed -= float(copies[i]) * sizes[i]
    return copies


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", repeats: int = 2, **weighting) -> DataFrame:
    """Copies to take of each document: doc_id, size, source, source_size, target, copies, key.

    ``size`` is the number of words. Documents without words get no copies. Rows that
    repeat an id are rows of their own. ``key`` is the hash of id and text that settled
    the choice: equal rows share it, and each row of the result stands for one of them.
    """
    sizes = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(doc_id, text).alias("key"),
    )
    targets = source_targets(sizes, repeats=repeats, **weighting)
    keyed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn("part", F.pmod("key", F.lit(PARTS)))
    parts = keyed.groupBy("place", "target", "size", "part").agg(F.count("*").alias("n"))
    histogram = parts.groupBy("place", "target", "size").agg(F.sum("n").alias("n"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        s, n = rows["size"].to_numpy(float), rows["n"].to_numpy(float)
        rates = tilt(s, n, float(rows["target"].iloc[0]), repeats)
        return pd.DataFrame({"place": rows["place"], "size": rows["size"], "total": rows["n"], "given": round_copies(s, n, rates, repeats)})

    given = histogram.groupBy("place").applyInPandas(solve, "place int, size long, total long, given long")
    upto = F.sum("n").over(Window.partitionBy("place", "size").orderBy("part"))
    quota = parts.join(given, ["place", "size"]).withColumn("upto", upto).select(
        "place", "size", "part", "n",
        (F.expr("given * upto div total") - F.expr("given * (upto - n) div total")).alias("quota"),
    )
    order = F.row_number().over(Window.partitionBy("place", "size", "part").orderBy("key", "doc_id"))
    copies = F.expr("quota div n") + F.when(F.col("order") <= F.expr("quota % n"), 1).otherwise(0)
    return keyed.join(quota, ["place", "size", "part"]).withColumn("order", order).select(
        "doc_id", "size", "source", "source_size", "target", copies.cast("int").alias("copies"), "key")
