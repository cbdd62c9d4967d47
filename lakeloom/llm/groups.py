"""Groups of linked items: connected components, and all-pairs work inside groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.session import fresh_dir, shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so later steps restart from there when executors are lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: like ``cut``, but compressed, and later steps read only the columns they use."""
    path = fresh_dir(df.sparkSession, "stored")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable item for every item that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; the result has ``item`` and
    ``component``. Every round points each item's neighbours at the smallest
    neighbour, first the larger ones and then the smaller ones, until only stars
    are left. A very common item is aggregated before it is shuffled.
    """
    links = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        links = cut(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        )
        ends = links.select(F.col("a").alias("item"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("item"), F.lit(0).alias("up")))
        chained = ends.groupBy("item").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups = 1 and least = 0")
        if not chained.count():  # every item has one link up, or only links down: stars
            return links.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())


def with_pair_tasks(df: DataFrame, group: Column, size: Column, item: Column, block: int, bins: int) -> DataFrame:
    """Deal out rows so that every two rows of a group meet in exactly one task.

    Groups of up to ``block`` rows stay whole and share tasks (``bins`` of them).
    Larger groups are cut into blocks and a task gets two blocks, or one to compare
    with itself: no task holds more than about ``2 * block`` rows of a large group,
    however large it is. Adds ``task`` (group by it), ``left`` and ``right`` (the
    task's two blocks, equal if it is one) and ``own`` (the row's block).
    """
    parts = F.ceil(size / F.lit(float(block))).cast("int")
    own = F.pmod(F.xxhash64(item, F.lit(17)), parts).cast("int")
    dealt = df.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    left, right = F.least("own", "other"), F.greatest("own", "other")
    task = F.when(parts == 1, F.pmod(F.xxhash64(group), F.lit(bins))).otherwise(F.xxhash64(group, left, right))
    return dealt.withColumns({"task": task, "left": left, "right": right}).drop("other")


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items with links ``a[i]-b[i]``, the smallest item that each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        keep = label[a] != label[b]
        a, b = a[keep], b[keep]
    return label
