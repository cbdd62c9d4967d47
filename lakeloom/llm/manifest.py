"""Merkle manifest of a table: one hash that names all rows, and a proof for each row.

Leaves are digests of rows. Each branch (for instance a language) has its own tree over
its leaves in order, and the branches' roots are the leaves of the top tree. A parent is
the hash of its children's digests one after another.

While a tree is built, every parent keeps copies of its hash state, one from before each
child. To fold a changed child into the root, its parent goes on from the state kept for
that child, with the new digest and the siblings to the right: what lies to the left
isn't hashed again.

No task holds a whole branch. Leaves are numbered in order and cut into blocks that are
full subtrees; the blocks' roots are leaves of the next layer, cut in the same way, until
one node is left. Proofs go down the same way: each block gets the states and siblings
above it once, for all its leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.groups import cut

#: Children of a parent, and layers of parents in one block.
FAN_OUT, HEIGHT = 2, 12


def row_digest(values: list[Column]) -> Column:
    """Hash of a row: each value as its UTF-8 length, ``:`` and the value, or ``-`` where it is missing."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """A subtree: its layers of digests, and per child the state of its parent's hash from before that child."""

    def __init__(self, digests: list[bytes], fan_out: int, height: int | None):
        """Up to one node, or with ``height`` exactly that many layers up, a node without siblings being hashed alone."""
        self.fan_out, self.layers, self.states = fan_out, [digests], []
        while len(self.states) < height if height is not None else len(self.layers[-1]) > 1:
            states, parents = [], []
            for at in range(0, len(self.layers[-1]), fan_out):
                parent = sha256()
                for child in self.layers[-1][at : at + fan_out]:
                    states.append(parent.copy())
                    parent.update(child)
                parents.append(parent.hexdigest().encode())
            self.states.append(states)
            self.layers.append(parents)

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """Digests to the left and to the right of leaf ``i`` and of each node above it."""
        out = []
        for layer in self.layers[:-1]:
            first = i - i % self.fan_out
            out.append((b"".join(layer[first:i]), b"".join(layer[i + 1 : first + self.fan_out])))
            i //= self.fan_out
        return out

    def steps(self, i: int) -> list[tuple]:
        """For leaf ``i`` and each node above it: the state to go on from, and the digests to its right."""
        return [(states[place], right) for states, place, (_, right) in zip(self.states, self._places(i), self.siblings(i))]

    def _places(self, i: int):
        while True:
            yield i
            i //= self.fan_out


def fold(digest: bytes, steps: list[tuple]) -> bytes:
    """The root that ``digest`` leads to."""
    for state, right in steps:
        parent = state.copy()
        parent.update(digest)
        parent.update(right)
        digest = parent.hexdigest().encode()
    return digest


def numbered(df: DataFrame, by: str | None, order: list[str]) -> DataFrame:
    """``df`` with ``place``: 0, 1, ... in ``order`` within each value of ``by``. Only a row per partition and value is ever in one place."""
    keys = [by, *order] if by else order
    ranged = cut(df.repartitionByRange(*keys).sortWithinPartitions(*keys))
    ranged = ranged.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()})
    group = F.col(by) if by else F.lit(0)
    runs = ranged.groupBy("__part", group.alias("__by")).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    earlier = Window.partitionBy("__by").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).withColumnRenamed("__part", "__run")
    joined = ranged.join(runs, (F.col("__part") == F.col("__run")) & group.eqNullSafe(F.col("__by")))
    return joined.select(*df.columns, (F.col("__row") - F.col("__first") + F.col("__before")).alias("place"))


def _blocks(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    """Nodes (tree, place, digest, ...) with their block, and whether it is the only one of its tree."""
    size = fan_out**height
    one = nodes.groupBy("tree").agg((F.max("place") < size).alias("alone"))
    return nodes.join(one, "tree").withColumn("block", F.expr(f"place div {size}"))


def _roots(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    def root(block: pd.DataFrame) -> pd.DataFrame:
        digests = [d.encode() for d in block.sort_values("place")["digest"]]
        top = Block(digests, fan_out, None if block["alone"].iloc[0] else height).layers[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "digest": top.decode()})

    return nodes.select("tree", "block", "place", "digest", "alone").groupBy("tree", "block").applyInPandas(root, "tree long, place long, digest string")


def _above(path) -> tuple[list[tuple[bytes, bytes]], list[tuple]]:
    """Siblings above a block, and the steps to fold through: the states to the left are rebuilt once for the block."""
    pairs = [(s["left"].encode(), s["right"].encode()) for s in path]
    return pairs, [(sha256(left), right) for left, right in pairs]


PATH = "array<struct<left: string, right: string>>"


def _paths(nodes: DataFrame, fan_out: int, height: int) -> tuple[DataFrame, DataFrame]:
    """Roots of all trees (tree, digest), and for every node its ``path``: the siblings left and right of it and of each node above it."""
    blocks = cut(_blocks(nodes, fan_out, height))
    roots = cut(_roots(blocks, fan_out, height))
    if blocks.where(~F.col("alone")).isEmpty():
        upper, tops = roots.select("tree", F.col("place").alias("block"), F.array().cast(PATH).alias("above")), roots.select("tree", "digest")
    else:
        tops, upper = _paths(roots, fan_out, height)
        upper = upper.select("tree", F.col("place").alias("block"), F.col("path").alias("above"))

    def down(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree = Block([d.encode() for d in block["digest"]], fan_out, None if block["alone"].iloc[0] else height)
        above = _above(upper["above"].iloc[0])[0]
        paths = [[{"left": x.decode(), "right": y.decode()} for x, y in tree.siblings(i) + above] for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "path": paths})

    return tops, blocks.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInPandas(down, f"tree long, place long, path {PATH}")


def manifest(leaves: DataFrame, fan_out: int = FAN_OUT, height: int = HEIGHT) -> DataFrame:
    """One row per leaf: doc_id, leaf, subroot, root, proof and folded_root.

    ``leaves`` has doc_id, ``branch``, ``leaf`` (the row's digest) and ``claimed`` (the digest of
    the row as somebody holds it now). Leaves are ordered by doc_id in each branch, branches
    by name, missing values first; rows with equal ids are ordered by their digests. ``proof`` has the siblings' digests from the leaf up to
    the root. ``folded_root`` is what ``claimed`` leads to: the ``root`` if nothing was changed.
    """
    rows = leaves.select("doc_id", "branch", "leaf", "claimed")
    ordered = numbered(cut(rows), "branch", ["doc_id", "leaf", "claimed"])
    branches = cut(numbered(rows.select("branch").distinct(), None, ["branch"]).withColumnRenamed("place", "tree"))
    named = branches.withColumnRenamed("branch", "__branch")
    nodes = ordered.join(named, F.col("branch").eqNullSafe(F.col("__branch"))).select("tree", "place", F.col("leaf").alias("digest"), "doc_id", "claimed")
    blocks = cut(_blocks(nodes, fan_out, height))
    roots = cut(_roots(blocks, fan_out, height))
    subroots, inner = _paths(roots, fan_out, height)
    tops, outer = _paths(cut(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest")), fan_out, height)
    outer = outer.select(F.col("place").alias("tree"), F.col("path").alias("outer"))
    root = tops.first()  # one row, or none
    upper = inner.join(outer, "tree").join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "outer").alias("above"), "subroot", F.lit(root and root["digest"]).alias("root"))

    def prove(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        tree = Block([d.encode() for d in block["digest"]], fan_out, None if block["alone"].iloc[0] else height)
        above, steps = _above(upper["above"].iloc[0])
        rest = b"".join(x + y for x, y in above)
        proofs = [b"".join(x + y for x, y in tree.siblings(i)) + rest for i in range(len(block))]
        folded = [fold(c.encode(), tree.steps(i) + steps) for i, c in enumerate(block["claimed"])]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": upper["subroot"].iloc[0], "root": upper["root"].iloc[0],
            "proof": [p.decode() for p in proofs], "folded_root": [f.decode() for f in folded]})

    return blocks.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInPandas(
        prove, "doc_id long, leaf string, subroot string, root string, proof string, folded_root string")
