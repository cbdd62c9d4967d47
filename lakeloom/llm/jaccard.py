"""Jaccard join of documents on word n-grams by the chosen-path method.

Every document is the set of its five-word runs. Min-hashing embeds each set into
``TOKENS`` tokens, of which two sets share about as large a part as they share of their
runs. Starting from one root per run of the method, a node passes each of its sets on to
the child named by the token at a sampled place, so sets that share tokens stay together
and others part. Small nodes are compared by brute force. In a larger one every set
is compared with a central one. Sets linked with it need no links among themselves, as
in the groups of near copies that no token parts: if few others are left, only these are
compared with the rest, else the node is split again at two more places. Sets that share
too little to be linked get fewer with every level. The number of runs brings the chance
to miss a pair below ``miss``.

Sets that a node found alike form candidate groups. Within them all pairs are compared
exactly, on the whole texts, and counted without being written out. In a large group each
text is read once, for what sets it apart from one set of the group: two sets differ in
the runs that are in one of their two differences only. Equal sets are handled once and
counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.groups import components, cut, forest, stored, with_pair_tasks
from lakeloom.llm.words import Words, grams, mix, slices, to_bytes

#: Words in a run, tokens of a set, children of a large node per set, levels of splitting, and the size of a small node.
SHINGLE, TOKENS, BRANCHES, LEVELS, SMALL = 5, 96, 2, 6, 1024
#: Sets in one block of a candidate group.
BLOCK = 1024
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct five-word runs of each text; a shorter text is one run, an empty one has none."""
    for a, b in slices(texts):
        words = Words(texts[a:b])
        codes = words.codes()
        runs = grams(codes, SHINGLE)
        for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(runs[lo : hi - SHINGLE + 1]) if hi - lo >= SHINGLE else grams(codes[lo:hi], max(hi - lo, 1))


def tokens(shingle_set: np.ndarray) -> np.ndarray:
    """The set's min-hash tokens; the set may be of any size."""
    best = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingle_set), 4096):
        best = np.minimum(best, (shingle_set[None, start : start + 4096] * _SEEDS[:, None]).min(1))
    return mix(best).astype(np.uint32)


def bounds(least: float) -> tuple[float, float]:
    """Token shares from which a row is linked with another, and from which it needs no comparisons of its own.

    Jaccard distance obeys the triangle inequality: what is near a row that is very
    close to a second one is near the second one too. Links therefore reach further
    than ``least``, and large groups of near copies take few comparisons.
    """
    return 1.5 * least - 0.5, 1 - (1 - least) / 2


def alike(sketches: np.ndarray, least: float, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all pairs of rows sharing at least ``least`` of their tokens, if one is among the ``first`` rows."""
    a, b, open_rows = [], [], np.ones(len(sketches), bool)
    link, settled = bounds(least)
    for i in range(first):
        if open_rows[i]:
            open_rows[i] = False
            rest = np.flatnonzero(open_rows)
            share = (sketches[rest] == sketches[i]).mean(1)
            near = rest[share >= link]
            a.append(np.full(len(near), i))
            b.append(near)
            open_rows[rest[share >= settled]] = False
    return np.concatenate(a), np.concatenate(b)


def exact_links(sets: list[np.ndarray], split: int, threshold: float, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with Jaccard similarity of at least ``threshold``; with ``split``, only pairs across it.

    With ``sizes``, those of the sets, ``sets`` holds how each one differs from a set that
    all are compared with. Runs found in one of ``sets`` only never count and runs found in
    all of them always do, so only the others enter the product that counts common runs.
    """
    lengths = np.array([len(s) for s in sets])
    codes, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    common = np.full((len(lengths[left]), len(lengths[right])), float((counts == len(sets)).sum()), np.float32)
    some = np.flatnonzero((counts > 1) & (counts < len(sets)))
    place = np.full(len(codes), -1)
    place[some] = np.arange(len(some))
    at = place[column]
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    for start in range(0, len(some), 2048):
        lo, hi = np.searchsorted(at, [start, start + 2048])
        part = np.zeros((len(sets), min(2048, len(some) - start)), np.float32)
        part[row[lo:hi], at[lo:hi] - start] = 1
        common += part[left] @ part[right].T
    if sizes is None:
        sizes = lengths
    else:  # half of what both sets hold, less what only one of them holds
        rest = (sizes - lengths).astype(np.float32) / 2
        common += rest[left][:, None] + rest[right][None]
    union = sizes[left][:, None] + sizes[right][None] - common
    close = common >= threshold * union - 1e-3 * (common == np.round(threshold * union))
    a, b = np.nonzero(close if split else np.triu(close, 1))
    return a, b + split


def with_few_others(df: DataFrame, bins: int) -> DataFrame:
    """Deal out nodes so that every unlinked set meets all sets of its node.

    The sets ``linked`` with the node's central one don't have to meet each other: they
    are cut into blocks, and only the few others go to every block.
    """
    parts = F.ceil(F.col("size") / F.lit(4.0 * BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("item", F.lit(17)), parts).cast("int")
    dealt = df.withColumn("left", F.explode(F.when(F.col("linked"), F.array(own)).otherwise(F.sequence(F.lit(0), parts - 1))))
    task = F.when(parts == 1, F.pmod(F.xxhash64("node"), F.lit(bins))).otherwise(F.xxhash64("node", "left"))
    return dealt.withColumns({"task": task, "right": F.col("left")})


def near_documents(docs: DataFrame, similarity: float = 0.8, miss: float = 1e-4, text: str = "text") -> DataFrame:
    """One row per document: doc_id, key, class_id, n_links and kept.

    ``n_links`` counts the other documents with a similarity of at least ``similarity``,
    copies included; ``class_id`` is the smallest doc_id reachable by links. One row of
    each class is ``kept``. Texts without words link with nothing and are all kept.
    ``key`` is the xxhash64 of doc_id and text, to join by: equal rows share it, and each
    row of the result stands for one of them.
    """
    keyed = docs.select("doc_id", F.col(text).alias("text"), F.xxhash64("doc_id", text).alias("key"))

    runs = math.ceil(math.log(miss) / math.log(1 - similarity)) + 4

    def embed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in shingles([to_bytes(t) for t in batch["text"]]):
                t = tokens(s) if len(s) else None
                rows.append((None, None, None) if t is None else (int(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))).astype(np.int64)), t[:runs].tobytes(), t.astype(np.uint16).tobytes()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "item": pd.array([r[0] for r in rows], "Int64"), "roots": [r[1] for r in rows], "tokens": [r[2] for r in rows]})

    embedded = cut(keyed.mapInPandas(embed, "doc_id long, key long, item long, roots binary, tokens binary"))
    sets = cut(embedded.where("item is not null").groupBy("item").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.first("roots").alias("roots"), F.first("tokens").alias("tokens")))
    bins = sets.count() // 2048 + 1
    def tokens_of(batch: pd.DataFrame, column: str = "tokens") -> np.ndarray:
        """16 bits of each token, enough to compare sets and to split a node; only roots need all bits."""
        return np.frombuffer(b"".join(batch[column]), np.uint16).reshape(-1, TOKENS)

    def child(node: np.ndarray, place: np.ndarray, t: np.ndarray) -> np.ndarray:
        return mix(node * np.uint64(0x9E3779B97F4A7C15) + (place.astype(np.uint64) << np.uint64(32)) + t[np.arange(len(t)), place]).astype(np.int64)

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            t = np.frombuffer(b"".join(batch["roots"]), np.uint32).reshape(-1, runs)
            for run in range(runs):
                yield pd.DataFrame({"item": batch["item"], "node": child(np.zeros(len(t), np.uint64), np.full(len(t), run), t), "near": batch["item"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whether each set of a large node is linked with the node's chosen set, and settled by it; others keep their tokens."""
        link, settled = bounds(similarity - 0.15)
        for batch in batches:
            share = (tokens_of(batch) == tokens_of(batch, "chosen_tokens")).mean(1)
            yield batch[["item", "node", "chosen"]].assign(linked=share >= link, settled=share >= settled, tokens=batch["tokens"].where(share < settled, None))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Children of each set; ``near`` is the set that it is linked with already, or itself."""
        for batch in batches:
            t, node = tokens_of(batch), batch["node"].to_numpy().astype(np.uint64)
            near = np.where(batch["linked"], batch["chosen"], batch["item"])
            for k in range(BRANCHES):
                yield pd.DataFrame({"item": batch["item"], "node": child(node, (mix(node + np.uint64(k)) % np.uint64(TOKENS)).astype(int), t), "near": near})

    sketches = sets.select("item", "tokens")
    nodes, leaves, links = sets.mapInPandas(start, "item long, node long, near long"), [], []
    for level in range(LEVELS):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("near").alias("one"), F.max("near").alias("other"))
        apart = sizes.where("one <> other").drop("one", "other")  # elsewhere all sets are linked with the same one
        nodes = cut(nodes.drop("near").join(apart, "node"))
        last = level == LEVELS - 1
        small = nodes if last else nodes.where(F.col("size") <= SMALL)
        leaves.append(with_pair_tasks(small, F.col("node"), F.col("size"), F.col("item"), 4 * BLOCK, bins).withColumn("linked", F.lit(False)))
        large = nodes.where(F.col("size") > SMALL)
        if last or large.isEmpty():
            break
        large = stored(large.join(sketches, "item"))
        often = large.groupBy("item").agg(F.count("*").alias("often"))  # the middle of a group is in most of its nodes
        central = large.join(often, "item").groupBy("node").agg(F.max(F.struct("often", "item", "tokens")).alias("best"))
        chosen = central.select("node", F.col("best.item").alias("chosen"), F.col("best.tokens").alias("chosen_tokens"))
        compared = stored(large.join(chosen, "node").mapInPandas(compare, "item long, node long, chosen long, linked boolean, settled boolean, tokens binary"))
        links.append(compared.where("linked").select(F.col("item").alias("a"), F.col("chosen").alias("b")))
        left_over = compared.groupBy("node").agg(F.count_if(~F.col("linked")).alias("others"), F.count_if(~F.col("settled")).alias("size")).where("others > 0")
        rest = compared.where("not settled").join(left_over, "node")
        leaves.append(with_few_others(rest.where(F.col("others") <= SMALL), bins))
        nodes = rest.where(F.col("others") > SMALL).mapInPandas(split, "item long, node long, near long").groupBy("item", "node").agg(F.min("near").alias("near"))
    columns = ["task", "node", "left", "right", "linked", "item"]
    found = leaves[0].select(*columns)
    for more in leaves[1:]:
        found = found.unionByName(more.select(*columns))

    def connect(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["node", "left", "right", "linked", "item"], ignore_index=True)
        keys, items, t = task[["node", "left", "right"]].to_numpy(), task["item"].to_numpy(), tokens_of(task)
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
        size = np.diff(np.concatenate([first, [len(keys)]]))
        pairs = first[size == 2]  # most nodes, all at once
        pairs = pairs[(t[pairs] == t[pairs + 1]).mean(1) >= bounds(similarity - 0.15)[0]]
        a, b = [items[pairs + 1]], [items[pairs]]
        others = np.add.reduceat(~task["linked"].to_numpy(bool), first, dtype=int)
        for lo, n, k in zip(first[size > 2], size[size > 2], others[size > 2]):
            root = forest(n, *alike(t[lo : lo + n], similarity - 0.15, k))
            joined = np.flatnonzero(root != np.arange(n))
            a.append(items[lo + joined])
            b.append(items[lo + root[joined]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    edges = found.join(sketches, "item").groupBy("task").applyInPandas(connect, "a long, b long")
    for more in links:
        edges = edges.unionByName(more)
    candidates = components(edges)
    group_sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    members = cut(candidates.join(group_sizes, "component").join(sets.select("item", "key", "copies"), "item"))
    texts = keyed.select("key", "text").join(members.hint("shuffle_hash"), "key")
    columns = ["component", "size", "item", "copies"]

    def differences(part: pd.DataFrame) -> pd.DataFrame:
        """How the sets of one part of a large group differ from the group's first set, which every part is given."""
        part = part.drop_duplicates("item").sort_values("item", ignore_index=True)  # the first set names the group
        sets = list(shingles([to_bytes(t) for t in part["text"]]))
        changes = [np.setxor1d(s, sets[0], assume_unique=True).tobytes() for s in sets]
        return part[columns].assign(runs=[len(s) for s in sets], changes=changes)[part["own"] == part["part"]]

    def verify(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, g in task.drop_duplicates(["component", "left", "right", "item"]).groupby(["component", "left", "right"]):
            g = g.sort_values(["own", "item"])
            items, copies = g["item"].to_numpy(), g["copies"].to_numpy()
            split = int((g["own"] == g["left"]).sum()) if g["left"].iloc[0] != g["right"].iloc[0] else 0
            if "text" in g:
                a, b = exact_links(list(shingles([to_bytes(t) for t in g["text"]])), split, similarity)
            else:
                a, b = exact_links([np.frombuffer(c, np.uint64) for c in g["changes"]], split, similarity, g["runs"].to_numpy())
            links = np.bincount(a, copies[b], len(g)) + np.bincount(b, copies[a], len(g))
            hit = links > 0
            out.append(pd.DataFrame({"item": items, "links": links.astype(np.int64), "least": items[forest(len(g), a, b)]})[hit])
        return pd.concat(out) if out else pd.DataFrame({"item": [], "links": [], "least": []}).astype("int64")

    def verified(rows: DataFrame, content: list[str]) -> DataFrame:
        dealt = with_pair_tasks(rows, F.col("component"), F.col("size"), F.col("item"), 2 * BLOCK, bins)
        return dealt.select("task", "component", "left", "right", "own", "item", "copies", *content).groupBy("task").applyInPandas(verify, "item long, links long, least long")

    parts = F.ceil(F.col("size") / F.lit(float(BLOCK))).cast("int")
    own = F.pmod(F.xxhash64("item", F.lit(17)), parts).cast("int")
    everywhere = F.when(F.col("item") == F.col("component"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
    large = texts.where(F.col("size") > 2 * BLOCK).select(*columns, "text", own.alias("own"), F.explode(everywhere).alias("part"))
    changes = large.groupBy("component", "part").applyInPandas(differences, "component long, size long, item long, copies long, runs long, changes binary")
    linked = cut(verified(texts.where(F.col("size") <= 2 * BLOCK).select(*columns, "text"), ["text"]).unionByName(verified(changes, ["runs", "changes"])))
    joined = components(linked.select(F.col("item").alias("a"), F.col("least").alias("b")))
    known = sets.select("item", "copies").join(linked.groupBy("item").agg(F.sum("links").alias("links")), "item", "left").join(joined, "item", "left").select(
        "item", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("class"))
    rows = embedded.select("doc_id", "key", "item").join(known, "item", "left")
    classes = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("doc_id", "key")).alias("best"))
    return rows.join(classes, "class", "left").select(
        "doc_id", "key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.struct("doc_id", "key") == F.col("best"), F.lit(True)).alias("kept"))
