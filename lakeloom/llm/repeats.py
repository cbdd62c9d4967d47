"""Removal of passages that occur more than once, by suffix trees of groups that share a prefix.

A passage counts as repeated if a window of ``length`` consecutive words also starts
anywhere else.

1. Prefixes. In every window the five-word run with the smallest hash is its anchor. The
   longer part of the window, ahead of the anchor or behind it, is the prefix that names
   the window's group: over half of its words. Equal windows have equal prefixes, so only
   windows whose prefix occurs again can be repeated. This leaves two rows per 25 words
   or so, without text.
2. Groups. Word runs whose prefix recurs are sent to the group of that prefix; rare prefixes
   share a group. A prefix with more runs than fit into a group is extended to the whole
   window: it then has one node, whose leaves Spark counts, in part before it shuffles.
3. Trees. Each group sorts its suffixes; the words that neighbours share give the depths of
   the suffix tree's inner nodes. Leaves below a node of depth ``length`` or more start a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.groups import stored
from lakeloom.llm.tables import with_results
from lakeloom.llm.words import Words, grams, mix, slices, to_bytes

PREFIX = 5
#: Word runs in one group.
GROUP_ROWS = 20_000


def prefixes(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text with a window: its index, and for neighbouring windows of one prefix that prefix, the first window and how many."""
    span = length - PREFIX + 1
    after = (length + PREFIX) // 2  # words from the anchor on; windows with fewer of them have more ahead of it
    ahead = length - after + 1
    for a, b in slices(texts):
        words = Words(texts[a:b])
        short = grams(words.codes(), PREFIX)
        for i in np.flatnonzero(np.diff(words.bounds) >= length):
            lo = words.bounds[i]
            own = short[lo : words.bounds[i + 1] - PREFIX + 1]
            starts = np.arange(len(own) - span + 1)
            at = np.lib.stride_tricks.sliding_window_view(own, span).argmin(1) + starts
            late = at - starts >= ahead
            first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (late[1:] != late[:-1])]))
            names = _names(own, at[first] - ahead * late[first], np.where(late[first], ahead + PREFIX, after), length)
            yield a + i, names, first, np.diff(np.concatenate([first, [len(at)]]))


def _names(short: np.ndarray, starts: np.ndarray, sizes: np.ndarray, longest: int) -> np.ndarray:
    """A code for each run of ``sizes`` words, up to ``longest``, made from those of the short runs that cover it."""
    names = sizes.astype(np.uint64)
    for k in range(0, longest, PREFIX):
        names = mix(names) + short[starts + np.minimum(k, sizes - PREFIX)]
    return mix(names)


def suffix_tree(words: Words, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix tree of several texts: its leaves from left to right, and the depth in units of ``unit`` words of the node where each parts from the next.

    A leaf is the place of the suffix's first word; every text has one more place behind
    its words, for an end mark unlike all others. Suffixes are sorted by ever longer
    beginnings: the rank of ``2 d`` words follows from two ranks of ``d`` words.
    """
    sizes = np.diff(words.bounds)
    ends = np.cumsum(sizes + 1) - 1
    codes = mix(mix(np.arange(1, sizes.sum() + len(sizes) + unit, dtype=np.uint64)))  # stays so at the end marks; mixed once, a number can be a one-letter word
    inner = np.ones(len(codes), bool)
    inner[ends] = inner[len(codes) - unit + 1 :] = False
    codes[inner] = words.codes()
    ranks, depth = [np.unique(grams(codes, unit), return_inverse=True)[1]], 1
    n = len(ranks[0])
    while depth * unit <= sizes.max():
        following = np.zeros(n, np.int64)
        following[: max(0, n - depth * unit)] = ranks[-1][depth * unit :] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1])
        depth *= 2
    leaves = np.argsort(ranks[-1])
    a, b = leaves[:-1].copy(), leaves[1:].copy()
    for k in reversed(range(len(ranks) - 1)):
        same = (ranks[k][a] == ranks[k][b]) * (unit << k)
        a += same
        b += same
    return leaves, (a - leaves[:-1]) // unit


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """The windows of each text that occur at least twice among all of them. Equal texts enter the tree once."""
    kind, different = pd.factorize(np.array(texts, object))
    words = Words(list(different))
    unit = max(u for u in range(1, 9) if length % u == 0)
    leaves, depths = suffix_tree(words, unit)
    deep = np.concatenate([[False], depths * unit >= length, [False]])
    repeated = np.zeros(len(leaves), bool)
    repeated[leaves] = deep[1:] | deep[:-1]
    bounds = words.bounds + np.arange(len(words.bounds))
    copies = np.bincount(kind)
    found = [np.arange(b - a - length) if n > 1 else np.flatnonzero(repeated[a:b]) for a, b, n in zip(bounds[:-1], bounds[1:], copies)]
    return [found[k] for k in kind]


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of neighbouring windows."""
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > 1)
        yield from zip(starts[np.concatenate([[0], breaks + 1])].tolist(), starts[np.concatenate([breaks, [len(starts) - 1]])].tolist())


def without_repeats(docs: DataFrame, length: int = 35, group_rows: int = GROUP_ROWS, text: str = "text") -> DataFrame:
    """``docs`` with ``result``: n_words, n_removed and kept_sha256, and what is left of the text (``kept``, words joined by one space).

    Every word covered by a repeated window goes, in every place. Windows are judged on
    the texts as given. Texts without a repeat keep all words; missing texts have none.
    """
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != text}
    keyed = docs.select(*[F.col(c).alias(n) for c, n in others.items()], F.col(text).alias("whole"), F.xxhash64(*sorted({"doc_id"} & {*others}), text).alias("key"))

    def find_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, parts = batch["key"].to_numpy(), []
            for i, prefix, first, n in prefixes([to_bytes(t) for t in batch["whole"]], length):
                parts.append((prefix.astype(np.int64), np.full(len(first), keys[i]), first.astype(np.int32), n.astype(np.int32)))
            if parts:
                yield pd.DataFrame(dict(zip(("prefix", "key", "first", "n"), map(np.concatenate, zip(*parts)))))

    found = stored(keyed.select("key", "whole").where("whole is not null").mapInPandas(find_prefixes, "prefix long, key long, first int, n int"))
    groups = found.count() // group_rows + 1
    common = found.groupBy("prefix").agg(F.count("*").alias("rows")).where("rows > 1")

    texts = keyed.repartition("key")  # Spark runs this exchange once for all three joins below

    def located(recurring: DataFrame) -> DataFrame:
        by_text = found.join(recurring, "prefix").groupBy("key").agg(F.collect_set(F.struct("prefix", "first", "n")).alias("at"))
        return texts.join(by_text.hint("shuffle_hash"), "key")

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, t, at in zip(batch["key"], batch["whole"], batch["at"]):
                words = to_bytes(t).split()
                rows += [(s["prefix"] % groups, key, s["first"], b" ".join(words[s["first"] : s["first"] + s["n"] + length - 1])) for s in at]
                if len(rows) > GROUP_ROWS:
                    yield pd.DataFrame(rows, columns=["group", "key", "first", "words"])
                    rows = []
            yield pd.DataFrame(rows, columns=["group", "key", "first", "words"])

    def build(group: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (key, first + a, first + b)
            for key, first, starts in zip(group["key"], group["first"], repeated_windows(group["words"].tolist(), length))
            for a, b in _runs(starts)
        ]
        return pd.DataFrame(rows, columns=["key", "a", "b"])

    def full_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, t, at in zip(batch["key"], batch["whole"], batch["at"]):
                windows = grams(Words([to_bytes(t)]).codes(), length).astype(np.int64)
                starts = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in at])
                yield pd.DataFrame({"window": windows[starts], "key": key, "a": starts.astype(np.int32)})

    short = located(common.where(F.col("rows") <= group_rows)).mapInPandas(cut_out, "group long, key long, first int, words binary")
    trees = short.groupBy("group").applyInPandas(build, "key long, a int, b int")
    windows = located(common.where(F.col("rows") > group_rows)).mapInPandas(full_prefixes, "window long, key long, a int")
    nodes = windows.groupBy("window").agg(F.count("*").alias("leaves")).where("leaves > 1")
    runs = trees.unionByName(windows.join(nodes, "window", "left_semi").select("key", "a", F.col("a").alias("b")))
    covered = runs.groupBy("key").agg(F.collect_list(F.struct("a", "b")).alias("runs"))

    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for t, own in zip(texts, runs):
            words = to_bytes(t).split()
            kept = words
            if own is not None and len(own):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [r["a"] for r in own], 1)
                np.add.at(edges, [r["b"] + length for r in own], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            left = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])

    joined = with_results(texts.join(covered.hint("shuffle_hash"), "key", "left"), ["whole", "runs"], remove, "n_words long, n_removed long, kept_sha256 string, kept string")
    return joined.select(*[F.col(others.get(c, "whole")).alias(c) for c in docs.columns], "result")
