"""Alignment of the tokens of two tokenizers, by divide and conquer at shared cuts.

Both tokenizers split the same bytes. A place where a token of each ends is a shared cut:
no token reaches over it. In every document the search looks for the shared cut next to
the middle, bisecting one list of ends for the ends of the other in turn, and goes on in
both halves. What is left between two cuts is a group, and only tokens of one group can
overlap. All halves of all documents of a batch are searched side by side.

How common a pair of linked ids is gets counted over the whole corpus. Documents are
kept in chunks; a chunk asks once for each of its different pairs, so the tables that
meet in the shuffle have a row per chunk and pair, not one per link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.subwords import byte_level, pieces
from lakeloom.llm.words import slices

#: Links of the documents in one chunk (a longer document is a chunk of its own).
CHUNK_LINKS = 4_000_000


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the rising numbers ``a`` are in ``b`` too. Both end with the same number.

    ``low`` and ``high`` bound the parts of ``a`` that are searched, one per document.
    """
    shared = np.zeros(len(a), bool)
    while len(low):
        middle = (low + high) // 2
        at, open_ = middle.copy(), np.arange(len(low))
        while len(open_):  # the nearest shared end from the middle on
            there = np.searchsorted(b, a[at[open_]])
            found = b[there] == a[at[open_]]
            shared[at[open_[found]]] = True
            open_ = open_[~found]
            at[open_] = np.searchsorted(a, b[there[~found]])
            open_ = open_[at[open_] < high[open_]]
        low, high = np.concatenate([low, at + 1]), np.concatenate([middle, high])
        left = low < high
        low, high = low[left], high[left]
    return shared


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte, given where each list's tokens end."""
    starts = np.concatenate([[0], a[:-1]])
    first, last = np.searchsorted(b, starts, "right"), np.searchsorted(b, a)
    n = last - first + 1
    return np.repeat(np.arange(len(a)), n), np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def group_texts(ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray], labels: list[np.ndarray]) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2``. ``last`` marks the last token of each group, ``counts`` are tokens per document."""
    group = [np.cumsum(x) - x for x in last]
    through = [np.cumsum(np.bincount(g, minlength=int(last[0].sum()))) for g in group]
    words = np.empty(len(ids[0]) + len(ids[1]), object)
    words[np.arange(len(ids[0])) + np.concatenate([[0], through[1]])[group[0]]] = labels[0][ids[0] + last[0] * (len(labels[0]) // 2)]
    words[np.arange(len(ids[1])) + through[0][group[1]]] = labels[1][ids[1] + last[1] * (len(labels[1]) // 2)]
    ends = np.cumsum(counts[0] + counts[1])
    return ["".join(words[x:y].tolist())[:-1] for x, y in zip(ends - counts[0] - counts[1], ends)]


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document: chunk, doc_id, n_a, n_b, n_groups, n_links, groups, and its different linked id pairs with how often each is linked.

    ``docs`` has doc_id and text. Tokenizer A (a byte-level tokenizer file) reads a space and
    the text, tokenizer B (a piece model that adds the space itself) the text. ``groups``
    writes ids as ``a1,a2|b1;a3|b2,b3``. A pair is ``a << 32 | b``. Missing and empty
    texts, and texts whose tokens don't spell them byte by byte, have no tokens: zeros, an
    empty ``groups`` and no pairs.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        models = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def rows(texts: list[str], read: list) -> pd.DataFrame:
        zeros = np.zeros(len(texts), np.int64)
        out = pd.DataFrame({"n_a": zeros, "n_b": zeros, "n_groups": zeros, "n_links": zeros, "groups": "", "pairs": [zeros[:0]] * len(texts), "times": [zeros[:0]] * len(texts)})
        (encode_a, bytes_a, sizes_a, labels_a), (encode_b, bytes_b, sizes_b, labels_b) = read
        spaced = [" " + t if t else "" for t in texts]
        ids_a, ids_b = encode_a.encode(spaced), encode_b.encode(spaced)
        usable = [i for i, t in enumerate(spaced) if t and t.encode("utf-8", "replace") == b"".join([bytes_a[k] for k in ids_a[i].tolist()]) == b"".join([bytes_b[k] for k in ids_b[i].tolist()])]
        if not usable:
            return out
        n_a, n_b = (np.array([len(x[i]) for i in usable]) for x in (ids_a, ids_b))
        a, b = (np.concatenate([x[i] for i in usable]) for x in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
        until = np.cumsum(n_a)
        cut = shared_ends(ends_a, ends_b, until - n_a, until)
        last_b = np.zeros(len(b), bool)
        last_b[np.searchsorted(ends_b, ends_a[cut])] = True
        left, right = overlaps(ends_a, ends_b)
        doc = np.searchsorted(until, left, "right")
        codes = len(sizes_a) * len(sizes_b)
        different, times = np.unique(doc * codes + a[left].astype(np.int64) * len(sizes_b) + b[right], return_counts=True)
        parts = np.searchsorted(different, np.arange(1, len(usable)) * codes)
        pairs = different % codes
        values = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.add.reduceat(cut, until - n_a, dtype=np.int64), "n_links": np.bincount(doc, minlength=len(usable)),
            "groups": group_texts((a, b), (cut, last_b), (n_a, n_b), [labels_a, labels_b]),
            "pairs": np.split(pairs // len(sizes_b) << 32 | pairs % len(sizes_b), parts), "times": np.split(times, parts),
        }
        return pd.DataFrame({k: _placed(v, usable, out[k]) for k, v in values.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = byte_level(models.value[0], special=False), pieces(models.value[1])
        read = [(encoder, table, np.array([len(x) for x in table]), np.array([f"{i}{mark}" for mark in marks for i in range(len(table))], object)) for (encoder, table), marks in ((a, ",|"), (b, ",;"))]
        chunk, links = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for x, y in slices(texts):
                found = rows(texts[x:y], read)
                yield pd.concat([batch["doc_id"].iloc[x:y].reset_index(drop=True), found], axis=1).assign(chunk=chunk)
                links += int(found["n_links"].sum())
                if links > CHUNK_LINKS:
                    chunk, links = chunk + 1, 0

    return docs.select("doc_id", "text").mapInPandas(
        run, "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def _placed(values, rows: list[int], column: pd.Series) -> pd.Series:
    """``column`` with ``values`` in the given rows."""
    out = column.to_numpy(copy=True)
    for i, v in zip(rows, values):
        out[i] = v
    return pd.Series(out)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, and with n_best and count_sum.

    A pair's count is the number of documents that hold it linked. ``count_sum`` adds it up
    over a document's links; ``n_best`` counts the links whose count is the highest of their
    A id in the corpus, ties included. ``aligned`` should be a stored table.
    """
    asked = aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select(F.col("chunk").alias("asker"), "pair").join(known, "pair")
    kept = [c for c in aligned.columns if c not in ("chunk", "pairs", "times")]

    def add(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("pair")
        sizes = docs["pairs"].map(len).to_numpy()
        at = np.searchsorted(answers["pair"].to_numpy(), np.concatenate([*docs["pairs"], np.zeros(0, np.int64)]).astype(np.int64))
        times = np.concatenate([*docs["times"], np.zeros(0, np.int64)]).astype(np.int64)
        out = docs[kept].copy()
        for name, each in (("n_best", answers["best"].to_numpy(bool)), ("count_sum", answers["count"].to_numpy(np.int64))):
            sums = np.concatenate([[0], np.cumsum(times * each[at])])
            ends = np.cumsum(sizes)
            out[name] = sums[ends] - sums[ends - sizes]
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema.fields) + ", n_best long, count_sum long"
    return aligned.groupBy("chunk").cogroup(answers.groupBy("asker")).applyInPandas(add, schema)
