"""Operators on groups of rows against brute force over small rows built here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import groups, jaccard, mixing, repeats, topk, vectors

VECTORS = "vec_id long, embedding array<float>, score string"


def reach(items, links):
    """Smallest item reachable from each item."""
    root = {i: i for i in items}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            return root


@pytest.fixture(scope="module")
def embeddings():
    """Random vectors, near copies, equal ones, and vectors that take no part."""
    rng = np.random.default_rng(1)
    v = [rng.normal(size=16) for _ in range(150)]
    v += [v[0] + rng.normal(size=16) * s for s in np.linspace(0.01, 0.5, 60)]
    v += [v[1] * 3, v[1], v[2], v[2], np.zeros(16)]
    rows = [[float(np.float32(x)) for x in r] for r in v] + [None, [], [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return [(i, r, "x") for i, r in enumerate(rows)]


def test_top_k_equals_brute_force(spark, embeddings, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 64)
    monkeypatch.setattr(topk, "QUERIES", 4)
    found = defaultdict(list)
    for r in topk.top_k(spark.createDataFrame(embeddings, VECTORS), every=10, k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: [math.floor(x * 1024) for x in v] for i, v, _ in embeddings if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = {}
    for q in whole:
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            expected[q] = [(i, -s) for s, i in sorted(scores)[:7]]
    assert dict(found) == {k: v for k, v in expected.items() if v}


def test_pivot_table_skips_candidates():
    """Clustered vectors: the search ends before it has seen them all, with the same result."""
    rng = np.random.default_rng(0)
    centres = rng.integers(-900, 900, (40, 8))
    v = np.repeat(centres, 100, 0) + rng.integers(-9, 9, (4000, 8))
    table = topk.PivotTable(np.arange(4000), v, topk.choose_pivots(v))
    ids, scores, done = table.search(5, v[5], 10)
    every = v @ v[5]
    every[5] = -(10**15)
    assert scores.tolist() == sorted(every.tolist(), reverse=True)[:10] and done < 4000


@pytest.mark.parametrize("block", [2048, 16])
def test_vector_links_equal_brute_force(spark, embeddings, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(spark.createDataFrame(embeddings, VECTORS), recall=0.9999).collect()}
    usable = {i: np.array(v) for i, v, _ in embeddings if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = [(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] / math.sqrt((usable[a] @ usable[a]) * (usable[b] @ usable[b])) >= 0.95]
    n, root = Counter(x for p in links for x in p), reach([i for i, *_ in embeddings], links)
    assert found == {i: (n[i], root[i], root[i] == i) for i, *_ in embeddings}


def documents(seed: int = 0, groups_of: int = 25):
    """Invented texts: near copies, copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)]

    def text(n):
        return rng.choices(words, k=n)

    shared, out = text(60), []
    for _ in range(6):
        base = text(rng.randint(60, 150))
        for k in range(groups_of):
            copy = list(base)
            for _ in range(k % 5):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    for _ in range(60):
        out.append(" ".join(text(50) + shared[rng.randint(0, 20) : rng.randint(30, 60)] + text(50)))
    loop = text(9)
    out += [" ".join(loop * 10), "", None, "  ", "one two", "one two", "one two three", " ".join(shared[:35]), out[0] + "\n"]
    return [(i, t, "s", i) for i, t in enumerate(out)]


DOCUMENTS = "doc_id long, text string, size string, key long"


@pytest.mark.parametrize("group_rows", [20_000, 40])
def test_repeated_passages_equal_brute_force(spark, group_rows):
    rows = documents()
    seen = Counter()
    split = {i: (t or "").encode().split() for i, t, *_ in rows}
    for w in split.values():
        seen.update(tuple(w[k : k + 35]) for k in range(len(w) - 34))
    found = repeats.without_repeats(spark.createDataFrame(rows, DOCUMENTS), 35, group_rows)
    assert found.columns == ["doc_id", "text", "size", "key", "result"]
    for r in found.collect():
        w = split[r.doc_id]
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r.result.n_words, r.result.n_removed, r.result.kept) == (len(w), len(gone), kept.decode()), r.doc_id
        assert r.result.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize(("small", "block"), [(256, 1024), (4, 8)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, small, block):
    monkeypatch.setattr(jaccard, "SMALL", small)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rows = documents(1)

    def runs(t):
        w = (t or "").split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: runs(t) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    n, root = Counter(x for p in links for x in p), reach(sets, links)
    found = jaccard.near_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: (r.n_links, r.class_id, r.kept) for r in found} == {i: (n[i], root[i], root[i] == i) for i in sets}


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    found = {r.item: r.component for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = reach({x for p in links for x in p}, links)
    assert found == {x: root[x] for a, b in links if a != b for x in (a, b)}


def test_mix_meets_its_targets(spark):
    """Skewed sizes, a missing source, empty and repeated rows; reruns agree."""
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1.2))), "s0" if rng.random() < 0.4 else rng.choice(["s1", "s2", "ä", "S", None])) for i in range(1500)]
    rows += [(5000, None, "s1"), (5001, "", "s2"), (7, "w w w", "s1"), (7, "w w w", "s1"), (6000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(docs)
    first, again = [sorted(tuple(r) for r in d.select("doc_id", "size", "copies", "key").collect()) for d in (out, mixing.mix(docs.repartition(7)))]
    assert first == again and len(first) == len(rows)
    assert Counter((i, len((t or "").split())) for i, t, _ in rows) == Counter((r[0], r[1]) for r in first)
    weight, sizes = {}, Counter()
    for i, t, s in rows:
        sizes[s] += len((t or "").split())
    for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weight[s] = (5, 2, 1)[k % 3]
    want, full = 1.5 * sum(sizes.values()), set()
    while True:
        level = (want - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in sizes if s not in full)
        if not (over := {s for s in sizes if s not in full and weight[s] * level > 2 * sizes[s]}):
            break
        full |= over
    taken = out.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in taken.collect():
        expected = 2 * sizes[r.source] if r.source in full else weight[r.source] * level
        assert r.target == pytest.approx(expected) and r.most <= 2
        assert abs(r.taken - expected) <= 3


def test_empty_tables(spark):
    docs, vecs = spark.createDataFrame([], DOCUMENTS + ", source string"), spark.createDataFrame([], VECTORS)
    for out in (jaccard.near_documents(docs), repeats.without_repeats(docs), mixing.mix(docs), vectors.near_duplicates(vecs), topk.top_k(vecs)):
        assert out.count() == 0


@pytest.mark.parametrize("length", [5, 11, 35])
def test_suffix_trees_find_every_repeated_window(length):
    """Invented one-letter words repeat at all depths; equal windows must also share a prefix, or they would never meet."""
    rng = random.Random(length)
    for _ in range(30):
        base = rng.choices("abcdefghij", k=80)
        texts = [" ".join(rng.choices("ab", k=rng.randint(length, 60))).encode() for _ in range(6)]
        texts += [" ".join(base[rng.randint(0, 20) : rng.randint(60, 80)]).encode() for _ in range(5)] + texts[:1]
        windows = [[tuple(w[k : k + length]) for k in range(len(w) - length + 1)] for w in map(bytes.split, texts)]
        seen, names = Counter(x for own in windows for x in own), {}
        assert [f.tolist() for f in repeats.repeated_windows(texts, length)] == [[k for k, x in enumerate(own) if seen[x] > 1] for own in windows]
        for i, prefixes, first, n in repeats.prefixes(texts, length):
            for name, start, count in zip(prefixes, first, n):
                assert all(names.setdefault(x, name) == name for x in windows[i][start : start + count])
