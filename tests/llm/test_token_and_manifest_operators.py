"""Token files, token alignment and the manifest against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeloom.llm import alignment, manifest, queries, token_files

TEXTS = [
    None, "", " ", "  \n\t ", "one", "a  b   c \n d\n\n  e ", "x  <|endoftext|> y", "</s><s> <unk>", "a" * 3000, "Σας İ é 日本語 ½ it's I'LL",
    "under▁score", "same words", "same words", "\x00\x1c tab\tx", "nbsp   x  ", "ａｂ ﬁ", "é",
]


def texts(n: int = 300) -> list[str | None]:
    rng = random.Random(6)
    words = ["".join(rng.choices("aeinrst .,\n9É", k=rng.randint(1, 9))) for _ in range(500)]
    return TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], fan_out: int, proofs: list[list[str]], under: list[list[int]]) -> str:
    """The root of ``nodes``; every leaf below a node gets its siblings."""
    while len(nodes) > 1:
        parents, below = [], []
        for at in range(0, len(nodes), fan_out):
            run = range(at, min(at + fan_out, len(nodes)))
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
            parents.append(h(*[nodes[k] for k in run]))
            below.append([leaf for k in run for leaf in under[k]])
        nodes, under = parents, below
    return nodes[0]


@pytest.mark.parametrize(("fan_out", "height"), [(2, 12), (2, 2), (3, 1)])
def test_manifest_equals_plain_trees(spark, fan_out, height):
    rng = random.Random(1)
    sizes = {None: 5, "de": 1, "en": 70, "z": 8, "ä": 9, "": 2}
    rows = [(i, b, h(f"{i}"), h(f"{i}") if i % 5 else h("other")) for i, b in enumerate(b for b, n in sizes.items() for _ in range(n))]
    rows += [(3, None, h("3"), h("3")), (None, "en", h("-"), h("-")), (None, "en", h("-"), h("-"))]  # repeated and missing ids
    rng.shuffle(rows)
    found = manifest.manifest(spark.createDataFrame(rows, "doc_id long, branch string, leaf string, claimed string"), fan_out, height).collect()
    proofs, order, roots, under = [], [], [], []
    for b in sorted(sizes, key=lambda b: (b is not None, (b or "").encode())):
        own = sorted((r for r in rows if r[1] == b), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        first = len(order)
        order += own
        proofs += [[] for _ in own]
        under.append(list(range(first, len(order))))
        roots.append(climb([r[2] for r in own], fan_out, proofs, [[k] for k in under[-1]]))
    subroot = {k: r for r, leaves in zip(roots, under) for k in leaves}
    root = climb(roots, fan_out, proofs, under)
    expected = Counter((r[0], r[2], subroot[k], root, "".join(proofs[k]), r[2] == r[3]) for k, r in enumerate(order))
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root) for r in found) == expected


def test_row_digest_and_manifest_of_documents(spark, tmp_path):
    rows = [(1, "é€", "en", 2, "s"), (2, None, None, None, None), (15, "", "en", 0, "s"), (19, "x", "de", 1, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, source string")
    docs.withColumns({"leaf": F.lit("x"), "tree": F.lit(1)}).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_manifest(spark, str(tmp_path)).collect()}
    assert found[1].leaf == h("1:1", "1:s", "2:en", "1:2", "5:é€") and found[2].leaf == h("1:2", "-", "-", "-", "-")
    assert found[2].subroot == found[2].leaf and found[1].subroot == h(found[1].leaf, found[15].leaf)
    assert found[1].root == h(h(found[2].leaf, found[19].leaf), h(found[1].subroot))
    assert found[1].proof_sha256 == h(found[15].leaf, h(found[2].leaf, found[19].leaf))
    for i, r in found.items():
        assert r.verified == (zlib.crc32(str(i).encode()) % 7 != 0 or i == 2)


def test_token_files_hold_what_the_library_gives(spark, folder, tmp_path):
    rng = random.Random(2)
    rows = [(i * 3 - 20, t, "x") for i, t in enumerate(texts())] + [(1, "same", "x"), (1, "same", "x"), (None, "no id", "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    token_files.write(docs, f"{folder}/byte_bpe_50k.json", f"{tmp_path}/ids")
    found = token_files.read(spark, f"{tmp_path}/ids").withColumn("crc", token_files.checksum("ids")).orderBy("start").collect()
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids + [2])) for i, t, _ in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert all(r.n_tokens == len(r.ids) and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)


def test_reading_some_documents_filters_in_the_files(spark, folder, tmp_path):
    token_files.write(spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string"), f"{folder}/byte_bpe_50k.json", f"{tmp_path}/ids")
    some = token_files.read(spark, f"{tmp_path}/ids").where("doc_id = 7")
    assert "EqualTo(doc_id,7)" in some._jdf.queryExecution().toString() and some.count() == 1


def plain_alignment(a: list[bytes], b: list[bytes]) -> tuple[list[tuple], list[tuple]]:
    """Groups and overlapping places, token by token."""
    ends = [np.cumsum([len(t) for t in x]).tolist() for x in (a, b)]
    shared, groups, at = sorted(set(ends[0]) & set(ends[1])), [], (0, 0)
    for e in shared:
        to = ends[0].index(e) + 1, ends[1].index(e) + 1
        groups.append((range(at[0], to[0]), range(at[1], to[1])))
        at = to
    links = [(i, j) for x, y in groups for i in x for j in y if max(ends[0][i] - len(a[i]), ends[1][j] - len(b[j])) < min(ends[0][i], ends[1][j])]
    return groups, links


@pytest.mark.parametrize("chunk_links", [4_000_000, 50])
def test_alignment_equals_a_plain_version(spark, folder, monkeypatch, tmp_path, chunk_links):
    monkeypatch.setattr(alignment, "CHUNK_LINKS", chunk_links)
    rows = [(i, t) for i, t in enumerate(texts(120))]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, text string, chunk int, pairs string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library, model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    library.encode_special_tokens = True
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(32000)]
    letters = {c: k for k, c in enumerate(alignment_letters())}
    result, held = {}, Counter()
    for i, t in rows:
        text = " " + (t or "")
        a, b = library.encode(text, add_special_tokens=False).ids, model.encode(t or "")
        bytes_a, bytes_b = [bytes(letters[c] for c in library.id_to_token(x)) for x in a], [pieces[x] for x in b]
        if not t or not b"".join(bytes_a) == b"".join(bytes_b) == text.encode():
            result[i] = None
            continue
        groups, links = plain_alignment(bytes_a, bytes_b)
        result[i] = a, b, groups, [(a[x], b[y]) for x, y in links]
        held.update(set(result[i][3]))
    highest = {x: max(n for (y, _), n in held.items() if y == x) for x in {x for x, _ in held}}
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path), folder).collect()}
    assert result[TEXTS.index("under▁score")] is None and len(found) == len(rows)
    for i, r in result.items():
        if r is None:
            assert found[i] == (0, 0, 0, 0, 0, 0, ""), i
            continue
        a, b, groups, links = r
        line = ";".join(",".join(str(a[k]) for k in x) + "|" + ",".join(str(b[k]) for k in y) for x, y in groups)
        assert found[i] == (len(a), len(b), len(groups), len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), h(line)), i


def alignment_letters() -> list[str]:
    from lakeloom.llm.bpe import byte_letters

    return byte_letters()


def test_empty_tables(spark, folder, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for job in (queries.document_manifest, queries.token_alignment, queries.token_id_files):
        assert job(spark, str(tmp_path)).count() == 0
