"""Whole-text operators against other implementations and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from lakeloom.llm import bpe, language, pages, quality, queries, toxicity

ODD_TEXTS = [None, "", "  \n\t ", "one", "a" * 3000, "Σας ΟΔΟΣ İ é 日本語 ½ it's I'LL", "<|endoftext|>hi<|startoftext|>", "x\x1c!\x1dy", "same words", "same words"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd rows, with columns named like those the operators add."""
    rows = [(i if i != 3 else None, t, "xx" if i % 2 else None, 1.5, "r") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row string")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_ids_and_decoded_text_equal_the_library(spark, odd_docs):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinrsthlou'.,!9É") for _ in range(rng.randint(1, 14))) for _ in range(4000)]
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(words, k=200)) for _ in range(40)), "aaaaaaaaaaaaaaaa hahahahaha tththth"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Library.from_file(tokenizer_file())
    library.no_truncation()
    library.no_padding()
    for row in bpe.encode_texts(docs, tokenizer_file()).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", row.result.ids)) == ids
        assert row.result.n_tokens == len(ids)
        assert row.result.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_merge_automaton_accepts_what_merging_in_order_gives():
    """A tiny vocabulary with overlapping merges, against merging pair by pair."""
    merges = [("a", "b"), ("b", "a"), ("a", "a"), ("ab", "a"), ("aa", "b"), ("ba", "ba"), ("aa", "aa")]
    vocab = {t: i for i, t in enumerate(dict.fromkeys(["a", "b", *(u + v for u, v in merges)]))}
    automaton = bpe.MergeAutomaton(vocab, merges)

    def merged(symbols):
        while pairs := [(merges.index(p), i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]:
            rank = min(pairs)[0]
            out, i = [], 0
            while i < len(symbols):
                if tuple(symbols[i : i + 2]) == merges[rank]:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return [vocab[s] for s in symbols]

    for n in range(1, 11):
        for k in range(2**n):
            word = ["ab"[k >> i & 1] for i in range(n)]
            assert automaton.encode("".join(word)) == merged(word), word


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookieNotice">We use cookies</div>
<div id="wrap" class="with-sidebar"><main><article class="post"><h1>Head &amp; line</h1><div class=x>{widget}</div><p>One<b>two</b> <i>three</i><br>four&nbsp;five<p>{body}
<ul><li>a<li>b</ul><form>sign</form><div class="ad-slot">buy</div></article><section id="comments"><article class="comment"><p>first!</p></article></section></main>
<aside>side</aside></div><script>if(a<b){{"</p>"}}</script>"""


def test_page_text_without_template(spark):
    """The same box in many articles goes; the same article on many pages stays; another host keeps its box."""
    rows = [(i, f"https://one.example/{i}", PAGE.format(widget="<div>Read our paper</div>", body=f"Body {i}")) for i in range(12)]
    rows += [(100 + i, f"https://two.example/{i}", PAGE.format(widget="<div>Boxed</div>", body="Copied")) for i in range(12)]
    rows += [(200, None, PAGE.format(widget="w", body="no url")), (201, "not a url", None), (202, "https://one.example/x", ""), (203, "https://one.example/y", "<div>" * 3000 + "deep")]
    texts = {r.page_id: r.result for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3].text == "Head & line Onetwo three four five Body 3 a b"
    assert texts[103].text == "Head & line Boxed Onetwo three four five Copied a b"
    assert texts[200].text == "Head & line w Onetwo three four five no url a b"
    assert (texts[201].text, texts[202].text, texts[203].text) == ("", "", "deep")
    assert all(r.n_chars == len(r.text) for r in texts.values()) and len(texts) == len(rows)


def test_names_that_only_contain_a_box_word_keep_their_text():
    """Subjects and anchors stay, boxes with a whole name of their own go."""
    page = """<article class="post category-social"><h1 class="banner">Title</h1><section id="related-work"><h2 id="search-methods">Methods</h2><p title="hidden">Found</p></section>
    <section id="comments">On comments</section><pre>x <span class="comment"># code</span></pre><div class="related-posts">More</div><div class="ad">Buy</div><div id="comment-list">Hi</div></article>
    <article class="comment-body" id="div-comment-7">first!</article>"""
    assert pages.extract(page) == "Title Methods Found On comments x # code"
    assert pages.extract('<div class="social-science">Study</div><h2 id="search">Search</h2><div class="cookieNotice">We use cookies</div><ul id="main-menu"><li>Home</ul>') == "Study Search"
    assert pages.extract('<main class="with-sidebar search">All</main>') == "All"


@pytest.mark.parametrize(("page", "text"), [
    ("<body><form action='/x'><h1>Title</h1><p>A whole page in a form.</p><input name=q><button>Go</button></form></body>", "Title A whole page in a form."),
    ("<article><form><p>The article, in a form.</p></form></article>", "The article, in a form."),
    ("<div class='page login'><ul id='main-menu'><li>Home</ul><p>All of the text stands here.</p></div>", "All of the text stands here."),
    ("<h1>Title</h1><p>Some text of the page.</p><form>Your name <input></form>", "Title Some text of the page."),
    ("<article><p>A long text.</p><div id='comments'><p>first!</p></div><div id=sidebar><ul><li>x</ul></div><div id='newsletter'><b>Join</b></div></article>", "A long text."),
    ("<article><p>A long text.</p><div id='comments'><h2>Comments in code</h2><p>Say why.</p></div></article>", "A long text. Comments in code Say why."),
    ("<div id='post'>Short.</div><div class='comments'>A much longer text of readers' comments on it.</div>", "Short."),
])
def test_boxes_are_judged_by_what_they_hold(page, text):
    assert pages.extract(page) == text


def test_recurring_prose_stays_and_small_shares_are_no_template(spark):
    """Pages with and without a marked article, and a box on 12 of 12 or of 150 pages of a host."""
    menu, box = '<ul><li><a href="/">Home</a><li><a href="/b">About</a></ul>', '<div class="x"><p>Call us</p></div>'
    plain = "<body>" + menu + box + "<h2>Summary</h2><p>Visit <a>France</a> <b>now</b> {i}</p><p>All rights matter.</p><table><tr><td>Yes<td>{i}</table>"
    marked = '<article><div>Same words.</div><div class="t">Other words.</div><div class="t">Page {i}</div>' + box + "</article>"
    rows = [(i, "https://plain.example/", plain.format(i=i)) for i in range(12)]
    rows += [(100 + i, "https://marked.example/", marked.format(i=i)) for i in range(12)]
    rows += [(200 + i, "https://large.example/", f"<p>Page {i}</p>" + (box if i < 12 else "")) for i in range(150)]
    texts = {r.page_id: r.result.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Summary Visit France now 3 All rights matter. Yes 3"
    assert texts[103] == "Same words. Other words. Page 3"
    assert texts[203] == "Page 3 Call us"


@pytest.mark.parametrize(("page", "text"), [
    ('<p>One <svg class="i"/>two</p><p>three', "One two three"),
    ("<p>One</p><svg-icon></svg-icon><template-card>two</template-card> three", "One two three"),
    ('<p>One <svg viewBox="0 0"><title>t</title><g><path d="M0"/><text>label</text></g></svg>two', "One two"),
    ("<p>One<svg><path/></svg>two</p>", "Onetwo"),
    ("<svg><foreignObject><div>label</div></foreignObject></svg>One", "One"),
    ("<div><svg><path d='M0'><p>One</p></div>two", "One two"),
    ('One<br/>two<img src="x"/> <a title="a>b"class=c>three</a> 1 < 2', "One two three 1 < 2"),
    ("One<template>x</template><script >y</script> two<style/>z", "One two"),
])
def test_text_after_drawings_and_custom_elements(page, text):
    assert pages.extract(page) == text


def test_language_profiles(spark, odd_docs):
    words = {"en": "the and of this with that from have", "de": "der und die nicht mit ein auf für", "fr": "les des est pour dans une avec pas"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k) for i, k in enumerate(list(words) * 20)]
    profiles = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.identify(spark.createDataFrame([(1, "und der mit die auf"), (2, "dans les pour une"), (3, "this that with"), (4, "12 !"), (5, None)], "doc_id long, text string"), profiles)
    assert [r.result.lang_pred for r in found.orderBy("doc_id").collect()] == ["de", "fr", "en", "und", "und"]
    assert all(0 <= r.result.score <= 1 for r in language.identify(odd_docs, profiles).collect())
    assert {r.result.lang_pred for r in language.identify(odd_docs, {}).collect()} == {"und"}


@pytest.mark.parametrize(("job", "label", "threshold"), [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)])
def test_held_out_accuracy(spark, data_root, job, label, threshold):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()
    assert ((rows["score"] >= threshold) == rows["predicted"]).all()
    assert (rows["predicted"] == rows[label]).mean() > 0.97
    good, bad = rows["score"][rows[label] == 1].to_numpy(), rows["score"][rows[label] == 0].to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.97


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_classifiers_score_odd_texts_and_learn_from_nothing(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, label int")
    measured = quality.measure(odd_docs).select("doc_id", "result.measures")
    for scored in (quality.score(measured, quality.fit(measured.join(labels, "doc_id"))), toxicity.score_texts(odd_docs, toxicity.fit(odd_docs, labels))):
        scores = [r.result.score for r in scored.collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert quality.measure(odd_docs.limit(0)).count() == 0


def test_network_finds_a_word_anywhere_in_a_text():
    """An invented bad word decides, however long the text is."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(300)]
    texts, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(3, 80))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "zorgblat")
        texts.append(" ".join(words))
        labels.append(i % 4 == 0)
    net = toxicity.fit_sample(texts, np.array(labels), ["xx"] * len(texts))
    long = " ".join(rng.choices(plain, k=5000))
    scores = net.score(toxicity.lowered([long, long + " Zorgblat! " + long, "zorgblat", ""]))
    assert (scores >= 0.5).tolist() == [False, True, True, False]


def test_network_learns_from_every_labelled_row(spark):
    """A second invented bad word, which occurs only in rows after those that the network starts on."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(300)]
    rows = []
    for place, r in enumerate(spark.range(3000).orderBy(F.xxhash64("id")).collect()):
        words = rng.choices(plain, k=rng.randint(3, 40))
        if r.id % 4 == 0:
            words.insert(rng.randrange(len(words)), "vekkrumo" if place > 1000 and r.id % 8 == 0 else "zorgblat")
        rows.append((r.id, " ".join(words), "xx", int(r.id % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    net = toxicity.fit(docs.drop("label"), docs.select("doc_id", "label"), start_rows=600)
    scores = net.score(toxicity.lowered([" ".join(plain[:50]), " ".join([*plain[:50], "vekkrumo"]), "zorgblat", ""]))
    assert (scores >= 0.5).tolist() == [False, True, True, False]


def test_calibration_measures_few_words_at_a_time():
    """Working memory doesn't grow with the words of all rows that calibrate."""
    texts = ["plain words " * 20_000] * 50  # made up for the test
    tracemalloc.start()
    try:
        toxicity.fit_sample(texts, np.arange(50) % 2, ["xx"] * 50, epochs=0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 << 20
