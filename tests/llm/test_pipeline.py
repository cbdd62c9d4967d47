"""The corpus pipeline over the small documents table and over odd rows made up here."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_their_promises(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small).checkpoint()
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
        if name == "near duplicates":
            assert docs.groupBy("text").count().where("count > 1 and text <> ''").count() == 0
    assert before >= counts[0] >= counts[1] == counts[2] and counts[3] == counts[4] > 0


def test_one_row_of_equal_rows_stays_and_empty_texts_too(spark, small):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "en", "a", 0), (1, text, "en", "a", 0), (2, text + " end", "en", "b", 0), (3, "", "en", "a", 0), (4, None, None, None, None), (3, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, small)
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 2, 4: 1}
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    assert mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] <= 2 * 151


def test_columns_named_like_those_of_the_stages_and_odd_rows_pass_through(spark, small):
    """Made-up documents with missing values, repeated rows and columns that operators use too; empty tables stay empty."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, links int, result string, key int, copy int, `row` string, `a.b` int"
    texts = [None, "", "one two", "one two", "\n", " ".join(f"w{i}" for i in range(90)), " ".join(f"w{i}" for i in range(40, 130))]
    rows = [(i, t, None if i == 2 else "en", None if i == 3 else "s", 7, i, f"r{i}", 1, 2, "x", 3) for i, t in enumerate(texts)]
    for docs in (spark.createDataFrame([*rows, rows[2]], schema), spark.createDataFrame([], schema)):
        full = not docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small).checkpoint()
            if name == "tokens":
                break
            assert docs.columns == [c.strip("`") for c in (p.split()[0] for p in schema.split(", "))]
            assert all(r.result == f"r{r.doc_id}" and r.links == r.doc_id for r in docs.collect())
        assert docs.isEmpty() != full
