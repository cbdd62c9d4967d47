"""From raw documents to training tokens: a chain of corpus operators.

Each stage takes (spark, docs, tables_dir) and returns the documents that the next one
works on; ``run`` stores every stage's result in the shared folder, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm import bpe, jaccard, mixing, repeats, toxicity
from lakeloom.llm.queries import toxicity_model
from lakeloom.llm.tables import packed, table, unpacked
from lakeloom.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic; it learns from the labelled documents of ``tables_dir``.

    Missing and empty texts get the score of a text without words, which isn't toxic.
    """
    scored = toxicity.score_texts(packed(docs, "text"), toxicity_model(spark, tables_dir))
    return unpacked(scored.where("result.score < 0.5"), docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all texts without words."""
    kept = jaccard.near_documents(docs).where("kept").groupBy("key").agg(F.min("n_links").alias("links"))
    joined = packed(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text")).join(kept, "key")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpacked(joined.withColumn("copy", copy).where("copy = 1 or links = 0"), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that occur more than once; other texts stay as they are, missing ones too."""
    text = F.when(F.col("result.n_removed") > 0, F.col("result.kept")).otherwise(F.col("text"))
    cleaned = repeats.without_repeats(packed(docs, "doc_id", "text"))
    return unpacked(cleaned, docs.columns, text=text, n_chars=F.length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it: not at all, once or twice. Texts without words add nothing to a mix and may go."""
    mixed = mixing.mix(docs).groupBy("key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    joined = packed(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text")).join(mixed, "key")
    place = F.when(F.col("rows") == 1, 1).otherwise(F.row_number().over(Window.partitionBy("key").orderBy("key")))
    own = F.expr("copies div rows") + (place <= F.expr("copies % rows")).cast("int")
    taken = joined.withColumn("own", own).where("own > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("own"))))
    return unpacked(taken, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document (``ids``, little-endian 32-bit integers) and digests of ids and decoded text. Missing and empty texts have no ids."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "result.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
