"""Ready-to-run jobs over a folder of source tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import alignment, bpe, jaccard, language, manifest, mixing, pages, quality, repeats, token_files, topk, toxicity, vectors
from lakeloom.llm.groups import cut, stored
from lakeloom.llm.tables import held_out, table
from lakeloom.session import fresh_dir


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    return topk.top_k(table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(table(spark, tables_dir, "pages")).select("page_id", "url", "result.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vectors.near_duplicates(table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    cleaned = repeats.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "result.n_words", "result.n_removed", "result.kept_sha256")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near duplicates of each document, by Jaccard similarity of word runs."""
    return jaccard.near_documents(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")


def _labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Labels of documents outside the held-out fold; a document labelled twice counts once, as the larger label."""
    return table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0)).groupBy("doc_id").agg(F.max(label).alias("label"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Network:
    return toxicity.fit(table(spark, tables_dir, "documents"), _labels(spark, tables_dir, "toxic"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "result.score", (F.col("result.score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality. Texts are measured once, for learning and for scoring."""
    measured = cut(quality.measure(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "result.measures"))
    scored = quality.score(measured, quality.fit(measured.join(_labels(spark, tables_dir, "quality"), "doc_id")))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "result.score", (F.col("result.score") >= 0.3).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of each document's tokens, and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), os.path.join(folder, "word_bpe_49k.json"))
    return encoded.select("doc_id", "result.n_tokens", "result.ids_sha256", "result.decoded_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document."""
    docs = table(spark, tables_dir, "documents")
    profiles = language.fit(docs.where(~held_out("doc_id", 4, 2)))
    return language.identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "result.lang_pred", "result.score")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of the documents by language, and what it says of a copy in which some rows' n_chars were changed."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    more = (F.col("n_chars").cast("decimal(20,0)") + 1).cast("string")
    leaf = manifest.row_digest([F.col(c) for c in columns])
    other = manifest.row_digest([more if c == "n_chars" else F.col(c) for c in columns])
    leaves = table(spark, tables_dir, "documents").select("doc_id", F.col("lang").alias("branch"), leaf.alias("leaf"), F.when(changed, other).alias("changed"))
    checked = manifest.manifest(leaves.withColumn("claimed", F.coalesce("changed", "leaf")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.with_pair_counts(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids as ORC files and read back where each document starts and what it holds."""
    path = f"{fresh_dir(spark, 'tokens')}/ids"
    token_files.write(table(spark, tables_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", token_files.checksum("ids").alias("ids_crc32"))
