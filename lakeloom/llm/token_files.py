"""Token ids as ORC files in document order, for readers that need any part of them.

The files hold the documents in ascending order of their ids. Integers are run-length
encoded by ORC; each stripe carries statistics and an index per 10,000 rows, and a Bloom
filter on ``doc_id``, so a reader skips whatever can't hold the documents it looks for.
Stripes are read side by side, also those of one file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.subwords import byte_level
from lakeloom.llm.words import slices

#: Bytes of ids in a stripe before compression.
STRIPE = 32 << 20


def write(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text and write its ids, with ``end_id`` behind them, to the new folder ``path``.

    ``docs`` has doc_id and text. Missing and empty texts have the end id only. Rows with
    equal ids stand side by side, those with equal texts too; missing ids come first. Each row also
    says which part of the order it belongs to and how many ids come before it in that part.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, _ = byte_level(model.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for a, b in slices(texts):
                ids = [np.append(x, np.int32(end_id)) for x in encoder.encode(texts[a:b])]
                n = np.array([len(x) for x in ids], np.int64)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[a:b], "part": part, "before": before + np.cumsum(n) - n, "n_tokens": n, "ids": ids})
                before += int(n.sum())

    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("same")).repartitionByRange("doc_id", "same").sortWithinPartitions("doc_id", "same")
    encoded = ordered.select("doc_id", "text").mapInPandas(encode, "doc_id long, part int, before long, n_tokens long, ids array<int>")
    options = {"orc.create.index": "true", "orc.row.index.stride": 10_000, "orc.bloom.filter.columns": "doc_id", "orc.stripe.size": STRIPE}
    encoded.write.options(**options).orc(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), n_tokens and ids of every document in the files.

    The sums behind ``start`` read the three narrow columns only. Filters on doc_id reach the files.
    """
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    offsets = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")


def checksum(ids: Column | str) -> Column:
    """crc32 of ids as little-endian unsigned 32-bit integers."""

    def crc(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x).astype("<u4").tobytes()) for x in ids], dtype="int64")

    return F.pandas_udf(crc, "long")(ids)
