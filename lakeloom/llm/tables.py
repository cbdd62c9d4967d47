"""Reading the source tables, and running a function over whole texts in batches."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_results(df: DataFrame, inputs: list[str], function: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """``df`` with the struct column ``result``, made by ``function`` from the ``inputs`` columns a batch at a time.

    Other columns stay in the JVM. One named ``result`` is replaced: pack rows with
    columns of any name with ``packed`` first.
    """

    return df.withColumn("result", F.pandas_udf(function, schema)(*[F.col(c) for c in inputs]))


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from: crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def packed(df: DataFrame, *kept: str) -> DataFrame:
    """All columns but those ``kept`` in the struct ``row``, so that none clashes with a column that an operator adds."""
    rest = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns if c not in kept]
    return df.select(*kept, F.struct(*rest).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` of a packed table as they were, but for those ``changed``."""
    inside = set(df.schema["row"].dataType.names)
    return df.select(*[changed[c].alias(c) if c in changed else (F.col("row").getField(c) if c in inside else F.col(c)).alias(c) for c in columns])
