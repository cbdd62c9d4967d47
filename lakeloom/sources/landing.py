"""Landed CSV files: the raw input of the bronze layer.

A landing folder holds one sub-folder per landed file name, ``source_file=<path>``
(escaped as in Hive-style folders), with headed CSV files inside. Each row gets that
name from the path of its file: Spark's partition discovery takes time that grows with
the square of the number of folders. Each row carries the CSV columns plus ``arrived_at``, the
pickup time of that row as ISO-8601 text in UTC; a file can be picked up in several
deliveries, so the pickup time is per row, not per file.

Every CSV column is read as a string exactly as sent: no trimming, no case change,
no type inference. Empty fields read as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.session import path_exists

# Pickup time text format written by the landing process (microseconds, UTC offset).
PICKUP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",  # no partition discovery
    # Spark sets up buffers for every file; by default 2 MB and 20,480 columns.
    "inputBufferSize": str(1 << 16),
    "maxColumns": "512",
}


def landed_schema(csv_columns: tuple[str, ...] | list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in [*csv_columns, "arrived_at"]])


def _unescaped(text: Column) -> Column:
    """``text`` with its %XX escapes replaced; left as it is if they are none."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def landed_rows(raw: DataFrame, csv_columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Bronze rows from landed CSV files as read, in a batch or a stream."""
    folder = F.regexp_extract("_metadata.file_path", ".*/source_file=([^/]*)/", 1)
    name = _unescaped(_unescaped(folder))  # the path escapes the folder's name once more
    return raw.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in csv_columns],
        F.when(~name.isin("", "__HIVE_DEFAULT_PARTITION__"), name).alias("source_file"),
        F.to_timestamp(F.col("arrived_at"), PICKUP_FORMAT).alias("arrived_at"),
    )


@contextmanager
def quick_listing(spark: SparkSession) -> Iterator[None]:
    """Reads begun and streams run inside list landing folders without work per sub-folder that they don't need.

    A landing folder has a sub-folder per landed file. By default Spark starts a task for each
    of the first 10,000, and streams try every file name as a number, a date and a time.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"landing folder does not exist: {folder}")


def read_landed(spark: SparkSession, folder: str, csv_columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Bronze rows from a landing folder: CSV columns as text, then source_file and arrived_at.

    Fails when the folder is missing. One output row per landed row; repeated rows
    are kept.
    """
    _require_folder(spark, folder)
    with quick_listing(spark):
        raw = spark.read.options(**CSV_READ_OPTIONS).schema(landed_schema(csv_columns)).csv(folder)
    return landed_rows(raw, csv_columns)


def feed_as_bronze(feed: DataFrame, bronze_columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Bronze rows from a feed already held as a table: the same text, empty text as NULL."""
    return feed.select(
        *[
            F.nullif(F.col(c), F.lit("")).alias(c) if c != "arrived_at" else F.col(c)
            for c in bronze_columns
        ]
    )
