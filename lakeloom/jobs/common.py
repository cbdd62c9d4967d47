"""Shared input helpers for jobs that read a folder of source Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.tracks import CHURN, LAPTOP, Track
from lakeloom.session import fresh_dir
from lakeloom.sources.landing import feed_as_bronze

FEED_TABLE = {"laptop": "laptop_feed", "churn": "churn_feed"}


def source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bronze_rows(spark: SparkSession, tables_dir: str, track: Track) -> DataFrame:
    """The bronze rows of a feed kept as a table: its text exactly, empty text as NULL."""
    return feed_as_bronze(source_table(spark, tables_dir, FEED_TABLE[track.name]), track.bronze_columns)


def laptop_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(spark, tables_dir, LAPTOP)


def churn_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_rows(spark, tables_dir, CHURN)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that several steps read."""
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
