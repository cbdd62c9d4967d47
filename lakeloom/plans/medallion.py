"""The medallion job: landed CSV files to bronze, silver and gold tables, in order.

Each stage reads the stored table of the stage before it, so a stage starts only
after the previous write succeeded, and a failure leaves earlier tables as written
and later ones unchanged. Every stage replaces its table, so a rerun leaves the same
tables as one run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeloom.plans import churn, laptop
from lakeloom.plans.tracks import Track
from lakeloom.session import path_exists
from lakeloom.sources.history import HISTORY_SCHEMA
from lakeloom.sources.lakehouse import Lakehouse
from lakeloom.sources.landing import read_landed

SILVER = {"laptop": laptop.silver, "churn": churn.silver}
GOLD = {"laptop": laptop.gold, "churn": churn.gold}
GOLD_TABLE = {"laptop": "laptops_by_company", "churn": "churn_by_geography"}


def load_bronze(lake: Lakehouse, track: Track, landing_folder: str) -> DataFrame:
    """Read every landed CSV file of ``track`` and replace the bronze table with its rows.

    Appends one row to ``bronze.<table>_load_history`` with the number of rows written.
    """
    rows = read_landed(lake.spark, landing_folder, track.csv_columns)
    obs = Observation(f"bronze_{track.name}")
    counted = rows.hint("rebalance").observe(obs, F.count(F.lit(1)).alias("n"))  # few table files, however many landed
    out = lake.overwrite(counted, "bronze", track.table)
    record_load(lake, track, int(obs.get["n"]), len(track.bronze_columns))
    return out


def record_load(lake: Lakehouse, track: Track, num_rows: int, num_columns: int) -> None:
    """Append a row to the bronze table's load history: version, operation, rows and columns.

    The history is a Parquet folder beside the layers (not a catalog table), so the
    layer schemas list only the layer tables themselves.
    """
    spark = lake.spark
    path = load_history_path(lake, track)
    version = 0
    if path_exists(spark, path):
        last = spark.read.schema(HISTORY_SCHEMA).parquet(path).agg(F.max("version")).collect()[0][0]
        version = 0 if last is None else int(last) + 1
    row = [(version, "overwrite" if version else "create", version, None, num_rows, None, num_columns,
            dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_history_path(lake: Lakehouse, track: Track) -> str:
    return f"{lake.location}/_history/bronze_{track.table}"


def build_silver(lake: Lakehouse, track: Track) -> DataFrame:
    """Type the stored bronze table and overwrite silver with schema merge.

    For laptops, the number of values per typed column whose non-NULL text did not
    parse is appended to ``_history/silver_<table>_cast_failures``.
    """
    bronze = lake.read("bronze", track.table)
    silver = SILVER[track.name](bronze)
    lake.overwrite(silver, "silver", track.table, merge_schema=True)
    if track.name == "laptop":
        failures = laptop.silver_cast_failures(bronze).withColumn("built_at", F.current_timestamp())
        failures.coalesce(1).write.mode("append").parquet(f"{lake.location}/_history/silver_{track.table}_cast_failures")
    return lake.read("silver", track.table).select(*silver.columns)


def build_gold(lake: Lakehouse, track: Track) -> DataFrame:
    """Aggregate the stored silver table and overwrite the gold table."""
    gold = GOLD[track.name](lake.read("silver", track.table))
    lake.overwrite(gold, "gold", GOLD_TABLE[track.name])
    return read_gold(lake, track)


def read_gold(lake: Lakehouse, track: Track) -> DataFrame:
    gold = lake.read("gold", GOLD_TABLE[track.name])
    count_col = gold.columns[1]
    return gold.orderBy(F.desc(count_col), F.asc_nulls_last(gold.columns[0]))


def run_medallion(lake: Lakehouse, track: Track, landing_folder: str) -> DataFrame:
    """Landed files to bronze, silver and gold, each stored; returns the gold rows."""
    lake.create_layers()
    load_bronze(lake, track, landing_folder)
    build_silver(lake, track)
    return build_gold(lake, track)


def layer_tables(track: Track) -> list[tuple[str, str]]:
    """The (layer, table) pairs the medallion job writes for ``track``."""
    return [("bronze", track.table), ("silver", track.table), ("gold", GOLD_TABLE[track.name])]
