"""Jobs over the layer tables: silver and gold builds, feature tables and table maintenance.

Each job takes the folder of source tables, derives the bronze rows from the feed
table, stores what it builds in a fresh lakehouse below the cluster's shared folder
and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.common import churn_bronze, laptop_bronze
from lakeloom.plans import churn, laptop
from lakeloom.plans.medallion import build_gold, build_silver
from lakeloom.plans.tracks import CHURN, LAPTOP
from lakeloom.sources.history import VersionedTable
from lakeloom.functions.dates import day_after
from lakeloom.session import fresh_dir
from lakeloom.sources.lakehouse import Lakehouse, SchemaMismatchError, TableExistsError


def _lake_with_bronze(spark: SparkSession, tables_dir: str, track) -> Lakehouse:
    lake = Lakehouse.fresh(spark, f"{track.name}_lake")
    lake.create_layers()
    bronze = laptop_bronze(spark, tables_dir) if track is LAPTOP else churn_bronze(spark, tables_dir)
    lake.overwrite(bronze, "bronze", track.table)
    return lake


def _silver_lake(spark: SparkSession, tables_dir: str, track) -> Lakehouse:
    lake = _lake_with_bronze(spark, tables_dir, track)
    build_silver(lake, track)
    return lake


def laptop_silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed laptop rows, stored as silver with schema merge."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    return lake.read("silver", LAPTOP.table)


def churn_silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed churn rows, stored as silver with schema merge."""
    lake = _silver_lake(spark, tables_dir, CHURN)
    return lake.read("silver", CHURN.table)


def laptop_gold_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: laptops, mean price and mean weight per inch; stored as gold."""
    return build_gold(_silver_lake(spark, tables_dir, LAPTOP), LAPTOP)


def churn_gold_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: customer rows, mean balance and mean age; stored as gold."""
    return build_gold(_silver_lake(spark, tables_dir, CHURN), CHURN)


def laptop_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The laptop feature table derived from bronze text, stored in the silver layer."""
    lake = Lakehouse.fresh(spark, "laptop_features")
    lake.create_layers()
    return lake.overwrite(laptop.features(laptop_bronze(spark, tables_dir)), "silver", "laptop_features")


def churn_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn feature table derived from bronze text, stored in the silver layer."""
    lake = Lakehouse.fresh(spark, "churn_features")
    lake.create_layers()
    return lake.overwrite(churn.features(churn_bronze(spark, tables_dir)), "silver", "churn_features")


def laptop_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laptop features as a lazy plan over the feed (no table written)."""
    return laptop.features(laptop_bronze(spark, tables_dir))


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn features as a lazy plan over the feed (no table written)."""
    return churn.features(churn_bronze(spark, tables_dir))


# -- table maintenance -----------------------------------------------------------

def clone_working_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a working copy of silver churn once; a second run and later appends leave the source alone."""
    lake = _silver_lake(spark, tables_dir, CHURN)
    source = lake.read("silver", CHURN.table)
    copy = lake.clone_if_absent(source, "silver", "churn_working_copy")
    lake.clone_if_absent(source.limit(0), "silver", "churn_working_copy")  # second run: no change
    return copy


def schema_enforced_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try to overwrite silver laptops with a renamed column and no merge; the write is rejected."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    renamed = lake.read("silver", LAPTOP.table).withColumnRenamed("Weight_Kg", "Weight_Kgs")
    try:
        lake.overwrite(renamed, "silver", LAPTOP.table, merge_schema=False)
    except SchemaMismatchError as err:
        if "Weight_Kgs" not in str(err):
            raise
    else:
        raise RuntimeError("overwrite with an unknown column was not rejected")
    return lake.read("silver", LAPTOP.table)


def overwrite_with_schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver laptops with ``Weight_Kg`` renamed, merging schemas: the old column stays, NULL."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    renamed = lake.read("silver", LAPTOP.table).withColumnRenamed("Weight_Kg", "Weight_Kgs")
    return lake.overwrite(renamed, "silver", LAPTOP.table, merge_schema=True)


def describe_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the stored silver laptop table: position, name, type, nullability."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    return lake.describe("silver", LAPTOP.table)


# Price summary per laptop type over the session view of silver laptops.
LAPTOP_TYPE_PRICE_SQL = """
SELECT TypeName,
       count(*) AS num_rows,
       avg(CAST(Price_euros AS DOUBLE)) AS avg_price,
       CAST(min(Price_euros) AS DOUBLE) AS min_price,
       CAST(max(Price_euros) AS DOUBLE) AS max_price
FROM {view}
GROUP BY TypeName
"""


def laptop_type_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register silver laptops as a temporary view and summarise price by type with SQL."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    view = "silver_laptops"
    lake.read("silver", LAPTOP.table).createOrReplaceTempView(view)
    return spark.sql(LAPTOP_TYPE_PRICE_SQL.format(view=view))


def create_table_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the gold laptop table; a second create fails and leaves the first rows."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    gold = build_gold(lake, LAPTOP)
    lake.create(gold, "gold", "laptops_by_company_once")
    try:
        lake.create(gold.limit(1), "gold", "laptops_by_company_once")
    except TableExistsError:
        pass
    else:
        raise RuntimeError("second create of an existing table did not fail")
    return lake.read("gold", "laptops_by_company_once")


# -- load history ------------------------------------------------------------------

def _daily_loads(spark: SparkSession, tables_dir: str) -> VersionedTable:
    table = VersionedTable(spark, fresh_dir(spark, "bronze_laptops_versioned"))
    rows = laptop_bronze(spark, tables_dir)
    table.write_batches(rows.withColumn("_landing_day", day_after("source_file", LAPTOP.day_marker)), "_landing_day")
    return table


def table_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed one landing day at a time into a fresh bronze table; one history row per load."""
    return _daily_loads(spark, tables_dir).history().select(
        "version", "operation", "landing_day", "num_output_rows", "num_columns"
    )


def read_version_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the daily loads, read the bronze table as of version floor(last / 2)."""
    table = _daily_loads(spark, tables_dir)
    return table.read_as_of(table.latest_version() // 2)


def version_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy silver, append it to itself, append with a new column; rows and columns per version."""
    lake = _silver_lake(spark, tables_dir, LAPTOP)
    source = lake.read("silver", LAPTOP.table)
    table = VersionedTable(spark, fresh_dir(spark, "silver_laptops_versioned"))
    table.write(source, mode="overwrite")
    table.write(table.read_as_of(0), mode="append")
    current = table.read_as_of(1)
    table.write(current.withColumn("Price_euros_2", F.col("Price_euros")), mode="append", merge_schema=True)
    shapes = []
    for v, op in [(0, "create"), (1, "append"), (2, "append")]:
        rows = table.read_as_of(v)
        nulls = (
            F.count_if(F.col("Price_euros_2").isNull()) if "Price_euros_2" in rows.columns else F.count(F.lit(1))
        )
        shapes.append(
            rows.agg(F.count(F.lit(1)).alias("num_rows"), nulls.alias("null_price_euros_2")).select(
                F.lit(v).cast("bigint").alias("version"),
                F.lit(op).alias("operation"),
                "num_rows",
                F.lit(len(rows.columns)).cast("int").alias("num_columns"),
                "null_price_euros_2",
            )
        )
    out = shapes[0].unionByName(shapes[1]).unionByName(shapes[2])
    if source.count() != table.read_as_of(0).count():
        raise RuntimeError("source or version 0 changed")
    return out
