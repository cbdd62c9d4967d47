"""Profiling, sampling and feed-quality jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import day_after, utc_date
from lakeloom.jobs.common import churn_bronze, laptop_bronze, source_table
from lakeloom.jobs.layers import churn_features, laptop_features
from lakeloom.operators import changes, profiling, quality
from lakeloom.operators.split import mark_split
from lakeloom.plans import churn, laptop
from lakeloom.plans.tracks import CHURN, LAPTOP
from lakeloom.sources.lakehouse import Lakehouse


def key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct keys in each bronze feed (NULL counted as one key)."""
    parts = []
    for track, rows in ((LAPTOP, laptop_bronze(spark, tables_dir)), (CHURN, churn_bronze(spark, tables_dir))):
        parts.append(profiling.key_uniqueness(rows, track.key).select(F.lit(track.name).alias("track"), "*"))
    return parts[0].unionByName(parts[1])


def churn_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per churn label value in the feature table, with its share."""
    return profiling.value_counts(churn_features(spark, tables_dir), "Exited")


def nominal_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, unique, top and freq of each bronze laptop text column."""
    cols = list(LAPTOP.csv_columns) + ["source_file"]
    return profiling.describe_nominal(laptop_bronze(spark, tables_dir), cols)


def column_info_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each churn feature column with its type and non-NULL count."""
    return profiling.column_info(churn_features(spark, tables_dir))


def log_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 equal-width bins of ln(price) over laptop features with a positive price."""
    rows = laptop_features(spark, tables_dir).where(F.col("Price_euros") > 0)
    return profiling.histogram(rows.select(F.log("Price_euros").alias("y")), "y", 100)


def feature_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, distinct values and numeric statistics of every laptop feature column."""
    return profiling.data_profile(laptop_features(spark, tables_dir))


def approx_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts and quartiles of every numeric churn feature."""
    return profiling.approx_profile(churn_features(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per laptop type."""
    return profiling.approx_group_quantiles(
        laptop_features(spark, tables_dir), "TypeName", "Price_euros", [0.1, 0.5, 0.9], ["p10", "p50", "p90"]
    )


def _silver_laptops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return laptop.silver(laptop_bronze(spark, tables_dir))


def random_row_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1000 silver laptop rows drawn without replacement, repeatable for seed 42."""
    return profiling.sample_rows(_silver_laptops(spark, tables_dir), 1000, seed=42)


def ordered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten silver laptop rows in a repeatable order."""
    order = [F.asc_nulls_last("laptop_ID"), F.asc("arrived_at"), F.asc("source_file"), F.asc_nulls_last("Price_euros")]
    return profiling.preview(_silver_laptops(spark, tables_dir), 10, order)


def feed_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze laptop rows with exact copies removed."""
    return changes.exact_dedup(laptop_bronze(spark, tables_dir))


def _laptop_order():
    return [("arrived_at", F.col("arrived_at")), ("source_file", F.col("source_file"))]


def _churn_order():
    return [
        ("extract_day", day_after("source_file", CHURN.day_marker)),
        ("arrived_at", F.col("arrived_at")),
        ("RowNumber", F.col("RowNumber")),
    ]


def laptop_listing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge silver laptop rows into a table keyed by laptop_ID, latest arrival winning.

    The rows are merged in two batches, later landing days first; any batch order
    gives the same table.
    """
    rows = _silver_laptops(spark, tables_dir)
    day = day_after("source_file", LAPTOP.day_marker)
    lake = Lakehouse.fresh(spark, "laptop_upsert")
    lake.create_layers()
    median_day = rows.agg(F.percentile_approx(day, 0.5)).collect()[0][0]
    late = rows.where(day > F.lit(median_day)) if median_day else rows.limit(0)
    early = rows.where(~(day > F.lit(median_day)) | day.isNull()) if median_day else rows
    table = lake.overwrite(changes.merge_latest(None, late, "laptop_ID", _laptop_order()), "silver", "laptop_listings")
    return lake.overwrite(changes.merge_latest(table, early, "laptop_ID", _laptop_order()), "silver", "laptop_listings")


def churn_customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge silver churn snapshots into a table keyed by CustomerId, latest extract winning."""
    rows = churn.silver(churn_bronze(spark, tables_dir))
    lake = Lakehouse.fresh(spark, "churn_upsert")
    lake.create_layers()
    return lake.overwrite(changes.merge_latest(None, rows, "CustomerId", _churn_order()), "silver", "customers")


CHURN_TRACKED = ["Surname", "CreditScore", "Geography", "Gender_obj", "Age", "Tenure", "Balance", "NumOfProducts",
                 "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited"]
CHURN_HISTORY_KEEP = ["Balance", "Exited", "Tenure"]


def churn_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity history per customer: one row per stretch of unchanged attributes.

    The extracts are merged in two batches (earlier landing days, then the rest)
    into a stored history, closing ranges whose attributes changed.
    """
    rows = churn.silver(churn_bronze(spark, tables_dir))
    day = day_after("source_file", CHURN.day_marker)
    within = [F.col("arrived_at"), F.col("RowNumber")]
    cut = rows.agg(F.percentile_approx(day, 0.5)).collect()[0][0]
    first = rows.where(day <= F.lit(cut)) if cut else rows
    rest = rows.where(~(day <= F.lit(cut)) | day.isNull()) if cut else rows.limit(0)
    lake = Lakehouse.fresh(spark, "churn_history")
    lake.create_layers()
    cols = list(dict.fromkeys(CHURN_TRACKED + CHURN_HISTORY_KEEP))
    daily = lake.overwrite(changes.daily_last_rows(first, "CustomerId", day, within, cols), "silver", "customer_daily")
    history = lake.overwrite(changes.runs_from_daily(daily, "CustomerId", CHURN_TRACKED, CHURN_HISTORY_KEEP),
                             "gold", "customer_history")
    merged, combined = changes.merge_validity_history(history, daily, rest, "CustomerId", day, within,
                                                      CHURN_TRACKED, CHURN_HISTORY_KEEP)
    lake.overwrite(combined, "silver", "customer_daily")
    return lake.overwrite(merged, "gold", "customer_history")


def laptop_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings re-sent with a different price: first and latest price, rows and % change."""
    out = changes.value_changes(
        _silver_laptops(spark, tables_dir), "laptop_ID", "Price_euros", [F.col("arrived_at"), F.col("source_file")]
    )
    return out.select("laptop_ID", F.col("first_value").alias("first_price"),
                      F.col("last_value").alias("last_price"), "num_versions", "pct_change")


def _quarantine(spark: SparkSession, tables_dir: str, track, checks, silver_fn) -> DataFrame:
    rows = laptop_bronze(spark, tables_dir) if track is LAPTOP else churn_bronze(spark, tables_dir)
    clean, bad = quality.split_quarantine(rows, checks)
    lake = Lakehouse.fresh(spark, f"{track.name}_quarantine")
    lake.create_layers()
    stored = lake.overwrite(bad, "bronze", f"{track.table}_quarantine")
    lake.overwrite(silver_fn(clean), "silver", track.table, merge_schema=True)
    return stored


def laptop_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze laptop rows whose typed fields fail to parse, with the failing fields."""
    return _quarantine(spark, tables_dir, LAPTOP, quality.laptop_checks(), laptop.silver)


def churn_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze churn rows failing numeric, flag or category checks, with the failing fields."""
    return _quarantine(spark, tables_dir, CHURN, quality.churn_checks(), churn.silver)


def feature_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test flag per feature row of both tracks, from a hash of the key."""
    lap = mark_split(laptop_features(spark, tables_dir), "laptop_ID").select(
        F.lit("laptop").alias("track"), F.col("laptop_ID").alias("key"), "is_test")
    chu = mark_split(churn_features(spark, tables_dir), "CustomerId").select(
        F.lit("churn").alias("track"), F.col("CustomerId").alias("key"), "is_test")
    return lap.unionByName(chu)


def feed_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landing day: rows, rows arriving on a later UTC date, longest delay in days."""
    parts = []
    for track, table in ((LAPTOP, "laptop_feed"), (CHURN, "churn_feed")):
        rows = source_table(spark, tables_dir, table).select(
            day_after("source_file", track.day_marker).alias("landing_day"),
            utc_date("arrived_at").alias("arrival_day"),
        )
        delay = F.datediff("arrival_day", "landing_day")
        parts.append(
            rows.groupBy("landing_day").agg(
                F.count(F.lit(1)).alias("num_rows"),
                F.count_if(delay > 0).alias("num_late"),
                F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
            ).select(F.lit(track.name).alias("feed"), "*")
        )
    return parts[0].unionByName(parts[1])
