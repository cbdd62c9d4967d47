"""What the price model says about the market: underpriced listings and a price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import day_after
from lakeloom.functions.numbers import parse_whole
from lakeloom.jobs.common import laptop_bronze
from lakeloom.jobs.ml import fit_laptop_run, laptop_split
from lakeloom.models import fitting
from lakeloom.models.columns import linear_prediction
from lakeloom.operators.changes import latest_per_key
from lakeloom.plans import laptop
from lakeloom.plans.tracks import LAPTOP


def current_listings(bronze: DataFrame) -> DataFrame:
    """The bronze row behind each row of the listings table: per laptop_ID the latest arrival, ties as that table breaks them."""
    silver = laptop.silver_columns(bronze.columns)
    keyed = bronze.withColumn("__id", parse_whole("laptop_ID", "int"))
    order = [("arrived_at", F.col("arrived_at")), ("source_file", F.col("source_file")), ("silver", F.struct(*[c for n, c in silver if n != "laptop_ID"]))]
    return latest_per_key(keyed, "__id", order).drop("__id")


def laptop_underpriced_listings(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """Per laptop type the ten current listings priced furthest below what the price model expects."""
    split = laptop_split(spark, tables_dir)
    try:
        model, _, _ = fit_laptop_run(split, "all_features")
    finally:
        split.release()
    listings = laptop.features(current_listings(laptop_bronze(spark, tables_dir))).withColumn("prediction", linear_prediction(model))
    cheap = listings.where("Price_euros > 0 and prediction > 0").withColumn("discount", 1 - F.col("Price_euros") / F.col("prediction")).where("discount > 0")
    place = F.row_number().over(Window.partitionBy("TypeName").orderBy(F.desc("discount"), "laptop_ID"))
    return cheap.withColumn("place", place).where(F.col("place") <= most).select(
        "TypeName", "place", "laptop_ID", "Company", "Price_euros", "prediction", "discount")


def laptop_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month: listings, mean price, and the price level (first month 100) with brand and configuration taken out.

    One least-squares fit of the log price over all complete listings, with a 0/1 column per month.
    """
    bronze = laptop_bronze(spark, tables_dir).distinct()
    month = F.date_format(F.trunc(day_after("source_file", LAPTOP.day_marker), "month"), "yyyy-MM-dd")
    rows = laptop.features(bronze, month.alias("month")).where("Price_euros > 0 and month is not null").dropna(subset=laptop.FEATURE_COLUMNS).persist()
    try:
        months = rows.groupBy("month").agg(F.count("*").alias("num_listings"), F.avg("Price_euros").alias("mean_price")).orderBy("month").collect()  # a row per month
        if not months:
            return spark.createDataFrame([], "month date, num_listings bigint, mean_price double, price_index double")
        model = fitting.fit_regression(rows, laptop.LABEL, laptop.NUMERIC_FEATURES, [*laptop.CATEGORICAL_FEATURES, "month"], "price_index", log_label=True)
    finally:
        rows.unpersist()
    weights = dict(fitting.coefficients(model))
    level = {value: weights[name] for feature, value, name in model.one_hot if feature == "month"}
    out = [(m.month, m.num_listings, m.mean_price, level[m.month] - level[months[0].month]) for m in months]
    found = spark.createDataFrame(out, "month string, num_listings bigint, mean_price double, gap double")
    return found.select(F.to_date("month").alias("month"), "num_listings", "mean_price", (100 * F.exp("gap")).alias("price_index"))
