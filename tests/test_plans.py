"""Physical plans: feature and silver projections stay shuffle-free, JVM-only and column-pruned."""

from __future__ import annotations

import re

from lakeloom.jobs.common import churn_bronze, laptop_bronze
from lakeloom.plans import churn, laptop


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_features_have_no_shuffle_or_python(spark, small):
    for df in (laptop.silver(laptop_bronze(spark, small)), laptop.features(laptop_bronze(spark, small)),
               churn.silver(churn_bronze(spark, small)), churn.features(churn_bronze(spark, small))):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "WholeStageCodegen" in text or "*(" in text


def test_gold_reads_only_the_columns_it_uses(spark, small):
    gold = laptop.gold(laptop.silver(laptop_bronze(spark, small)))
    text = plan_text(gold)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"Company", "Inches", "Weight", "Price_euros"}
    assert "HashAggregate" in text and "partial_" in text


def test_feature_code_is_short_enough_for_java_to_compile(spark, small):
    codegen = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    for df in (laptop.features(laptop_bronze(spark, small)), churn.features(churn_bronze(spark, small))):
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", df._jdf.queryExecution().explainString(codegen))
        assert sizes and max(map(int, sizes)) < 8000
