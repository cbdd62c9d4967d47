"""Queries over logged training runs (one row per run, params and metrics as maps)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.dates import seconds_between

LAPTOP_EXPERIMENT_SUFFIX = "laptop_price_experiment"
CHURN_EXPERIMENT_SUFFIX = "churn_risk_experiment"


def latest_run_per_experiment(runs: DataFrame) -> DataFrame:
    """Per experiment: the run with the latest start (ties to the greatest run_id) and the run count."""
    pick = F.struct("start_time", "run_id", "run_name", "status")
    agg = runs.groupBy("experiment_id").agg(F.max(pick).alias("__r"), F.count(F.lit(1)).alias("num_runs"))
    return agg.select(
        "experiment_id", "__r.run_id", "__r.run_name", "__r.status", "__r.start_time", "num_runs"
    )


def best_run_per_experiment(runs: DataFrame) -> DataFrame:
    """Per experiment, the best finished run: lowest rmse for laptop price, highest f1 for churn.

    Runs without the metric, or with NaN, are left out; ties go to the earlier
    start, then the smaller run_id.
    """
    laptop = F.col("experiment_name").endswith(LAPTOP_EXPERIMENT_SUFFIX)
    churn = F.col("experiment_name").endswith(CHURN_EXPERIMENT_SUFFIX)
    metric = F.when(laptop, F.lit("rmse")).when(churn, F.lit("f1"))
    value = F.when(laptop, F.col("metrics")["rmse"]).when(churn, F.col("metrics")["f1"])
    # Rank key: smaller is better (f1 negated so the highest wins).
    rank = F.when(laptop, value).otherwise(-value)
    ranked = (
        runs.where(F.col("status") == "FINISHED")
        .select("experiment_id", "run_id", "run_name", "start_time", "model_path",
                metric.alias("metric"), value.alias("metric_value"), rank.alias("__rank"))
        .where(F.col("metric").isNotNull() & F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
    )
    pick = F.struct("__rank", "start_time", "run_id", "run_name", "metric", "metric_value", "model_path")
    agg = ranked.groupBy("experiment_id").agg(F.min(pick).alias("__b"))
    return agg.select("experiment_id", "__b.run_id", "__b.run_name", "__b.metric", "__b.metric_value",
                      "__b.model_path")


def run_metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and logged metric, NaN kept."""
    return runs.select(
        "run_id", "experiment_id", "run_name", "status", F.explode("metrics").alias("metric", "value")
    )


def run_params_long(runs: DataFrame) -> DataFrame:
    """One row per run and logged parameter, text as logged."""
    return runs.select("run_id", "experiment_id", F.explode("params").alias("param", "value"))


def experiment_run_summary(runs: DataFrame) -> DataFrame:
    """Per experiment: runs by status, first and last start, mean duration of finished runs (s)."""
    finished = F.col("status") == "FINISHED"
    duration = F.when(finished & F.col("end_time").isNotNull(), seconds_between("start_time", "end_time"))
    return runs.groupBy("experiment_id").agg(
        F.min("experiment_name").alias("experiment_name"),
        F.count(F.lit(1)).alias("num_runs"),
        F.count_if(finished).alias("num_finished"),
        F.count_if(F.col("status") == "FAILED").alias("num_failed"),
        F.count_if(F.col("status") == "RUNNING").alias("num_running"),
        F.count_if(F.col("status") == "KILLED").alias("num_killed"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.avg(duration).alias("mean_duration_s"),
    )


def version_lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each registered model version with its source run's experiment, name, status and headline metric."""
    registered = versions.where(F.col("action") == "register").select("model_name", "version", "run_id")
    run_info = runs.select(
        "run_id", "experiment_id", "run_name", "status",
        F.col("metrics")["rmse"].alias("rmse"), F.col("metrics")["f1"].alias("f1"),
    )
    return registered.join(run_info, "run_id", "left").select(
        "model_name", "version", "run_id", "experiment_id", "run_name", "status", "rmse", "f1"
    )
