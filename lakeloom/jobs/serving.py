"""Answer scoring requests with the model version each request refers to.

For every request the model reference (alias, stage or version) is resolved as of
``sent_at`` from the registry log. The model stored with that version's registration
answers: an intercept, a weight per feature, and tree leaves that add their value where
all their tests hold. Request rows become maps from feature names to numbers, so both
request layouts and all model families are scored by one expression, without fitting
anything. Rejected requests and references that lead to no stored model give error rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.common import source_table
from lakeloom.operators import registry, requests

LAPTOP_PREFIX = "laptop-price-"
CHURN_PREFIX = "churn-risk-"


def stored_model_score(features: Column, intercept: Column, weights: Column, rules: Column) -> Column:
    """The intercept plus all weights and rules. Absent features are 0; a missing number that the model uses gives NULL."""
    def value(name: Column) -> Column:
        return F.when(F.map_contains_key(features, name), F.element_at(features, name)).otherwise(0.0)

    def holds(test: Column) -> Column:
        x = value(test["feature"])
        above = F.when(test["above"].isNull(), True).otherwise(x > test["above"])
        return above & F.when(test["upto"].isNull(), True).otherwise(x <= test["upto"])

    def leaf(rule: Column) -> Column:
        reached = F.forall(rule["tests"], holds)
        return F.when(reached, rule["value"]).when(~reached, 0.0)

    linear = F.aggregate(weights, F.lit(0.0), lambda total, w: total + w["weight"] * value(w["feature"]))
    return intercept + linear + F.aggregate(rules, F.lit(0.0), lambda total, r: total + leaf(r))


def stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model stored with each registered version: model_name, version, output, intercept, weights and rules."""
    events = source_table(spark, tables_dir, "model_versions")
    registered = events.where("action = 'register'").groupBy("model_name", "version").agg(
        F.min_by("event_id", F.struct("event_time", "event_id")).alias("event_id"))
    return registered.join(source_table(spark, tables_dir, "served_models"), "event_id").drop("event_id")


def price_of(output: Column, score: Column) -> Column:
    """The price that a stored model's score stands for."""
    return F.when(output == "log_price", F.exp(score)).otherwise(score)


def class_of(score: Column) -> Column:
    """The churn class that a stored model's score stands for."""
    return (score > 0).cast("int")


def _answers(spark: SparkSession, tables_dir: str, reqs: DataFrame) -> DataFrame:
    """One row per accepted request row or rejected request, with the stored model's ``output`` and ``score``, or ``error``."""
    events = source_table(spark, tables_dir, "model_versions")
    resolved = registry.resolve_requests(reqs, events).select("request_id", "model_name", F.col("resolved_version").alias("version"))
    models = resolved.join(stored_models(spark, tables_dir), ["model_name", "version"], "left")
    rows = requests.checked_rows(reqs).withColumnRenamed("error", "request_error").join(models, "request_id", "left")
    error = (
        F.when(F.col("request_error").isNotNull(), F.col("request_error"))
        .when(F.col("model_ref").isNull(), "no_model_named")
        .when(F.col("version").isNull(), "model_not_found")
        .when(F.col("output").isNull(), "model_not_stored")
    )
    features = requests.feature_map(F.col("cells"), F.col("layout"))
    answered = requests.once(rows, error=error, features=features)
    score = stored_model_score(F.col("features"), F.col("intercept"), F.col("weights"), F.col("rules"))
    return answered.select("request_id", "row_index", "model_name", F.col("version").alias("resolved_version"), "output",
                           F.when(F.col("error").isNull(), score).alias("score"), "error")


def laptop_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price per accepted request row from the referenced model version, or an error row."""
    reqs = source_table(spark, tables_dir, "score_requests").where(F.col("endpoint").startswith(LAPTOP_PREFIX))
    price = price_of(F.col("output"), F.col("score"))
    return _answers(spark, tables_dir, reqs).select("request_id", "row_index", "model_name", "resolved_version", price.alias("prediction"), "error")


def churn_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn class and, where the model gives one, probability per accepted request row, or an error row."""
    reqs = source_table(spark, tables_dir, "score_requests").where(F.col("endpoint").startswith(CHURN_PREFIX))
    probability = F.when(F.col("output") == "churn", 1 / (1 + F.exp(-F.col("score"))))
    return _answers(spark, tables_dir, reqs).select(
        "request_id", "row_index", "model_name", "resolved_version", probability.alias("probability"), class_of(F.col("score")).alias("prediction"), "error")


def serving_shadow_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay past requests through each model's champion and candidate: how far do their answers differ?

    One row per model with both aliases. Every data row of every accepted request that names
    the model is answered by both versions in one pass; compared are prices, or churn classes.
    """
    events = source_table(spark, tables_dir, "model_versions")
    versions = registry.alias_state(events).where("alias in ('champion', 'candidate')").groupBy("model_name").pivot(
        "alias", ["champion", "candidate"]).agg(F.max("version")).where("champion is not null and candidate is not null")
    pairs = versions
    for role in ("champion", "candidate"):
        stored = stored_models(spark, tables_dir).select("model_name", F.col("version").alias(role), F.struct("output", "intercept", "weights", "rules").alias(f"{role}_model"))
        pairs = pairs.join(stored, ["model_name", role], "left")
    reqs = source_table(spark, tables_dir, "score_requests").where("model_ref is not null")
    rows = requests.checked_rows(reqs).where("error is null").withColumn("model_name", registry.parse_model_ref(F.col("model_ref"))["name"])
    rows = requests.once(rows.join(pairs, "model_name"), features=requests.feature_map(F.col("cells"), F.col("layout")))
    answers = {}
    for role in ("champion", "candidate"):
        model = F.col(f"{role}_model")
        score = stored_model_score(F.col("features"), model["intercept"], model["weights"], model["rules"])
        answers[role] = F.when(F.col("endpoint").startswith(LAPTOP_PREFIX), price_of(model["output"], score)).otherwise(class_of(score).cast("double"))
    both = requests.once(rows, **{f"by_{role}": answer for role, answer in answers.items()}).where("by_champion is not null and by_candidate is not null")
    gap = F.abs(F.col("by_champion") - F.col("by_candidate"))
    compared = both.groupBy("model_name").agg(
        F.count("*").alias("num_rows"), F.avg("by_champion").alias("mean_champion"), F.avg("by_candidate").alias("mean_candidate"),
        F.avg(gap).alias("mean_abs_diff"), F.max(gap).alias("max_abs_diff"))
    return versions.join(compared, "model_name", "left").select(
        "model_name", F.col("champion").alias("champion_version"), F.col("candidate").alias("candidate_version"),
        F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"), "mean_champion", "mean_candidate", "mean_abs_diff", "max_abs_diff")
