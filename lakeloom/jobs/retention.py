"""Bank customers over time: who leaves next, who left when, and who may leave now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import day_after
from lakeloom.functions.numbers import parse_whole
from lakeloom.jobs.common import churn_bronze, stored
from lakeloom.jobs.ml import churn_split, fit_churn_run, store_result
from lakeloom.models import fitting
from lakeloom.models.encoding import quote_ident
from lakeloom.operators import metrics
from lakeloom.operators.changes import latest_per_key
from lakeloom.plans import churn
from lakeloom.plans.tracks import CHURN
from lakeloom.session import side_by_side

SIDE_BY_SIDE = 4  # months at a time; their jobs share the cluster
FEATURES = [*churn.NUMERIC_FEATURES, *churn.CATEGORICAL_FEATURES]


def _extract_day() -> Column:
    return day_after("source_file", CHURN.day_marker)


def snapshots(bronze: DataFrame) -> DataFrame:
    """One row per customer and extract day: CustomerId, extract_day, the features as of that day and Exited (0 or 1).

    Of several rows of a day the last one counts, by arrival and then row number. Rows without
    a customer number or extract day, and those whose Exited is neither 0 nor 1, are left out.
    """
    keyed = bronze.select("*", parse_whole("CustomerId", "int").alias("__id"), _extract_day().alias("__day")).where("__id is not null and __day is not null")
    last = keyed.groupBy("__id", "__day").agg(F.max(F.struct("arrived_at", "RowNumber", F.struct(*bronze.columns).alias("row"))).alias("last"))
    rows = last.select("last.row.*", "__day")
    return churn.features(rows, F.col("__day").alias("extract_day")).where("Exited in (0, 1) and CustomerId is not null")


def forward_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshots of active customers with the day and the label of their next snapshot. The last one has no outcome yet and goes."""
    later = Window.partitionBy("CustomerId").orderBy("extract_day")
    ahead = snapshots.withColumns({"next_day": F.lead("extract_day").over(later), "exited_next": F.lead("Exited").over(later)})
    return ahead.where("Exited = 0 and next_day is not null").select("CustomerId", "extract_day", *FEATURES, "next_day", "exited_next")


def churn_forward_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows that predict ahead: features on one extract day, labelled by whether the customer's next extract shows them gone."""
    return store_result(spark, forward_rows(snapshots(churn_bronze(spark, tables_dir))), "churn_forward_training")


def monthly_flow(snapshots: DataFrame) -> DataFrame:
    """Per month how many customers joined, returned and left, and how much balance left with them; months without extracts too.

    A customer's state at a month's end is their latest snapshot so far. Only changes between
    months are added up, then totals run over the months.
    """
    month = F.trunc("extract_day", "month").alias("month")
    state = F.struct("extract_day", (F.col("Exited") == 0).alias("active"), F.coalesce("Balance", F.lit(0.0)).cast("decimal(28,6)").alias("balance"))
    ends = snapshots.groupBy("CustomerId", month).agg(F.max(state).alias("now"))
    ends = ends.withColumn("then", F.lag("now").over(Window.partitionBy("CustomerId").orderBy("month")))
    now, then, new = F.col("now.active"), F.coalesce("then.active", F.lit(False)), F.col("then").isNull()
    held = F.when(now, F.col("now.balance")).otherwise(0) - F.when(then, F.col("then.balance")).otherwise(0)
    changes = ends.groupBy("month").agg(
        F.count_if(now & new).alias("joined"), F.count_if(now & ~new & ~then).alias("returned"), F.count_if(~now & then).alias("left_bank"),
        F.sum(held).alias("held"), F.sum(F.when(~now & then, F.col("then.balance"))).alias("lost"))
    span = snapshots.agg(F.trunc(F.min("extract_day"), "month").alias("a"), F.trunc(F.max("extract_day"), "month").alias("b")).where("a is not null")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    full = months.join(changes, "month", "left").fillna(0, ["joined", "returned", "left_bank"])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    grown = F.col("joined") + F.col("returned") - F.col("left_bank")
    closing = F.sum(grown).over(so_far)
    return full.select(
        "month", (closing - grown).alias("opening"), "joined", "returned", "left_bank", closing.alias("closing"),
        F.coalesce(F.sum("held").over(so_far), F.lit(0)).cast("double").alias("closing_balance"), F.coalesce("lost", F.lit(0)).cast("double").alias("lost_balance"))


def churn_monthly_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll-forward of the bank's customers and of the balance that left with them."""
    return monthly_flow(snapshots(churn_bronze(spark, tables_dir)))


def feature_effects(model: fitting.FittedModel) -> dict[str, Column]:
    """What each feature adds to a linear model's score. A NULL or unseen category adds nothing."""
    weights = dict(fitting.coefficients(model))
    effects = {c: F.lit(weights[c]) * (F.col(quote_ident(c)).cast("double") - F.lit(mean)) / F.lit(deviation)
               for c in model.numeric for mean, deviation in [model.scaling.get(c, (0.0, 1.0))]}
    for c in model.categorical:
        effect = F.lit(0.0)
        for feature, level, name in model.one_hot:
            if feature == c:
                effect = F.when(F.col(quote_ident(c)) == level, weights[name]).otherwise(effect)
        effects[c] = effect
    return effects


def current_customers(bronze: DataFrame) -> DataFrame:
    """Features, Surname, extract_day and Exited of the bronze row behind each row of the customer table: the latest extract, ties as that table breaks them."""
    silver = F.struct(*[c for n, c in churn.silver_columns(bronze.columns) if n != "CustomerId"])
    order = [("day", _extract_day()), ("arrived_at", F.col("arrived_at")), ("RowNumber", F.col("RowNumber")), ("silver", silver)]
    current = latest_per_key(bronze.withColumn("__id", parse_whole("CustomerId", "int")), "__id", order)
    return churn.features(current, F.col("Surname"), _extract_day().alias("extract_day"))


def churn_retention_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current customer with their risk of leaving and the features that raise it above average, strongest first."""
    rows = current_customers(churn_bronze(spark, tables_dir))
    rows = rows.where("Exited = 0 and CustomerId is not null").dropna(subset=churn.NUMERIC_FEATURES)
    split = churn_split(spark, tables_dir)
    try:
        model, train, _ = fit_churn_run(split, "scaled")
        effects = feature_effects(model)
        usual = train.agg(*[F.avg(e).alias(c) for c, e in effects.items()]).first()
    finally:
        split.release()
    raised = F.array(*[F.struct((e - F.lit(usual[c] or 0.0)).alias("effect"), F.lit(c).alias("feature")) for c, e in effects.items()])
    reasons = F.transform(F.sort_array(F.filter(raised, lambda r: r["effect"] > 0), asc=False), lambda r: r["feature"])
    scored = fitting.score(model.model, rows.withColumn("reasons", reasons))
    return store_result(spark, scored.select("CustomerId", "Surname", "extract_day", "probability", "reasons"), "churn_retention_list")


def churn_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the churn model would have predicted each month, trained only on outcomes known before that month."""
    rows = stored(forward_rows(snapshots(churn_bronze(spark, tables_dir))).dropna(subset=FEATURES).withColumn("month", F.trunc("extract_day", "month")), "forward_rows")

    def test_month(month: dt.date) -> tuple:
        train, test = rows.where(F.col("next_day") < F.lit(month)), rows.where(F.col("month") == F.lit(month))
        seen = train.agg(F.count("*").alias("n"), F.count_distinct("exited_next").alias("labels")).first()
        tested = test.agg(F.count("*").alias("n"), F.avg("exited_next").alias("rate")).first()
        if seen.labels < 2:
            return month, seen.n, tested.n, tested.rate, None, None, None
        model = fitting.fit_logistic(train, "exited_next", churn.NUMERIC_FEATURES, churn.CATEGORICAL_FEATURES, "scaled", scaled=True)
        scored = stored(model.transform(test).select("exited_next", "probability", "prediction"), "backtest")
        return (month, seen.n, tested.n, tested.rate, scored.agg(F.avg("probability")).first()[0],
                metrics.confusion_metrics(scored, "exited_next", "prediction").first().f1, metrics.roc_auc(scored, "exited_next", "probability").first().auc)

    months = [r.month for r in rows.select("month").distinct().orderBy("month").collect()]  # a few dozen
    out = side_by_side(spark, test_month, months, SIDE_BY_SIDE)
    return spark.createDataFrame(out, "month date, num_train_rows bigint, num_test_rows bigint, churn_rate double, mean_probability double, f1 double, roc_auc double")
