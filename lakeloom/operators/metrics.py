"""Model evaluation over tables of labels and predictions.

Each metric is one aggregate (or a grouped aggregate plus exact running totals),
so it can be checked without a fitted model and runs on any table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.ranking import running_totals


def regression_metrics(scored: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """rmse, mse, mae and r2 = 1 - SSE / (sum of squares around the label mean); rows counted.

    r2 is computed as 1 - mse / var_pop(label), the same ratio without a second pass;
    it is NULL when all labels are equal. Rows without a label count but add no error.
    """
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    y = F.col(label).cast("double")
    rows = scored.where(F.col(prediction).isNotNull())
    grouped = rows.groupBy(*(by or []))
    agg = grouped.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_error"),
        F.var_pop(y).alias("__var"),
    )
    return agg.select(
        *(by or []), "num_rows",
        F.sqrt("mse").alias("rmse"), "mse", "mae", "mean_error",
        (F.lit(1.0) - F.try_divide("mse", "__var")).alias("r2"),
    )


def confusion_metrics(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """tp, fp, tn, fn and f1 of class 1, precision, recall, accuracy (0 for an empty denominator)."""
    y = F.col(label)
    p = F.col(predicted)
    agg = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        "tp", "fp", "tn", "fn",
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
    )


def log_loss(scored: DataFrame, label: str, probability: str, eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(probability).cast("double"), F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return scored.agg(F.avg(loss).alias("log_loss"))


def class_counts_by_score(scored: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    return scored.groupBy(*(by or []), F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve: share of (positive, negative) pairs ranked correctly, ties half.

    Computed exactly from per-score class counts and running totals of negatives,
    never by pairing rows. NULL when a class is missing.
    """
    parts = list(by or [])
    counts = class_counts_by_score(scored, label, score, parts)
    ranked = running_totals(counts, "score", ["neg"], parts)
    agg = ranked.groupBy(*parts).agg(
        F.sum("pos").alias("num_pos"),
        F.sum("neg").alias("num_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("__wins"),
    )
    return agg.select(
        *parts,
        F.col("num_pos").cast("bigint").alias("num_pos"),
        F.col("num_neg").cast("bigint").alias("num_neg"),
        F.when((F.col("num_pos") > 0) & (F.col("num_neg") > 0),
               F.col("__wins") / (F.col("num_pos").cast("double") * F.col("num_neg"))).alias("auc"),
    )


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) from +infinity down through every distinct score.

    At threshold t, fpr and tpr are the shares of negatives and positives scored at
    or above t. The first point is (+inf, 0, 0) and the last reaches (1, 1).
    """
    counts = class_counts_by_score(scored, label, score)
    ranked = running_totals(counts, "score", ["pos", "neg"], descending=True)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    P, N = float(totals.P or 0), float(totals.N or 0)

    points = ranked.select(
        F.col("score").alias("threshold"),
        rate_expr("neg", N).alias("fpr"),
        rate_expr("pos", P).alias("tpr"),
    )
    spark = scored.sparkSession
    origin = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(points).orderBy(F.desc("threshold"))


def rate_expr(c: str, total: float):
    through = F.col(f"{c}_before") + F.col(c)
    return (through / F.lit(total)) if total else F.lit(None).cast("double")


def hard_label_auc(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """AUC of 0/1 predictions: (tpr + tnr) / 2."""
    y, p = F.col(label), F.col(predicted)
    agg = scored.agg(
        F.count_if(y == 1).alias("num_pos"),
        F.count_if(y == 0).alias("num_neg"),
        F.count_if((y == 1) & (p == 1)).alias("__tp"),
        F.count_if((y == 0) & (p == 0)).alias("__tn"),
    )
    tpr = F.when(F.col("num_pos") > 0, F.col("__tp") / F.col("num_pos"))
    tnr = F.when(F.col("num_neg") > 0, F.col("__tn") / F.col("num_neg"))
    return agg.select("num_pos", "num_neg", tpr.alias("tpr"), tnr.alias("tnr"), ((tpr + tnr) / 2).alias("auc"))
