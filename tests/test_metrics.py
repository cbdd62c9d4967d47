"""Evaluation metrics against worked examples and brute-force pair counting."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import metrics


def test_regression_metrics_worked_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "y double, p double")
    m = metrics.regression_metrics(df, "y", "p").collect()[0]
    assert (m.mse, m.rmse, m.mae) == (1.0, 1.0, 0.5)
    assert m.r2 == pytest.approx(0.2)


def test_classification_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.6), (1, 0.9)], "y int, s double")
    scored = df.withColumn("p", (F.col("s") > 0.5).cast("int"))
    c = metrics.confusion_metrics(scored, "y", "p").collect()[0]
    assert (c.f1, c.accuracy) == (pytest.approx(0.8), 0.75)
    assert c.precision == pytest.approx(2 / 3)
    assert metrics.roc_auc(df, "y", "s").collect()[0].auc == pytest.approx(0.875)
    assert metrics.hard_label_auc(scored, "y", "p").collect()[0].auc == pytest.approx(0.75)


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 1), float(rng.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame(pairs, "y int, s double")
    assert metrics.roc_auc(df, "y", "s").collect()[0].auc == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_auc_per_group_and_missing_class(spark):
    rows = [("a", 1, 1.0), ("a", 0, 0.0), ("b", 1, 2.0)]
    out = {r.g: r.auc for r in metrics.roc_auc(spark.createDataFrame(rows, "g string, y int, s double"), "y", "s",
                                                ["g"]).collect()}
    assert out == {"a": 1.0, "b": None}


def test_roc_curve_is_monotone_and_complete(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 1), rng.random()) for _ in range(300)]
    pts = metrics.roc_curve(spark.createDataFrame(pairs, "y int, s double"), "y", "s").collect()
    assert (pts[0].threshold, pts[0].fpr, pts[0].tpr) == (float("inf"), 0.0, 0.0)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
    t = pts[len(pts) // 2].threshold
    neg = [s for y, s in pairs if y == 0]
    assert pts[len(pts) // 2].fpr == pytest.approx(sum(s >= t for s in neg) / len(neg))


def test_log_loss_clips_probabilities(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 0.0), (1, 0.0)], "y int, p double")
    ll = metrics.log_loss(df, "y", "p").collect()[0].log_loss
    assert ll == pytest.approx(-__import__("math").log(1e-15) / 3, rel=1e-6)
