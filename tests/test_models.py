"""Fitted models against NumPy solutions of the same objectives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.jobs import ml
from lakeloom.jobs.layers import laptop_features as features
from lakeloom.models import fitting
from lakeloom.models.store import load_model, save_model
from lakeloom.plans import churn, laptop
from lakeloom.session import fresh_dir


@pytest.fixture(scope="module")
def laptop_split(spark, small):
    split = ml.laptop_split(spark, small)
    yield split
    split.release()


@pytest.fixture(scope="module")
def churn_split(spark, small):
    split = ml.churn_split(spark, small)
    yield split
    split.release()


def _matrix(pdf, numeric, categorical, levels):
    cols = [pdf[c].astype(float).to_numpy() for c in numeric]
    for c in categorical:
        for lvl in levels[c]:
            cols.append((pdf[c] == lvl).astype(float).to_numpy())
    return np.column_stack(cols)


def test_ridge_coefficients_match_closed_form(spark, laptop_split):
    numeric = list(laptop.NUMERIC_FEATURES)
    usable = laptop_split.usable(numeric + [laptop.LABEL], F.col(laptop.LABEL) > 0)
    train = usable.where(~F.col("is_test"))
    model = fitting.fit_regression(train, laptop.LABEL, numeric, [], "ridge", alpha=0.9)
    pdf = train.toPandas()
    x = pdf[numeric].astype(float).to_numpy()
    y = pdf[laptop.LABEL].to_numpy()
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 0.9 * np.eye(len(numeric)), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    got = dict(fitting.coefficients(model))
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    for name, value in zip(numeric, w):
        assert got[name] == pytest.approx(value, rel=1e-5, abs=1e-9)


def test_all_feature_predictions_match_least_squares(spark, laptop_split):
    model, train, test = ml.fit_laptop_run(laptop_split, "all_features")
    tr, te = train.toPandas(), test.toPandas()
    cats = list(laptop.CATEGORICAL_FEATURES)
    levels = {c: sorted(tr[c].dropna().unique()) for c in cats}
    num = list(laptop.NUMERIC_FEATURES)
    xtr = np.column_stack([np.ones(len(tr)), _matrix(tr, num, cats, levels)])
    coef, *_ = np.linalg.lstsq(xtr, tr[laptop.LABEL].to_numpy(), rcond=None)
    xte = np.column_stack([np.ones(len(te)), _matrix(te, num, cats, levels)])
    want = dict(zip(te[laptop.KEY].astype(int).astype(str) + te.index.astype(str), xte @ coef))
    scored = model.transform(test).toPandas()
    assert np.allclose(np.sort(scored["prediction"].to_numpy()), np.sort(xte @ coef), rtol=1e-6, atol=1e-4)
    assert len(want) == len(scored)


def test_scaled_logistic_matches_newton(spark, churn_split):
    model, train, _ = ml.fit_churn_run(churn_split, "scaled")
    pdf = train.toPandas()
    num, cats = list(churn.NUMERIC_FEATURES), list(churn.CATEGORICAL_FEATURES)
    x_num = pdf[num].astype(float).to_numpy()
    mean, std = x_num.mean(0), x_num.std(0)
    std[std == 0] = 1.0
    levels = {c: sorted(pdf[c].dropna().unique()) for c in cats}
    x = np.column_stack([(x_num - mean) / std, _matrix(pdf, [], cats, levels)])
    y = pdf[churn.LABEL].to_numpy().astype(float)
    xa = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    for _ in range(50):  # Newton steps on sum of log losses + 1/2 |w|^2
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + pen @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    got = [v for _, v in fitting.coefficients(model)]
    assert np.allclose(got, beta, rtol=1e-3, atol=1e-4)


def test_reloaded_model_scores_identically(spark, laptop_split):
    model, train, test = ml.fit_laptop_run(laptop_split, "log_price")
    path = save_model(spark, model.model, fresh_dir(spark, "m"), [])
    a = sorted(r.prediction for r in model.transform(test).collect())
    b = sorted(r.prediction for r in fitting.score(load_model(path), test).collect())
    assert a == b


def test_null_numeric_feature_gives_null_prediction(spark, laptop_split):
    model, _, test = ml.fit_laptop_run(laptop_split, "all_features")
    row = test.limit(1).withColumn("weight_kg", F.lit(None).cast("double")).withColumn("Company", F.lit("unseen"))
    assert model.transform(row).collect()[0].prediction is None


def test_linear_model_as_native_column(spark, laptop_split):
    from lakeloom.models.columns import linear_prediction

    for run in ("all_features", "ridge", "log_price"):
        model, _, test = ml.fit_laptop_run(laptop_split, run)
        both = model.transform(test.withColumn("native", linear_prediction(model))).select("prediction", "native")
        assert all(abs(a - b) <= 1e-6 * max(1.0, abs(a)) for a, b in both.collect())


def test_python_model_as_batched_column(spark):
    from lakeloom.models.columns import python_model_column

    def make_predict():
        weights = np.array([2.0, -1.0])

        def predict(x):
            return x @ weights

        return predict

    df = spark.createDataFrame([(1.0, 2.0), (3.0, 0.5)], "a double, b double")
    got = [r.p for r in df.select(python_model_column(make_predict, ["a", "b"]).alias("p")).collect()]
    assert got == [0.0, 5.5]


def test_least_squares_has_the_smallest_weights(spark, laptop_split):
    """All rows against NumPy's pseudo-inverse, missing and unseen categories included."""
    model, train, _ = ml.fit_laptop_run(laptop_split, "all_features")
    numeric, categorical = list(laptop.NUMERIC_FEATURES), list(laptop.CATEGORICAL_FEATURES)
    tr = train.toPandas()
    levels = {c: sorted(tr[c].unique()) for c in categorical}
    x, y = _matrix(tr, numeric, categorical, levels), tr[laptop.LABEL].to_numpy()
    weights = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-13)[0]
    rows = laptop_split.rows.withColumn("Company", F.when(F.col("laptop_ID") % 5 == 0, "unseen").when(F.col("laptop_ID") % 5 == 1, F.col("Company")))
    scored = model.transform(rows).toPandas()
    expected = y.mean() + (_matrix(scored, numeric, categorical, levels) - x.mean(0)) @ weights
    assert np.allclose(scored["prediction"].astype(float), expected, rtol=1e-6, atol=1e-3, equal_nan=True)
    own = dict(fitting.coefficients(model))
    for c in categorical:
        assert sum(own[n] for f, _, n in model.one_hot if f == c) == pytest.approx(0, abs=1e-6)


def test_dependent_and_constant_features(spark):
    """One level stands for another, one number never varies and one is twice another."""
    rng = np.random.default_rng(3)
    rows = [(float(a), 2.0 * a, 7.0, ["", "y", "z"][b], "pqq"[b], float(3 * a + b + rng.normal())) for a, b in zip(rng.integers(0, 9, 200).tolist(), rng.integers(0, 3, 200).tolist())]
    df = spark.createDataFrame(rows, "a double, twice double, same double, f string, g string, y double")
    model = fitting.fit_regression(df, "y", ["a", "twice", "same"], ["f", "g"], "dependent")
    x = np.array([[r[0], r[1], r[2], *(r[3] == v for v in ["", "y", "z"]), *(r[4] == v for v in "pq")] for r in rows], float)
    y = np.array([r[5] for r in rows])
    assert np.allclose(model.weights[1:], np.linalg.pinv(x - x.mean(0)) @ (y - y.mean()), atol=1e-8)


def test_fits_with_very_many_levels(spark):
    """20,000 levels: every fit works, and a missing level counts as an average one."""
    df = spark.range(60_000).selectExpr("concat('v', id % 20000) f", "cast(id % 7 as double) x", "id % 20000 / 100.0 + id % 7 y", "cast(id % 20000 > 9999 as int) z")
    model = fitting.fit_regression(df, "y", ["x"], ["f"], "many")
    ask = spark.createDataFrame([("v0", 0.0), ("v19999", 2.0), (None, 1.0), ("new", 1.0)], "f string, x double")
    assert [r.prediction for r in model.transform(ask).collect()] == pytest.approx([0.0, 201.99, 100.995, 100.995], abs=0.05)
    classes = fitting.fit_logistic(df, "z", ["x"], ["f"], "many", c=100.0).transform(ask).collect()
    assert [r.prediction for r in classes[:2]] == [0, 1]


def test_least_squares_reads_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(x):
        seen.add(1)
        return x

    n = 4000
    rows = spark.range(0, n, numPartitions=4).select(F.udf(count, "double")(F.col("id").cast("double")).alias("x"))
    vectors = fitting.VectorAssembler(inputCols=["x"], outputCol=fitting.FEATURES).transform(rows).withColumn("y", F.col("x") * 3 + 5)
    assert np.allclose(fitting.smallest_least_squares(vectors.select(fitting.FEATURES, "y"), "y"), [5, 3])
    assert n <= seen.value < 2 * n  # and a few for a first row


def test_features_are_derived_once_for_fitting_and_scoring(spark, small, monkeypatch):
    derived = []
    monkeypatch.setattr(ml, "laptop_features", lambda *args: derived.append(args) or features(*args))
    assert ml.laptop_batch_predictions(spark, small).count() == features(spark, small).count()
    assert len(derived) == 1
