"""Named one-hot flags, standardised features and the one-pass profile against plain Python."""

from __future__ import annotations

import statistics
from collections import Counter

import pytest

from lakeloom.jobs import ml
from lakeloom.jobs.layers import churn_features, laptop_features
from lakeloom.models.encoding import one_hot_long
from lakeloom.operators.profiling import approx_profile
from lakeloom.operators.split import mark_split
from lakeloom.plans import churn, laptop


def test_one_hot_flags_of_missing_and_unseen_values(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, None, "y"), (4, "c", "x")], "id int, f string, g string")
    got = sorted(tuple(r) for r in one_hot_long(rows, rows.where("id < 4"), ["id"], ["f", "g"]).collect())
    values = {1: ("a", "x"), 2: ("b", None), 3: (None, "y"), 4: ("c", "x")}
    assert got == sorted((i, n, lv, int(v == lv)) for i, pair in values.items() for n, v, seen in zip("fg", pair, ("ab", "xy")) for lv in seen)


def test_laptop_one_hot_matrix(spark, odd):
    rows = mark_split(laptop_features(spark, odd), laptop.KEY).collect()
    want = Counter()
    for feature in laptop.CATEGORICAL_FEATURES:
        levels = {r[feature] for r in rows if not r.is_test} - {None}
        want.update((r.laptop_ID, r.is_test, feature, lv, int(r[feature] == lv)) for r in rows for lv in levels)
    assert Counter(tuple(r) for r in ml.laptop_one_hot_matrix(spark, odd).collect()) == want


def test_churn_standard_scaling(spark, odd):
    rows = mark_split(churn_features(spark, odd), churn.KEY).collect()
    got = ml.churn_standard_scaling(spark, odd).collect()
    assert len(got) == len(rows) * 12
    for feature in churn.NUMERIC_FEATURES:
        train = [float(r[feature]) for r in rows if not r.is_test and r[feature] is not None]
        mean, deviation = statistics.fmean(train), statistics.pstdev(train) or 1.0
        order = lambda r: (r[0], r[1], r[2] is None, r[2] or 0.0)
        want = sorted(((r.CustomerId, r.is_test, None if r[feature] is None else (r[feature] - mean) / deviation) for r in rows), key=order)
        have = sorted(((r.CustomerId, r.is_test, r.value) for r in got if r.feature == feature), key=order)
        assert [r[:2] for r in have] == [r[:2] for r in want]
        assert [r[2] for r in have] == [None if r[2] is None else pytest.approx(r[2], abs=1e-9) for r in want]


def test_approx_profile_scans_once(spark):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else i / 2) for i in range(40)], "a int, b double")
    rows = {r.column: r for r in approx_profile(df).collect()}
    assert [(rows[c].num_rows, rows[c].num_nulls, rows[c].approx_distinct) for c in "ab"] == [(40, 0, 40), (40, 10, 30)]
    assert rows["a"].p50 == 19.0
