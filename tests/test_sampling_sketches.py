"""Sampling and sketch-based profiles against exact brute-force answers."""

from __future__ import annotations

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from lakeloom.jobs import profiles
from lakeloom.jobs.common import laptop_bronze
from lakeloom.jobs.layers import churn_features, laptop_features
from lakeloom.operators import profiling
from lakeloom.plans import laptop


def test_sample_is_a_repeatable_sub_multiset(spark, odd):
    rows = laptop.silver(laptop_bronze(spark, odd))
    a = profiling.sample_rows(rows.repartition(3), 1000, seed=42).collect()
    b = profiling.sample_rows(rows.repartition(7), 1000, seed=42).collect()
    everything = collections.Counter(map(tuple, rows.collect()))
    got = collections.Counter(map(tuple, a))
    assert len(a) == min(1000, sum(everything.values()))
    assert all(everything[r] >= n for r, n in got.items())
    assert got == collections.Counter(map(tuple, b))
    assert got != collections.Counter(map(tuple, profiling.sample_rows(rows, 1000, seed=7).collect()))


def test_sample_smaller_table_returns_everything(spark):
    df = spark.range(5)
    assert sorted(r.id for r in profiling.sample_rows(df, 10).collect()) == [0, 1, 2, 3, 4]


def test_price_quantiles_within_rank_tolerance(spark, odd):
    feats = laptop_features(spark, odd).where(F.col("Price_euros").isNotNull())
    prices = collections.defaultdict(list)
    for r in feats.select("TypeName", "Price_euros").collect():
        prices[r.TypeName].append(r.Price_euros)
    for r in profiles.approx_price_quantiles(spark, odd).collect():
        values = sorted(prices[r.TypeName])
        n = len(values)
        assert r.num_rows == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_within_five_percent(spark, odd):
    feats = churn_features(spark, odd)
    exact = {c: feats.where(F.col(c).isNotNull()).select(c).distinct().count() for c in ("Balance", "Age", "Tenure")}
    got = {r.column: r.approx_distinct for r in profiles.approx_feature_profile(spark, odd).collect()}
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_histogram_matches_numpy(spark, odd):
    feats = laptop_features(spark, odd).where(F.col("Price_euros") > 0)
    y = np.log(np.array([r.Price_euros for r in feats.select("Price_euros").collect()]))
    counts, edges = np.histogram(y, bins=100)
    got = profiles.log_price_histogram(spark, odd).collect()
    assert [r["count"] for r in got] == counts.tolist()
    assert np.allclose([r.lower for r in got], edges[:-1])


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "y double")
    got = profiling.histogram(df, "y", 4).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in got] == [(0, 2.0, 2.0, 2), (1, 2.0, 2.0, 0),
                                                                  (2, 2.0, 2.0, 0), (3, 2.0, 2.0, 0)]
