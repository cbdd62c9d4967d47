"""Customer, price and endpoint monitoring jobs against plain versions over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeloom.jobs import layers, ml, prices, profiles, retention, serving
from lakeloom.plans import churn, laptop


@pytest.fixture(scope="module")
def snapshots(spark, odd):
    return retention.snapshots(layers.churn_bronze(spark, odd)).toPandas()


def test_snapshots_are_the_last_rows_of_each_day(spark, odd, snapshots):
    """The same customers and days as the raw feed has, with the last arrival's label."""
    feed = pd.read_parquet(f"{odd}/churn_feed.parquet")
    feed["day"] = feed["source_file"].str.extract(r"extract_(\d{4}-\d\d-\d\d)")[0]
    last = {}
    for r in feed.dropna(subset=["CustomerId", "day"]).itertuples():
        if r.CustomerId.strip().isdigit():
            order = (r.arrived_at, r.RowNumber is not None, r.RowNumber or "")
            last.setdefault((int(r.CustomerId), r.day), []).append((order, (r.Exited or "").strip()))
    labels = {k: {e for o, e in v if o == max(v)[0]} for k, v in last.items()}
    found = {(r.CustomerId, str(r.extract_day)): str(r.Exited) for r in snapshots.itertuples()}
    assert len(found) == len(snapshots) and all(e in labels[k] for k, e in found.items())
    assert {k for k, v in labels.items() if v <= {"0", "1"}} <= set(found)


def test_training_rows_look_ahead_for_the_label_only(spark, odd, snapshots):
    rows = retention.churn_forward_training_set(spark, odd).toPandas()
    expected = {}
    for customer, own in snapshots.sort_values("extract_day").groupby("CustomerId"):
        days = own[["extract_day", "Exited"]].values.tolist()
        expected.update({(customer, a): (b, y) for (a, x), (b, y) in zip(days, days[1:]) if x == 0})
    assert {(r.CustomerId, r.extract_day): (r.next_day, r.exited_next) for r in rows.itertuples()} == expected
    day = sorted(rows["extract_day"])[len(rows) // 2]
    bronze = layers.churn_bronze(spark, odd)
    later = F.regexp_extract("source_file", r"extract_([0-9-]{10})", 1) > str(day)
    changed = bronze.withColumns({"Age": F.when(later, "99").otherwise(F.col("Age")), "Exited": F.when(later, "1").otherwise(F.col("Exited"))})
    again = retention.forward_rows(retention.snapshots(changed)).toPandas()
    features = ["CustomerId", "extract_day", *retention.FEATURES]
    before, after = [Counter(map(str, x[x["extract_day"] <= day][features].itertuples(index=False))) for x in (rows, again)]
    known = rows[(rows["extract_day"] <= day) & (rows["next_day"] <= day)]
    assert set(Counter(map(str, known[features].itertuples(index=False)))) <= set(after) and set(before) <= set(after)


def test_monthly_flow_adds_up(spark, odd, snapshots):
    found = retention.churn_monthly_flow(spark, odd).orderBy("month").collect()
    state, rows = {}, defaultdict(list)
    for r in snapshots.sort_values("extract_day").itertuples():
        rows[r.extract_day.replace(day=1)].append(r)
    month, last = min(rows), max(rows)
    for r in found:
        before = dict(state)
        state.update({s.CustomerId: (s.Exited == 0, 0.0 if math.isnan(s.Balance) else s.Balance) for s in rows[month]})
        active, then = ({c for c, s in x.items() if s[0]} for x in (state, before))
        left = {c for c in then if not state[c][0]}
        assert (r.month, r.opening, r.joined, r.returned, r.left_bank, r.closing) == (
            month, len(then), len(active - set(before)), len({c for c in active if c in before} - then), len(left), len(active))
        assert r.closing_balance == pytest.approx(sum(state[c][1] for c in active))
        assert r.lost_balance == pytest.approx(sum(before[c][1] for c in left))
        month = (month + dt.timedelta(days=32)).replace(day=1)
    assert found[-1].month == last


def test_retention_reasons_explain_the_probability(spark, small):
    """Effects above the average, recomputed from the model's own output when one feature is set to missing or to its mean."""
    found = {r.CustomerId: r for r in retention.churn_retention_list(spark, small).collect()}
    current = profiles.churn_customer_upsert(spark, small).where("trim(Exited) = '0'").select("CustomerId", "Surname").collect()
    assert set(found) <= {r.CustomerId for r in current} and len(found) > 0.8 * len(current)
    assert all(found[r.CustomerId].Surname == r.Surname for r in current if r.CustomerId in found)
    split = ml.churn_split(spark, small)
    model, train, _ = ml.fit_churn_run(split, "scaled")
    effects = retention.feature_effects(model)
    total = sum(effects.values(), F.lit(model.weights[0]))
    both = model.transform(train.withColumn("total", total)).select("probability", (1 / (1 + F.exp(-F.col("total")))).alias("p")).collect()
    assert all(r.p == pytest.approx(r.probability, abs=1e-9) for r in both)
    usual = train.agg(*[F.avg(e).alias(c) for c, e in effects.items()]).first()
    now = retention.current_customers(layers.churn_bronze(spark, small)).select("CustomerId", *[(e - usual[c]).alias(c) for c, e in effects.items()])
    for r in now.collect():
        own = r.asDict()
        if own.pop("CustomerId") in found:
            expected = sorted((c for c, e in own.items() if e > 0), key=lambda c: -own[c])
            assert [own[c] for c in found[r.CustomerId].reasons] == pytest.approx([own[c] for c in expected])
    split.release()


def test_backtest_learns_only_from_known_outcomes(spark, small, monkeypatch):
    rows = retention.forward_rows(retention.snapshots(layers.churn_bronze(spark, small))).dropna(subset=retention.FEATURES).toPandas()
    monkeypatch.setattr(retention, "forward_rows", lambda s: kept)
    some = rows[rows["extract_day"] >= dt.date(2025, 10, 1)]
    old = rows[rows["next_day"] < dt.date(2025, 10, 1)]
    kept = spark.createDataFrame(pd.concat([old.assign(extract_day=dt.date(2024, 1, 5)), some]))
    found = {r.month: r for r in retention.churn_monthly_backtest(spark, small).collect()}
    assert found[dt.date(2024, 1, 1)].num_train_rows == 0 and found[dt.date(2024, 1, 1)].roc_auc is None
    for month in sorted(found)[1:]:
        test = some[some["extract_day"].map(lambda d: d.replace(day=1)) == month]
        assert found[month].num_train_rows == len(old) + (some["next_day"] < month).sum()
        assert found[month].num_test_rows == len(test) and found[month].churn_rate == pytest.approx(test["exited_next"].mean())
        assert 0 < found[month].mean_probability < 1


def test_underpriced_listings(spark, odd):
    found = prices.laptop_underpriced_listings(spark, odd).collect()
    predictions = defaultdict(set)
    for r in ml.laptop_batch_predictions(spark, odd).collect():
        predictions[r.laptop_ID, r.Price_euros].add(None if r.prediction is None else round(r.prediction, 4))
    now = {r.laptop_ID: r for r in profiles.laptop_listing_upsert(spark, odd).collect()}
    best, places = defaultdict(list), defaultdict(list)
    listings = prices.current_listings(layers.laptop_bronze(spark, odd))
    assert listings.count() == len(now)
    for r in found:
        assert r.Price_euros == pytest.approx(now[r.laptop_ID].Price_euros) and r.TypeName == now[r.laptop_ID].TypeName
        assert round(r.prediction, 4) in predictions[r.laptop_ID, r.Price_euros] and r.discount == pytest.approx(1 - r.Price_euros / r.prediction)
        places[r.TypeName].append((r.place, -r.discount, r.laptop_ID))
    for r in laptop.features(listings).collect():
        known = [p for p in predictions[r.laptop_ID, r.Price_euros] if p]
        if len(known) == 1 and (r.Price_euros or 0) > 0 and known[0] > r.Price_euros:
            best[r.TypeName].append(1 - r.Price_euros / known[0])
    for name, own in places.items():
        assert [p for p, *_ in sorted(own)] == list(range(1, len(own) + 1)) and sorted(own) == sorted(own, key=lambda x: x[1:])
        assert len(own) == 10 or len(own) >= len(best[name])
        assert min(-d for _, d, _ in own) >= sorted(best[name], reverse=True)[:11][-1] - 1e-6


def test_price_index_ignores_a_common_factor(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/laptop_feed.parquet")
    plain = {r.month: r for r in prices.laptop_price_index(spark, odd).collect()}
    double = F.when(F.trim("Price_euros").rlike(r"^\d+\.\d+$"), (F.trim("Price_euros").try_cast("decimal(20,4)") * 2).cast("string"))
    feed.withColumn("Price_euros", double).unionByName(feed.withColumn("Price_euros", double)).write.parquet(f"{tmp_path}/laptop_feed.parquet")
    twice = prices.laptop_price_index(spark, str(tmp_path)).collect()
    rows = laptop.features(layers.laptop_bronze(spark, str(tmp_path)).distinct(), F.col("source_file")).where("Price_euros > 0").dropna(subset=laptop.FEATURE_COLUMNS).toPandas()
    month = rows["source_file"].str.extract(r"dt=(\d{4}-\d\d)")[0]
    flags = [(rows[c] == v).astype(float) for c in laptop.CATEGORICAL_FEATURES for v in sorted(rows[c].unique())]
    names = sorted(month.unique())
    x = np.column_stack([rows[laptop.NUMERIC_FEATURES].astype(float), *flags, *[(month == m).astype(float) for m in names]])
    y = np.log(rows["Price_euros"].to_numpy())
    effects = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-13)[0][-len(names):]
    assert min(r.price_index for r in plain.values()) > 0 and plain[min(plain)].price_index == pytest.approx(100)
    assert {str(r.month)[:7]: r.price_index for r in twice} == pytest.approx(dict(zip(names, 100 * np.exp(effects - effects[0]))), rel=1e-5)


def test_swapped_aliases_swap_versions_and_means(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    first = {r.model_name: r for r in serving.serving_shadow_test(spark, folder).collect()}
    for name in ("score_requests", "served_models"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    low = F.lower("value")
    events = spark.read.parquet(f"{folder}/model_versions.parquet")
    events.withColumn("value", F.when(low == "champion", "Candidate").when(low == "candidate", "champion").otherwise(F.col("value"))).write.parquet(f"{tmp_path}/model_versions.parquet")
    swapped = {r.model_name: r for r in serving.serving_shadow_test(spark, str(tmp_path)).collect()}
    assert set(first) == set(swapped) and any(r.num_rows for r in first.values())
    for name, r in first.items():
        s = swapped[name]
        assert (r.champion_version, r.candidate_version, r.num_rows) == (s.candidate_version, s.champion_version, s.num_rows)
        assert (r.mean_champion, r.mean_candidate, r.mean_abs_diff, r.max_abs_diff) == pytest.approx((s.mean_candidate, s.mean_champion, s.mean_abs_diff, s.max_abs_diff))
