"""Results of profile, history and request jobs against pandas and plain Python over the same tables."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from lakeloom.jobs import layers, profiles


@pytest.fixture(scope="module")
def feed(odd):
    return pd.read_parquet(f"{odd}/laptop_feed.parquet")


@pytest.fixture(scope="module")
def laptop_features(spark, odd):
    return layers.laptop_features(spark, odd).toPandas()


def test_text_columns_are_summarised(spark, odd, feed):
    for r in profiles.nominal_column_summary(spark, odd).collect():
        values = feed[r["column"]]
        counts = values[values != ""].value_counts()  # an empty field holds nothing
        assert (r["count"], r["unique"]) == (counts.sum(), len(counts))
        assert (r["top"], r["freq"]) == (min(counts.index[counts == counts.max()]), counts.max())


def test_feature_profile(spark, odd, laptop_features):
    found = {r["column"]: r for r in profiles.feature_data_profile(spark, odd).collect()}
    assert list(found) == list(laptop_features.columns)
    for name, values in laptop_features.items():
        r = found[name]
        assert (r.num_nulls, r.num_distinct) == (values.isna().sum(), values.nunique())
        if r["mean"] is not None:
            x = values.dropna().astype(float)
            assert (r.min_value, r.max_value) == (x.min(), x.max())
            assert (r["mean"], r["stddev"]) == (pytest.approx(x.mean()), pytest.approx(x.std()))


def test_column_info_counts_values(spark, odd):
    rows = layers.churn_features(spark, odd).toPandas()
    found = profiles.column_info_summary(spark, odd).collect()
    assert [(r.position, r["column"]) for r in found] == list(enumerate(rows.columns, 1))
    assert [r.non_null for r in found] == rows.notna().sum().tolist() and {r.num_rows for r in found} == {len(rows)}


def test_preview_and_sample_are_rows_of_the_table(spark, odd, feed):
    ids = sorted(int(x) for x in feed["laptop_ID"].dropna() if re.fullmatch(r"\s*\d{1,9}\s*", x))
    assert [r.laptop_ID for r in profiles.ordered_preview(spark, odd).collect()] == ids[:10]
    first, again = [sorted(map(str, profiles.random_row_sample(spark, odd).collect())) for _ in range(2)]
    assert first == again and len(first) == 1000


def test_one_load_a_day_and_the_table_half_way(spark, odd, feed):
    days = feed["source_file"].str.extract(r"dt=(\d{4}-\d\d-\d\d)")[0].value_counts(dropna=False).sort_index(na_position="first")
    history = layers.table_load_history(spark, odd).orderBy("version").collect()
    assert [(h.version, h.num_output_rows) for h in history] == list(enumerate(days.tolist()))
    assert [h.operation for h in history] == ["create"] + ["append"] * (len(days) - 1)
    assert layers.read_version_as_of(spark, odd).count() == days.iloc[: (len(days) - 1) // 2 + 1].sum()
