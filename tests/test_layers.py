"""Bronze, silver, gold and feature tables against independent DuckDB statements."""

from __future__ import annotations

import pytest

from lakeloom.jobs.common import churn_bronze, laptop_bronze
from lakeloom.plans import churn, laptop
from lakeloom.plans import reference_sql as ref
from tests.helpers import assert_same_rows, duck

CASES = [
    ("laptop bronze", lambda s, d: laptop_bronze(s, d), ref.LAPTOP_BRONZE_SQL),
    ("churn bronze", lambda s, d: churn_bronze(s, d), ref.CHURN_BRONZE_SQL),
    ("laptop silver", lambda s, d: laptop.silver(laptop_bronze(s, d)), ref.LAPTOP_SILVER_SQL),
    ("laptop gold", lambda s, d: laptop.gold(laptop.silver(laptop_bronze(s, d))), ref.LAPTOP_GOLD_SQL),
    ("laptop features", lambda s, d: laptop.features(laptop_bronze(s, d)), ref.LAPTOP_FEATURES_SQL),
    ("churn silver", lambda s, d: churn.silver(churn_bronze(s, d)), ref.CHURN_SILVER_SQL),
    ("churn gold", lambda s, d: churn.gold(churn.silver(churn_bronze(s, d))), ref.CHURN_GOLD_SQL),
    ("churn features", lambda s, d: churn.features(churn_bronze(s, d)), ref.CHURN_FEATURES_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name, build, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(build(spark, tables).collect(), duck(tables, sql))


def test_gold_is_ordered_by_count(spark, small):
    rows = laptop.gold(laptop.silver(laptop_bronze(spark, small))).collect()
    counts = [r.num_of_laptops for r in rows]
    assert counts == sorted(counts, reverse=True)
