"""Profiling, change, quality, split and run queries against independent DuckDB statements."""

from __future__ import annotations

import pytest

from lakeloom.jobs import layers, profiles
from lakeloom.jobs import reference_sql as ref
from lakeloom.jobs.common import laptop_bronze
from tests.helpers import assert_same_rows, duck


def test_churn_upsert_matches_reference_sql(spark, odd):
    assert_same_rows(profiles.churn_customer_upsert(spark, odd).collect(), duck(odd, ref.CHURN_UPSERT_SQL))
