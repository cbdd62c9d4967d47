"""Write scenarios of the layered tables and of versioned tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lakeloom.sources.lakehouse import Lakehouse, SchemaMismatchError, TableExistsError


@pytest.fixture()
def lake(spark):
    lk = Lakehouse.fresh(spark, "t")
    lk.create_layers()
    return lk


def rows(spark, n=5):
    return spark.range(n).select(F.col("id").cast("int").alias("id"), (F.col("id") * 1.5).alias("Weight_Kg"))


def test_overwrite_without_merge_rejects_unknown_column_and_keeps_table(spark, lake):
    lake.overwrite(rows(spark), "silver", "t")
    renamed = rows(spark, 3).withColumnRenamed("Weight_Kg", "weight_kgs")
    with pytest.raises(SchemaMismatchError, match="weight_kgs"):
        lake.overwrite(renamed, "silver", "t")
    after = lake.read("silver", "t")
    assert after.columns == ["id", "Weight_Kg"] and after.count() == 5


def test_overwrite_with_merge_keeps_old_column_as_null(spark, lake):
    lake.overwrite(rows(spark), "silver", "t")
    out = lake.overwrite(rows(spark, 3).withColumnRenamed("Weight_Kg", "Weight_Kgs"), "silver", "t", merge_schema=True)
    assert out.columns == ["id", "Weight_Kg", "Weight_Kgs"]
    assert out.where(F.col("Weight_Kg").isNotNull()).count() == 0 and out.count() == 3


def test_column_names_compare_ignoring_case(spark, lake):
    lake.overwrite(rows(spark), "silver", "t")
    out = lake.overwrite(rows(spark, 2).withColumnRenamed("Weight_Kg", "weight_kg"), "silver", "t")
    assert out.count() == 2


def test_self_append_and_append_with_new_column(spark, lake):
    lake.overwrite(rows(spark), "bronze", "t")
    lake.append(lake.read("bronze", "t"), "bronze", "t")
    assert lake.read("bronze", "t").count() == 10
    with pytest.raises(SchemaMismatchError):
        lake.append(lake.read("bronze", "t").withColumn("x", F.lit(1)), "bronze", "t")
    out = lake.append(lake.read("bronze", "t").withColumn("x", F.lit(1)), "bronze", "t", merge_schema=True)
    assert out.count() == 20 and out.where(F.col("x").isNull()).count() == 10


def test_create_fails_when_exists(spark, lake):
    lake.create(rows(spark), "gold", "g")
    with pytest.raises(TableExistsError):
        lake.create(rows(spark, 1), "gold", "g")
    assert lake.read("gold", "g").count() == 5


def test_clone_only_when_absent_and_independent(spark, lake):
    lake.overwrite(rows(spark), "silver", "src")
    copy = lake.clone_if_absent(lake.read("silver", "src"), "silver", "copy")
    lake.clone_if_absent(rows(spark, 1), "silver", "copy")
    lake.append(rows(spark, 2), "silver", "copy")
    assert copy.count() == 7 and lake.read("silver", "src").count() == 5


def test_layers_are_created_once_and_listed(spark, lake):
    lake.overwrite(rows(spark), "gold", "a")
    lake.create_layers()
    listing = {r.layer: r.num_tables for r in lake.layer_listing().collect()}
    assert listing == {"bronze": 0, "silver": 0, "gold": 1}


def test_parameterised_sql_over_a_stored_table(spark, lake):
    lake.overwrite(rows(spark, 6), "silver", "t")
    out = lake.sql("SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE id >= :low", tables={"t": ("silver", "t")}, low=2)
    assert out.collect()[0].n == 4


def test_a_swap_that_breaks_off_leaves_the_old_rows(spark, lake, monkeypatch):
    """The new rows are written and the new column is there, but the table doesn't point to them yet."""
    lake.overwrite(rows(spark, 5), "silver", "t")
    with monkeypatch.context() as broken:
        broken.setattr(Lakehouse, "_repoint", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lake.overwrite(rows(spark, 2).withColumn("x", F.lit(1)), "silver", "t", merge_schema=True)
    assert lake.read("silver", "t").count() == 5
    out = lake.overwrite(rows(spark, 2).withColumn("x", F.lit(1)), "silver", "t", merge_schema=True)
    assert [r.x for r in out.collect()] == [1, 1]
