from __future__ import annotations

import os

from lakeloom.plans.medallion import load_bronze
from lakeloom.plans.tracks import LAPTOP
from lakeloom.session import fresh_dir
from lakeloom.sources.lakehouse import Lakehouse
from tests.test_streaming import land, row


def test_many_small_landed_files_become_few_table_files(spark):
    folder = fresh_dir(spark, "landing")
    for i in range(200):
        land(folder, f"landing/laptops/dt=2024-01-01/{i}.csv", [row(i, "HP", "100", "2024-01-01")])
    lake = Lakehouse.fresh(spark, "few_files")
    lake.create_layers()
    bronze = load_bronze(lake, LAPTOP, folder)
    assert bronze.count() == 200 and bronze.select("source_file").distinct().count() == 200
    assert len(bronze.inputFiles()) == 1
