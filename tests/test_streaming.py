"""Incremental ingest and running aggregates survive restarts without loss or repetition."""

from __future__ import annotations

import os

from lakeloom.plans.tracks import LAPTOP
from lakeloom.session import fresh_dir
from lakeloom.sources.lakehouse import Lakehouse
from lakeloom.sources.landing import read_landed

HEADER = ",".join(LAPTOP.csv_columns) + ",arrived_at"


def land(folder: str, source: str, lines: list[str]) -> None:
    # Made-up landed listings for the test.
    path = os.path.join(folder, f"source_file={source.replace('/', '%2F').replace('=', '%3D')}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")


def row(i: int, company: str, price: str, day: str) -> str:
    return f'{i},{company},"Book, ""Pro"" É",Notebook,15.6,1920x1080,Intel 2GHz,8GB,256GB SSD,Intel,Windows,' \
           f'1.5kg,{price},{day}T10:00:00.123456Z'


def test_missing_landing_folder_fails(spark):
    import pytest

    with pytest.raises(FileNotFoundError):
        read_landed(spark, os.path.join(fresh_dir(spark, "none"), "absent"), LAPTOP.csv_columns)


def test_medallion_rerun_gives_same_tables_and_file_detail(spark):
    from lakeloom.plans.medallion import layer_tables, run_medallion

    home = fresh_dir(spark, "medallion-test")
    folder = os.path.join(home, "landing")
    land(folder, "landing/laptops/dt=2024-01-01/a.csv", [row(1, "HP", "100", "2024-01-01"), row(2, "HP", "", "2024-01-01")])
    land(folder, "landing/laptops/dt=2024-01-02/b.csv", [row(3, "Dell", "50", "2024-01-02")])
    lake = Lakehouse(spark, home, prefix="medtest_")
    first = sorted(map(tuple, run_medallion(lake, LAPTOP, folder).collect()))
    second = sorted(map(tuple, run_medallion(lake, LAPTOP, folder).collect()))
    assert first == second
    assert [(c, n, p) for c, n, p, _ in first] == [("Dell", 1, 50.0), ("HP", 2, 100.0)]
    detail = {r.table_name: r.num_rows for r in lake.file_detail(layer_tables(LAPTOP)).collect()}
    assert detail == {"bronze.laptops": 3, "silver.laptops": 3, "gold.laptops_by_company": 2}
