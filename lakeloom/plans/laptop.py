"""Laptop price track: bronze text to silver types, the gold brand table and model features.

Each function is ``DataFrame -> DataFrame`` and is a single projection or a single
grouped aggregate, so Catalyst prunes columns down to the scan and the only shuffle
is the gold aggregation's (partial aggregates are combined map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import parse_decimal, parse_whole, strip_suffix_number
from lakeloom.functions.text import (
    clock_speed,
    keyword_category,
    memory_size,
    memory_type,
    quantity_before,
    strip_unit_number,
    total_pixels,
    truncated_number,
)

# Leftmost keyword wins; anything else is "other".
OS_WORDS = ["windows", "mac", "no os", "linux"]
CPU_WORDS = ["intel", "amd"]
GPU_WORDS = ["intel", "nvidia", "amd"]

NUMERIC_FEATURES = [
    "screen_size_norm", "total_pixels", "ram_size", "weight_kg", "memory_size", "cpu_clock_spead",
]
CATEGORICAL_FEATURES = [
    "Company", "TypeName", "operating_system", "memory_type", "cpu_manufacturer", "gpu_manufacturer",
]
# Feature order of the stored feature table (and of a model's raw input).
FEATURE_COLUMNS = [
    "Company", "TypeName", "screen_size_norm", "total_pixels", "operating_system", "ram_size",
    "weight_kg", "memory_type", "memory_size", "cpu_manufacturer", "cpu_clock_spead",
    "gpu_manufacturer",
]
LABEL = "Price_euros"
KEY = "laptop_ID"


def silver(bronze: DataFrame) -> DataFrame:
    """Typed silver rows: int id, float inches and price, ``Weight`` replaced by ``Weight_Kg``.

    ``Weight_Kg`` is the weight text without its last two characters (the unit),
    read as a float. Unparsable values become NULL. Column order is kept.
    """
    return bronze.select(*[c for _, c in silver_columns(bronze.columns)])


def silver_columns(names: list[str]) -> list[tuple[str, Column]]:
    """(bronze name, silver column) for each bronze column."""
    out = []
    for name in names:
        if name == "laptop_ID":
            out.append(parse_whole("laptop_ID", "int").alias("laptop_ID"))
        elif name in ("Inches", "Price_euros"):
            out.append(parse_decimal(name, "float").alias(name))
        elif name == "Weight":
            out.append(strip_suffix_number("Weight", 2, "float").alias("Weight_Kg"))
        else:
            out.append(F.col(name))
    return list(zip(names, out))


def silver_cast_failures(bronze: DataFrame) -> DataFrame:
    """Per typed silver column, rows whose non-NULL text did not parse (one row)."""
    typed = {
        "laptop_ID": parse_whole("laptop_ID", "int"),
        "Inches": parse_decimal("Inches", "float"),
        "Weight_Kg": strip_suffix_number("Weight", 2, "float"),
        "Price_euros": parse_decimal("Price_euros", "float"),
    }
    source = {"laptop_ID": "laptop_ID", "Inches": "Inches", "Weight_Kg": "Weight", "Price_euros": "Price_euros"}
    return bronze.agg(*[
        F.count_if(F.col(source[k]).isNotNull() & v.isNull()).alias(k) for k, v in typed.items()
    ])


def gold(silver_rows: DataFrame) -> DataFrame:
    """Per brand text: laptops counted, mean price and mean weight per inch, busiest first.

    ``weight_per_inch`` is a mean of per-row ratios over rows with both values and a
    non-zero screen size, computed in double from the 32-bit inputs.
    """
    ratio = F.when(F.col("Inches") != 0, F.col("Weight_Kg").cast("double") / F.col("Inches").cast("double"))
    return (
        silver_rows.groupBy("Company")
        .agg(
            F.count("Company").alias("num_of_laptops"),
            F.avg(F.col("Price_euros").cast("double")).alias("avg_price"),
            F.avg(ratio).alias("weight_per_inch"),
        )
        .orderBy(F.desc("num_of_laptops"), F.asc_nulls_last("Company"))
    )


def features(bronze: DataFrame, *others: Column) -> DataFrame:
    """The 13 model features and the price label, derived from bronze text, keyed by laptop_ID; ``others`` are added."""
    return bronze.select(
        parse_whole("laptop_ID", "int").alias("laptop_ID"),
        F.col("Company"),
        F.col("TypeName"),
        truncated_number("Inches").alias("screen_size_norm"),
        total_pixels("ScreenResolution").alias("total_pixels"),
        keyword_category("OpSys", OS_WORDS).alias("operating_system"),
        quantity_before("Ram", "GB").alias("ram_size"),
        strip_unit_number("Weight", "kg").alias("weight_kg"),
        memory_type("Memory").alias("memory_type"),
        memory_size("Memory").alias("memory_size"),
        keyword_category("Cpu", CPU_WORDS).alias("cpu_manufacturer"),
        clock_speed("Cpu").alias("cpu_clock_spead"),
        keyword_category("Gpu", GPU_WORDS).alias("gpu_manufacturer"),
        parse_decimal("Price_euros", "double").alias("Price_euros"),
        *others,
    )
