"""Edge cases of the text parsing and feature expressions, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeloom.functions import numbers, text
from lakeloom.plans import churn, laptop


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(expr(F.col("x")).alias("y")).collect()[0].y


@pytest.mark.parametrize("value,expected", [
    ("1.37kg", 1.37), ("3lb", 3.0), ("kg", None), ("4.4lb", 4.4), ("1.2 kg", 1.2), ("2.2kgs", None), ("4s", None),
    (None, None),
])
def test_strip_suffix(spark, value, expected):
    got = one(spark, value, lambda c: numbers.strip_suffix_number(c, 2, "double"))
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize("value,expected", [
    (" 12.5 ", 12.5), ("-3", -3.0), ("+4.0", 4.0), ("NaN", None), ("n/a", None), ("15,6", None),
    ("1.339,69", None), ("1e3", None), ("", None), (".5", None), ("5.", None),
])
def test_decimal_text(spark, value, expected):
    got = one(spark, value, lambda c: numbers.parse_decimal(c, "double"))
    assert got == expected


@pytest.mark.parametrize("value,expected", [("7", 7), ("7.0", 7), ("7.5", None), ("2147483648", None), (" 12 ", 12)])
def test_whole_number(spark, value, expected):
    assert one(spark, value, lambda c: numbers.parse_whole(c, "int")) == expected


@pytest.mark.parametrize("value,expected", [("38", 38), ("38.0", None), ("yes", None), (" -2 ", -2)])
def test_integer_text(spark, value, expected):
    assert one(spark, value, lambda c: numbers.parse_integer(c)) == expected


@pytest.mark.parametrize("value,expected", [("16GB", 16), ("16 GB", None), ("8GB 16GB", 8), ("GB", None)])
def test_quantity_before(spark, value, expected):
    assert one(spark, value, lambda c: text.quantity_before(c, "GB")) == expected


@pytest.mark.parametrize("value,expected", [("4K Touchscreen 3840x2160", 8294400), ("Full HD", None),
                                            ("1366x768", 1049088)])
def test_total_pixels(spark, value, expected):
    assert one(spark, value, text.total_pixels) == expected


@pytest.mark.parametrize("value,expected", [("macOS", "mac"), ("No OS", "no os"), ("Chrome OS", "other"),
                                            ("Linux or Windows", "linux"), (None, "other")])
def test_operating_system(spark, value, expected):
    assert one(spark, value, lambda c: text.keyword_category(c, laptop.OS_WORDS)) == expected


@pytest.mark.parametrize("value,expected", [("64GB Flash Storage", "ssd"), ("1TB HDD + 128GB SSD", "hdd"),
                                            ("256GB SSD + 1.0TB Hybrid", "hybrid"), ("32GB eMMC", None)])
def test_memory_type(spark, value, expected):
    assert one(spark, value, text.memory_type) == expected


@pytest.mark.parametrize("value,expected", [("128GB SSD + 1TB HDD", 128.0), ("1.0TB Hybrid", 1024.0),
                                            ("1.5TB HDD", 2048.0), ("8GB SSD", 8192.0), ("SSD", 0.0), (None, None)])
def test_memory_size(spark, value, expected):
    assert one(spark, value, text.memory_size) == expected


@pytest.mark.parametrize("value,expected", [("Core i5 2.3GHz", 2.3), ("Core i3 6006U 2GHz", 2.0), ("Core M", None),
                                            ("AMD A9 3ghz", 3.0)])
def test_clock_speed(spark, value, expected):
    assert one(spark, value, text.clock_speed) == expected


@pytest.mark.parametrize("value,expected", [("15.6", 15), ("14", 14), ('15.6"', None), ("-1.5", -1)])
def test_truncated_number(spark, value, expected):
    assert one(spark, value, text.truncated_number) == expected


def test_churn_derived_features(spark):
    cols = "RowNumber string, CustomerId string, Surname string, CreditScore string, Geography string, " \
           "Gender string, Age string, Tenure string, Balance string, NumOfProducts string, HasCrCard string, " \
           "IsActiveMember string, EstimatedSalary string, Exited string, source_file string, arrived_at timestamp"
    rows = [  # made up for the test
        ("1", "15000007", "Ann", "512", "France", "Male", "44", "3", "80000.5", "2", "0", "0", "41000.25", "0",
         "f", None),
        ("2", "15000008", "Bo", "700", "Spain", "Male", "50", "4", "0", "0", "1", "1", "1.0", "1", "f", None),
        ("3", "x", "Cy", "38.0", "Spain", "M", "30", "3", "n/a", "2", "1", "1", "1", "yes", "f", None),
    ]
    out = {r.RowNumber if hasattr(r, "RowNumber") else i: r for i, r in
           enumerate(churn.features(spark.createDataFrame(rows, cols)).collect())}
    a, b, c = out[0], out[1], out[2]
    assert (a.IsActive_by_CreditCard, a.Products_Per_Tenure, a.ZeroBalance, a.AgeCat) == (0, 1.5, 0, 2)
    assert (b.Products_Per_Tenure, b.ZeroBalance, b.AgeCat, b.IsActive_by_CreditCard) == (None, 1, 2, 1)
    assert (c.CustomerId, c.CreditScore, c.Balance, c.ZeroBalance, c.Exited, c.AgeCat) == (None, None, None, None,
                                                                                         None, 2)


@pytest.mark.parametrize("age,cat", [(29, 1), (30, 2), (50, 2), (70, 4), (90, 4)])
def test_age_bucket_rounds_half_to_even(spark, age, cat):
    df = spark.createDataFrame([(str(age),)], "Age string")
    got = df.select(F.bround(numbers.parse_integer("Age").cast("decimal(20,0)") / 20, 0).cast("bigint")).collect()[0][0]
    assert got == cat
