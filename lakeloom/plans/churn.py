"""Churn track: bronze text to silver types, the gold country table and model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import parse_decimal, parse_integer, parse_whole

# The twelve numeric model features, in feature-table order (label and key excluded).
NUMERIC_FEATURES = [
    "Balance", "EstimatedSalary", "CreditScore", "Age", "Tenure", "NumOfProducts", "HasCrCard",
    "IsActiveMember", "IsActive_by_CreditCard", "Products_Per_Tenure", "ZeroBalance", "AgeCat",
]
CATEGORICAL_FEATURES = ["Geography", "Gender"]
LABEL = "Exited"
KEY = "CustomerId"
INTEGER_COLUMNS = ["CreditScore", "Age", "Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited"]


def silver(bronze: DataFrame) -> DataFrame:
    """Typed silver rows: int id, float balance and salary, ``Gender`` renamed ``Gender_obj``.

    ``Gender_Male`` (1 when the text is exactly ``Male``) is added as the last column;
    every other column keeps its text.
    """
    male = F.when(F.col("Gender") == "Male", 1).otherwise(0).cast("int").alias("Gender_Male")
    return bronze.select(*[c for _, c in silver_columns(bronze.columns)], male)


def silver_columns(names: list[str]) -> list[tuple[str, Column]]:
    """(bronze name, silver column) for each bronze column."""
    out = []
    for name in names:
        if name == "CustomerId":
            out.append(parse_whole("CustomerId", "int").alias("CustomerId"))
        elif name in ("Balance", "EstimatedSalary"):
            out.append(parse_decimal(name, "float").alias(name))
        elif name == "Gender":
            out.append(F.col("Gender").alias("Gender_obj"))
        else:
            out.append(F.col(name))
    return list(zip(names, out))


def gold(silver_rows: DataFrame) -> DataFrame:
    """Per country text: customer rows, mean balance and mean age, largest first."""
    return (
        silver_rows.groupBy("Geography")
        .agg(
            F.count("CustomerId").alias("num_customers"),
            F.avg(F.col("Balance").cast("double")).alias("avg_balance"),
            F.avg(parse_decimal("Age", "double")).alias("avg_age"),
        )
        .orderBy(F.desc("num_customers"), F.asc_nulls_last("Geography"))
    )


def features(bronze: DataFrame, *others: Column) -> DataFrame:
    """The churn model features and label, derived from bronze text, keyed by CustomerId; ``others`` are added.

    Integers accept only a sign and digits (``38.0`` is NULL). Derived features are
    NULL when an operand is NULL; ``Products_Per_Tenure`` is NULL when the product
    count is 0; ``AgeCat`` is age / 20 rounded half to even.
    """
    ints = {c: parse_integer(c, "bigint") for c in INTEGER_COLUMNS}
    balance = parse_decimal("Balance", "double")
    age_cat = F.bround(ints["Age"].cast("decimal(20,0)") / F.lit(20), 0).try_cast("bigint")
    return bronze.select(
        parse_integer("CustomerId", "int").alias("CustomerId"),
        balance.alias("Balance"),
        parse_decimal("EstimatedSalary", "double").alias("EstimatedSalary"),
        *[ints[c].alias(c) for c in INTEGER_COLUMNS],
        F.try_multiply(ints["HasCrCard"], ints["IsActiveMember"]).alias("IsActive_by_CreditCard"),
        F.try_divide(ints["Tenure"].cast("double"), ints["NumOfProducts"].cast("double")).alias(
            "Products_Per_Tenure"
        ),
        F.when(balance.isNotNull(), F.when(balance == 0, 1).otherwise(0)).cast("bigint").alias("ZeroBalance"),
        age_cat.alias("AgeCat"),
        F.col("Geography"),
        F.col("Gender"),
        *others,
    )
