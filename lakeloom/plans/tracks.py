"""Static description of the two feeds: their CSV columns, keys and file naming."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Track:
    name: str  # short name used in reports: laptop or churn
    csv_columns: tuple[str, ...]  # header of a landed CSV file, in order
    key: str  # the row key of the feed
    day_marker: str  # text before the YYYY-MM-DD landing day in a file path
    table: str  # table name used in each layer

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        return self.csv_columns + ("source_file", "arrived_at")


# The laptop listings feed, in landed CSV column order.
LAPTOP = Track(
    name="laptop",
    csv_columns=(
        "laptop_ID", "Company", "Product", "TypeName", "Inches", "ScreenResolution",
        "Cpu", "Ram", "Memory", "Gpu", "OpSys", "Weight", "Price_euros",
    ),
    key="laptop_ID",
    day_marker="dt=",
    table="laptops",
)

# The bank customer extracts feed, in landed CSV column order.
CHURN = Track(
    name="churn",
    csv_columns=(
        "RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age",
        "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
        "EstimatedSalary", "Exited",
    ),
    key="CustomerId",
    day_marker="extract_",
    table="churn",
)

TRACKS = {t.name: t for t in (LAPTOP, CHURN)}
