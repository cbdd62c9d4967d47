"""DuckDB statements that state what the feed queries return, over the source tables as views.

They restate the parsing rules in DuckDB's SQL dialect (its own regular
expressions, casts and rounding) so a Spark result can be compared with an
independent computation. Each statement reads the views ``laptop_feed``,
``churn_feed``, ``tracking_runs``, ``model_versions`` or ``score_requests``.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?"
INTEGER_RE = r"[+-]?[0-9]+"

LAPTOP_TEXT = ["laptop_ID", "Company", "Product", "TypeName", "Inches", "ScreenResolution", "Cpu", "Ram",
               "Memory", "Gpu", "OpSys", "Weight", "Price_euros", "source_file"]
CHURN_TEXT = ["RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure",
              "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited", "source_file"]


def dec(x: str, t: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_RE}') THEN TRY_CAST(trim({x}) AS {t}) END)"


def whole(x: str, t: str = "INTEGER") -> str:
    d = f"TRY_CAST(trim({x}) AS DECIMAL(38,8))"
    return f"(CASE WHEN regexp_full_match(trim({x}), '{DECIMAL_RE}') AND {d} = floor({d}) THEN TRY_CAST({d} AS {t}) END)"


def integer(x: str, t: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{INTEGER_RE}') THEN TRY_CAST(trim({x}) AS {t}) END)"


def grab(x: str, pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract({x}, '{pattern}', {group}), '')"


def keyword(x: str, words: list[str]) -> str:
    return f"coalesce({grab(f'lower({x})', '(' + '|'.join(words) + ')')}, 'other')"


def bronze(table: str, text_columns: list[str]) -> str:
    cols = ", ".join(f"nullif({c}, '') AS {c}" for c in text_columns)
    return f"SELECT {cols}, arrived_at FROM {table}"


LAPTOP_BRONZE_SQL = bronze("laptop_feed", LAPTOP_TEXT)
CHURN_BRONZE_SQL = bronze("churn_feed", CHURN_TEXT)

LAPTOP_SILVER_SQL = f"""
SELECT {whole('laptop_ID')} AS laptop_ID, Company, Product, TypeName, {dec('Inches', 'FLOAT')} AS Inches,
       ScreenResolution, Cpu, Ram, Memory, Gpu, OpSys,
       {dec("left(Weight, greatest(length(Weight) - 2, 0))", 'FLOAT')} AS Weight_Kg,
       {dec('Price_euros', 'FLOAT')} AS Price_euros, source_file, arrived_at
FROM ({LAPTOP_BRONZE_SQL}) b
"""

LAPTOP_GOLD_SQL = f"""
SELECT Company, count(Company) AS num_of_laptops, avg(CAST(Price_euros AS DOUBLE)) AS avg_price,
       avg(CASE WHEN Inches <> 0 THEN CAST(Weight_Kg AS DOUBLE) / CAST(Inches AS DOUBLE) END) AS weight_per_inch
FROM ({LAPTOP_SILVER_SQL}) s
GROUP BY Company
"""

_MEM = "replace(Memory, 'Flash Storage', 'SSD')"
_A = f"TRY_CAST({grab(_MEM, '([0-9]+(\\.[0-9]+)?)', 1)} AS DOUBLE)"
_B = f"TRY_CAST('0' || regexp_extract({_MEM}, '([0-9]+(\\.[0-9]+)?)', 2) AS DOUBLE)"


def _tb(v: str) -> str:
    return f"(CASE WHEN {v} < 10 THEN {v} * 1024 ELSE {v} END)"


LAPTOP_FEATURES_SQL = f"""
SELECT {whole('laptop_ID')} AS laptop_ID, Company, TypeName,
       CAST(trunc({dec('Inches', 'DECIMAL(38,8)')}) AS BIGINT) AS screen_size_norm,
       TRY_CAST(TRY_CAST({grab('ScreenResolution', '([0-9]+)x([0-9]+)', 1)} AS HUGEINT)
                * TRY_CAST({grab('ScreenResolution', '([0-9]+)x([0-9]+)', 2)} AS HUGEINT) AS BIGINT) AS total_pixels,
       {keyword('OpSys', ['windows', 'mac', 'no os', 'linux'])} AS operating_system,
       CASE WHEN strpos(Ram, 'GB') > 0
            THEN TRY_CAST({grab("split_part(Ram, 'GB', 1)", '([0-9]+)$', 1)} AS BIGINT) END AS ram_size,
       {dec("replace(Weight, 'kg', '')", 'DOUBLE')} AS weight_kg,
       CASE WHEN contains({_MEM}, 'Hybrid') THEN 'hybrid' ELSE {grab(f'lower({_MEM})', '(ssd|hdd)', 1)} END
           AS memory_type,
       CASE WHEN Memory IS NOT NULL THEN coalesce({_tb(_A)} + {_tb(_B)}, 0.0) END AS memory_size,
       {keyword('Cpu', ['intel', 'amd'])} AS cpu_manufacturer,
       coalesce(TRY_CAST({grab('lower(Cpu)', '([0-9]+\\.[0-9]+)ghz', 1)} AS DOUBLE),
                TRY_CAST({grab('lower(Cpu)', '([0-9]+)ghz', 1)} AS DOUBLE)) AS cpu_clock_spead,
       {keyword('Gpu', ['intel', 'nvidia', 'amd'])} AS gpu_manufacturer,
       {dec('Price_euros', 'DOUBLE')} AS Price_euros
FROM ({LAPTOP_BRONZE_SQL}) b
"""

CHURN_SILVER_SQL = f"""
SELECT RowNumber, {whole('CustomerId')} AS CustomerId, Surname, CreditScore, Geography, Gender AS Gender_obj,
       Age, Tenure, {dec('Balance', 'FLOAT')} AS Balance, NumOfProducts, HasCrCard, IsActiveMember,
       {dec('EstimatedSalary', 'FLOAT')} AS EstimatedSalary, Exited, source_file, arrived_at,
       CAST(CASE WHEN Gender = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS Gender_Male
FROM ({CHURN_BRONZE_SQL}) b
"""

CHURN_GOLD_SQL = f"""
SELECT Geography, count(CustomerId) AS num_customers, avg(CAST(Balance AS DOUBLE)) AS avg_balance,
       avg({dec('Age', 'DOUBLE')}) AS avg_age
FROM ({CHURN_SILVER_SQL}) s
GROUP BY Geography
"""

_INTS = ["CreditScore", "Age", "Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited"]

CHURN_FEATURES_SQL = f"""
WITH t AS (
  SELECT {integer('CustomerId', 'INTEGER')} AS CustomerId, {dec('Balance', 'DOUBLE')} AS Balance,
         {dec('EstimatedSalary', 'DOUBLE')} AS EstimatedSalary,
         {', '.join(f"{integer(c)} AS {c}" for c in _INTS)}, Geography, Gender
  FROM ({CHURN_BRONZE_SQL}) b
)
SELECT CustomerId, Balance, EstimatedSalary, {', '.join(_INTS)},
       TRY_CAST(CAST(HasCrCard AS HUGEINT) * IsActiveMember AS BIGINT) AS IsActive_by_CreditCard,
       CASE WHEN NumOfProducts <> 0 THEN CAST(Tenure AS DOUBLE) / CAST(NumOfProducts AS DOUBLE) END
           AS Products_Per_Tenure,
       CAST(CASE WHEN Balance IS NULL THEN NULL WHEN Balance = 0 THEN 1 ELSE 0 END AS BIGINT) AS ZeroBalance,
       CAST(round_even(CAST(Age AS DOUBLE) / 20, 0) AS BIGINT) AS AgeCat,
       Geography, Gender
FROM t
"""
