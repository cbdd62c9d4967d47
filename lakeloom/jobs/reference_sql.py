"""DuckDB statements stating what the profiling, change, quality, split and run queries return.

They read the source tables as views named after them and restate each rule in
DuckDB's dialect, independently of the Spark code.
"""

from __future__ import annotations

from lakeloom.plans.reference_sql import (
    CHURN_BRONZE_SQL,
    CHURN_FEATURES_SQL,
    CHURN_SILVER_SQL,
    LAPTOP_BRONZE_SQL,
    LAPTOP_FEATURES_SQL,
    LAPTOP_SILVER_SQL,
    dec,
    integer,
    whole,
)

FEED_DEDUP_SQL = f"SELECT DISTINCT * FROM ({LAPTOP_BRONZE_SQL}) b"

KEY_UNIQUENESS_SQL = f"""
WITH k AS (
  SELECT 'laptop' AS track, laptop_ID AS k, count(*) AS n FROM ({LAPTOP_BRONZE_SQL}) b GROUP BY laptop_ID
  UNION ALL
  SELECT 'churn', CustomerId, count(*) FROM ({CHURN_BRONZE_SQL}) c GROUP BY CustomerId
)
SELECT track, CAST(sum(n) AS BIGINT) AS num_rows, count(*) AS num_distinct_keys,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS num_null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS num_repeated_keys,
       count(*) = sum(n) AS is_unique
FROM k GROUP BY track
"""

CHURN_CLASS_BALANCE_SQL = f"""
SELECT Exited, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM ({CHURN_FEATURES_SQL}) f WHERE Exited IS NOT NULL GROUP BY Exited
"""


def _hash(key: str) -> str:
    return f"CAST(concat('0x', substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


TRAIN_TEST_SPLIT_SQL = f"""
SELECT 'laptop' AS track, laptop_ID AS key, {_hash('laptop_ID')} < 429496730 AS is_test
FROM ({LAPTOP_FEATURES_SQL}) l WHERE laptop_ID IS NOT NULL
UNION ALL
SELECT 'churn', CustomerId, {_hash('CustomerId')} < 429496730
FROM ({CHURN_FEATURES_SQL}) c WHERE CustomerId IS NOT NULL
"""

LATE_ARRIVAL_SQL = """
WITH r AS (
  SELECT 'laptop' AS feed, TRY_CAST(nullif(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
             AS landing_day, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day
  FROM laptop_feed
  UNION ALL
  SELECT 'churn', TRY_CAST(nullif(regexp_extract(source_file, 'extract_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE),
         CAST(timezone('UTC', arrived_at) AS DATE)
  FROM churn_feed
)
SELECT feed, landing_day, count(*) AS num_rows,
       count(*) FILTER (WHERE arrival_day > landing_day) AS num_late,
       CAST(coalesce(max(CASE WHEN arrival_day > landing_day THEN arrival_day - landing_day END), 0) AS INTEGER)
           AS max_delay_days
FROM r GROUP BY feed, landing_day
"""

LATEST_RUN_SQL = """
SELECT experiment_id, arg_max(run_id, (start_time, run_id)) AS run_id,
       arg_max(run_name, (start_time, run_id)) AS run_name, arg_max(status, (start_time, run_id)) AS status,
       max(start_time) AS start_time, count(*) AS num_runs
FROM tracking_runs GROUP BY experiment_id
"""

BEST_RUN_SQL = """
WITH r AS (
  SELECT experiment_id, run_id, run_name, start_time, model_path,
         CASE WHEN ends_with(experiment_name, 'laptop_price_experiment') THEN 'rmse'
              WHEN ends_with(experiment_name, 'churn_risk_experiment') THEN 'f1' END AS metric,
         CASE WHEN ends_with(experiment_name, 'laptop_price_experiment') THEN metrics['rmse']
              WHEN ends_with(experiment_name, 'churn_risk_experiment') THEN metrics['f1'] END AS metric_value
  FROM tracking_runs WHERE status = 'FINISHED'
), ok AS (
  SELECT *, CASE WHEN metric = 'rmse' THEN metric_value ELSE -metric_value END AS rank_value
  FROM r WHERE metric IS NOT NULL AND metric_value IS NOT NULL AND NOT isnan(metric_value)
)
SELECT experiment_id, arg_min(run_id, (rank_value, start_time, run_id)) AS run_id,
       arg_min(run_name, (rank_value, start_time, run_id)) AS run_name, any_value(metric) AS metric,
       arg_min(metric_value, (rank_value, start_time, run_id)) AS metric_value,
       arg_min(model_path, (rank_value, start_time, run_id)) AS model_path
FROM ok GROUP BY experiment_id
"""

RUN_METRICS_LONG_SQL = """
SELECT run_id, experiment_id, run_name, status, e.key AS metric, e.value AS value
FROM tracking_runs, unnest(map_entries(metrics)) AS t(e)
"""

RUN_PARAMS_LONG_SQL = """
SELECT run_id, experiment_id, e.key AS param, e.value AS value
FROM tracking_runs, unnest(map_entries(params)) AS t(e)
"""

EXPERIMENT_SUMMARY_SQL = """
SELECT experiment_id, min(experiment_name) AS experiment_name, count(*) AS num_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS num_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS num_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS num_running,
       count(*) FILTER (WHERE status = 'KILLED') AS num_killed,
       min(start_time) AS first_start, max(start_time) AS last_start,
       avg(CASE WHEN status = 'FINISHED' AND end_time IS NOT NULL
                THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END) AS mean_duration_s
FROM tracking_runs GROUP BY experiment_id
"""

VERSION_LINEAGE_SQL = """
SELECT v.model_name, v.version, v.run_id, r.experiment_id, r.run_name, r.status,
       r.metrics['rmse'] AS rmse, r.metrics['f1'] AS f1
FROM model_versions v LEFT JOIN tracking_runs r ON v.run_id = r.run_id
WHERE v.action = 'register'
"""

PRICE_CHANGES_SQL = f"""
WITH s AS (SELECT * FROM ({LAPTOP_SILVER_SQL}) x WHERE laptop_ID IS NOT NULL AND Price_euros IS NOT NULL)
SELECT laptop_ID, arg_min(Price_euros, (arrived_at, source_file, Price_euros)) AS first_price,
       arg_max(Price_euros, (arrived_at, source_file, Price_euros)) AS last_price,
       count(*) AS num_versions,
       CASE WHEN arg_min(Price_euros, (arrived_at, source_file, Price_euros)) <> 0
            THEN (CAST(arg_max(Price_euros, (arrived_at, source_file, Price_euros)) AS DOUBLE)
                  - CAST(arg_min(Price_euros, (arrived_at, source_file, Price_euros)) AS DOUBLE))
                 / CAST(arg_min(Price_euros, (arrived_at, source_file, Price_euros)) AS DOUBLE) * 100 END
           AS pct_change
FROM s GROUP BY laptop_ID HAVING min(Price_euros) <> max(Price_euros)
"""

_SILVER_LAPTOP_REST = ["Company", "Product", "TypeName", "Inches", "ScreenResolution", "Cpu", "Ram", "Memory", "Gpu",
                       "OpSys", "Weight_Kg", "Price_euros", "source_file", "arrived_at"]
_SILVER_CHURN_REST = ["RowNumber", "Surname", "CreditScore", "Geography", "Gender_obj", "Age", "Tenure", "Balance",
                      "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited", "source_file",
                      "arrived_at", "Gender_Male"]


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


LAPTOP_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY laptop_ID ORDER BY arrived_at DESC, source_file DESC,
                                {_desc(_SILVER_LAPTOP_REST)}) AS rn
  FROM (SELECT DISTINCT * FROM ({LAPTOP_SILVER_SQL}) s WHERE laptop_ID IS NOT NULL) d
) WHERE rn = 1
"""

CHURN_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn, extract_day) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY extract_day DESC NULLS LAST, arrived_at DESC,
                                RowNumber DESC NULLS LAST, {_desc(_SILVER_CHURN_REST)}) AS rn
  FROM (SELECT DISTINCT *, TRY_CAST(nullif(regexp_extract(source_file, 'extract_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1),
                                           '') AS DATE) AS extract_day
        FROM ({CHURN_SILVER_SQL}) s WHERE CustomerId IS NOT NULL) d
) WHERE rn = 1
"""


def _reasons(checks: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN NOT coalesce({ok}, false) THEN '{name}' END" for name, ok in checks)
    return f"nullif(concat_ws(',', {parts}), '')"


_LAPTOP_CHECKS = [
    ("laptop_ID", f"{whole('laptop_ID')} IS NOT NULL"),
    ("Inches", f"{dec('Inches', 'FLOAT')} IS NOT NULL"),
    ("Weight", f"{dec('left(Weight, greatest(length(Weight) - 2, 0))', 'FLOAT')} IS NOT NULL"),
    ("Price_euros", f"{dec('Price_euros', 'FLOAT')} > 0"),
]

LAPTOP_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, {_reasons(_LAPTOP_CHECKS)} AS reason FROM ({LAPTOP_BRONZE_SQL}) b) q
WHERE reason IS NOT NULL
"""

_INT_FIELDS = ["CustomerId", "CreditScore", "Age", "Tenure", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited"]
_FLAGS = {"HasCrCard", "IsActiveMember", "Exited"}
_CHURN_CHECKS = (
    [(c, f"regexp_full_match(trim({c}), '[+-]?[0-9]+')" + (f" AND {integer(c)} IN (0, 1)" if c in _FLAGS else ""))
     for c in _INT_FIELDS]
    + [(c, f"regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?')") for c in ("Balance", "EstimatedSalary")]
    + [("Geography", "Geography IN ('France', 'Germany', 'Spain')"), ("Gender", "Gender IN ('Female', 'Male')")]
)

CHURN_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, {_reasons(_CHURN_CHECKS)} AS reason FROM ({CHURN_BRONZE_SQL}) b) q
WHERE reason IS NOT NULL
"""

CONSTANT_BASELINE_SQL = f"""
WITH f AS (
  SELECT Price_euros AS y, CAST(concat('0x', substr(md5('42:' || CAST(laptop_ID AS VARCHAR)), 1, 8)) AS BIGINT)
                           < 429496730 AS is_test
  FROM ({LAPTOP_FEATURES_SQL}) x WHERE laptop_ID IS NOT NULL AND Price_euros > 0
), tr AS (SELECT count(*) AS n, avg(y) AS m FROM f WHERE NOT is_test)
SELECT tr.n AS num_train_rows, count(f.y) AS num_test_rows, any_value(tr.m) AS prediction,
       sqrt(avg((tr.m - f.y) * (tr.m - f.y))) AS rmse, avg((tr.m - f.y) * (tr.m - f.y)) AS mse,
       avg(abs(tr.m - f.y)) AS mae,
       1 - avg((tr.m - f.y) * (tr.m - f.y)) / var_pop(f.y) AS r2
FROM tr LEFT JOIN f ON f.is_test GROUP BY tr.n
"""

TYPE_PRICE_SQL = f"""
SELECT TypeName, count(*) AS num_rows, avg(CAST(Price_euros AS DOUBLE)) AS avg_price,
       CAST(min(Price_euros) AS DOUBLE) AS min_price, CAST(max(Price_euros) AS DOUBLE) AS max_price
FROM ({LAPTOP_SILVER_SQL}) s GROUP BY TypeName
"""
