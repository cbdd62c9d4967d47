"""Saving models with their input schema, and a small registry of named references.

A saved model is a folder holding the ``PipelineModel`` (``model/``) and its input
signature (``signature.json``: the raw feature columns with their types). The
registry is an append-only event table in the layout of the model registry log
(``register``, ``set_alias``, ...), so its current state is read with
:mod:`lakeloom.operators.registry`.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators import registry
from lakeloom.session import path_exists

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])


def save_model(spark: SparkSession, model: PipelineModel, path: str, signature: list[tuple[str, str]]) -> str:
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(signature),)], "signature string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/signature")
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def load_signature(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    text = spark.read.text(f"{path}/signature").collect()[0][0]
    return [tuple(x) for x in json.loads(text)]


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_path", T.StringType()),
])


class RunLog:
    """Logged training runs, in the layout of the tracking table (one row per run)."""

    def __init__(self, spark: SparkSession, location: str, experiment_name: str):
        self.spark = spark
        self.path = location.rstrip("/") + "/runs"
        self.experiment_name = experiment_name
        self.experiment_id = int(uuid.uuid5(uuid.NAMESPACE_URL, experiment_name).int % (2**31))

    def log(self, run_name: str, params: dict[str, str], metrics: dict[str, float], model_path: str | None,
            started: dt.datetime, status: str = "FINISHED") -> str:
        run_id = uuid.uuid4().hex
        row = [(run_id, self.experiment_id, self.experiment_name, run_name, status, started,
                dt.datetime.now(dt.timezone.utc), {k: str(v) for k, v in params.items()},
                {k: float(v) for k, v in metrics.items() if v is not None}, model_path)]
        self.spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return run_id

    def runs(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.path)


class ModelRegistry:
    """Named models with versions and aliases, kept as an event table in a folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.path = location.rstrip("/") + "/events"

    def events(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)

    def _append(self, model_name: str, version: int, action: str, value: str | None, run_id: str | None) -> None:
        last = self.events().agg(F.max("event_id")).collect()[0][0]
        row = [(0 if last is None else int(last) + 1, model_name, version, run_id, action, value,
                dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def register(self, model_name: str, run_id: str) -> int:
        """A new version of ``model_name`` made from a logged run."""
        last = self.events().where((F.col("model_name") == model_name) & (F.col("action") == "register")).agg(
            F.max("version")).collect()[0][0]
        version = 1 if last is None else int(last) + 1
        self._append(model_name, version, "register", None, run_id)
        return version

    def set_alias(self, model_name: str, version: int, alias: str) -> None:
        self._append(model_name, version, "set_alias", alias, None)

    def aliases(self) -> DataFrame:
        return registry.alias_state(self.events())

    def version_of(self, model_name: str, alias: str) -> int:
        """The version an alias points to now (aliases ignore case)."""
        rows = self.aliases().where((F.col("model_name") == model_name) & (F.col("alias") == alias.lower())).collect()
        if not rows:
            raise KeyError(f"{model_name}@{alias} is not assigned")
        return int(rows[0].version)

    def model_path(self, model_name: str, version: int, runs: RunLog) -> str:
        """The saved model folder of a registered version, through the run it was made from."""
        reg = self.events().where((F.col("model_name") == model_name) & (F.col("version") == version)
                                  & (F.col("action") == "register")).select("run_id")
        row = reg.join(runs.runs(), "run_id").select("model_path").collect()
        if not row:
            raise KeyError(f"{model_name}/{version} has no saved model")
        return row[0][0]
