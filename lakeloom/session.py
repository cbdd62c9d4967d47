"""Session-level helpers: where jobs keep their stored tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, checkpoints and streaming progress all live below it, so they
    survive the loss of any executor. Only a session on one machine may do without:
    it gets a fresh local folder. On a cluster a missing setting is an error, because
    each machine would write to its own disk.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="lakeloom-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folder_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers ``n`` of all folders ``<prefix><n>`` directly below ``path``."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = [f.getPath().getName() for f in hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)]
    return [int(n.removeprefix(prefix)) for n in found if n.startswith(prefix) and n.removeprefix(prefix).isdigit()]


def side_by_side(spark: SparkSession, function: Callable, items: Iterable, at_once: int) -> list:
    """``function`` of every item in the items' order, ``at_once`` at a time, as jobs that share the cluster.

    Every call works on its own copy of the session's local properties. Spark notes the
    running query there, so calls with one copy between them would lose each other's notes.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(function), item) for item in items]]


def unique_suffix() -> str:
    return uuid.uuid4().hex[:10]
