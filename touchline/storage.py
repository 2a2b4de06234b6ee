"""Where jobs put the tables and files they write.

On a cluster every job output lives under the shared folder named by
``spark.checkpoint.dir``. A local session without that setting (tests, a
laptop) gets a fresh temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SUFFIX = ".parquet"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_version(table: DataFrame, path: str) -> int:
    """Write a table as its newest version beneath ``path``; older ones stay."""
    version = time.time_ns()
    table.write.parquet(f"{path.rstrip('/')}/version={version}")
    return version


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version with rows of a table written by ``write_version``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as the newest version beneath ``path`` and read that one
    back. Readers of ``read_latest`` see the old table or the new one, whole."""
    version = write_version(table, path)
    return table.sparkSession.read.parquet(f"{path.rstrip('/')}/version={version}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs accept a Spark path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
