"""Reading the input tables and locating the shared output folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "responses", "scan_runs", "registry_lines", "feed_entries", "probes", "role_terms", "offices", "pages",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the input tables of one folder, read with one session."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC session time and adaptive execution.

    Times without an offset are read as UTC and all instants are rendered in
    UTC, so the session time zone must be UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local session with neither set gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="postwatch-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job's written output."""
    return os.path.join(shared_dir(spark), "postwatch-out", f"{name}-{uuid.uuid4().hex[:12]}")


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of a resumable job over one data folder: the same on every start."""
    return os.path.join(shared_dir(spark), "postwatch-jobs", f"{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that later steps neither repeat nor re-plan it."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
