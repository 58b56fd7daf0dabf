"""Incremental processing of the run log with Structured Streaming.

A run of the run log (``scan_runs``) is ready once its ``finished_at`` is set,
meaning all its responses have landed. Each start announces the runs that became
ready since the last one in a folder, which is read as a file stream. Each
micro-batch computes the hourly job for its ready runs with the batch plan
(:func:`postwatch.plans.flagship.fresh_postings`), the look-back coming from
the whole run log, not just the batch, and overwrites those runs' partitions
of the output table. Progress lives in the stream's checkpoint; replaying a
batch after a failure rewrites the same partitions, so every run's rows
appear exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..operators.records import POSTING_COLUMNS, keep_first
from ..sinks.writers import POSTING_SCHEMA

RUNS_SCHEMA = "run_id bigint, as_of timestamp, finished_at timestamp"


def _overwrite_runs(df: DataFrame, path: str) -> None:
    """Overwrite exactly the ``run_id`` partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("run_id")
        .parquet(path)
    )


def stage_runs(df: DataFrame, path: str, runs: DataFrame) -> DataFrame:
    """Write ``df`` over its runs' partitions at ``path`` and return the stored rows of ``runs``.

    Later outputs of the same batch read this copy instead of recomputing
    ``df``; a replayed batch overwrites the same partitions.
    """
    _overwrite_runs(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).join(runs.select("run_id"), "run_id", "left_semi")


def announce_ready(scan_runs: DataFrame, announced_dir: str) -> None:
    """Add the runs that became ready since the last start to the folder the stream watches.

    The run log is rewritten in place, and a file stream reads a path only
    once, so new runs reach the stream as new files. A start that stops after
    this step leaves them for the next one.
    """
    spark = scan_runs.sparkSession
    ready = scan_runs.filter(F.col("finished_at").isNotNull()).select("run_id", "as_of", "finished_at").dropDuplicates(["run_id"])
    known = _read_if_present(spark, announced_dir)
    new = ready if known is None else ready.join(known.select("run_id"), "run_id", "left_anti")
    if known is None or not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(announced_dir)  # one row per hourly run


def _runs_stream(spark: SparkSession, announced_dir: str) -> DataFrame:
    """Announced runs as a file stream, one announcement per trigger."""
    return spark.readStream.schema(RUNS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(announced_dir)


def run_incremental(
    spark: SparkSession,
    announced_dir: str,
    out_dir: str,
    process: Callable[[DataFrame], dict[str, DataFrame]],
    checkpoint_dir: str,
) -> None:
    """Stream the runs of :func:`announce_ready` and write each run's outputs under ``out_dir``.

    ``process`` maps a DataFrame of ready ``run_id`` values to named outputs
    (each with a ``run_id`` column), for example ``postings``,
    ``board_status`` and ``summary``; each is written to
    ``out_dir/<name>`` partitioned by run. Runs until the log is drained
    (``availableNow``) and can be restarted at any time.
    """
    stream = _runs_stream(spark, announced_dir).select("run_id")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ready = batch.select("run_id").distinct()
        for name, df in process(ready).items():
            _overwrite_runs(df, os.path.join(out_dir, name))

    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accumulated postings written by :func:`run_incremental`."""
    return _read_postings(spark, os.path.join(out_dir, "postings")).select(*POSTING_COLUMNS)


def _read_postings(spark: SparkSession, path: str, more: str = "") -> DataFrame:
    """Postings stored at ``path``. Runs may have had none, or no run may have been ready yet."""
    schema = POSTING_SCHEMA + more
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_new_urls(
    spark: SparkSession,
    announced_dir: str,
    postings_dir: str,
    out_dir: str,
    checkpoint_dir: str,
) -> None:
    """Store each posting URL the first time a ready run lists it; :func:`read_new_urls` reads them.

    Reads the per-run postings written by :func:`run_incremental`. The seen
    URLs are the output table itself, so they survive restarts with the
    stream checkpoint: a batch keeps, per URL, the row of its earliest run (by
    ``as_of``, then ``run_id``), drops URLs stored for a still earlier run,
    and overwrites its own runs' partitions. A run that finishes late may thus add a row that
    comes before a stored one, and takes its place for readers. Rows with an empty URL are always
    kept.
    """
    stream = _runs_stream(spark, announced_dir).select("run_id", "as_of")
    postings_path = os.path.join(postings_dir, "postings")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        runs = batch.dropDuplicates(["run_id"])
        rows = _read_postings(spark, postings_path).join(runs, "run_id", "inner")
        with_url = rows.filter(F.coalesce(F.col("url"), F.lit("")) != "")
        no_url = rows.filter(F.coalesce(F.col("url"), F.lit("")) == "")
        first = keep_first(with_url, ["url"], ["as_of", "run_id", "board", "title"])
        stored = _read_postings(spark, out_dir, ", as_of timestamp").join(runs.select("run_id"), "run_id", "left_anti")
        seen = stored.groupBy("url").agg(F.min(F.struct("as_of", "run_id")).alias("_seen"))
        first = first.join(seen, "url", "left").filter(F.col("_seen").isNull() | (F.struct("as_of", "run_id") < F.col("_seen")))
        out = first.select(*POSTING_COLUMNS, "as_of").unionByName(no_url.select(*POSTING_COLUMNS, "as_of"))
        _overwrite_runs(out, out_dir)

    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_new_urls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each URL's posting from the earliest run that listed it, in whatever order runs became ready, and all postings without URL."""
    rows = _read_postings(spark, out_dir, ", as_of timestamp")
    unnamed = F.when(F.coalesce(F.col("url"), F.lit("")) == "", F.monotonically_increasing_id())
    return keep_first(rows.withColumn("_unnamed", unnamed), ["url", "_unnamed"], ["as_of", "run_id"]).select(*POSTING_COLUMNS)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first batch was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
