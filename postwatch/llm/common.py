"""Helpers shared by the corpus operators: stored intermediate tables and named sub-expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import output_dir, read_table

#: What separates words: the ASCII white space characters.
SPACES = r"\x20\x09-\x0D"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: later steps read files that survive the loss of any
    executor, and values that depend on how rows were dealt out stay fixed.

    The shuffles that led to the table are of no more use. Spark would keep
    their files on the executors' disks until the driver's JVM next collects
    garbage, so it is told to remove them with the end of the write.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)
