"""Gapless row numbers in groups of any size.

``row_number`` over a window sorts each group in one task, which a group with a
third of all rows would overload. Here the rows are range-partitioned by group and
order together, so a large group spreads over many tasks. Each task's share of a
group is counted, and the counts before it are the offset of its own numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..tables import stage


def number_rows(df: DataFrame, keys: list[str], order: list[str | Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: each row's number from 1 among the rows equal in ``keys``, by ``order``.

    Null keys form a group of their own. Rows that are equal in ``order`` are
    numbered in any order, and no number is given twice. The sorted rows are written
    to the shared folder, because a second sort could cut them elsewhere.
    """
    by = [*keys, *order]
    # The id holds the task above bit 33 and the place in its sorted output below.
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    rows = stage(ordered, "ordered_rows").withColumn("_task", F.shiftright("_at", 33))

    shares = rows.groupBy(*keys, "_task").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_task").alias("_share"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_start") + 1).alias("_shift"))
    same = F.col("_task") == F.col("_share")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(offsets, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
