"""Sharding along a Hilbert curve.

Documents are quantised in several metadata dimensions at once and ordered by
their place on the Hilbert curve through that grid. Cutting the order into runs
of equal length gives shards that each cover a compact region in every
dimension, so a filter on any of them prunes files by their min/max statistics.

Everything is Spark SQL. Only the rows given are sorted, range-partitioned on
the full sort key, so one cell or one text that holds a third of all rows is
still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, let, stored

SHARDS = 16
#: Bits per dimension of the grid; three dimensions give 4096 cells.
BITS = 4


def hilbert_index(axes: Column, dims: int, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the grid cell ``axes`` (array of ``dims`` whole numbers below 2**bits)."""

    def steps(qs: list[int]) -> Column:
        return F.array(*(F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q in qs for i in range(dims)))

    def unfold(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        own, first, low = F.get(x, i), F.get(x, F.lit(0)), q - 1
        swap = F.when(own.bitwiseAND(q) != 0, F.lit(0)).otherwise(first.bitwiseXOR(own).bitwiseAND(low))
        flip = F.when(own.bitwiseAND(q) != 0, low).otherwise(F.lit(0))
        return F.transform(x, lambda v, k: v.bitwiseXOR(
            F.when(k == 0, flip.bitwiseXOR(F.when(i == 0, F.lit(0)).otherwise(swap))).when(k == i, swap).otherwise(F.lit(0))))

    def joined(x: Column) -> Column:
        # Gray decoding: running XOR over the axes, then one correction for all from the last axis.
        gray = [reduce(lambda a, b: a.bitwiseXOR(b), [x[j] for j in range(i + 1)]) for i in range(dims)]
        fix = reduce(lambda a, b: a.bitwiseXOR(b), [
            F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)) for b in range(1, bits)])
        place = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                bit = F.shiftright(g.bitwiseXOR(fix), b).bitwiseAND(F.lit(1))
                place = place * 2 + bit
        return place

    high_to_low = [1 << b for b in range(bits - 1, 0, -1)]
    return let(F.aggregate(steps(high_to_low), axes, unfold), joined)


def text_cuts(docs: DataFrame, column: str, cells: int) -> list[str]:
    """The texts at which ``column``, in order, is cut into ``cells`` parts of about as many rows each."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = docs.select(F.col(column).alias("value")).groupBy("value").agg(F.count("*").alias("n")).repartitionByRange(parts, "value")
    values = stored(values.withColumn("part", F.spark_partition_id()), "text_values")
    sums = values.groupBy("part").agg(F.sum("n").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("start"),
                         F.sum("_n").over(Window.partitionBy()).alias("total"))
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = values.join(starts, "part").withColumn("upto", upto)
    passed = lambda rows: F.expr(f"least(({rows}) * {cells} div total, {cells - 1})")
    return [r["value"] for r in placed.filter(passed("upto") > passed("upto - n")).dropna(subset="value").select("value").collect()]


def hilbert_order(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with the column ``curve``: each row's place on the curve.

    Cut points between grid cells are quantiles over all rows, approximate ones
    for numbers, so cells are filled evenly unless one value dominates. Nulls
    come first.
    """
    kinds = dict(docs.dtypes)
    cells = 1 << bits
    shares = [i / cells for i in range(1, cells)]
    values = {d: F.col(d) if kinds[d] == "string" else F.coalesce(F.col(d).cast("double"), F.lit(float("-inf"))) for d in dimensions}
    numbers = [d for d in dimensions if kinds[d] != "string"]
    cuts = {d: text_cuts(docs, d, cells) for d in dimensions if kinds[d] == "string"}
    if numbers:
        cuts |= zip(numbers, docs.agg(*(F.percentile_approx(values[d], shares, 10_000).alias(f"c{i}") for i, d in enumerate(numbers))).first())
    axes = []
    for d in dimensions:
        reached = [F.coalesce(values[d] >= F.lit(c), F.lit(False)).cast("int") for c in set(cuts[d] or [])]
        axes.append(reduce(lambda a, b: a + b, reached, F.lit(0)))
    named = [f"axis{i}" for i in range(len(dimensions))]
    return docs.withColumn("curve", hilbert_index(F.array(*axes), len(named), bits))


def assign_shards(docs: DataFrame, dimensions: list[str], ties: list[str], shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: equal runs along the Hilbert curve.

    Shards differ by at most one row; ``slot`` counts from 0 without gaps in
    curve order. ``ties`` order the rows of one grid cell and should end in a
    unique column; fully equal rows may take each other's slots. Nulls sort
    first in their dimension. Columns of ``docs`` named ``curve``, ``shard`` or
    ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", *ties]
    placed = hilbert_order(docs.drop("shard", "slot"), dimensions).repartitionByRange(parts, *order)
    # Stored, because which task a row falls to must not change between counting and numbering.
    placed = stored(placed.withColumn("_part", F.spark_partition_id()), "hilbert_order")
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                          F.sum("_n").over(Window.partitionBy()).alias("_total"))
    rank = F.col("_start") + F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    ranked = placed.join(starts, "_part").withColumn("_rank", rank)
    shard = F.expr(f"(_rank * {shards}) div _total")
    return (ranked.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_rank") - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
            .drop("_part", "_start", "_total", "_rank"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, clustered by language, source and length."""
    text = F.col("text")
    narrow = documents(spark, data_dir).select(
        "doc_id", "lang", "source", F.length(text).alias("n_chars"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8")).alias("text_crc32"))
    placed = assign_shards(narrow, ["lang", "source", "n_chars"], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
