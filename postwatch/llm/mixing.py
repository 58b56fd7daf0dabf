"""Mixing documents to target weights along a tree of categories.

A budget of tokens flows down a tree such as domain, language, source. Each
node splits its budget among its children by weight; a child that has less to
give than its share passes the shortage to its siblings, and only what they
cannot take either goes up to the next level. Every leaf then takes its budget
as a prefix of its own seeded shuffle, repeated with a new shuffle per epoch.

Everything is Spark SQL. Whole texts are never moved: the prefix of each leaf
is found from ids and token counts, as one threshold that the documents are
compared with where they lie.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SPACES, documents, stored

LEVELS = ("domain", "lang", "source")
SEED = 17
#: Each leaf's shuffle is counted in so many slices before one slice is ranked row by row.
SLICES = 1024


def split_budget(nodes: DataFrame, parent: Sequence[str], budget: str = "budget") -> DataFrame:
    """Split each parent's ``budget`` among its rows by ``weight``, none above its ``supply``.

    Adds ``share``. With r = supply / weight, the nodes with the smallest r are
    exhausted first; the others divide the rest by weight.
    """
    ratio = F.col("supply") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy(ratio, "supply", "_node")
    done = order.rowsBetween(Window.unboundedPreceding, -1)
    open_from = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col(budget) - F.coalesce(F.sum("supply").over(done), F.lit(0.0))
    per_weight = left / F.sum("weight").over(open_from)
    # The first node whose supply covers its share fixes the rate for itself and all after it.
    stepped = nodes.withColumn("_rate", per_weight).withColumn("_rate", F.when(F.col("_rate") <= ratio, F.col("_rate")))
    rate = F.first("_rate", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stepped.withColumn("share", F.least(F.col("supply"), F.coalesce(rate * F.col("weight"), F.col("supply")))).drop("_rate")


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total_tokens: float | Column) -> DataFrame:
    """The token budget of each leaf. ``supply``: one row per leaf with its available tokens."""
    budgets = supply.agg(F.least(F.sum("supply"), F.lit(total_tokens) if not isinstance(total_tokens, Column)
                                 else total_tokens).alias("budget"))
    nodes = supply.withColumn("_all", F.lit(0))
    budgets = budgets.withColumn("_all", F.lit(0))
    for depth, level in enumerate(levels):
        parent, own = ["_all", *levels[:depth]], ["_all", *levels[: depth + 1]]
        table = weights.get(level, {})
        weight = F.coalesce(F.create_map(*(F.lit(x) for kv in table.items() for x in kv))[F.col(level)]
                            if table else F.lit(None).cast("double"), F.lit(1.0))
        here = nodes.groupBy(*own).agg(F.sum("supply").alias("supply")).withColumn("weight", weight.cast("double"))
        here = here.join(budgets, parent).withColumn("_node", F.col(level))
        budgets = split_budget(here, parent).select(*own, F.col("share").alias("budget"))
    return budgets.drop("_all")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        total_share: float = 1.0, max_epochs: int = 1, seed: int = SEED, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """Documents chosen so that the categories' tokens follow ``weights``.

    ``levels`` names the tree's levels from the top, each with the expression
    that gives a document's category; nulls form the category ''. Categories
    without a weight weigh 1. ``total_share`` times the tokens of ``docs`` are
    taken, or all that ``max_epochs`` repetitions can give.

    Returns the columns of ``docs`` and ``epoch`` (from 0). A document is
    taken while the tokens before it in its leaf's shuffle are below the
    budget, so a leaf exceeds its budget by less than one document. Rows with the
    same id, null included, are taken or left together; texts without words
    weigh one token. An empty table gives an empty result.
    """
    names = list(levels)
    tokens = F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(f"[^{SPACES}]+")), F.lit(1))
    leaf = {f"_{n}": F.coalesce(e.cast("string"), F.lit("")) for n, e in levels.items()}
    narrow = stored(docs.select(F.col(id_col).alias("_id"), *(e.alias(n) for n, e in leaf.items()),
                                tokens.cast("double").alias("_tokens")), "mix_tokens")
    keys = list(leaf)
    have = narrow.groupBy(*keys).agg(F.sum("_tokens").alias("_once"))
    supply = have.withColumn("supply", F.col("_once") * max_epochs)
    budgets = leaf_budgets(supply, keys, {f"_{n}": w for n, w in weights.items()}, F.sum("_once") * total_share)
    # Whole epochs are taken entirely; the last one up to a point of its shuffle.
    plan = budgets.join(have, keys).withColumn("_whole", F.floor(F.col("budget") / F.col("_once") + 1e-9).cast("int")).withColumn(
        "_rest", F.greatest(F.col("budget") - F.col("_whole") * F.col("_once"), F.lit(0.0)))
    place = lambda ident: F.xxhash64(F.lit(seed), F.col("_whole"), ident)
    slice_of = F.shiftrightunsigned(F.col("_place").bitwiseXOR(F.lit(-(1 << 63))), 54)
    shuffled = narrow.join(plan.select(*keys, "_whole", "_rest"), keys).withColumn("_place", place(F.col("_id"))).withColumn(
        "_slice", slice_of)
    slices = shuffled.groupBy(*keys, "_slice").agg(F.sum("_tokens").alias("_in"), F.first("_rest").alias("_rest"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = slices.withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0.0))).filter(
        (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in") >= F.col("_rest"))).select(*keys, "_slice", "_before")
    within = Window.partitionBy(*keys).orderBy("_place", "_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = shuffled.join(last, [*keys, "_slice"]).withColumn(
        "_ahead", F.col("_before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0.0))).filter(
        F.col("_ahead") < F.col("_rest")).groupBy(*keys).agg(F.max("_place").alias("_end"))
    limits = stored(plan.select(*keys, "_whole").join(ends, keys, "left"), "mix_limits")
    picked = docs.withColumns(leaf).join(limits, keys)
    taken = F.col("_whole") + (place(F.col(id_col)) <= F.col("_end")).cast("int")
    times = F.coalesce(taken, F.col("_whole"))
    return picked.withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)))).select(
        *(c for c in docs.columns if c != "epoch"), "epoch")


def document_form(text: Column) -> Column:
    """The domain of a document by its form: note, article or long read."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "note").when(size < 10000, "article").otherwise("long read")


#: Half the tokens from articles, a third from long reads, the rest from notes; English at twice the other languages.
CORPUS_WEIGHTS = {"domain": {"article": 0.5, "long read": 0.33, "note": 0.17}, "lang": {"en": 2.0}}


def corpus_levels() -> dict[str, Column]:
    return {"domain": document_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus at its target mixture: as many tokens as it has, scarce categories up to four times."""
    mixed = mix(documents(spark, data_dir), corpus_levels(), CORPUS_WEIGHTS, max_epochs=4)
    return mixed.select("doc_id", "epoch", document_form(F.col("text")).alias("domain"), "lang", "source")
