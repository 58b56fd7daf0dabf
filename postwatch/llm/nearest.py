"""Approximate nearest neighbours by largest inner product.

Vectors get one more dimension that makes all of them equally long, which turns
the largest inner product into the smallest distance, and are then rotated at
random. They are filed in lists around centroids. A query visits the lists nearest
to it and reads their vectors in blocks of columns: after a rotation a few columns
already estimate the whole distance, so a hypothesis test abandons most
candidates early. What survives is scored exactly on the original vectors.

Centroids come from a bounded sample. How many lists a query visits is measured,
not guessed: for a bounded sample of queries the true neighbours are searched among
all vectors, and as many lists are visited as hold nearly all of them. Lists and
queries are cut into blocks, so no task holds more than one block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import stored

NEIGHBOURS = 20
LISTS = 64
#: Vectors the centroids are fitted on, and queries the number of visited lists is measured with.
SAMPLE_VECTORS = 16_384
SAMPLE_QUERIES = 256
#: Share of the true neighbours that the visited lists must hold.
COVERAGE = 0.97
#: Vectors and queries of one list that meet in one task.
BLOCK = 8_192
#: Columns read between two tests, and how sure a test must be (in standard deviations).
COLUMNS = 16
CERTAINTY = 2.5
SEED = 11


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


class Space:
    """The rotated space in which all vectors have the same length."""

    def __init__(self, dims: int, longest: float):
        self.longest = longest
        self.turn = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims + 1, dims + 1)))[0].astype("f4")

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x.astype("f8") ** 2).sum(1), 0))
        return np.column_stack([x, rest]).astype("f4") @ self.turn

    def queries(self, q: np.ndarray) -> np.ndarray:
        """Scaled to the common length, which changes no order of neighbours."""
        size = np.linalg.norm(q.astype("f8"), axis=1, keepdims=True)
        return np.column_stack([q * (self.longest / size), np.zeros(len(q))]).astype("f4") @ self.turn


def _matrix(values: pd.Series) -> np.ndarray:
    return np.array(values.tolist(), dtype="f8").reshape(len(values), -1)


def _centroids(x: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(SEED).choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        near = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def scan(query: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions that may be among the ``k`` nearest, by reading ``vectors`` in blocks of columns."""
    n, dims = vectors.shape
    alive, partial, limit = np.arange(n), np.zeros(n, "f4"), np.inf
    for begin in range(0, dims, COLUMNS):
        end = min(begin + COLUMNS, dims)
        partial += ((vectors[alive, begin:end] - query[begin:end]) ** 2).sum(1)
        if end == dims or len(alive) <= 2 * k:
            break
        if limit == np.inf:
            first = np.argsort(partial, kind="stable")[:k]
            limit = ((vectors[alive[first]] - query) ** 2).sum(1).max()
        keep = partial * (dims / end) <= limit * (1 + CERTAINTY / np.sqrt(end)) ** 2
        alive, partial = alive[keep], partial[keep]
    return alive


def search(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row where ``queries`` holds.

    Ids must be unique and not null; rows with a null id, an unusable vector or
    another number of dimensions than most take no part. Equal vectors are
    neighbours like any others, ties going to the smaller id. With fewer than
    ``k`` candidates in reach all are returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"),
                          queries.alias("asks")).filter(F.col("vec_id").isNotNull() & usable(F.col("v")))
    size = rows.groupBy(F.size("v").alias("dims")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")).orderBy(
        F.desc("n"), "dims").first()
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("v") == size["dims"])
    space = Space(size["dims"], size["longest"])
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("v").toPandas()
    centres = _centroids(space.vectors(_matrix(sample["v"])), LISTS)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=_distances(space.vectors(_matrix(batch["v"])), centres).argmin(1).astype("i4"))

    filed = stored(rows.mapInPandas(file, "vec_id long, v array<double>, asks boolean, list int"), "vector_lists")
    visits = _visits(filed, space, centres, k)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(_distances(space.queries(_matrix(batch["v"])), centres), axis=1)[:, :visits]
                yield pd.DataFrame({"query_id": batch["vec_id"], "q": batch["v"], "lists": list(near.astype("i4"))})

    routed = filed.filter("asks").mapInPandas(route, "query_id long, q array<double>, lists array<int>").withColumn(
        "list", F.explode("lists")).drop("lists")

    def blocks(df: DataFrame, ident: str, name: str) -> DataFrame:
        """How many blocks each list's rows make, and the block of each row."""
        counts = df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(f"{name}s"))
        return df.join(counts, "list").withColumn(name, F.pmod(F.xxhash64(ident), F.col(f"{name}s")).cast("int")), counts

    candidates, shelf_counts = blocks(filed.drop("asks"), "vec_id", "shelf")
    asking, desk_counts = blocks(routed, "query_id", "desk")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = candidates.join(desk_counts, "list").withColumn("desk", every("desks")).select("list", "shelf", "desk", "vec_id", "v")
    right = asking.join(shelf_counts, "list").withColumn("shelf", every("shelfs")).select("list", "shelf", "desk", "query_id", "q")

    def meet(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(asking):
            candidates = candidates.sort_values("vec_id")
            ids, original, wanted = candidates["vec_id"].to_numpy(), _matrix(candidates["v"]), _matrix(asking["q"])
            turned, turned_queries = space.vectors(original), space.queries(wanted)
            for query_id, q, t in zip(asking["query_id"], wanted, turned_queries):
                near = scan(t, turned, k + 1)
                near = near[ids[near] != query_id]
                scores = (original[near] * q).sum(1)
                best = _best(scores, ids[near], k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "shelf", "desk"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _visits(filed: DataFrame, space: Space, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must visit to reach nearly all of its true neighbours."""
    sample = filed.filter("asks").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).select("vec_id", "v").toPandas()
    if not len(sample):
        return 1
    asked, q = sample["vec_id"].to_numpy(), _matrix(sample["v"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, scores = batch["vec_id"].to_numpy(), _matrix(batch["v"]) @ q.T
                for i, own in enumerate(asked):
                    best = _best(np.where(ids == own, -np.inf, scores[:, i]), ids, k)
                    yield pd.DataFrame({"i": i, "vec_id": ids[best], "score": scores[best, i], "list": batch["list"].to_numpy()[best]})

    top = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("score"), "vec_id"))
    truth = filed.select("vec_id", "v", "list").mapInPandas(nearest, "i int, vec_id long, score double, list int").withColumn(
        "r", top).filter(F.col("r") <= k).select("i", "list").toPandas()
    place = np.argsort(np.argsort(_distances(space.queries(q), centres), axis=1), axis=1)[truth["i"], truth["list"]]
    return int(np.quantile(place, COVERAGE, method="higher")) + 1


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
