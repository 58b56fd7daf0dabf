"""Joining documents whose sets of word n-grams are nearly equal.

Two sets with a Jaccard similarity of at least t differ in at most
(1-t)/(1+t) of their joint size. If their n-grams are dealt to one part more than
that by hash, at least one part is equal in both. The XOR of a part's hashes is a
parity sketch of it: equal parts have equal sketches, so an equi-join on sketches
finds every pair that can qualify. The number of parts depends on a size band, and
a set is also sketched for the bands below if a partner may lie there.

There are more parts than needed, so similar sets share several sketches, and each set
can leave out as many of its most frequent ones, as in prefix filtering. That
keeps texts apart that merely share a widespread passage.

Copies are joined first, by a fingerprint of the whole set. Sketches then compare
each set with the first set that has the same sketch, which ties together
groups of any size by as many pairs as they have members. Sets that share a
sketch but are still apart are compared with each other, after a longer parity
sketch, whose Hamming distance never exceeds the true difference, has ruled out
most of them. Every surviving pair is checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, stored
from .components import connected_components
from .words import Hasher, mixed, slabs

#: Growth from one size band to the next, and bits of the long parity sketch.
BAND = 1.7
SKETCH_BITS = 1024
#: A set gets one part more than needed for so many n-grams, to leave out frequent ones.
GRAMS_PER_SPARE = 19


class Similarity(NamedTuple):
    """Jaccard similarity of at least ``num / den`` over sets of ``words``-word n-grams."""

    words: int
    num: int
    den: int

    def difference(self, size: int) -> int:
        """The most elements in which two qualifying sets of joint size ``size`` differ."""
        return size * (self.den - self.num) // (self.den + self.num)


def ngram_sets(hashes: np.ndarray, counts: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; a shorter text is one n-gram, one without words none."""
    if len(hashes) >= n:
        joined = hashes[: len(hashes) - n + 1].copy()
        for i in range(1, n):
            joined = mixed(joined + np.uint64(i)) + hashes[i : len(hashes) - n + 1 + i]
        joined = mixed(joined)
    at = 0
    for count in counts:
        if count >= n:
            yield np.unique(joined[at : at + count - n + 1])
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for h in hashes[at : at + count]:
                    whole = mixed(np.array([whole + h], "u8"))[0]
            yield np.array([whole], "u8")
        else:
            yield np.empty(0, "u8")
        at += count


def size_bands(largest: int) -> list[int]:
    """First sizes of the bands up to the one that holds ``largest``, and of the one after it."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return starts


def part_sketches(grams: np.ndarray, sim: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The sketches by which a set meets all sets it may be similar to.

    Two sets meet in the band of the smaller one, so a set has sketches for its own band
    and those below that its least partner may lie in. A sketch's last two bits tell its
    band. Similar sets have more equal parts than one; the second array says, by those
    bits, how many sketches a set can spare.
    """
    partner = -(-len(grams) * sim.num // sim.den)
    bands, out, spare = size_bands(len(grams)), [], np.zeros(4, "i8")
    for band, (start, end) in enumerate(zip(bands, bands[1:])):
        if end <= partner or start > len(grams):
            continue
        allowed = sim.difference(end - 1 + (end - 1) * sim.den // sim.num)
        if not allowed:
            continue  # only equal sets are similar here, and those are joined already
        parts = allowed + 4 + (end - 1) // GRAMS_PER_SPARE
        part = (grams >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        sketch = np.bitwise_xor.reduceat(grams[order], first)
        spare[band % 4] = max(0, len(filled) - allowed - 1)
        if len(filled) <= allowed:
            # So many parts are empty that all equal ones may be: empty parts then count as well.
            empty = np.setdiff1d(np.arange(parts, dtype="u8"), filled)
            filled, sketch = np.append(filled, empty), np.append(sketch, np.zeros(len(empty), "u8"))
        named = mixed(sketch + mixed(filled + np.uint64(band << 32)))
        out.append(named & ~np.uint64(3) | np.uint64(band % 4))
    return np.concatenate(out) if out else np.empty(0, "u8"), spare


def long_sketch(grams: np.ndarray) -> np.ndarray:
    """One bit per residue: whether an odd number of n-grams has it."""
    odd = np.bincount((grams >> np.uint64(7)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype("u1")).view("i8")


def sketched(docs: DataFrame, sim: Similarity) -> DataFrame:
    """Size, fingerprint and sketches of every document's set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch, texts in slabs(batches, 1):
            hashes, counts, _ = hasher(texts)
            sizes, prints, parts, spares, longs = [], [], [], [], []
            for grams in ngram_sets(hashes, counts, sim.words):
                sizes.append(len(grams))
                prints.append((int(np.bitwise_xor.reduce(grams)) if len(grams) else 0, int(mixed(grams).sum())))
                part, spare = part_sketches(grams, sim)
                parts.append(part.view("i8"))
                spares.append(spare)
                longs.append(long_sketch(grams))
            x, y = np.array(prints, "u8").reshape(-1, 2).T.copy().view("i8")
            lists = lambda rows: pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(x), pa.array(y), lists(parts), lists(spares), lists(longs)],
                ["doc_id", "n", "x", "y", "parts", "spare", "long"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n long, x long, y long, parts array<long>, spare array<long>, long array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, sim: Similarity) -> DataFrame:
    """Those of ``pairs`` (ids ``a`` and ``b``) whose whole sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch, texts in slabs(batches, 1):
            hashes, counts, _ = hasher(texts)
            grams = pa.array([g.tobytes() for g in ngram_sets(hashes, counts, sim.words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), grams], ["id", "grams"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(one.as_buffer(), "u8"), np.frombuffer(other.as_buffer(), "u8")
                small, large = sorted((one, other), key=len)
                found = np.searchsorted(large, small)
                common = int((large[np.minimum(found, len(large) - 1)] == small).sum())
                keep.append(sim.den * common >= sim.num * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = pairs.select("a").union(pairs.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("a"), "text").join(needed.hint("shuffle_hash"), "a")
    grams = stored(texts.mapInArrow(sets, "id long, grams binary"), "ngram_sets")
    side = lambda name: grams.select(F.col("id").alias(name), F.col("grams").alias(f"{name}_grams"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_grams", "b_grams").mapInArrow(
        check, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, sim: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    A component is all that links of at least the wanted similarity connect,
    named by its smallest id. Null and empty texts have empty sets and are linked
    with nothing. Rows with a null id take no part and get a null component. An id
    that repeats with different texts is linked wherever one of them is. An empty
    table gives an empty result; columns other than the two are not read.
    """
    rows = stored(sketched(docs, sim), "ngram_sketches")
    real = rows.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    # Equal sets have equal sketches, so those of the copy with the smallest id will do.
    classes = stored(real.groupBy("x", "y", "n").agg(F.min("doc_id").alias("node")), "ngram_classes")
    copies = real.withColumnRenamed("doc_id", "node").join(classes, ["node", "x", "y", "n"], "left_semi")
    sizes = stored(copies.select("node", F.col("n").alias("size"), "spare", "long").distinct(), "ngram_sizes")

    parts = copies.select("node", F.explode("parts").alias("part"))
    # Stored by itself: its shuffle is gone before the sketches are shuffled to meet it.
    shared = stored(parts.groupBy("part").agg(F.min("node").alias("pivot"), F.count("*").alias("members")).filter("members > 1"), "shared_sketches")
    met = parts.join(shared, "part").withColumn("band", F.col("part").bitwiseAND(F.lit(3)).cast("int"))
    # Each set leaves the largest groups it can spare. They come from passages that many texts share.
    largest = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.desc("members"), "part"))
    met = met.withColumn("nth", largest).join(sizes.select("node", "spare"), "node").filter(
        F.col("nth") > F.get("spare", F.col("band"))).select("part", "node", "pivot")
    met = stored(met, "sketch_groups")

    side = lambda name: sizes.select(*(F.col(c).alias(n) for c, n in (("node", name), ("size", f"{name}_n"), ("long", f"{name}_long"))))
    # The long sketches' distance never exceeds the difference of the sets.
    possible = (F.aggregate(F.zip_with("a_long", "b_long", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, x: s + x)
                * (sim.den + sim.num) <= (F.col("a_n") + F.col("b_n")) * (sim.den - sim.num)) & (
        F.least("a_n", "b_n") * sim.den >= F.greatest("a_n", "b_n") * sim.num)

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        return stored(similar_pairs(stored(pairs.select("a", "b").distinct(), name), docs, sim), f"{name}_links")

    stars = met.filter("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    first = linked(stars.join(side("a"), "a").join(side("b"), "b").filter(possible), "first_pairs")
    joined = connected_components(first)

    def named(df: DataFrame) -> DataFrame:
        return df.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))

    apart = stored(named(met.select("part", "node").distinct()), "apart")
    several = apart.groupBy("part").agg(F.min("component").alias("m"), F.max("component").alias("l")).filter("m <> l").select("part")
    # The long sketches take part in the join, so pairs they rule out never leave it.
    members = apart.join(several, "part").join(sizes, "node").select(
        "part", "component", *(F.col(c).alias(n) for c, n in (("node", "a"), ("size", "a_n"), ("long", "a_long"))))
    others = members.select(F.col("part").alias("_part"), F.col("component").alias("other"), F.col("a").alias("b"),
                            F.col("a_n").alias("b_n"), F.col("a_long").alias("b_long"))
    second = linked(members.join(others, (F.col("part") == F.col("_part")) & (F.col("component") < F.col("other")) & possible), "second_pairs")

    components = connected_components(first.union(second)).withColumnRenamed("node", "_node")
    named_classes = classes.join(components, F.col("node") == F.col("_node"), "left").select(
        "x", "y", "n", F.coalesce("component", "node").alias("component"))
    return rows.select("doc_id", "n", "x", "y").join(named_classes, ["x", "y", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, data_dir), Similarity(3, 90, 100))
