"""Removing every passage that occurs more than once in a corpus, byte for byte.

As in building a suffix array by prefix doubling, strings get names, and the name
of a string twice as long comes from the names of two positions at that offset.
Names are fingerprints, so a task doubles them without asking others, and Spark
brings equal names together. What is unique drops out after each length, so only
repeated text goes on to the next:

1. Every window of ``LENGTH`` bytes chooses an anchor in it by its content alone, so
   equal windows choose equal anchors. Neighbouring windows share one, so a corpus
   has far fewer anchors than bytes. Anchors whose first ``SEED`` bytes have a name
   of their own drop out.
2. The windows of one anchor form a stretch. Stretches with the same name are
   repeated as a whole. If an anchor's name occurs with several stretches, they may
   still share some windows:
3. there one stretch of each name is cut into blocks of neighbouring windows. What all
   windows of a block have in common is almost as long as a window, so blocks where
   even that is unique drop out, and the others are named window by window.

Windows found twice are removed from all places where their stretch occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

LENGTH = 200
#: Bytes of an anchor's first name, and how many neighbouring starts compete for an anchor.
SEED = 100
REACH = LENGTH - SEED
#: Neighbouring windows that are first looked at together.
BLOCK = 12
#: Starts worked on at once in a very long text.
SLAB = 1 << 22
_HIGH = np.uint64(0xFFFFFFFF00000000)
_VALUES = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype="u8")


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of two adjoining or overlapping strings from their own names."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    return x


def doubled(names: np.ndarray, held: int, wanted: int) -> np.ndarray:
    """Names of all strings of ``wanted`` bytes from those of ``held`` bytes."""
    while held < wanted:
        step = min(held, wanted - held)
        names = _pair(names[:-step], names[step:])
        held += step
    return names


def stretches(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For every anchor of a text: its first name, its stretch's name, and the stretch's first and last window."""
    for at in range(0, len(text) - LENGTH + 1, SLAB):
        part = text[at : at + SLAB + LENGTH - 1]
        names16 = doubled(_VALUES[part], 1, 16)
        seeds = doubled(names16, 16, SEED)
        windows = doubled(seeds, SEED, LENGTH)
        # The least name wins; its place is carried in the low half.
        least = (names16[: len(part) - SEED + 1] & _HIGH) | np.arange(len(part) - SEED + 1, dtype="u8")
        span = 1
        while span < REACH:
            step = min(span, REACH - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least[: len(windows)] & np.uint64(0xFFFFFFFF)).astype("i8")
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        seed = seeds[anchor[first]]
        whole = _pair(_pair(windows[first], windows[last]), _pair(seed, (last - first).astype("u8")))
        yield seed, whole, first + at, last + at


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_py() or b"", "u1")


def _lists(rows: list[np.ndarray], kind: str) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, kind), *rows]).astype(kind)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(2):
            found = list(stretches(_bytes(text)))
            rows.append([np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, "u8")] * 4)
        columns = [_lists([r[i].view("i8") for r in rows], "i8") for i in (0, 1)] + [_lists([r[i] for r in rows], "i4") for i in (2, 3)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "seed", "name", "first", "last"])


def blocks(part: np.ndarray) -> Iterator[tuple[np.uint64, int, np.ndarray]]:
    """For every block of a stretch: the name of what its windows share, its first window, and their names.

    Blocks are counted from the anchor, so that equal windows lie in equal blocks.
    """
    names16 = doubled(_VALUES[part], 1, 16)
    cores = doubled(names16, 16, LENGTH - BLOCK + 1)
    windows = doubled(cores, LENGTH - BLOCK + 1, LENGTH)
    anchor = int(np.argmin(names16[:REACH] & _HIGH))
    for core in range(anchor % BLOCK, len(windows) + BLOCK - 1, BLOCK):
        first = max(core - BLOCK + 1, 0)
        yield cores[core], first, windows[first : core + 1]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of all windows of the chosen stretches, by block."""
    for batch in batches:
        for text, chosen in zip(batch.column(2), batch.column(3)):
            data = _bytes(text)
            for at in range(0, len(chosen), 4096):
                some = chosen.values[at : at + 4096].to_pylist()
                rows = [(s["name"], *b) for s in some for b in blocks(data[s["first"] : s["last"] + LENGTH])]
                names, cores, firsts, windows = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(np.array(cores, "u8").view("i8")), pa.array(firsts, pa.int32()),
                     _lists([w.view("i8") for w in windows], "i8")], ["name", "core", "start", "windows"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, with the removed runs."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(2), batch.column(3)):
            data, depth = _bytes(text), np.zeros(len(text.as_py() or b"") + 1, "i4")
            if runs.is_valid:
                starts, ends = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                np.add.at(depth, starts, 1)
                np.add.at(depth, ends + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            left = data[~gone].tobytes() if len(edges) else data.tobytes()
            rows.append((len(data), int(gone.sum()), edges.ravel().tolist(), left))
        sizes, removed, spans, left = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
             pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find all bytes of ``docs`` (``doc_id``, ``text``) that lie in a repeated window.

    Returns per row ``doc_id, n_bytes, n_removed, spans`` (start and end of each
    removed run, flat) ``, kept_sha256``. Null and empty texts, and texts shorter than
    a window, lose nothing. Repeated rows are copies of each other, so all of their
    windows are repeated. An empty table gives an empty result; columns other than the two are not read.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    # Finding the anchors twice costs less than keeping a table half as large as the texts.
    anchors = texts.mapInArrow(_anchors, "key long, seed array<long>, name array<long>, first array<int>, last array<int>")
    again = anchors.select(F.explode("seed").alias("seed")).groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed")
    places = anchors.select("key", F.explode(F.arrays_zip("seed", "name", "first", "last")).alias("s")).select("key", "s.*")
    places = stored(places.join(again, "seed"), "repeated_anchors")

    names = stored(places.groupBy("name").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("seed", "key", "first", "last"))), "stretch_names")
    mixed = names.groupBy("seed").agg(F.count("*").alias("names")).filter("names > 1").select("seed")
    chosen = names.join(mixed, "seed").groupBy("key").agg(F.collect_list(F.struct("name", "first", "last")).alias("chosen"))

    named = stored(texts.join(chosen.hint("shuffle_hash"), "key").select("key", "doc_id", "text", "chosen").mapInArrow(
        _windows, "name long, core long, start int, windows array<long>"), "window_names")
    shared = named.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    windows = stored(named.join(shared, "core").select("name", "start", "windows"), "shared_blocks")
    twice = windows.select(F.explode("windows").alias("window")).groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    partly = windows.select("name", "start", F.posexplode("windows").alias("nth", "window")).select(
        "name", (F.col("start") + F.col("nth")).alias("nth"), "window").join(twice, "window").groupBy("name").agg(
        F.sort_array(F.collect_list("nth")).alias("nth"))
    edge = lambda side: F.filter("nth", lambda x, i: F.coalesce(F.get(F.col("nth"), i + side) != x + side, F.lit(True)))
    runs = partly.select("name", F.arrays_zip(edge(-1).alias("from"), edge(1).alias("to")).alias("runs"))

    whole = F.array(F.struct(F.lit(0).alias("from"), (F.col("last") - F.col("first")).alias("to")))
    verdict = names.join(runs, "name", "left").select(
        "name", F.when(F.col("n") > 1, whole).otherwise(F.col("runs")).alias("runs")).filter("runs is not null")
    removed = places.join(verdict, "name").select("key", "first", F.explode("runs").alias("r")).groupBy("key").agg(
        F.collect_set(F.struct((F.col("first") + F.col("r.from")).alias("start"), (F.col("first") + F.col("r.to")).alias("end"))).alias("runs"))
    return texts.join(removed.hint("shuffle_hash"), "key", "left").select("key", "doc_id", "text", "runs").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, spans array<long>, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it occurs elsewhere in the corpus, and the digest of the rest."""
    found = repeated_passages(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"), "kept_sha256")
