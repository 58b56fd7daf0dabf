"""Removing passages that an earlier document already has, counted in words.

A window is ``WINDOW`` consecutive words. Writing out every window would multiply a
corpus by fifty, so windows travel together, as super-k-mers do in the counting of
genome fragments: every window has a minimiser, the one of its ``GRAM``-word pieces
with the least fingerprint, and consecutive windows with the same minimiser form one
string. Equal windows have equal minimisers, so they meet in the same bucket.

Strings whose minimiser only one document has need not travel, and of equal strings
only one does. The others are packed and sent to the bucket of their minimiser, where sorting their
windows shows which of them occur in several strings, and which document has each first. A
minimiser with very many different strings, such as those that surround a widespread
passage, would overfill its bucket. Its windows are counted one by one instead.

Windows are told apart by 128 bits, in which two different ones of a corpus of
10^14 words agree with a probability below one in 10^10.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import documents, stored
from .words import mixed

WINDOW, GRAM = 50, 12
#: Windows worked on at once in a very long text. A string ends there, which costs a little and changes nothing.
SLAB = 1 << 18
#: Strings in a bucket on average, and the most that one minimiser may put there.
BUCKET, CROWD = 20_000, 2_000
_HIGH = np.uint64(0xFFFFFFFF00000000)


def grown(names: np.ndarray, held: int, wanted: int, side: int) -> np.ndarray:
    """Fingerprints of all runs of ``wanted`` words from those of ``held`` words; the two ``side`` values are independent."""
    while held < wanted:
        more = min(held, wanted - held)
        names = mixed(names[:-more] + mixed(names[more:] + np.uint64(held * 2 + side)))
        held += more
    return names


def fingerprints(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))


def strings(words: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Minimiser, 128-bit name, first window and number of windows of each string of a text."""
    for at in range(0, len(words) - WINDOW + 1, SLAB):
        hashes = fingerprints(words[at : at + SLAB + WINDOW - 1])
        grams = grown(hashes, 1, GRAM, 0)
        one, two = grown(grams, GRAM, WINDOW, 0), grown(hashes, 1, WINDOW, 1)
        # The least fingerprint wins; its place is carried in the low half.
        least = (grams & _HIGH) | np.arange(len(grams), dtype="u8")
        span, reach = 1, WINDOW - GRAM + 1
        while span < reach:
            step = min(span, reach - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & ~_HIGH).astype("i8")
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        # The first and the last window overlap, so together they tell the whole string.
        name = [mixed(w[first] + mixed(w[last] + (last - first).astype("u8"))) for w in (one, two)]
        yield grams[place[first]], *name, first + at, last - first + 1


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split()


def _batch(columns: dict[str, np.ndarray | list]) -> pa.RecordBatch:
    signed = lambda c: pa.array(c.view("i8") if isinstance(c, np.ndarray) else c)
    return pa.RecordBatch.from_arrays([signed(c) for c in columns.values()], list(columns))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, key = (batch.column(i).to_numpy() for i in (0, 1))
        for i, text in enumerate(batch.column(2)):
            for gram, one, two, first, n in strings(_words(text)):
                yield _batch({"doc": np.full(len(n), doc[i]), "key": np.full(len(n), key[i]), "gram": gram, "one": one, "two": two, "first": first, "n": n})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen strings of each document as text."""
    for batch in batches:
        for text, chosen in zip(batch.column(0), batch.column(1)):
            words = _words(text)
            for at in range(0, len(chosen), 4096):
                some = pa.RecordBatch.from_struct_array(chosen.values[at : at + 4096])
                spans = zip(some.column("first").to_pylist(), some.column("n").to_pylist())
                packed = pa.array([b" ".join(words[a : a + n + WINDOW - 1]) for a, n in spans], pa.binary())
                yield some.drop_columns(["first", "n"]).append_column("packed", packed)


def windows(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """All windows of packed strings: fingerprint, string, place in it, and the string's first document."""
    texts = [text.as_py().split() for text in table.column("packed")]
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    hashes = fingerprints([word for text in texts for word in text])
    one, two = grown(grown(hashes, 1, GRAM, 0), GRAM, WINDOW, 0), grown(hashes, 1, WINDOW, 1)
    string = np.repeat(np.arange(len(texts)), sizes - WINDOW + 1)
    nth = np.arange(len(string)) - np.repeat(np.cumsum(sizes - WINDOW + 1) - (sizes - WINDOW + 1), sizes - WINDOW + 1)
    at = (np.cumsum(sizes) - sizes)[string] + nth
    return {"w1": one[at], "w2": two[at], "string": string, "nth": nth, "doc": table.column("doc").to_numpy()[string]}


def _counted(table: pa.Table) -> pa.Table:
    """For each string of a bucket, which of its windows an earlier document has, as bits."""
    found = windows(table)
    order = np.lexsort((found["doc"], found["w2"], found["w1"]))
    w1, w2, doc = (found[c][order] for c in ("w1", "w2", "doc"))
    first = np.flatnonzero(np.append(True, (w1[1:] != w1[:-1]) | (w2[1:] != w2[:-1])))
    earlier = doc > np.repeat(doc[first], np.diff(np.append(first, len(doc))))
    bits = np.zeros(table.num_rows, "i8")
    np.bitwise_or.at(bits, found["string"][order][earlier], np.int64(1) << found["nth"][order][earlier])
    return table.select(["one", "two"]).append_column("bits", pa.array(bits))


def _singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            found = windows(part)
            name = {c: part.column(c).to_numpy()[found["string"]] for c in ("one", "two")}
            yield _batch({"w1": found["w1"], "w2": found["w2"], **name, "nth": found["nth"], "doc": found["doc"]})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text."""
    for batch in batches:
        sizes, removed, left = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            words = _words(text)
            depth = np.zeros(len(words) + 1, "i8")
            if found.is_valid:
                first, bits = (found.values.field(i).to_numpy() for i in (0, 1))
                string, nth = np.nonzero(bits[:, None] >> np.arange(WINDOW - GRAM + 1) & 1)
                np.add.at(depth, first[string] + nth, 1)
                np.add.at(depth, first[string] + nth + WINDOW, -1)
            gone = np.cumsum(depth[:-1]) > 0
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            left.append(b" ".join([w for w, g in zip(words, gone) if not g] if removed[-1] else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the words of every window that a document with a smaller id has as well.

    Returns per row ``doc_id, n_words, n_removed`` and ``text``, the words left, joined by single spaces. Null texts are
    empty. Texts with less than a window of words lose nothing, and neither does the first document of several
    with the same passage. Rows with a null id come after all others, and rows with equal ids do not
    count as earlier than each other. An empty table gives an empty result; columns other than the two are not read.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text"))
    places = stored(texts.select("doc", "key", "text").mapInArrow(
        _places, "doc long, key long, gram long, one long, two long, first long, n long"), "strings")
    # Written first, so that Spark can split a minimiser with very many rows among the tasks of the join. The same holds for the verdict.
    several = stored(places.groupBy("gram").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b").select("gram"), "shared_minimisers")
    places = stored(places.join(several, "gram", "left_semi"), "shared_strings")

    # Equal strings are one from here on; it stands where its windows can be cut from a text.
    names = stored(places.groupBy("gram", "one", "two", "n").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last"), *(F.first(c).alias(f"at_{c}") for c in ("doc", "key", "first"))), "string_names")
    crowds = names.groupBy("gram").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    buckets = names.count() // BUCKET + 1
    chosen = names.join(crowds, "gram").groupBy(F.col("at_doc").alias("doc"), F.col("at_key").alias("key")).agg(F.collect_list(F.struct(
        F.when(F.col("crowd") <= CROWD, F.pmod("gram", F.lit(buckets))).alias("bucket"), "one", "two", "doc", F.col("at_first").alias("first"), "n")).alias("chosen"))
    packed = stored(texts.join(chosen.hint("shuffle_hash"), ["doc", "key"]).select("text", "chosen").mapInArrow(
        _packed, "bucket long, one long, two long, doc long, packed binary"), "packed_strings")

    counted = packed.filter("bucket is not null").groupBy("bucket").applyInArrow(_counted, "one long, two long, bits long")
    single = stored(packed.filter("bucket is null").mapInArrow(_singly, "w1 long, w2 long, one long, two long, nth long, doc long"), "single_windows")
    first = single.groupBy("w1", "w2").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b").select("w1", "w2", "a")
    singly = single.join(first, ["w1", "w2"]).filter("doc > a").groupBy("one", "two").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("nth").cast("int"))).alias("bits"))
    partly = counted.filter("bits <> 0").union(singly).groupBy("one", "two").agg(F.bit_or("bits").alias("bits"))

    # Later documents lose a string whole, its first one only what others had before.
    verdict = stored(names.join(partly, ["one", "two"], "left").filter("last > doc or bits is not null").select(
        "one", "two", F.col("doc").alias("a"), F.coalesce("bits", F.lit(0)).alias("bits")), "string_verdicts")
    whole = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("n").cast("int")) - 1
    lost = places.join(verdict, ["one", "two"]).withColumn("bits", F.when(F.col("doc") > F.col("a"), whole).otherwise(F.col("bits")))
    lost = lost.filter("bits <> 0").groupBy("doc", "key").agg(F.collect_set(F.struct("first", "bits")).alias("lost"))
    return texts.join(lost.hint("shuffle_hash"), ["doc", "key"], "left").select("doc_id", "text", "lost").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words earlier documents already have in the same passages, and the digest of the rest."""
    return remove_repeated_words(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
