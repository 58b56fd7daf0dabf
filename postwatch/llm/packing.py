"""Packing tokenised documents into training sequences of fixed capacity.

How documents fit together depends only on their lengths, of which there are at
most ``capacity`` different ones. So the corpus is reduced to a count per length,
a packing is planned on those counts, and every document then finds its place
from its length and its rank among documents of that length. No group of
documents is ever gathered, and the plan's size depends on the capacity alone.

The plan follows large-item matching: items above a third of the capacity fit at
most twice in a sequence and are paired greedily, largest first with the largest
that still fits; smaller items then go, largest first, into the tightest gap.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, stored

CAPACITY = 2048
#: Ends every document.
SEPARATOR = 0
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(folder: str | None):
    """The byte-level BPE vocabulary ``byte_bpe_50k``; special tokens in a text are ordinary text.

    Kept in the tokenizer library's own registry, so a Python worker builds it once for all its tasks.
    """
    import tiktoken
    from tiktoken.registry import ENCODINGS

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if path not in ENCODINGS:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        ENCODINGS[path] = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return ENCODINGS[path]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A document's tokens are followed by one separator. Documents longer than
    ``capacity`` are cut so that all pieces but the first are full. A null text
    counts as empty and still has its separator.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_dir).encode_to_numpy
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", disallowed_special=()), SEPARATOR).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    data = ids[a:b].tobytes()
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data), data if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


class Placement(NamedTuple):
    """Items of one length with ranks ``first`` to ``last`` go to sequences from ``sequence`` on, ``each`` to one."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Place ``counts[length]`` items of each length into as few sequences as the method finds.

    Every step uses up a length or a set of equal gaps, so the plan has a few
    placements per length however many items there are.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    plan: list[Placement] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: [(first sequence, number of sequences)]
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        plan.append(Placement(length, placed[length], placed[length] + n - 1, sequence, each, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if n and gap:
            if gap not in gaps:
                bisect.insort(open_gaps, gap)
            gaps.setdefault(gap, []).append((sequence, n))

    large = sorted(x for x in left if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in large[bisect.bisect_right(large, min(length, capacity - length)) - 1::-1]
                            if left[p] and (p != length or left[p] > 1)), None) if large[0] <= capacity - length else None
            if partner is None:
                n, used = left[length], length
                put(length, n, sequences, 1, 0)
            elif partner == length:
                n, used = left[length] // 2, 2 * length
                put(length, 2 * n, sequences, 2, 0)
            else:
                n, used = min(left[length], left[partner]), length + partner
                put(length, n, sequences, 1, 0)
                put(partner, n, sequences, 1, length)
            leave(capacity - used, sequences, n)
            sequences += n

    def fill(length: int, gap: int, sequence: int, n: int) -> None:
        """Put items of ``length`` into ``n`` sequences that have ``gap`` free; keep what stays free."""
        each = gap // length
        full = min(n, left[length] // each)
        if full:
            put(length, full * each, sequence, each, capacity - gap)
            leave(gap - each * length, sequence, full)
        rest = min(left[length], each - 1) if full < n else 0
        if rest:
            put(length, rest, sequence + full, rest, capacity - gap)
            leave(gap - rest * length, sequence + full, 1)
        leave(gap, sequence + full + bool(rest), n - full - bool(rest))

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at < len(open_gaps):
                gap = open_gaps[at]
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            else:
                gap, sequence, n = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += n
            fill(length, gap, sequence, n)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and must give the same rows whenever it is read. Equal lengths are
    interchangeable: ties go by id and piece, and repeated rows take any order
    among themselves. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(counts, capacity),
                                 "_length long, _first long, _last long, _sequence long, _each long, _offset long")
    # Ranks within a length are counted per bucket, because one length may hold a third of all rows.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("_within", within).join(starts, ["length", "_bucket"]).withColumn(
        "_rank", F.col("_start") + F.col("_within") - 1)
    # The plan has a few rows per length, so at most some thousands.
    found = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_rank").between(
        F.col("_first"), F.col("_last")))
    nth = F.col("_rank") - F.col("_first")
    return found.select(
        *pieces.columns, (F.col("_sequence") + F.expr("(_rank - _first) div _each")).alias("sequence_id"),
        (F.col("_offset") + (nth % F.col("_each")) * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``; other columns are not read)."""
    return pack(stored(token_pieces(docs, capacity, tokenizer_dir, with_ids), "token_pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir))
