"""Repairing the turns of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn. A damaged one is parsed with that grammar by a
generalised LR parser that may also edit its input: a turn can be kept, deleted or
given another role, and an empty turn can be inserted. Each way of editing has a
stack of its own. Stacks share what lies below their tops, and those with equal
tops merge into the cheapest one, so there are never more stacks than parser states.

Each stack carries the digest of the conversation as it has repaired it so far. So a
conversation is read as a stream, and its texts are never held together.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import SPACES

#: What an edit costs. Turns that are blank or repeated must be deleted; a truncated one costs extra unless deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Any stack gets from its state to that of another one by three inserts and a deletion at most, so one that costs more than that is never the best.
FAR = 3 * INSERT + DELETE

# Parser states, by what is on top of the stack.
START, SYSTEM, PAIRS, USER, ASSISTANT = range(5)
#: Where a turn leads that is put on the stack.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): ASSISTANT}
#: States in which a conversation may end.
SOUND = (START, PAIRS)

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"


class Stack(NamedTuple):
    """A top state, the stack below it, and the cheapest way to get here.

    ``rank`` orders the stacks by their edits up to the last turn, ``edits`` are those
    since then, and ``origin`` is the stack they were made to.
    """

    cost: int
    rank: int
    edits: str
    origin: int
    state: int
    below: Stack | None

    def edited(self, cost: int, edit: str) -> Stack:
        return self._replace(cost=self.cost + cost, edits=self.edits + edit)

    def take(self, turn: str, cost: int, edit: str) -> Stack | None:
        """The stack after a turn with this initial, or None where the grammar has no such turn."""
        state = SHIFT.get((self.state, turn))
        if state is None:
            return None
        if state != ASSISTANT:
            return self.edited(cost, edit)._replace(state=state, below=self._replace(cost=0, rank=0, edits="", origin=0))
        # A user and an assistant turn are a pair, which joins the pairs before it.
        rest = self.below.below if self.below.state == PAIRS else self.below
        return self.edited(cost, edit)._replace(state=PAIRS, below=rest)


def merged(stacks: list[Stack | None]) -> dict[int, Stack]:
    """The cheapest stack for each top state; of equally cheap ones that with the least audit."""
    best: dict[int, Stack] = {}
    for stack in stacks:
        if stack and (stack.state not in best or stack[:3] < best[stack.state][:3]):
            best[stack.state] = stack
    return best


def with_inserts(stacks: tuple[Stack, ...]) -> list[Stack]:
    """``stacks`` and all that inserted turns make of them."""
    best = merged(list(stacks))
    while True:
        more = merged([*best.values(), *(s.take(turn, INSERT, "I") for s in best.values() for turn in "ua")])
        if more == best:
            return list(best.values())
        best = more


@functools.lru_cache(1 << 14)
def step(stacks: tuple[Stack, ...], initial: str, fault: str | None) -> tuple[tuple[Stack, ...], int, list[tuple[int, str]]]:
    """The stacks after one more turn, the cost they share, and what each did to which earlier stack.

    Costs are relative and edits are known by their rank, so few situations differ and
    nearly every turn finds its answer in the cache.
    """
    extra = TRUNCATED if fault == CUT else 0
    after: list[Stack | None] = []
    for s in with_inserts(stacks):
        after.append(s.edited(DELETE, "D"))
        if fault not in (BLANK, DUPLICATE):
            after.append(s.take(initial, extra, "K"))
            after += (s.take(turn, extra + REROLE, "R") for turn in "ua")
    best = merged(after).values()
    least = min(s.cost for s in best)
    best = [s for s in best if s.cost <= least + FAR]
    # No audit begins with another one here, as each ends with an edit of this turn. So their order is final.
    audits = sorted({s[1:3] for s in best})
    ranked = tuple(s._replace(cost=s.cost - least, rank=audits.index(s[1:3]), edits="", origin=i) for i, s in enumerate(best))
    return ranked, least, [(s.origin, s.edits) for s in best]


class Repaired(NamedTuple):
    """A conversation as one stack has repaired it: its audit as nested pairs, its digest and its last role."""

    audit: tuple
    digest: hashlib._Hash
    last: str

    def extended(self, edits: str, role: str = "", text: str = "") -> Repaired:
        """With the edits of one turn, inserted ones before it."""
        digest, last = self.digest.copy(), self.last
        for edit in edits:
            if edit == "D":
                continue
            if edit != "K":
                kept = "assistant" if last[:1] == "u" else "user"
            else:
                kept = role
            digest.update(f"{chr(10) if last else ''}{kept}:{'' if edit == 'I' else text}".encode())
            last = kept
        return Repaired((self.audit, edits), digest, last)

    def edits(self) -> str:
        parts, audit = [], self.audit
        while audit:
            audit, edits = audit
            parts.append(edits)
        return "".join(reversed(parts))


class Repair:
    """One conversation, read turn by turn."""

    def __init__(self) -> None:
        self.stacks: tuple[Stack, ...] = (Stack(0, 0, "", 0, START, None),)
        self.repaired = [Repaired((), hashlib.sha256(), "")]
        self.faults = {BLANK: 0, DUPLICATE: 0, CUT: 0}
        self.cost = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.last_initial = None

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = initial
        if fault:
            self.faults[fault] += 1
        self.stacks, cost, moves = step(self.stacks, initial, fault)
        self.cost += cost
        self.repaired = [self.repaired[origin].extended(edits, role, text) for origin, edits in moves]

    def result(self) -> tuple:
        end = min(s for s in with_inserts(self.stacks) if s.state in SOUND)
        best = self.repaired[end.origin].extended(end.edits)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost + end.cost, best.edits(), best.digest.hexdigest()


RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations whose turns follow each other, possibly over several batches."""
    types = [pa.int64()] * 7 + [pa.string()] * 2
    names = [field.split()[0] for field in RESULT.split(", ")]
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    current, repair = None, None
    for batch in batches:
        done = []
        for conv_id, turn, role, text, fault, gone in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv_id != current:
                if repair:
                    done.append((current, *repair.result()))
                current, repair = conv_id, Repair()
            if not gone:
                repair.read(turn, role, text, fault)
        if done:
            yield as_batch(done)
    if repair:
        yield as_batch([(current, *repair.result())])


def repair_conversations(turns: DataFrame, gone: Column | None = None) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns are
    taken by number, null ones first, then by role and text. A null role or text is one
    space. Rows for which ``gone`` holds are no turns, but their conversation appears in
    the result, with zeros if it has no others. Rows with a null ``conv_id`` are one
    conversation. An empty table gives an empty result.

    ``audit`` has one letter per edit: K (keep), R (new role), D (delete), I (insert).
    """
    word, absent = f"[^{SPACES}]", F.lit(False) if gone is None else F.coalesce(gone, F.lit(False))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
        absent.alias("gone"))
    # Sorting by text finds repeated turns without remembering a conversation's texts.
    copies = Window.partitionBy("conv_id", "gone", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(copies))
    fault = (F.when(~F.col("text").rlike(word), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(f"[.!?][{SPACES}]*\\z"), CUT))
    return rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select(
        "conv_id", "turn", "role", "text", "fault", "gone").mapInArrow(_repaired, RESULT)


def damaged(turns: DataFrame) -> DataFrame:
    """``turns`` with faults that depend on each turn's number alone, and ``gone`` for those that were dropped."""
    spot = F.crc32(F.concat_ws(":", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn")))) % 20
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        "conv_id", "turn",
        F.when(spot == 4, "user").otherwise(F.col("role")).alias("role"),
        F.when(spot == 1, "").when(spot == 2, F.regexp_replace(text, "[.!?]", "")).otherwise(text).alias("text"),
        (spot == 0).alias("gone"),
        F.explode(F.when(spot == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("_copy")).drop("_copy")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, damaged in a repeatable way and repaired again, to see what repairs cost."""
    return repair_conversations(damaged(read_table(spark, data_dir, "conversations")), F.col("gone"))
