"""Conversation repair against a search through all possible edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from postwatch.llm import conversation_repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns):
    """Cost, audit and repaired lines of the best edits of ``turns`` (role, text, fault), by trying all with few inserts."""
    options = []
    for role, text, fault in turns:
        extra = 5 if fault == "truncated" else 0
        ways = [(2, "D", None)]
        if fault in (None, "truncated"):
            ways += [(extra, "K", (role, text)), (extra + 1, "R", ("user", text)), (extra + 1, "R", ("assistant", text))]
        options.append(ways)
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    best = None
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        if sum(map(len, gaps)) > 2:
            continue
        for ways in itertools.product(*options):
            cost, audit, lines = 0, "", []
            for gap, way in itertools.zip_longest(gaps, ways):
                cost, audit = cost + 5 * len(gap), audit + "I" * len(gap)
                lines += [(role, "") for role in gap]
                if way:
                    cost, audit = cost + way[0], audit + way[1]
                    lines += [way[2]] if way[2] else []
            if SOUND.fullmatch("".join(role[:1] for role, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{role}:{text}" for role, text in lines)
    return best


def faults(turns):
    seen = set()
    for role, text in turns:
        words = text.strip("\t\n\x0b\x0c\r ")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        yield role, text, fault


def as_expected(row, turns):
    tagged = list(faults(turns))
    cost, audit, text = all_edits(tagged)
    assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
    assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(f == name for *_, f in tagged) for name in ("blank", "duplicate", "truncated")]
    initials = [role[:1] for role, _ in turns]
    assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_cheapest_edits_of_all(spark):
    draw = random.Random(5)
    texts = ["Well.", "Is it? ", "cut off", "", " \n", "Yes!\t", "é. no"]
    conversations = {i: [(draw.choice(["user", "assistant", "system", "tool", "user", "assistant"]), draw.choice(texts))
                         for _ in range(draw.randrange(1, 5))] for i in range(150)}
    rows = [(i, n, role, text, "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {r["conv_id"]: r for r in conversation_repair.repair_conversations(table).collect()}
    assert got.keys() == conversations.keys()
    for i, turns in conversations.items():
        as_expected(got[i], turns)
        assert got[i]["gaps"] == 0


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 7, "assistant", "Yes."), (1, 7, "assistant", "Yes."), (None, None, "user", "x."), (2, 0, "user", "gone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_repair.repair_conversations(table, table["conv_id"] == 2).collect()}
    as_expected(got[1], [(" ", " "), ("user", "Hi."), ("assistant", "Yes."), ("assistant", "Yes.")])
    assert got[1]["gaps"] == 3 and got[None]["audit"] == "D"
    assert got[2][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def test_a_long_conversation_takes_few_steps():
    repair = conversation_repair.Repair()
    conversation_repair.step.cache_clear()
    for n in range(100_000):
        repair.read(n, "user" if n % 3 else "assistant", f"Turn {n}.", None)
    assert conversation_repair.step.cache_info().misses < 20
    assert len(repair.result()[6]) >= 100_000


@pytest.mark.parametrize("spot, text", [(1, ""), (2, "A b"), (4, "A. b!")])
def test_damage_depends_on_the_turn(spark, spot, text):
    import zlib

    turn = next(n for n in range(1000) if zlib.crc32(f"8:{n}".encode()) % 20 == spot)
    row = conversation_repair.damaged(spark.createDataFrame([(8, turn, "assistant", "A. b!")], "conv_id long, turn long, role string, text string")).first()
    assert row["text"] == text and row["role"] == ("user" if spot == 4 else "assistant")
