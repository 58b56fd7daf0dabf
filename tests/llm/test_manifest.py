"""The Merkle manifest against trees built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from postwatch.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs(level):
    """Root and, for each leaf, its (before, after) siblings up to the root."""
    places, paths = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, at in enumerate(places):
            run = level[at - at % 3 : at - at % 3 + 3]
            paths[i].append((run[: at % 3], run[at % 3 + 1 :]))
            places[i] = at // 3
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2, "": 1, "é": 260, "b": 3, "Z": 243, "hot": 800}, {f"s{i}": 1 + i % 2 for i in range(250)}])
def test_every_row_is_checked_against_the_same_root(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7919 % 100_003, source, None if n % 5 else "en", n, None if n % 11 == 3 else f"line {n}\nend é" if n % 2 else ""))
            n += 1
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string")
    got = {r["doc_id"]: r for r in manifest.verify_rows(table, {"text": F.replace("text", F.lit("\n"), F.lit(""))}).collect()}
    assert len(got) == n

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: proofs([leaf(r) for r in groups[s]]) for s in ordered}
    root, upper = proofs([built[s][0] for s in ordered])
    for source, path_up in zip(ordered, upper):
        subroot, paths = built[source]
        for row, path in zip(groups[source], paths):
            found, now = got[row[0]], leaf((*row[:4], row[4] and row[4].replace("\n", "")))
            for before, after in path + path_up:
                now = digest(*before, now, *after)
            siblings = digest(*(x for before, after in path + path_up for x in before + after))
            assert (found["leaf"], found["subroot"], found["root"], found["proof_sha256"], found["folded_root"]) == (leaf(row), subroot, root, siblings, now)
            assert found["verified"] == ("\n" not in (row[4] or ""))


def test_repeated_and_missing_rows(spark):
    table = spark.createDataFrame([(None, None, None, None, None)] * 2 + [(1, "a", "x", 2, "t")] * 3, "doc_id long, source string, lang string, n_chars long, text string")
    got = manifest.verify_rows(table).collect()
    assert len(got) == 5 and all(r["verified"] for r in got)
    assert manifest.verify_rows(table.limit(0)).count() == 0


def test_which_documents_lose_line_ends(spark, data_dir):
    rows = manifest.verified_documents(spark, data_dir).collect()
    assert {r["doc_id"] for r in rows if not r["verified"]} <= {r["doc_id"] for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0}
    assert 0 < sum(r["verified"] for r in rows) < len(rows)
