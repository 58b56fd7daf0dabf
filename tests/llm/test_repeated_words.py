"""Removal of repeated passages against a plain Python version that remembers every window."""

import random

import pytest

from postwatch.llm import repeated_words


def expected(rows):
    """Words left of each row, where ``rows`` are pairs of id and text."""
    first, words = {}, [(text or "").encode().split() for _, text in rows]
    rank = [float("inf") if doc is None else doc for doc, _ in rows]
    for doc, tokens in zip(rank, words):
        for i in range(len(tokens) - 49):
            window = tuple(tokens[i : i + 50])
            first[window] = min(first.get(window, doc), doc)
    for (doc_id, _), doc, tokens in zip(rows, rank, words):
        gone = set()
        for i in range(len(tokens) - 49):
            if first[tuple(tokens[i : i + 50])] < doc:
                gone.update(range(i, i + 50))
        yield doc_id, len(tokens), len(gone), b" ".join(t for i, t in enumerate(tokens) if i not in gone).decode()


@pytest.mark.parametrize("crowd, slab", [(2000, 1 << 18), (2, 64)])
def test_words_of_earlier_documents_go(spark, monkeypatch, crowd, slab):
    monkeypatch.setattr(repeated_words, "CROWD", crowd)
    monkeypatch.setattr(repeated_words, "SLAB", slab)
    draw = random.Random(3)
    prose = lambda n: [draw.choice(["alpha", "beta", "Gamma", "é", "7", "x,"]) + str(draw.randrange(40)) for _ in range(n)]
    common, other = prose(130), prose(60)
    texts = [None, "", " \n", "w " * 49, "w " * 300, "w " * 51, "v w " * 60]
    for _ in range(60):
        at, end = sorted(draw.sample(range(131), 2))
        texts.append(draw.choice([" ", "\n\t"]).join(prose(draw.randrange(40)) + common[at:end] + prose(draw.randrange(90)) + draw.choice([[], other]) + common[:at]))
    texts += texts[-3:] + [" ".join(common), " ".join(common[:50]), " ".join(common[:49])]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    rows += [(None, texts[10]), (None, texts[10]), (5, texts[12]), rows[0]]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, gram string, key int")
    got = [tuple(r) for r in repeated_words.remove_repeated_words(table).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert sum(r[2] > 0 for r in got) > 30


def test_nothing_to_remove(spark):
    table = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert repeated_words.remove_repeated_words(table).collect() == [(1, 3, 0, "a b c")]
    assert repeated_words.remove_repeated_words(table.limit(0)).count() == 0
