"""Corpus operators on small made-up texts against straightforward Python versions."""

import hashlib
import math
import re
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postwatch.llm import packing, page_text, personal_data, quality_votes, repeated_text, sequence_model, shingle_join

PASSAGE = " ".join(f"word{i * i % 97} of{i % 7}" for i in range(60))
# Made up for the test, personal data included.
TEXTS = [
    None, "", " \n\t", "one", "Same text. " * 40, "Same text. " * 40, PASSAGE, PASSAGE + " and more", "x" * 5000,
    "mail a@b.c_d@e.f or 001.2.3.255, 999.1.1.1, +1 (555) 123-4567 and 4111 1111 1111 1111-", "\U0001f600 jo@mail.example 1.2.3.4",
    "new start " + PASSAGE[:400] + " new end", "line a b\nline a b\n\nline # $ a b",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_strict_spans_match_the_patterns(docs, none):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    for row in personal_data.detect(docs).collect():
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, TEXTS[row["doc_id"]] or "") if valid(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["strict"]] == want
    assert personal_data.detect(none).count() == 0


def test_redaction_replaces_overlapping_spans_once(spark):
    text = "pay 4111 1111 1111 1111 or write x@1.2.3.4 now"
    row = spark.createDataFrame([(text,)], "t string").select(
        personal_data.redacted(F.col("t"), personal_data.strict_spans(F.col("t"))).alias("r")).first()
    assert row["r"] == "pay [CARD] or write [EMAIL] now"


def test_redacted_documents_keep_all_else(spark):
    # Made up for the test.
    rows = [(1, "write x@mail.example or jo at mail dot com now", "a"), (2, None, "b"), (2, "nothing here", None), (None, "", "c")]
    want = [(1, "write [EMAIL] or [EMAIL] now", "a"), *rows[1:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = personal_data.redact(docs)
    assert out.dtypes == docs.dtypes
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)


def test_possible_personal_data_is_no_negative_example(spark):
    # Made up for the test.
    text = ("jo at mail dot com; 555 987 6543; 10[.]0[.]0[.]1; 4111.1111.1111.1111; "
            "back at noon; 2024-01-31; 10[.]0[.]0[.]999; 4111.1111.1111.1112")
    rows = personal_data.training_examples(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id", "text").collect()
    got = {(r["c"]["kind"], r["c"]["value"]) for r in rows if r["label"] == 0 and r["c"]["value"] in text.split("; ")}
    assert got == {("email", "back at noon"), ("phone", "2024-01-31"), ("ip", "10[.]0[.]0[.]999"), ("card", "4111.1111.1111.1112"),
                   *((k, f"4111.1111.1111.111{i}") for k in ("phone", "ip") for i in (1, 2))}


def test_kinds_without_negative_examples_find_other_forms(spark):
    # Made up for the test.
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.format_string(
        "server 10.%d.7.%d is up, write to jo.%d@mail.example, back at noon%d", F.col("id") % 250, F.col("id") % 199, "id", "id").alias("text"))
    model = personal_data.train_spans(docs)
    assert {"email", "ip"} <= set(model.limits)
    row = spark.createDataFrame([("server 10[.]0[.]0[.]1 is up, back at noon",)], "t string").select(
        personal_data.personal_spans(F.col("t"), model).alias("s")).first()
    assert [(s["kind"], s["value"]) for s in row["s"]["added"]] == [("ip", "10[.]0[.]0[.]1")]


# Made up for the test: personal data in forms that no strict pattern has, and harmless numbers.
DISGUISED = {
    "email": [f"{lead} {name} at {host} dot {end}" for lead, name in (("write to", "jo"), ("I am", "ann.li"), ("mail", "kim7")) for host, end in (("mail", "com"), ("example", "org"))],
    "ip": [f"{lead} {a}[.]{b}[.]0[.]{a}" for lead in ("server", "it is", "from") for a, b in ((10, 3), (192, 168))],
    "card": [f"{lead} {number}" for lead in ("card", "my number is") for number in ("4111.1111.1111.1111", "5500 / 0000 / 0000 / 0004", "4012.8888.8888.1881")],
    "phone": [f"{lead} {number}" for lead in ("call", "phone:", "reach me on") for number in ("555 123 4567", "(415) 555-0132")],
}
HARMLESS = [
    "see art. 12.3.4 below", "rev 3, 4, 5 and 6", "has 1 234 567 890 inhabitants", "ISBN 978 3 16 148410 0", "sum 1200 300 400 500",
    "pages 3, 4, 5, 6 and 7", "back at noon", "we met at work. Then we left", "on 2024-01-31 at ten", "order 4711 0815 1234 5678", "version 1.2.3",
    "about 12 345 678 stars", "from 31.12.1999 on", "invoice 2024/000123/77", "1. 2. 3. 4. and so on", "a loss of 1.234.567 this year",
    *(f"the town has {n} {n + 111} {n + 222} people" for n in range(110, 450, 40)), *(f"order {n} {n + 7} {n}" for n in range(1100, 9000, 900)),
]


def test_ordinary_numbers_stay_and_other_forms_are_found(spark, none):
    """The corpus is empty, so that nothing but the invented examples teaches the trees."""
    model = personal_data.train_spans(none)
    assert set(model.limits) == set(personal_data.KINDS)
    cases = [(kind, text) for kind, texts in DISGUISED.items() for text in texts] + [(None, text) for text in HARMLESS]
    rows = spark.createDataFrame(cases, "kind string, t string").select("kind", "t", personal_data.personal_spans(F.col("t"), model)["added"].alias("s")).collect()
    assert not [(r["t"], r["s"]) for r in rows if r["kind"] is None and r["s"]]
    missed = [r["t"] for r in rows if r["kind"] and r["kind"] not in {s["kind"] for s in r["s"]}]
    assert len(missed) <= 2, missed


def test_a_text_full_of_addresses_takes_seconds(spark, none):
    text = "".join(f"jo{i}@mail.example " for i in range(20_000))
    begin = time.monotonic()
    row = spark.createDataFrame([(text,)], "t string").select(
        personal_data.redacted(F.col("t"), personal_data.strict_spans(F.col("t"))).alias("r"),
        F.size(personal_data.candidates(F.col("t"), personal_data.strict_spans(F.col("t")))).alias("n")).first()
    assert row["r"].count("[EMAIL] ") == 20_000 and len(row["r"]) == 160_000 and row["n"] == 0 and time.monotonic() - begin < 40


def test_neighbouring_numbers_are_proposed_one_by_one(spark):
    # Made up for the test.
    wanted = {"+1 555 123 4567 / 555 987 6543": [("phone", "555 987 6543")],
              "4111.1111.1111.1111 5500.0000.0000.0004": [("card", "4111.1111.1111.1111"), ("card", "5500.0000.0000.0004")],
              "10[.]0[.]0[.]1, 10[.]0[.]0[.]2": [("ip", "10[.]0[.]0[.]1"), ("ip", "10[.]0[.]0[.]2")],
              "\U0001f600 a@b.example write me at jo at mail dot com": [("email", "jo at mail dot com")]}
    text = F.col("t")
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select(
        "t", personal_data.candidates(text, personal_data.strict_spans(text)).alias("c")).collect()
    for row in rows:
        assert set(wanted[row["t"]]) <= {(c["kind"], c["value"]) for c in row["c"]}
        assert all(row["t"][c["start"] : c["end"]] == c["value"] for c in row["c"])


def test_packing_keeps_every_token_and_leaves_no_gap(docs, none):
    rows = packing.pack_documents(docs, capacity=64, with_ids=True).collect()
    tokenizer = packing.load_tokenizer(None)
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = [int.from_bytes(p["ids"][i : i + 4], "little") for p in pieces for i in range(0, len(p["ids"]), 4)]
        assert ids == [*tokenizer.encode_ordinary(text or ""), packing.SEPARATOR]
        assert all(p["length"] == 64 for p in pieces[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack_documents(none).count() == 0


def test_pipeline_returns_tokens(spark, docs):
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert rows and all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)


def test_repeated_bytes_match_brute_force(docs, none):
    texts = [(t or "").encode() for t in TEXTS]
    windows = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in repeated_text.repeated_passages(docs).collect():
        text = texts[row["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if windows[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        assert row["n_removed"] == sum(gone)
        assert row["kept_sha256"] == hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()
    assert repeated_text.repeated_passages(none).count() == 0


def test_near_duplicates_match_brute_force(docs, none):
    def grams(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()

    sets = [grams(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = shingle_join.near_duplicates(docs, shingle_join.Similarity(3, 90, 100)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert shingle_join.near_duplicates(none, shingle_join.Similarity(3, 90, 100)).count() == 0


def test_scores_count_tokens_and_beat_nothing_unseen(docs, none):
    held = F.col("doc_id") % 4 == 1
    rows = {r["doc_id"]: r for r in sequence_model.score_texts(docs, held).collect()}
    tokens = [[*WORD.findall((t or "").lower()), None] for t in TEXTS]
    seen = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total = sum(seen.values()) + 0.5 * (len(seen) + 1)
    for i, words in enumerate(tokens):
        assert rows[i]["n_tokens"] == len(words) and rows[i]["n_known"] == sum(seen[w] > 0 for w in words)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / total) for w in words))
        assert rows[i]["score"] < 0
    assert sequence_model.score_texts(none, held).count() == 0


def test_quality_signals_and_hard_limits(docs, none):
    rows = {r["doc_id"]: r for r in quality_votes.quality_verdicts(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert rows[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    assert rows[12]["n_dup_lines"] == 1 and rows[12]["n_symbols"] == 2
    assert quality_votes.quality_verdicts(none).count() == 0


def test_page_layout():
    page = ("<title>no</title><p>one<p>two<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Age<tr><td>Christine<td>4</table>"
            "<div hidden>no</div><script>no</script><pre>k\n  l</pre>a &lt; b")
    assert page_text.render(page) == (
        "one\n\ntwo\n\n- a\n- b\n  1. c\n\nName       Age\nChristine  4\n\nk\n  l\n\na < b")
    assert page_text.render(None) == page_text.render("") == ""


def test_only_what_browsers_hide_is_left_out():
    shown = "<article title='Ten hidden gems' aria-label='a hidden b' data-x='display:none'>gems</article>"
    assert page_text.render(shown) == "gems"
    assert page_text.render("<p hidden>a<p HIDDEN=''>b<p style='color:red; Display : none !important'>c<p style=visibility:hidden>d<p>e") == "e"
    assert page_text.render("<p hidden style='display:block'>a<p style='display:none;display:block'>b") == "a\n\nb"


def test_drawings_and_formulas_show_their_text():
    drawing = ("see <svg viewBox='0 0 9 9'><title>no</title><defs><text>no</text></defs><path d='M0'/>no<text x='1'>Jan</text>"
               "<g><text>Feb</text></g><text/></svg> here <svg/>and <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>.")
    assert page_text.render(drawing) == "see Jan Feb here and x=2."
