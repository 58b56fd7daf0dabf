"""Mixing, sharding and nearest neighbours on small made-up tables."""

import itertools

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from postwatch.llm import hilbert_shards, mixing, nearest


def test_curve_visits_neighbouring_cells(spark):
    cells = spark.createDataFrame([(list(c),) for c in itertools.product(range(8), repeat=3)], "axes array<int>")
    rows = cells.withColumn("at", hilbert_shards.hilbert_index(F.col("axes"), 3, 3)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a["axes"], b["axes"])) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, None if i % 5 == 0 else "hot" if i % 3 else f"s{i}", i % 7, "clash") for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, shard string")
    got = hilbert_shards.assign_shards(docs, ["source", "size"], ["doc_id"], shards=4).collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, by_shard.values())) == [25, 25, 25, 26]
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert hilbert_shards.assign_shards(docs.limit(0), ["source", "size"], ["doc_id"]).count() == 0


def test_texts_that_begin_alike_get_cells_of_their_own(spark):
    docs = spark.range(400).select(F.format_string("common-crawl-%d", 2020 + F.col("id") % 4).alias("source"), F.lit(1).alias("size"))
    got = hilbert_shards.hilbert_order(docs, ["source", "size"]).select("source", "curve").distinct().collect()
    assert len(got) == len({r["curve"] for r in got}) == 4


def test_shortages_go_to_siblings_first(spark):
    """Weights ask for 50:50; ``a`` has a scarce child whose shortage its sibling takes."""
    rows = [(i, "w " * 10, d, s) for i, (d, s) in enumerate([("a", "scarce")] * 2 + [("a", "rich")] * 98 + [("b", "only")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    got = mixing.mix(docs, levels, {}, total_share=0.5)
    counts = {(r["top"], r["leaf"]): r["count"] for r in got.groupBy("top", "leaf").count().collect()}
    assert counts == {("a", "scarce"): 2, ("a", "rich"): 48, ("b", "only"): 50}
    repeated = mixing.mix(docs, levels, {"top": {"a": 3.0}}, max_epochs=2)
    assert repeated.filter("top = 'a'").count() == 150 and repeated.filter("top = 'b'").count() == 50
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0


def test_pipeline_meets_the_target_mixture(spark):
    """Three quarters of the tokens are in articles of 100 words, which are to give half of the mixture."""
    sizes = [100] * 770 + [1000] * 15 + [10] * 800
    docs = spark.createDataFrame([(i, "wordwordword " * n, "en", "s") for i, n in enumerate(sizes)], "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    words = F.regexp_count("text", F.lit("word "))
    tokens = {r["form"]: r["n"] for r in mixed.groupBy(mixing.document_form(F.col("text")).alias("form")).agg(F.sum(words).alias("n")).collect()}
    for form, weight in mixing.CORPUS_WEIGHTS["domain"].items():
        assert abs(tokens[form] / sum(tokens.values()) - weight) < 0.02


def test_neighbours_are_found_and_scored_exactly(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 24))
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 24), (602, [1.0, None] * 12), (603, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.search(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert len(own) == 10 and all(abs(s - scores[v]) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert nearest.search(table.limit(0), F.lit(True)).count() == 0
