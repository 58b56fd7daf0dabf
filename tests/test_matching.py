"""Fuzzy role matching against an all-pairs difflib search, and the merged vocabulary."""

from difflib import SequenceMatcher

from pyspark.sql import functions as F

from postwatch.operators.matching import fuzzy_role_match, near_misses, role_vocabulary, vocabularies

TITLES = [
    "Software Engineer", "software engineer i", "Sr. Data Scientist", "Machine Learning Engineer, New Grad",
    "Barista", "SWE Intern", "Backend Developer (Python)", "Data Analyst II", "x", "Site Reliability Engineer",
    "Softwre Enginer",
]


def test_fuzzy_match_equals_all_pairs(spark, data_dir):
    role_terms = spark.read.parquet(f"{data_dir}/role_terms.parquet")
    vocab = vocabularies(role_terms)
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string").select(
        F.trim(F.regexp_replace(F.lower("title"), "[^a-z0-9+#]+", " ")).alias("title_norm")
    )
    got = {r["title_norm"]: (r["best_term"], r["best_score"]) for r in fuzzy_role_match(titles, vocab).collect()}

    terms = [(r["term_norm"], r["term"], r["position"])
             for r in vocab.filter("vocabulary = 'base'").collect()]
    want = {}
    for (title,) in titles.distinct().collect():
        best = None
        for norm, term, pos in terms:
            score = SequenceMatcher(None, norm, title).ratio()
            if score >= 0.7 and (best is None or (-score, pos) < (-best[1], best[2])):
                best = (term, score, pos)
        if best:
            want[title] = (best[0], best[1])
    assert got.keys() == want.keys()
    for title, (term, score) in want.items():
        assert got[title][0] == term and abs(got[title][1] - score) < 1e-9, title


def test_role_vocabulary_keeps_first_position(spark):
    rows = [("extended", "sde", 1), ("extended", "software engineer", 2), ("base", "software engineer", 1),
            ("base", "data scientist", 2), ("base", "sde", 3)]
    df = spark.createDataFrame(rows, "vocabulary string, term string, rank int")
    got = [(r["term"], r["position"]) for r in role_vocabulary(df).orderBy("position").collect()]
    assert got == [("sde", 1), ("software engineer", 2), ("data scientist", 3)]


def test_near_misses_equal_all_pairs(spark):
    """Terms and titles made up around the threshold; two terms tie."""
    terms = [("base", "Data Engineer", 2), ("base", "data  engineer", 1), ("base", "ML Engineer", 3), ("base", "!", 4), ("extended", "barista", 1)]
    titles = ["data enginr", "dat engine lead", "engineer", "engineering lead", "sales engineer ii", "barista", "ml ops engineering", "data entry", "mechanic engine"]
    counted = spark.createDataFrame([(t, i) for i, t in enumerate(titles)], "title_norm string, n long")
    got = {r["title_norm"]: (r["nearest_term"], r["best_score"], r["n"]) for r in near_misses(
        counted, spark.createDataFrame(terms, "vocabulary string, term string, rank int")).collect()}
    want = {}
    for n, title in enumerate(titles):
        score, _, term = max((SequenceMatcher(None, norm, title).ratio(), -rank, term) for norm, rank, term in (
            ("data engineer", 2, "Data Engineer"), ("data engineer", 1, "data  engineer"), ("ml engineer", 3, "ML Engineer")))
        if 0.6 <= score < 0.7:
            want[title] = (term, score, n)
    assert len(want) > 1 and got == want
