"""Year-of-experience screens on hand-written descriptions."""

from pyspark.sql import functions as F

from postwatch.functions.experience import passes_default_gate, passes_india_years, year_mentions

CASES = [
    # text, passes default gate, passes India years rule
    ("3+ years of experience with Python", True, False),
    ("Requires 5 years experience in Java", False, False),
    ("Experience: 2-4 years preferred", True, False),
    ("0-1 years of experience", True, True),
    ("1 to 3 yrs exp in testing", True, False),
    ("No requirement stated. Come join us!", True, True),
    ("We need 30 years experience", True, True),
    ("At least 6 years. Experience is a plus", True, True),
    ("", True, True),
    (None, True, True),
]


def test_gates(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, d string")
    got = {r["i"]: (r["a"], r["b"]) for r in df.select(
        "i", passes_default_gate(F.col("d")).alias("a"), passes_india_years(F.col("d")).alias("b")).collect()}
    for i, (text, default_ok, india_ok) in enumerate(CASES):
        assert got[i] == (default_ok, india_ok), text


def test_mentions_bounds(spark):
    df = spark.createDataFrame([("Experience: 2-4 years. We also want 3+ years experience",)], "d string")
    m = df.select(year_mentions(F.col("d"), "default").alias("m")).first()["m"]
    assert sorted((x["min_years"], x["max_years"]) for x in m) == [(2, 4), (3, 3)]
