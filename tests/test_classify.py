"""Region, staff-level and internship rules against a plain Python reading of the same lists."""

import re

from pyspark.sql import functions as F

from postwatch.functions import rules
from postwatch.functions.classify import is_staff_title, is_tech_internship, target_region


def brute_region(location):
    if location is None:
        return None
    loc = location.lower()
    if any(t in loc for t in rules.INDIA_TERMS):
        return "INDIA"
    if any(t in loc for t in rules.FOREIGN_TERMS) and "us" not in loc and "united states" not in loc:
        return None
    if loc.strip() in rules.USA_SPELLINGS:
        return "USA"
    if any(t in loc for t in rules.USA_MARKERS):
        return "USA"
    if any(t in loc for t in rules.USA_PLACES):
        return "USA"
    return None


LOCATIONS = [
    "Bengaluru, India", "Indianapolis, IN", "London, UK", "Milwaukee, WI", "Remote - US", "  USA  ",
    "u.s.", "Toronto, Canada", "San Francisco, CA", "Berlin", "Paris, France or Austin", "", "Unknown",
    "NEW YORK, NY ", "Remote (United States)", "Sydney; US", None,
]


def test_region_rules(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(LOCATIONS)], "i int, loc string")
    got = dict(df.select("i", target_region(F.col("loc"))).collect())
    for i, loc in enumerate(LOCATIONS):
        assert got[i] == brute_region(loc), loc


def test_staff_and_internship(spark):
    titles = ["Staff Software Engineer", "Senior Staff, Data", "Software Engineer Intern",
              "Marketing Intern", "Co-op: Data Analyst", "Principal Engineer", "Engineer", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = df.select(is_staff_title(F.col("t")).alias("s"), is_tech_internship(F.col("t")).alias("i")).collect()
    norm = [None if t is None else re.sub(r"[^a-z0-9+#]+", " ", t.lower()).strip() for t in titles]
    for t, n, r in zip(titles, norm, got):
        assert r["s"] == (n is not None and any(p in n for p in rules.STAFF_PHRASES)), t
        low = (t or "").lower()
        want_i = any(m in low for m in rules.INTERNSHIP_MARKERS) and any(k in low for k in rules.TECH_KEYWORDS)
        assert r["i"] == want_i, t
