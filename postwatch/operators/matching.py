"""Role vocabularies, the title dictionary and fuzzy title-to-role matching.

A title matches a role term when their Ratcliff/Obershelp similarity,
``2M / (len(term) + len(title))`` with the term as the first sequence, is at
least 0.70. ``M`` is the number of matching characters: the longest common
substring plus, recursively, the matches to its left and to its right.

Plan shape:

1. distinct normalised titles (partial aggregation map-side, so a title
   shared by a third of all rows is one row per task before the shuffle);
2. an equi-join on length with the vocabulary: since ``M`` cannot exceed the
   shorter string, ``20M >= 7(a+b)`` needs ``13 * shorter >= 7 * longer``,
   so each title lists the term lengths in that band and joins terms of
   those lengths. The vocabulary is a fixed dimension (a few hundred terms),
   broadcast to every task;
3. the exact ``M`` per remaining (term, title) pair in an Arrow-batched pandas
   UDF (``difflib``, standard library) - the only Python step;
4. the best term per title and vocabulary, aggregated on the title key.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ..functions import rules
from ..functions.text import normalize_title


def base_vocabulary(role_terms: DataFrame) -> DataFrame:
    """The base role terms, one row per trimmed term at its first rank."""
    base = role_terms.filter(F.col("vocabulary") == "base").select(F.trim("term").alias("term"), "rank")
    return base.groupBy("term").agg(F.min("rank").alias("position"))


# The same vocabulary in SQL over a ``role_terms`` view (DuckDB dialect).
ROLE_VOCABULARY_SQL = """
WITH t AS (
  SELECT trim(term) AS term, CASE WHEN vocabulary = 'extended' THEN 0 ELSE 1 END AS part, rank
  FROM role_terms WHERE vocabulary IN ('extended', 'base')),
firsts AS (
  SELECT term, part, rank, row_number() OVER (PARTITION BY term ORDER BY part, rank) AS k FROM t)
SELECT term, CAST(row_number() OVER (ORDER BY part, rank, term) AS INTEGER) AS position
FROM firsts WHERE k = 1
"""


def role_vocabulary(role_terms: DataFrame) -> DataFrame:
    """Extended terms by rank, then base terms by rank; first occurrence kept.

    ``position`` numbers the kept terms from 1. The table is a fixed
    dimension, so a single ordered window over it is cheap.
    """
    ordered = role_terms.select(
        F.trim("term").alias("term"),
        F.when(F.col("vocabulary") == "extended", 0).otherwise(1).alias("part"),
        "rank",
    ).filter(F.col("vocabulary").isin("extended", "base"))
    first = ordered.groupBy("term").agg(F.min(F.struct("part", "rank")).alias("o"))
    w = Window.orderBy(F.col("o.part"), F.col("o.rank"), F.col("term"))
    return first.select("term", F.row_number().over(w).cast("int").alias("position"))


def vocabularies(role_terms: DataFrame) -> DataFrame:
    """``(vocabulary, term, position, term_norm)`` for ``base`` and ``extended``.

    ``extended`` is the merged vocabulary of :func:`role_vocabulary`.
    """
    base = base_vocabulary(role_terms).withColumn("vocabulary", F.lit("base"))
    ext = role_vocabulary(role_terms).withColumn("vocabulary", F.lit("extended"))
    both = base.unionByName(ext)
    return both.withColumn("term_norm", normalize_title(F.col("term"))).filter(F.col("term_norm") != "")


def title_dictionary(titles: DataFrame) -> DataFrame:
    """Distinct non-empty normalised titles with their row counts (``title_norm, n``)."""
    norm = titles.select(normalize_title(F.col("title")).alias("title_norm")).filter(F.col("title_norm") != "")
    return norm.groupBy("title_norm").agg(F.count(F.lit(1)).alias("n"))


# The comparison runs in workers, which get it by value and so need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
#: A pair matches when ``M`` is at least this share (numerator, denominator) of both lengths together.
MATCH = (rules.MATCH_NUMERATOR, rules.MATCH_DENOMINATOR)
#: The share from which a title that does not match is a near miss: a similarity of 0.60.
NEAR_MISS = (3, 10)


def matching_characters(share: tuple[int, int] = MATCH) -> Callable[[Column, Column], Column]:
    """Ratcliff/Obershelp matching-character count with the term first.

    Pairs whose character-multiset bound (``quick_ratio``, never below the
    exact ratio) is under the threshold get 0 without the full comparison;
    any value under the threshold is rejected the same way downstream.
    """
    least_ratio = 2 * share[0] / share[1]

    @F.pandas_udf(IntegerType())
    def count(terms: pd.Series, titles: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher

        out = []
        matcher = SequenceMatcher(None)
        last_title = None
        for term, title in zip(terms, titles):
            if title != last_title:
                matcher.set_seq2(title)
                last_title = title
            matcher.set_seq1(term)
            if matcher.quick_ratio() < least_ratio:
                out.append(0)
            else:
                out.append(sum(block.size for block in matcher.get_matching_blocks()))
        return pd.Series(out, dtype="int32")

    return count


def _band(length: Column, share: tuple[int, int]) -> Column:
    """The lengths of terms that can reach ``share`` with a title of this length."""
    part, rest = share[0], share[1] - share[0]
    lo = F.ceil(length * part / rest).cast("int")
    hi = F.floor(length * rest / part).cast("int")
    return F.sequence(F.greatest(lo, F.lit(1)), hi)


def score_titles(titles: DataFrame, vocab: DataFrame, share: tuple[int, int] = MATCH) -> DataFrame:
    """Every (title, term) pair reaching the threshold, per vocabulary.

    ``titles`` has a ``title_norm`` column (distinct values are taken here);
    ``vocab`` is :func:`vocabularies` output. Returns ``vocabulary,
    title_norm, term, position, score`` and whether the pair ``matches``.
    """
    distinct_titles = titles.select("title_norm").filter(F.col("title_norm") != "").distinct()
    banded = distinct_titles.select(
        "title_norm", F.explode(_band(F.length("title_norm"), share)).alias("term_len")
    )
    terms = vocab.select("term_norm").distinct().withColumn("term_len", F.length("term_norm"))
    pairs = banded.join(terms, "term_len")
    scored = pairs.withColumn("m", matching_characters(share)(F.col("term_norm"), F.col("title_norm")))
    total = F.length("term_norm") + F.length("title_norm")
    reaches = lambda part: F.col("m") * part[1] >= total * part[0]
    passing = scored.filter(reaches(share)).select(
        "title_norm", "term_norm", (F.col("m") * 2.0 / total).alias("score"), reaches(MATCH).alias("matches")
    )
    return passing.join(vocab, "term_norm").select(
        "vocabulary", "title_norm", "term", "position", "score", "matches"
    )


def fuzzy_role_match(titles: DataFrame, vocab: DataFrame, vocabulary: str = "base") -> DataFrame:
    """Titles matching ``vocabulary``: ``title_norm, best_term, best_score``.

    ``best_score`` is the highest score; ``best_term`` the earliest-position
    term reaching it.
    """
    scored = score_titles(titles, vocab.filter(F.col("vocabulary") == vocabulary))
    best = scored.groupBy("title_norm").agg(
        F.min_by(F.struct("term", "score"), F.struct((-F.col("score")).alias("s"), F.col("position"))).alias("b")
    )
    return best.select("title_norm", F.col("b.term").alias("best_term"), F.col("b.score").alias("best_score"))


def near_misses(titles: DataFrame, role_terms: DataFrame, vocabulary: str = "base") -> DataFrame:
    """Titles that no term of ``vocabulary`` matches but some term nearly does, with the nearest term.

    ``titles`` is :func:`title_dictionary` output. Returns ``title_norm, nearest_term, best_score, n``, the term as the
    vocabulary spells it; of terms equally near, the one with the lowest rank.
    """
    terms = role_terms.filter(F.col("vocabulary") == vocabulary).select(
        "vocabulary", "term", F.col("rank").alias("position"), normalize_title(F.col("term")).alias("term_norm")).filter("term_norm <> ''")
    scored = score_titles(titles, terms, NEAR_MISS)
    best = scored.groupBy("title_norm").agg(
        F.min_by(F.struct("term", "score"), F.struct((-F.col("score")).alias("s"), "position", "term")).alias("b"), F.max("matches").alias("matches"))
    return best.filter("not matches").join(titles, "title_norm").select(
        "title_norm", F.col("b.term").alias("nearest_term"), F.col("b.score").alias("best_score"), "n")


def title_matches(titles: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(vocabulary, title_norm)`` for every title matching some term of that vocabulary."""
    return score_titles(titles, vocab).select("vocabulary", "title_norm").distinct()
