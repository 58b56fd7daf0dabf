"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). No rule is trusted by itself: expectation-maximisation over the
votes of the whole corpus estimates how often each rule gives each vote on good
and on bad documents, and a document is kept when its posterior probability of
being good is at least one half. Two hard limits come first: texts under 50
words, and texts of which over half lies in repeated three-word windows, go.

Everything is Spark SQL. The corpus is reduced to counts per vote pattern (at
most 3^7 rows whatever its size); each round of estimation is one aggregation
over those counts that returns one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, documents, let, stored, total

MIN_WORDS = 50
MAX_REPEATED = 0.5
ROUNDS = 8
#: What is assumed of every rule beforehand: probabilities of the votes -1, 0 and 1 on good and on bad
#: documents. A fault found says much more than a fault not found.
ASSUMED = ((0.02, 0.18, 0.8), (0.5, 0.1, 0.4))
#: How much the assumption weighs against the corpus when the rules are estimated.
ASSUMED_WEIGHT = 0.25
VOTES = (-1, 0, 1)
RULES = ("length", "word length", "symbols", "repeated lines", "repeated words", "function words", "digits")

#: Very frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it",
    "der", "die", "und", "das", "von", "mit", "ist", "den",
    "le", "la", "les", "et", "des", "une", "est", "pour",
    "de", "que", "el", "los", "las", "en", "por", "con",
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))))

    def repeated_starts(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    windows = F.transform(F.slice(words, 1, F.size(words) - 2),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(let(repeated_starts(h), covered))))


def text_signals(text: Column) -> Column:
    """Counts over one whole text as a struct; a null text has none of anything."""

    def signals(t: Column) -> Column:
        words = F.filter(F.split(t, f"[{SPACES}]+"), lambda w: w != "")
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
        return let(words, lambda w: let(lines, lambda x: F.struct(
            F.size(w).cast("long").alias("n_words"),
            (F.length(t) - F.regexp_count(t, F.lit(f"[{SPACES}]"))).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(x).cast("long").alias("n_lines"),
            F.size(F.filter(w, lambda v: v.isin(*FUNCTION_WORDS))).cast("long").alias("n_function_words"),
            F.regexp_count(t, F.lit("[0-9]")).cast("long").alias("n_digits"),
        )))

    return let(F.coalesce(text, F.lit("")), signals)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(s: Column) -> Column:
    """The votes of all rules on one document's signals."""
    words, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    lines = F.greatest(s["n_lines"], F.lit(1))
    return F.array(
        _vote(words < 50, words >= 80),
        _vote((chars < 3 * words) | (chars > 12 * words), chars.between(words * 3.5, words * 9)),
        _vote(s["n_symbols"] > 0.1 * words, s["n_symbols"] <= 0.02 * words),
        _vote(s["n_dup_lines"] > 0.3 * lines, s["n_dup_lines"] <= 0.05 * lines),
        _vote(s["n_repeat_words"] > 0.3 * words, s["n_repeat_words"] <= 0.1 * words),
        _vote(s["n_function_words"] < 0.02 * words, s["n_function_words"] >= 0.06 * words),
        _vote(s["n_digits"] > 0.15 * chars, s["n_digits"] <= 0.05 * chars),
    )


def posterior(votes: Column, model: dict) -> Column:
    """Probability that a document with these votes is good, under ``model``."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for rule, (on_good, on_bad) in enumerate(model["rules"]):
        given = [math.log(g / b) for g, b in zip(on_good, on_bad)]
        odds = odds + F.element_at(F.array(*map(F.lit, given)), votes[rule] + 2)
    return 1 / (1 + F.exp(-odds))


def estimate_rules(votes: DataFrame, rounds: int = ROUNDS) -> dict:
    """Estimate each rule's behaviour from the votes alone.

    ``votes`` has one row per document with the array column ``votes``.
    Returns the share of good documents (``good``) and, per rule, the
    probabilities of the votes -1, 0 and 1 on good and on bad documents. With
    no documents the starting values come back.
    """
    n_rules = len(RULES)
    model = {"good": 0.8, "rules": [ASSUMED] * n_rules}
    patterns = stored(votes.groupBy("votes").agg(F.count("*").alias("n")), "vote_patterns")
    for _ in range(rounds):
        p = posterior(F.col("votes"), model)
        sums = [F.sum("n"), F.sum(F.col("n") * p)]
        for rule in range(n_rules):
            for v in VOTES:
                here = F.when(F.col("votes")[rule] == v, F.col("n")).otherwise(0)
                sums += [F.sum(here * p), F.sum(here * (1 - p))]
        n, good, *by_vote = patterns.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
        if not n:
            break
        model = {"good": min(max((good + 1) / (n + 2), 0.01), 0.99), "rules": [
            tuple(tuple((by_vote[6 * r + 2 * v + side] + (ASSUMED_WEIGHT * size + 1) * ASSUMED[side][v])
                        / ((1 + ASSUMED_WEIGHT) * size + 1) for v in range(3))
                  for side, size in enumerate((good, n - good)))
            for r in range(n_rules)]}
    return model


def hard_fail(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] > MAX_REPEATED * s["n_words"])


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, signals, votes, posterior and the verdict ``kept``.

    Only ids and counts are stored between the passes, never texts. A null or
    empty text has no words and is rejected; repeated rows and null ids each
    get their own verdict; other columns of ``docs`` are not read.
    """
    signals = docs.select(F.col(id_col).alias("doc_id"), text_signals(F.col(text_col)).alias("s"))
    scored = stored(signals.select("doc_id", "s", rule_votes(F.col("s")).alias("votes")), "quality_votes")
    model = estimate_rules(scored)
    good = posterior(F.col("votes"), model)
    return scored.select("doc_id", "s.*", "votes", good.alias("p_good"), hard_fail(F.col("s")).alias("base_failed"),
                         (~hard_fail(F.col("s")) & (good >= 0.5)).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The rules run once to estimate and once to decide, which is cheaper than
    moving whole texts to meet stored verdicts.
    """
    votes = let(text_signals(F.col(text_col)), rule_votes)
    model = estimate_rules(docs.select(votes.alias("votes")))
    return docs.filter(let(text_signals(F.col(text_col)), lambda s: ~hard_fail(s) & let(
        rule_votes(s), lambda v: posterior(v, model) >= 0.5)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict for every document of the corpus."""
    return quality_verdicts(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
