"""Year-of-experience mentions in plain-text descriptions.

A *quantity* is an integer, an optional ``+``, ``-`` or ``to``, an optional
second integer, an optional ``+`` and then ``year(s)`` or ``yr(s)``, with
optional white space between the parts. A *gap* is 0-40 characters other
than ``.``, ``?`` and ``!``. Matching ignores case; each pattern scans the
text on its own, left to right, without overlapping matches.

Two rules exist:

* ``default`` - keyword ``experience``; pattern 1 is quantity, greedy gap,
  keyword; pattern 2 is keyword, lazy gap, quantity. A match yields its first
  integer when that is 0-25.
* ``india`` - keyword ``experience`` or ``exp``; patterns 1 and 2 as above
  plus pattern 3: quantity, white space, optional ``of``, optional
  ``relevant``/``professional``/``work``, keyword. A match yields its second
  integer (else the first); both must be 0-25.

Each pattern is a native Java regex run by ``regexp_extract_all``; group 1 is
the first integer and group 2 the optional second one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import PY_WHITESPACE

_S = f"[{PY_WHITESPACE}]"
_QTY = f"([0-9]+){_S}*(?:\\+|-|to)?{_S}*([0-9]*){_S}*\\+?{_S}*(?:years?|yrs?)"
_GAP = "[^.?!]{0,40}"

DEFAULT_PATTERNS = [
    f"(?iu){_QTY}{_GAP}experience",
    f"(?iu)experience{_GAP}?{_QTY}",
]
INDIA_PATTERNS = [
    f"(?iu){_QTY}{_GAP}(?:experience|exp)",
    f"(?iu)(?:experience|exp){_GAP}?{_QTY}",
    f"(?iu){_QTY}{_S}+(?:of{_S}+)?(?:relevant{_S}+|professional{_S}+|work{_S}+)?(?:experience|exp)",
]
RULES = {"default": DEFAULT_PATTERNS, "india": INDIA_PATTERNS}

_MENTION_TYPE = "array<struct<pattern:int,min_years:int,max_years:int>>"


def _pattern_mentions(text: Column, pattern_no: int, regex: str, rule: str) -> Column:
    firsts = F.regexp_extract_all(text, F.lit(regex), 1)
    seconds = F.regexp_extract_all(text, F.lit(regex), 2)
    zipped = F.arrays_zip(firsts.alias("a"), seconds.alias("b"))
    facts = F.transform(
        zipped,
        lambda z: F.struct(
            F.lit(pattern_no).alias("pattern"),
            z["a"].try_cast("int").alias("min_years"),
            F.coalesce(z["b"].try_cast("int"), z["a"].try_cast("int")).alias("max_years"),
        ),
    )
    def keep(m: Column) -> Column:
        ok = m["min_years"].between(0, 25)
        return ok if rule == "default" else ok & m["max_years"].between(0, 25)

    return F.filter(facts, keep)


def year_mentions(text: Column, rule: str) -> Column:
    """All kept mentions of ``rule`` as ``array<struct<pattern,min_years,max_years>>``.

    A null text gives an empty array.
    """
    txt = F.coalesce(text, F.lit(""))
    arrays = [_pattern_mentions(txt, i + 1, rx, rule) for i, rx in enumerate(RULES[rule])]
    return F.concat(*arrays).cast(_MENTION_TYPE)


def passes_default_gate(text: Column) -> Column:
    """No stated years, or the smallest stated lower bound is at most 3."""
    m = year_mentions(text, "default")
    return F.coalesce(F.array_min(F.transform(m, lambda x: x["min_years"])) <= 3, F.lit(True))


def passes_india_years(text: Column) -> Column:
    """No stated years, or every stated upper bound is at most 1."""
    m = year_mentions(text, "india")
    return F.forall(m, lambda x: x["max_years"] <= 1)
