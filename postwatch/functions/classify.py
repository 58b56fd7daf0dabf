"""Column expressions that classify locations and titles.

All tests are plain substring tests on lower-cased text, with no word
boundaries, so the known false positives (``Indianapolis`` is India,
``Milwaukee`` holds ``uk``) are part of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules
from .text import normalize_title, py_strip


def any_substring_regex(needles: list[str]) -> str:
    """A Java regex matching wherever any of ``needles`` occurs literally."""
    return "|".join(f"\\Q{n}\\E" for n in needles)


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when ``col`` contains any of ``needles`` as a substring (null stays null).

    One regex test instead of a chain of ``contains`` calls keeps the
    expression tree small, which matters for plan analysis time.
    """
    return col.rlike(any_substring_regex(needles))


def target_region(location: Column) -> Column:
    """``INDIA``, ``USA`` or null by the ordered region rules (first hit wins)."""
    loc = F.lower(location)
    return (
        F.when(location.isNull(), F.lit(None).cast("string"))
        .when(contains_any(loc, rules.INDIA_TERMS), F.lit("INDIA"))
        .when(
            contains_any(loc, rules.FOREIGN_TERMS) & ~loc.contains("us") & ~loc.contains("united states"),
            F.lit(None).cast("string"),
        )
        .when(py_strip(loc).isin(rules.USA_SPELLINGS), F.lit("USA"))
        .when(contains_any(loc, rules.USA_MARKERS), F.lit("USA"))
        .when(contains_any(loc, rules.USA_PLACES), F.lit("USA"))
    )


def is_staff_title(title: Column) -> Column:
    """True when the normalised title holds a staff-level phrase."""
    return F.coalesce(contains_any(normalize_title(title), rules.STAFF_PHRASES), F.lit(False))


def is_tech_internship(title: Column) -> Column:
    """True when the lower-cased title holds an internship marker and a tech keyword."""
    t = F.lower(title)
    return F.coalesce(
        contains_any(t, rules.INTERNSHIP_MARKERS) & contains_any(t, rules.TECH_KEYWORDS), F.lit(False)
    )
