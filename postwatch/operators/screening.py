"""Posting screens: recency, region, role, experience and repost flags.

Each screen is a ``DataFrame -> DataFrame`` step over candidate rows of any
number of runs. Run-level parameters (``as_of`` and the look-back ``hours``)
come from a small per-run table joined on ``run_id``, so one plan serves a
single run or the whole run log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.classify import is_staff_title, is_tech_internship, target_region
from ..functions.experience import passes_default_gate, passes_india_years
from ..functions.text import html_to_text, normalize_title
from ..functions.times import hours_between, parse_instant
from ..functions.memo import on_columns
from .matching import title_matches
from .records import compute_once

# How each provider treats a missing or unreadable active time.
MISSING_KEEP = {"amazon"}
INVALID_KEEP = {"greenhouse", "smartrecruiters", "amazon"}
INVALID_FAILS_RESPONSE = {"lever", "ashby", "google"}


def screen(rows: DataFrame, keep: Column, name: str) -> DataFrame:
    """Drop the rows that fail a screen, or label them with its name where ``rows`` has a ``screen`` column.

    A row keeps its first label.
    """
    if "screen" not in rows.columns:
        return rows.filter(keep)
    return rows.withColumn("screen", F.coalesce("screen", F.when(~F.coalesce(keep, F.lit(False)), name)))


def run_windows(scan_runs: DataFrame, hours: float | None = None, windows: DataFrame | None = None) -> DataFrame:
    """Per-run ``(run_id, as_of, hours)``: a fixed window, or one from ``windows``."""
    runs = scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    if windows is not None:
        return runs.join(windows.select("run_id", "hours"), "run_id")
    return runs.withColumn("hours", F.lit(float(hours if hours is not None else 1.0)))


def cutoff(as_of: Column, hours: Column) -> Column:
    """``as_of - hours`` at microsecond precision."""
    return F.timestamp_micros(F.unix_micros(as_of) - F.round(hours * 3_600_000_000).cast("long"))


def with_times(cands: DataFrame) -> DataFrame:
    """Add parsed ``updated_ts/status`` and ``published_ts/status``."""
    parsed = compute_once(cands, _u=_instant("updated_raw"), _p=_instant("published_raw"))
    return parsed.select(
        *[c for c in cands.columns if c not in ("updated_ts", "updated_status", "published_ts", "published_status")],
        F.col("_u.ts").alias("updated_ts"),
        F.col("_u.status").alias("updated_status"),
        F.col("_p.ts").alias("published_ts"),
        F.col("_p.status").alias("published_status"),
    )


def recency_filter(cands: DataFrame, provider: str, active_raw: Column | str | None = None) -> DataFrame:
    """Keep rows active at or after ``as_of - hours`` (inclusive; future passes).

    ``cands`` must carry ``as_of`` and ``hours``. The active time is
    ``active_raw``, a column or column name (default ``updated_raw``). A missing time drops the row
    (Amazon keeps it); an unreadable one keeps it for Greenhouse,
    SmartRecruiters and Amazon, drops it for Meta, and for Lever, Ashby and
    Google drops every row of the same response.
    """
    raw = active_raw if active_raw is not None else "updated_raw"
    parsed = _instant(raw) if isinstance(raw, str) else parse_instant(raw)
    df = compute_once(cands, _a=parsed)
    ts, status = F.col("_a.ts"), F.col("_a.status")
    fresh = ts >= cutoff(F.col("as_of"), F.col("hours"))
    keep = (
        F.when(status == "ok", fresh)
        .when(status == "missing", F.lit(provider in MISSING_KEEP))
        .otherwise(F.lit(provider in INVALID_KEEP))
    )
    if provider in INVALID_FAILS_RESPONSE:
        w = Window.partitionBy("run_id", "response_id")
        df = df.filter(keep | (status == "invalid"))  # stale rows need not travel
        df = df.withColumn("_bad", F.max((status == "invalid").cast("int")).over(w))
        keep = keep & (F.col("_bad") == 0)
        return df.filter(keep).drop("_a", "_bad")
    return df.filter(keep).drop("_a")


def region_classify(cands: DataFrame, drop_unknown: bool = True, usa: Column | None = None) -> DataFrame:
    """Add ``region`` (``INDIA``, ``USA`` or null); filtering jobs drop null. Rows where ``usa`` holds need no location."""
    region = _region("location") if usa is None else F.when(usa, "USA").otherwise(_region("location"))
    out = compute_once(cands.drop("region"), region=region)
    return screen(out, F.col("region").isNotNull(), "region") if drop_unknown else out


def role_gate(cands: DataFrame, vocab: DataFrame, usa_vocabulary: str | Column = "base") -> DataFrame:
    """Keep rows whose title is a role match and not staff-level.

    USA rows match against ``usa_vocabulary``; India rows always against the
    base vocabulary, and also pass as technical internships. The blocklist
    wins over any match. Matching runs once per distinct title (see
    :mod:`postwatch.operators.matching`) and joins back on the title; Spark
    broadcasts the match table when it is small and otherwise shuffles both
    sides, splitting a hot title across tasks.
    """
    india = F.col("region") == "INDIA"
    usa_vocabulary = F.lit(usa_vocabulary) if isinstance(usa_vocabulary, str) else usa_vocabulary
    df = screen(cands.withColumn("title_norm", _title_norm("title")), ~_staff("title"), "role").withColumn(
        "_want", F.when(india, "base").otherwise(usa_vocabulary))
    matches = title_matches(df.select("title_norm"), vocab).select(
        F.col("vocabulary").alias("_vocab"), F.col("title_norm").alias("_title"), F.lit(True).alias("_matched"))
    joined = df.join(matches, (F.col("_want") == F.col("_vocab")) & (F.col("title_norm") == F.col("_title")), "left")
    keep = F.coalesce("_matched", F.lit(False)) | (india & _internship("title"))
    return screen(joined, keep, "role").drop("_want", "_vocab", "_title", "_matched")


def with_description(cands: DataFrame, html_col: str = "description_html") -> DataFrame:
    """Add the plain-text ``description`` of ``html_col``."""
    return compute_once(cands.drop("description"), description=_text(html_col))


def experience_ok(description: Column, region: Column, title: Column) -> Column:
    """Experience screen: the India rule for India rows, the default rule otherwise."""
    default = passes_default_gate(description)
    d = F.lower(F.coalesce(description, F.lit("")))
    t = F.lower(F.coalesce(title, F.lit("")))
    india = (
        is_tech_internship(title)
        | t.contains("new grad")
        | d.contains("new grad")
        | t.contains("graduate")
        | passes_india_years(description)
    )
    return F.when(region == "INDIA", india).otherwise(default)


def experience_gate(cands: DataFrame) -> DataFrame:
    """Keep rows passing the experience screen for their region."""
    return screen(cands, _experience("description", "region", "title"), "experience")


# The screens' expressions over their fixed input columns, built once per process.
_instant = on_columns(parse_instant)
_region = on_columns(target_region)
_text = on_columns(html_to_text)
_title_norm = on_columns(normalize_title)
_staff = on_columns(is_staff_title)
_internship = on_columns(is_tech_internship)
_experience = on_columns(experience_ok)


def repost_flag(updated_ts: Column, published_ts: Column, hours: int = rules.REPOST_HOURS) -> Column:
    """True when ``updated_ts - published_ts`` exceeds ``hours`` (strictly); unknown is false."""
    return F.coalesce(hours_between(updated_ts, published_ts) > hours, F.lit(False))
