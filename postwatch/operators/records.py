"""The posting record: conforming candidate rows and de-duplicating postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import py_strip

# The eleven posting fields, in record order.
RECORD_FIELDS = [
    "title", "company", "location", "url", "description", "source", "posted_at", "tags",
    "is_reposted", "original_published_at", "region",
]
POSTING_COLUMNS = ["run_id", "board", *RECORD_FIELDS]
REQUIRED_FIELDS = ["title", "company", "description", "source"]


def conformed(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows on the posting record with its defaults, and ``missing_field`` for those that lack a required one.

    ``location`` and ``region`` default to
    ``Unknown``, ``tags`` to ``[]``, ``is_reposted`` to false; ``url``,
    ``posted_at`` and ``original_published_at`` stay nullable strings. Title, company, description and source
    are required; the first that is null is named. ``keep`` lists extra
    columns (such as ordering keys) carried after the record.
    """
    extra = keep or []
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    return df.select(
        "run_id",
        "board",
        F.col("title").cast("string").alias("title"),
        F.col("company").cast("string").alias("company"),
        F.coalesce(F.col("location").cast("string"), F.lit("Unknown")).alias("location"),
        F.col("url").cast("string").alias("url"),
        F.col("description").cast("string").alias("description"),
        F.col("source").cast("string").alias("source"),
        F.col("posted_at").cast("string").alias("posted_at"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(F.col("is_reposted").cast("boolean"), F.lit(False)).alias("is_reposted"),
        F.col("original_published_at").cast("string").alias("original_published_at"),
        F.coalesce(F.col("region").cast("string"), F.lit("Unknown")).alias("region"),
        *extra,
        missing.alias("missing_field"),
    )


def conform_postings(df: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The postings of :func:`conformed`, and the rejected rows with their missing field."""
    shaped = conformed(df, keep)
    return shaped.filter("missing_field is null").drop("missing_field"), shaped.filter("missing_field is not null")


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that later steps read their values instead of re-deriving them.

    A filter over a plain ``withColumn`` is pushed below it with the column's
    expression substituted into every reference, so an expensive expression
    (HTML to text, timestamp parsing) tested by several predicates would be
    evaluated once per reference. Columns added through a one-row generator
    are values of the generator's output, which filters cannot be pushed
    through; the generator runs inside whole-stage code generation and
    neither adds nor drops rows.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def url_dedup_key(url: Column, company: Column, title: Column, location: Column) -> Column:
    """The URL when non-empty, else ``company:title:location``."""
    fallback = F.concat_ws(":", F.coalesce(company, F.lit("")), F.coalesce(title, F.lit("")),
                           F.coalesce(location, F.lit("")))
    return F.when(F.coalesce(url, F.lit("")) != "", url).otherwise(fallback)


def keep_first(df: DataFrame, keys: list[Column | str], order: list[Column | str]) -> DataFrame:
    """First row per ``keys`` in ``order``.

    ``row_number() == 1`` lets Spark apply a partial per-group limit before
    the shuffle, so each task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedupe_by_url(postings: DataFrame, scope: list[str], order: list[str]) -> DataFrame:
    """First posting per dedup key within ``scope`` (plus ``run_id``) in arrival ``order``.

    Adds ``dedup_key``. Idempotent: running it twice keeps the same rows.
    """
    keyed = postings.withColumn(
        "dedup_key", url_dedup_key(F.col("url"), F.col("company"), F.col("title"), F.col("location"))
    )
    return keep_first(keyed, ["run_id", *scope, "dedup_key"], order)


def identity_key(df: DataFrame) -> list[Column]:
    """Trimmed title, company, location, url and raw posted_at, null as empty."""
    return [py_strip(F.coalesce(F.col(c), F.lit(""))) for c in ["title", "company", "location", "url", "posted_at"]]


def dedupe_by_identity(postings: DataFrame, order: list[str]) -> DataFrame:
    """First posting per run and identity (case-sensitive) in arrival ``order``."""
    keyed = postings.withColumn("_identity", F.concat_ws("\u0001", *identity_key(postings)))
    return keep_first(keyed, ["run_id", "_identity"], order).drop("_identity")
