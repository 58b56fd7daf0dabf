"""Detail pages: joining candidates to them, and listing the ones still needed.

List responses name postings; some providers keep the description on a
separate detail page. Detail responses are reduced to one landing per
``(run_id, request_url)`` before any join, so repeated landings never
multiply postings. Joins are equi-joins on ``(run_id, detail_url)``; Spark
picks broadcast or sort-merge at run time from the actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.ingest import jsonld_document
from ..sources.landing import field, landed, landings, provider_responses


def smartrecruiters_details(responses: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """``(run_id, board, response_id, detail_url, detail_html, detail_ok)`` per SmartRecruiters detail landing."""
    found = provider_responses(responses, "smartrecruiters", "detail")
    doc = F.try_parse_json("body")
    ok = (F.col("status") == 200) & doc.isNotNull() & F.schema_of_variant(doc).startswith("OBJECT")
    d = F.col("d")
    html = F.concat(
        F.coalesce(field(d, "$.jobAd.sections.jobDescription.text"), F.lit("")),
        F.lit(" "),
        F.coalesce(field(d, "$.jobAd.sections.qualifications.text"), F.lit("")),
    )
    rows = found.withColumn("d", doc).select(
        "run_id",
        "board",
        "response_id",
        F.col("request_url").alias("detail_url"),
        F.when(ok, html).alias("detail_html"),
        F.coalesce(ok, F.lit(False)).alias("detail_ok"),
    )
    return landed(rows, landings(responses, "smartrecruiters", "detail", chosen), [])


def detail_join_optional(cands: DataFrame, details: DataFrame) -> DataFrame:
    """Left join on the detail URL; a missing, failed or unparseable detail gives ``''``.

    Every candidate appears exactly once (details are one row per URL).
    """
    d = details.filter("detail_ok").select("run_id", "board", "detail_url", "detail_html")
    joined = cands.join(d, ["run_id", "board", "detail_url"], "left")
    return joined.withColumn("description_html", F.coalesce(F.col("detail_html"), F.lit(""))).drop("detail_html")


def workday_details(responses: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """``(run_id, response_id, detail_url, detail_html)`` for successful Workday detail pages.

    A parseable page without ``jobDescription`` gives ``''``.
    """
    found = provider_responses(responses, "workday", "detail").filter(F.col("status") == 200)
    doc = F.try_parse_json("body")
    ok = doc.isNotNull() & F.schema_of_variant(doc).startswith("OBJECT")
    rows = found.withColumn("d", doc).filter(ok).select(
        "run_id",
        "response_id",
        F.col("request_url").alias("detail_url"),
        F.coalesce(field(F.col("d"), "$.jobDescription"), F.lit("")).alias("detail_html"),
    )
    return landed(rows, landings(responses, "workday", "detail", chosen), [])


def meta_details(responses: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """``(run_id, detail_url)`` of Meta detail pages with a parseable JSON-LD script."""
    found = provider_responses(responses, "meta", "detail").filter(F.col("status") == 200)
    doc = jsonld_document(F.col("body"))
    rows = found.filter(doc.isNotNull() & F.schema_of_variant(doc).startswith("OBJECT")).select(
        "run_id", "response_id", F.col("request_url").alias("detail_url")
    )
    return landed(rows, landings(responses, "meta", "detail", chosen), []).drop("response_id")


def detail_join_required(cands: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join on ``(run_id, detail_url)``: a failed or missing detail drops the row."""
    return cands.join(details.drop("response_id"), ["run_id", "detail_url"], "inner")


def with_office_match(hits: DataFrame, offices: DataFrame) -> DataFrame:
    """Add ``at_office``: whether some location contains, or is contained in, some office (case ignored).

    An empty-string location is contained in every office; an empty list
    matches nothing. The offices of one company are a short list: it is one row, joined on a constant
    key, and the test a higher-order ``exists`` over the hit's locations.
    """
    office_list = offices.agg(F.collect_list(F.lower("office")).alias("_offices")).withColumn("_k", F.lit(1))
    test = F.exists(
        F.coalesce(F.col("locations"), F.array().cast("array<string>")),
        lambda loc: F.exists(F.col("_offices"), lambda o: F.lower(loc).contains(o) | o.contains(F.lower(loc))),
    )
    return hits.withColumn("_k", F.lit(1)).join(office_list, "_k").withColumn("at_office", test).drop("_k", "_offices")


def office_semi_join(hits: DataFrame, offices: DataFrame) -> DataFrame:
    """Keep hits at some office."""
    return with_office_match(hits, offices).filter("at_office").drop("at_office")
