"""Landed provider responses: reading, choosing one landing per request, parsing.

The ``responses`` table holds every landed HTTP response. The same request can
land more than once (an exact re-delivery under the same ``response_id`` or a
re-landing under a new id); the first landing - earliest ``fetched_at``, then
lowest ``response_id`` - is the one a run uses. Bodies are parsed where they lie, and
the choice is applied to the parsed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


LANDING_COLUMNS = ["run_id", "provider", "board", "kind", "query", "query_rank", "page", "request_url", "response_id", "status", "fetched_at"]


def landings(responses: DataFrame, provider: str | None = None, kind: str | None = None,
             chosen: DataFrame | None = None) -> DataFrame:
    """The landing that each request of a run is read from: the earliest one, without its body.

    Bodies are nearly all of the data. So this table is made and joined from narrow columns only,
    and :func:`landed` applies it to what is left of the bodies. Filters on provider and kind reach the scan.
    A job that wants only some requests passes those of an earlier call as ``chosen``.
    """
    keys = ["run_id", "provider", "kind", "request_url"]
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").asc_nulls_last(), F.col("response_id").asc_nulls_last())
    if chosen is None:
        chosen = responses.select(*LANDING_COLUMNS).withColumn("_landing", F.row_number().over(w)).filter("_landing = 1").drop("_landing")
    for name, value in (("provider", provider), ("kind", kind)):
        if value is not None:
            chosen = chosen.filter(F.col(name) == value)
    return chosen


def landed(rows: DataFrame, chosen: DataFrame, part: list[str]) -> DataFrame:
    """``rows`` of parsed responses that come from ``chosen`` landings, each once.

    ``part`` names the columns that tell the rows of one response apart. A response that was
    delivered twice has all its rows twice.
    """
    key = ["run_id", "response_id"]
    kept = rows.join(chosen.select(*key), key, "left_semi")
    w = Window.partitionBy(*key, *part).orderBy(*key)
    return kept.withColumn("_copy", F.row_number().over(w)).filter("_copy = 1").drop("_copy")


def provider_responses(responses: DataFrame, provider: str, kind: str | None = "list") -> DataFrame:
    """Responses of one provider (and kind); filters reach the Parquet scan."""
    out = responses.filter(F.col("provider") == provider)
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    return out


def variant_text(v: Column) -> Column:
    """A JSON scalar as text: strings as they are, numbers in plain decimal form."""
    as_str = F.try_variant_get(v, "$", "string")
    as_dec = F.try_variant_get(v, "$", "decimal(38,6)").cast("string")
    number = F.regexp_replace(as_dec, "\\.0*$|(\\.[0-9]*[1-9])0+$", "$1")
    kind = F.schema_of_variant(v)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.coalesce(number, as_str)).otherwise(as_str)


def field(v: Column, path: str) -> Column:
    """String field of a variant object, or null."""
    return F.try_variant_get(v, path, "string")


def non_empty(c: Column) -> Column:
    """Null for null or empty strings, the value otherwise (a Python ``x or`` test)."""
    return F.when(c != "", c)


def json_array_of(v: Column, path: str) -> Column:
    """``array<variant>`` at ``path`` or null when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_json_null_or_absent(v: Column, path: str) -> Column:
    x = F.try_variant_get(v, path, "variant")
    return x.isNull() | F.is_variant_null(x)


def parse_list_body(doc: Column, list_path: str, top: str = "object") -> tuple[Column, Column]:
    """Check a parsed JSON list response (``doc`` from ``try_parse_json``).

    Returns ``(items, ok)``: ``items`` is the ``array<variant>`` at
    ``list_path`` (empty when the field is absent or null) and ``ok`` tells
    whether the body is valid JSON of the expected top-level type whose list,
    if present, is an array.
    """
    kind = F.schema_of_variant(doc)
    top_ok = kind.startswith("OBJECT") if top == "object" else kind.startswith("ARRAY")
    arr = json_array_of(doc, list_path)
    ok = doc.isNotNull() & top_ok & (arr.isNotNull() | is_json_null_or_absent(doc, list_path))
    items = F.when(ok, F.coalesce(arr, F.array().cast("array<variant>")))
    return items, F.coalesce(ok, F.lit(False))
