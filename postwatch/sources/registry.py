"""Board registries and career-site feeds.

Registries are text files of board tokens, one per line, landed as
``registry_lines(path, line_no, line)``. Feeds are company entries with one or
more career-site URLs, landed as ``feed_entries(name, enabled, url, urls)``.
Both grow with the number of companies tracked, so nothing here is collected
or broadcast; all steps are row-wise expressions plus one ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import py_strip

COMPANIES_FILE = "companies.txt"
BOARDS_SUFFIX = "_boards.txt"

_URL_HEAD = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"


# The same result in SQL over a ``registry_lines`` view (DuckDB dialect):
# trimmed, non-blank, distinct tokens per file, sorted.
BOARD_REGISTRY_SQL = """
SELECT DISTINCT path, board
FROM (SELECT path, trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS board
      FROM registry_lines) AS t
WHERE board <> ''
ORDER BY path, board
"""


def board_registry_scan(registry_lines: DataFrame) -> DataFrame:
    """Trimmed, non-blank, distinct ``(path, board)`` tokens, sorted by board within path.

    Case and inner white space are kept; junk lines stay as tokens for
    :func:`canonicalize_boards` to reject.
    """
    tokens = registry_lines.select("path", py_strip(F.col("line")).alias("board")).filter(F.col("board") != "")
    return tokens.distinct().orderBy("path", "board")


def registry_provider(path: Column) -> Column:
    """Provider name of a registry file: the file name without ``_boards.txt``."""
    return F.regexp_replace(path, "_boards\\.txt$", "")


def _url_parts(entry: Column) -> tuple[Column, Column, Column]:
    """``(has_host, host, path segments)`` of a URL-like string."""
    has_host = entry.rlike(_URL_HEAD)
    host = F.regexp_extract(entry, _URL_HEAD + "([^/?#]*)", 1)
    path = F.regexp_extract(entry, _URL_HEAD + "[^/?#]*([^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return has_host & (host != ""), host, segments


def canonicalize_boards(entries: DataFrame, column: str = "board") -> DataFrame:
    """Greenhouse registry entries (tokens or URLs) to ``entry, token, reject_reason``.

    A value without a scheme and host is a token with ``/`` stripped at both
    ends. On the API host the token is the path segment after ``boards``; on
    either public board host it is the first path segment. Any other host, or
    an empty token, is rejected with a reason and a null token. Case is kept.
    """
    entry = py_strip(F.col(column))
    has_host, host, segments = _url_parts(entry)
    bare = F.regexp_replace(entry, "^/+|/+$", "")
    boards_at = F.array_position(segments, "boards")
    api_token = F.when(boards_at > 0, F.get(segments, boards_at.cast("int")))
    public_token = F.get(segments, 0)
    is_api = host.contains(rules.GREENHOUSE_API_HOST)
    is_public = host.isin(rules.GREENHOUSE_PUBLIC_HOSTS)
    token = (
        F.when(~has_host, bare)
        .when(is_api & api_token.isNotNull(), api_token)
        .when(is_public & public_token.isNotNull(), public_token)
    )
    reason = (
        F.when(has_host & ~(is_api & api_token.isNotNull()) & ~(is_public & public_token.isNotNull()),
               F.when(is_api | is_public, F.lit("no board in URL")).otherwise(F.lit("unsupported host")))
        .when(F.coalesce(token, F.lit("")) == "", F.lit("empty token"))
    )
    return entries.select(
        F.col(column).alias("entry"),
        F.when(reason.isNull(), token).alias("token"),
        reason.alias("reject_reason"),
    )


def feed_registry_expand(feed_entries: DataFrame) -> DataFrame:
    """Enabled company entries to one ``(name, pos, url)`` row per career-site URL.

    Entries with ``enabled`` false or a blank name are skipped. A non-empty
    ``urls`` list wins over ``url``; otherwise a non-blank ``url`` gives one
    row. Identical pairs from different entries stay separate rows.
    """
    name = py_strip(F.col("name"))
    enabled = F.coalesce(F.col("enabled"), F.lit(True))
    single = F.when(F.coalesce(py_strip(F.col("url")), F.lit("")) != "", F.array(F.col("url")))
    listed = F.when(F.size(F.coalesce(F.col("urls"), F.array())) > 0, F.col("urls"))
    chosen = F.coalesce(listed, single)
    kept = feed_entries.filter(enabled & (F.coalesce(name, F.lit("")) != "")).select(
        name.alias("name"), chosen.alias("_urls")
    )
    return kept.select("name", F.posexplode("_urls").alias("pos", "url")).select(
        "name", F.col("pos").cast("int").alias("pos"), py_strip(F.col("url")).alias("url")
    )


def _looks_like_locale(segment: Column) -> Column:
    return (F.length(segment) == 5) & (F.substring(segment, 3, 1) == "-")


def _query_pairs(query: Column) -> Column:
    """``array<struct<k, v>>`` of decoded, non-blank query parameters in order."""
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")

    def decode(s: Column) -> Column:
        return F.try_url_decode(F.regexp_replace(s, "\\+", " "))

    kv = F.transform(
        pairs,
        lambda p: F.struct(
            decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(p.contains("="), decode(F.regexp_extract(p, "^[^=]*=(.*)$", 1))).alias("v"),
        ),
    )
    return F.filter(kv, lambda x: x["v"].isNotNull() & (F.trim(x["v"]) != ""))


def resolve_feeds(expanded: DataFrame) -> DataFrame:
    """Career-site URLs to a feed dimension, with rejects.

    Output: ``name, url, tenant, site, api_base, public_base, search_text,
    facets, reject_reason``. On a ``*.myworkdayjobs`` host a path of five or
    more segments starting ``wday/cxs`` names tenant and site; otherwise the
    tenant is the first host label and the site the first path segment after
    an optional locale. On ``*.myworkdaysite`` the path must start
    ``recruiting/{tenant}/{site}``. ``q`` values, then ``searchText`` values,
    form the search text; other non-blank parameters become facets.
    """
    url = py_strip(F.col("url"))
    scheme = F.regexp_extract(url, "^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    has_host, host, segments = _url_parts(url)
    has_scheme = (scheme != "") & url.rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    pairs = _query_pairs(query)
    q_values = F.transform(F.filter(pairs, lambda x: x["k"] == "q"), lambda x: x["v"])
    st_values = F.transform(F.filter(pairs, lambda x: x["k"] == "searchText"), lambda x: x["v"])
    search_text = F.trim(F.array_join(F.concat(q_values, st_values), " "))
    facet_pairs = F.filter(pairs, lambda x: ~x["k"].isin("q", "searchText"))
    facet_keys = F.array_sort(F.array_distinct(F.transform(facet_pairs, lambda x: x["k"])))
    facets = F.map_from_arrays(
        facet_keys,
        F.transform(facet_keys, lambda k: F.transform(F.filter(facet_pairs, lambda x: x["k"] == k), lambda x: x["v"])),
    )

    on_jobs = host.endswith("." + rules.WORKDAY_JOBS_HOST_SUFFIX)
    on_site = host.endswith("." + rules.WORKDAY_SITE_HOST_SUFFIX)
    api_form = (F.size(segments) >= 5) & (F.get(segments, 0) == "wday") & (F.get(segments, 1) == "cxs")
    after_locale = F.when(_looks_like_locale(F.get(segments, 0)), F.slice(segments, 2, 1_000_000)).otherwise(segments)
    jobs_tenant = F.when(api_form, F.get(segments, 2)).otherwise(F.substring_index(host, ".", 1))
    jobs_site = F.when(api_form, F.get(segments, 3)).otherwise(F.get(after_locale, 0))
    site_ok = (F.size(segments) >= 3) & (F.get(segments, 0) == "recruiting")
    tenant = F.when(on_jobs, jobs_tenant).when(on_site & site_ok, F.get(segments, 1))
    site = F.when(on_jobs, jobs_site).when(on_site & site_ok, F.get(segments, 2))
    origin = F.concat(scheme, F.lit("://"), host)
    reason = (
        F.when(~has_scheme | ~has_host, F.lit("no scheme or host"))
        .when(~on_jobs & ~on_site, F.lit("unsupported host"))
        .when(on_site & ~site_ok, F.lit("no tenant and site"))
        .when(site.isNull(), F.lit("no site"))
    )
    ok = reason.isNull()
    public_base = F.when(on_site, F.concat(origin, F.lit("/recruiting/"), tenant, F.lit("/"), site)).otherwise(
        F.concat(origin, F.lit("/"), site)
    )
    return expanded.select(
        "name",
        F.col("url").alias("url"),
        F.when(ok, tenant).alias("tenant"),
        F.when(ok, site).alias("site"),
        F.when(ok, F.concat(origin, F.lit("/wday/cxs/"), tenant, F.lit("/"), site)).alias("api_base"),
        F.when(ok, public_base).alias("public_base"),
        F.when(ok, search_text).alias("search_text"),
        F.when(ok, facets).alias("facets"),
        reason.alias("reject_reason"),
    )
