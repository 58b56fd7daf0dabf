"""Registry refresh and request planning.

A registry refresh probes each company at every provider and files it under
the first provider that serves it. Here the probes are a landed table
(``probes(company, provider, site, status, body)``) and the decision is a
grouped ``min_by`` on a priority, so the work is one shuffle by company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import py_strip
from ..sources import registry
from ..sources.landing import json_array_of


def companies(registry_lines: DataFrame) -> DataFrame:
    """Trimmed, non-blank, distinct lines of the company list (case kept)."""
    lines = registry_lines.filter(F.col("path") == registry.COMPANIES_FILE)
    return lines.select(py_strip(F.col("line")).alias("company")).filter(F.col("company") != "").distinct()


def probe_success(provider: Column, status: Column, body: Column) -> Column:
    """Whether one probe found a live board.

    Every probe needs HTTP 200. Greenhouse needs a parseable body; Lever a
    non-empty JSON array (an error object fails); Ashby a non-empty ``jobs``
    array; SmartRecruiters ``totalFound > 0``; Workday a parseable body.
    """
    doc = F.try_parse_json(body)
    kind = F.schema_of_variant(doc)
    lever_ok = kind.startswith("ARRAY") & (F.size(F.try_variant_get(doc, "$", "array<variant>")) > 0)
    ashby_ok = F.size(json_array_of(doc, "$.jobs")) > 0
    sr_ok = F.try_variant_get(doc, "$.totalFound", "double") > 0
    ok = (
        F.when(provider == "greenhouse", doc.isNotNull())
        .when(provider == "lever", lever_ok)
        .when(provider == "ashby", ashby_ok)
        .when(provider == "smartrecruiters", sr_ok)
        .when(provider == "workday", doc.isNotNull())
    )
    return F.coalesce((status == 200) & ok, F.lit(False))


def _priority(provider: Column, site: Column) -> Column:
    """Provider priority, then Workday site order (unknown sites after known ones)."""
    providers = F.array(*[F.lit(p) for p in ["greenhouse", "lever", "ashby", "smartrecruiters", "workday"]])
    sites = F.array(*[F.lit(s) for s in rules.WORKDAY_PROBE_SITES])
    site_rank = F.when(F.array_position(sites, site) > 0, F.array_position(sites, site)).otherwise(F.lit(1000))
    return F.struct(F.array_position(providers, provider).alias("p"), site_rank.alias("s"),
                    F.coalesce(site, F.lit("")).alias("name"))


def provider_attribution(probes: DataFrame) -> DataFrame:
    """Each company's highest-priority successful probe: ``company, provider, entry``.

    ``entry`` is the company, or ``company/site`` for Workday. Companies
    without a success are absent.
    """
    known = probes.filter(F.col("provider").isin("greenhouse", "lever", "ashby", "smartrecruiters", "workday"))
    ok = known.filter(probe_success(F.col("provider"), F.col("status"), F.col("body"))).select(
        py_strip(F.col("company")).alias("company"), "provider", "site"
    )
    best = ok.groupBy("company").agg(
        F.min_by(F.struct("provider", "site"), _priority(F.col("provider"), F.col("site"))).alias("b")
    )
    entry = F.when(F.col("b.provider") == "workday", F.concat(F.col("company"), F.lit("/"), F.col("b.site"))).otherwise(
        F.col("company")
    )
    return best.select("company", F.col("b.provider").alias("provider"), entry.alias("entry"))


def unresolved_companies(registry_lines: DataFrame, probes: DataFrame) -> DataFrame:
    """Listed companies no provider serves, including those never probed."""
    return companies(registry_lines).join(provider_attribution(probes), "company", "left_anti")


def registry_refresh(registry_lines: DataFrame, probes: DataFrame) -> DataFrame:
    """``(provider, entry)`` per attributed listed company, plus ``(null, company)`` per unresolved one.

    Entries are distinct and sorted per provider.
    """
    listed = companies(registry_lines)
    attributed = listed.join(provider_attribution(probes), "company", "inner").select("provider", "entry")
    unresolved = listed.join(provider_attribution(probes), "company", "left_anti").select(
        F.lit(None).cast("string").alias("provider"), F.col("company").alias("entry")
    )
    return attributed.unionByName(unresolved).distinct().orderBy(F.col("provider").asc_nulls_last(), "entry")


# The same counts in SQL over a ``registry_lines`` view (DuckDB dialect).
REGISTRY_COUNTS_SQL = """
SELECT regexp_replace(path, '_boards\\.txt$', '') AS provider, count(*) AS n_boards
FROM (SELECT DISTINCT path, trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS board
      FROM registry_lines) AS t
WHERE board <> '' AND ends_with(path, '_boards.txt')
GROUP BY 1
"""


def registry_counts(registry_lines: DataFrame) -> DataFrame:
    """Distinct boards per provider registry file (``companies.txt`` excluded)."""
    tokens = registry.board_registry_scan(registry_lines).filter(F.col("path").endswith(registry.BOARDS_SUFFIX))
    return tokens.groupBy(registry.registry_provider(F.col("path")).alias("provider")).agg(
        F.count(F.lit(1)).alias("n_boards")
    )


def _term_requests(vocab: DataFrame, provider: str, pages: int, page_size: int | None, params) -> DataFrame:
    terms = vocab.filter(F.col("vocabulary") == "extended").select(F.col("term").alias("query"),
                                                                   F.col("position").alias("query_rank"))
    paged = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))
    offset = F.col("page") * F.lit(page_size) if page_size else F.lit(0)
    return paged.select(
        F.lit(provider).alias("provider"),
        F.lit(provider).alias("board"),
        "query",
        "query_rank",
        F.col("page").cast("int").alias("page"),
        offset.cast("int").alias("offset"),
        F.lit(page_size).cast("int").alias("limit"),
        params.alias("params"),
    )


def request_plan(registry_lines: DataFrame, feed_entries: DataFrame, vocab: DataFrame) -> DataFrame:
    """The list requests one run must make: ``provider, board, query, query_rank, page, offset, limit, params``.

    Token providers: one request per registry board (Greenhouse entries
    canonicalised), page 0; SmartRecruiters with limit 50. Workday feeds:
    pages 0-19 of 20, carrying search text and facets as JSON. Amazon: each
    vocabulary term, pages 0-4 of 10 in the software-development category.
    Google and Meta: one request per term. Page lists are generated by
    ``sequence`` + ``explode``, not by joining against a page table.
    """
    tokens = registry.board_registry_scan(registry_lines).withColumn(
        "provider", registry.registry_provider(F.col("path"))
    )
    green = registry.canonicalize_boards(tokens.filter(F.col("provider") == "greenhouse")).filter(
        F.col("token").isNotNull()
    ).select(F.lit("greenhouse").alias("provider"), F.col("token").alias("board")).distinct()
    others = tokens.filter(F.col("provider").isin("lever", "ashby", "smartrecruiters")).select("provider", "board")
    boards = green.unionByName(others).select(
        "provider",
        "board",
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("int").alias("query_rank"),
        F.lit(0).alias("page"),
        F.lit(0).alias("offset"),
        F.when(F.col("provider") == "smartrecruiters", F.lit(rules.SMARTRECRUITERS_LIMIT)).cast("int").alias("limit"),
        F.lit(None).cast("string").alias("params"),
    )
    feeds = registry.resolve_feeds(registry.feed_registry_expand(feed_entries)).filter(
        F.col("reject_reason").isNull()
    )
    feed_pages = feeds.select("*", F.explode(F.sequence(F.lit(0), F.lit(rules.MAX_FEED_PAGES - 1))).alias("page"))
    feed_requests = feed_pages.select(
        F.lit("workday").alias("provider"),
        F.col("url").alias("board"),
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("int").alias("query_rank"),
        F.col("page").cast("int").alias("page"),
        (F.col("page") * rules.FEED_PAGE_SIZE).cast("int").alias("offset"),
        F.lit(rules.FEED_PAGE_SIZE).alias("limit"),
        F.to_json(F.struct(F.col("search_text").alias("searchText"),
                           F.col("facets").alias("appliedFacets"))).alias("params"),
    )
    amazon = _term_requests(vocab, "amazon", rules.AMAZON_MAX_PAGES, rules.AMAZON_PAGE_SIZE,
                            F.to_json(F.struct(F.col("query").alias("base_query"),
                                               F.array(F.lit(rules.AMAZON_CATEGORY)).alias("category"),
                                               F.lit("recent").alias("sort"))))
    google = _term_requests(vocab, "google", 1, None, F.to_json(F.struct(F.col("query").alias("q"))))
    meta = _term_requests(vocab, "meta", 1, None, F.to_json(F.struct(F.col("query").alias("q"))))
    return boards.unionByName(feed_requests).unionByName(amazon).unionByName(google).unionByName(meta)


def registry_counts_from_entries(entries: DataFrame) -> DataFrame:
    """Entries per provider of a refreshed registry (unresolved companies excluded)."""
    return entries.filter(F.col("provider").isNotNull()).groupBy("provider").agg(
        F.countDistinct("entry").alias("n_boards")
    )


def amazon_search_requests(vocabulary: DataFrame, categories: tuple[str, ...] = ("software-development",), countries: tuple[str, ...] = (),
                           pages: int = rules.AMAZON_MAX_PAGES, limit: int = 10) -> DataFrame:
    """One search request per role term and page.

    Each carries all ``categories`` and ``countries`` (none means every country), so a wider choice needs no more requests.
    """
    names = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    paged = vocabulary.select(F.col("term").alias("query"), F.col("position").alias("query_rank"),
                              F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page"))
    return paged.select("*", (F.col("page") * limit).alias("offset"), F.lit(limit).alias("limit"), F.lit("recent").alias("sort"),
                        names(categories).alias("categories"), names(countries).alias("countries"))
