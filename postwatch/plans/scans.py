"""Provider scans: landed responses to screened, de-duplicated postings.

All providers go through one plan, and a scan of one provider is that plan with fewer
inputs. It covers all runs at once; each has its own ``as_of`` and look-back ``hours``:

1. Bodies are parsed where they lie. Recency and region are tested there, so of the
   bodies only fresh postings in a wanted region travel.
2. Rows of the chosen landings are written down (:func:`candidates`), and so are those whose
   title fits a role (:func:`matched`). Later steps read these small tables.
3. Detail pages are joined, descriptions become plain text, and the experience screen,
   the posting record and de-duplication follow (:func:`scan`).

Instead of dropping rows, a scan can label them with the first screen they fail.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import iso_utc
from ..functions.times import hours_between, minus_hours, month_day_year, parse_instant, relative_age_hours
from ..operators import details, paging
from ..operators.records import POSTING_COLUMNS, REQUIRED_FIELDS, compute_once, conform_postings, dedupe_by_url, keep_first, url_dedup_key
from ..operators.screening import (
    cutoff, experience_gate, region_classify, repost_flag, role_gate, screen, with_description, with_times,
)
from ..sources import ingest, registry
from ..sources.landing import landed, landings
from ..tables import stage

# Arrival order inside one provider's output.
ORDER = ["board", "query_rank", "page", "pos", "response_id"]
BOARDS = ["greenhouse", "lever", "ashby", "smartrecruiters"]
#: Career sites known by tenant only; they are scanned by themselves, without a feed registry.
TENANTS = "workday_tenant"
#: An unreadable time keeps a row of the first, and drops all rows of the response for the second.
UNREADABLE_KEPT, UNREADABLE_FATAL = ["greenhouse", "smartrecruiters"], ["lever", "ashby", "google"]
SEARCH = ["amazon", "google", "meta"]


@dataclass(frozen=True)
class Source:
    """What scans read. ``chosen`` limits them to some of the landings, ``boards`` to some boards of token providers."""

    responses: DataFrame
    windows: DataFrame
    vocab: DataFrame
    feed_entries: DataFrame | None = None
    offices: DataFrame | None = None
    boards: DataFrame | None = None
    chosen: DataFrame | None = None
    usa_vocabulary: str = "base"
    #: Label rows in ``screen`` instead of dropping them.
    labelled: bool = False
    #: Rows that :func:`fitting` wrote for wider windows and at least these landings. They are read instead of the bodies.
    parsed: DataFrame | None = None
    #: Postings with one of these ``url`` are of no interest, and not looked at any further than their listing.
    known: DataFrame | None = None


def _rows(source: Source, provider: str) -> DataFrame:
    """Parsed rows of one provider; ``updated_raw`` is the time that tells how fresh they are."""
    r = source.responses
    if provider == "workday":
        return ingest.workday_rows(r, registry.resolve_feeds(registry.feed_registry_expand(source.feed_entries)))
    if provider == "meta":
        hits = details.with_office_match(ingest.meta_search_rows(r), source.offices).withColumn("board", F.lit("meta"))
        return hits.withColumn("detail_url", F.concat(F.lit(rules.META_JOBS_BASE + "/"), F.col("id"), F.lit("/"))).withColumn("url", F.col("detail_url"))
    rows = {"greenhouse": ingest.greenhouse_rows, "lever": ingest.lever_rows, "ashby": ingest.ashby_rows, "amazon": ingest.amazon_rows,
            "smartrecruiters": ingest.smartrecruiters_rows, "google": ingest.google_rows, TENANTS: ingest.workday_tenant_rows}[provider](r)
    updated, published = F.col("updated_raw"), F.col("published_raw")
    if provider == "greenhouse":
        return rows.withColumn("updated_raw", F.coalesce(F.when(updated != "", updated), published))
    if provider == "google":
        return rows.select("*", F.coalesce(F.when(updated != "0", updated), F.when(published != "0", published)).alias("_active"),
                           F.when(updated.isNotNull(), published).alias("_published")).drop("updated_raw", "published_raw").withColumnsRenamed(
            {"_active": "updated_raw", "_published": "published_raw"})
    return rows


ROW = {"run_id": "long", "board": "string", "query_rank": "int", "page": "int", "pos": "int", "response_id": "long", "title": "string",
       "company": "string", "location": "string", "url": "string", "tags": "array<string>", "description_html": "string", "updated_raw": "string",
       "published_raw": "string", "detail_url": "string", "tenant": "string", "site": "string", "id": "string", "at_office": "boolean"}


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _fresh() -> Column:
    """Whether a row is within its run's look-back, by its provider's rules. Meta's times are on its detail pages."""
    provider, hours = F.col("provider"), F.col("hours")
    today = F.coalesce(F.lower("updated_raw").contains("today"), F.lit(False))
    dated = F.when(F.col("updated_status") == "ok", F.col("updated_ts") >= cutoff(F.col("as_of"), hours)).otherwise(
        (F.col("updated_status") == "invalid") & provider.isin(UNREADABLE_KEPT))
    return (F.when(provider.isin("workday", TENANTS), (hours > 24) | today).when(provider == "meta", True)
            .when(provider == "amazon", F.col("age_hours").isNull() | (F.col("age_hours") <= hours)).otherwise(dated))


def _landings(source: Source, providers: list[str]) -> DataFrame:
    """The list landings that a scan reads: wanted boards, and career-site pages that a pager would have read."""
    chosen = landings(source.responses, kind="list", chosen=source.chosen)
    if source.boards is not None:
        token = chosen.filter(F.col("provider").isin(BOARDS)).join(source.boards, ["provider", "board"], "left_semi")
        chosen = token.unionByName(chosen.filter(~F.col("provider").isin(BOARDS)))
    chosen = chosen.select("run_id", "response_id", "provider")
    if "workday" in providers:
        pages = kept_workday_pages(source.responses, source.chosen).select("run_id", "response_id", F.lit("workday").alias("provider"))
        chosen = chosen.filter("provider <> 'workday'").unionByName(pages)
    return chosen


def candidates(source: Source, providers: list[str], unread: bool = False) -> DataFrame:
    """Fresh postings in a wanted region, written down; with ``unread``, also from pages that a pager would not have read."""
    parts = []
    for provider in providers:
        rows = _rows(source, provider)
        parts.append(rows.select(F.lit(provider).alias("provider"), *(
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ROW.items())))
    rows = _union(parts).join(source.windows.select("run_id", "as_of", "hours"), "run_id")
    age = F.when(F.col("provider") == "amazon", relative_age_hours(F.col("updated_raw"), F.col("published_raw"), F.col("as_of")))
    rows = compute_once(with_times(rows), age_hours=age)
    if source.labelled:
        rows = rows.withColumn("screen", F.lit(None).cast("string"))
    fresh = _fresh()
    fatal = F.col("provider").isin(UNREADABLE_FATAL) & (F.col("updated_status") == "invalid")
    if set(providers) & set(UNREADABLE_FATAL):
        if not source.labelled:
            rows = rows.filter(fresh | fatal)  # stale rows need not travel
        unreadable = F.max(fatal.cast("int")).over(Window.partitionBy("run_id", "response_id"))
        rows, fresh = rows.withColumn("_unreadable", unreadable), fresh & (F.col("_unreadable") == 0)
    rows = region_classify(screen(rows, fresh, "recency"), usa=F.col("provider") == "meta")
    if source.labelled:
        rows = rows.withColumn("description_html", F.when(F.col("screen").isNull(), F.col("description_html")))
    elif "meta" in providers:
        rows = rows.filter("provider <> 'meta' or at_office")
    return stage(landed(rows, _landings(source, [] if unread else providers), ["pos"]), "candidates")


def _roles(source: Source, cands: DataFrame) -> DataFrame:
    wanted = F.when(F.col("provider").isin(SEARCH), "extended").otherwise(source.usa_vocabulary)
    return stage(role_gate(cands, source.vocab, wanted), "matched")


def fitting(source: Source, providers: list[str]) -> DataFrame:
    """Candidates whose title fits a role, before any rule on pages, for scans of the same bodies with several windows or landings."""
    return _roles(source, candidates(source, providers, unread=True))


def _narrowed(source: Source, providers: list[str]) -> DataFrame:
    """The rows of ``source.parsed`` that are within the windows and landings of ``source``."""
    rows = source.parsed.drop("hours").join(source.windows.select("run_id", "hours"), "run_id").filter(_fresh())
    return stage(landed(rows, _landings(source, providers), ["pos"]), "narrowed")


def _fresh_pages(source: Source, rows: DataFrame) -> DataFrame:
    """Amazon pages per term up to the first one without a matching row."""
    key = ["run_id", "query_rank", "page"]
    pages = landings(source.responses, "amazon", "list", source.chosen).select(*key).distinct()
    fresh = (rows.filter("screen is null") if source.labelled else rows).filter("provider = 'amazon'").select(*key).distinct()
    return paging.page_prefix_fresh(pages.join(fresh.withColumn("fresh", F.lit(True)), key, "left").fillna(False, ["fresh"]))


def matched(source: Source, providers: list[str]) -> DataFrame:
    """Candidates whose title fits a role, on the pages that are read and, for search hits, once per id."""
    rows = _roles(source, candidates(source, providers)) if source.parsed is None else _narrowed(source, providers)
    if "amazon" in providers:
        pages = _fresh_pages(source, rows).withColumns({"provider": F.lit("amazon"), "_read": F.lit(True)})
        rows = rows.join(pages, ["provider", "run_id", "query_rank", "page"], "left").filter("provider <> 'amazon' or _read").drop("_read")
    if "meta" in providers:
        rows = screen(rows, (F.col("provider") != "meta") | F.col("at_office"), "region")
        rows = _first_hits(rows, source.labelled)
    return rows if source.known is None else rows.join(source.known, "url", "left_anti")


def label_repeats(rows: DataFrame, keys: list[Column | str], order: list[str]) -> DataFrame:
    """Label all rows without a label but the first per ``keys``."""
    w = Window.partitionBy(*keys, F.col("screen").isNull()).orderBy(*order)
    return screen(rows.withColumn("_nth", F.row_number().over(w)), F.col("_nth") == 1, "duplicate").drop("_nth")


def _first_hits(rows: DataFrame, labelled: bool) -> DataFrame:
    """Search hits without an id are dropped, others kept once; rows of other providers stay."""
    hit = F.when(F.col("provider") == "meta", F.col("id")).otherwise(F.concat_ws(":", "response_id", "pos"))
    rows = screen(rows, (F.col("provider") != "meta") | (F.coalesce("id", F.lit("")) != ""), "duplicate")
    keys, order = ["run_id", "provider", hit], ["query_rank", "pos", "response_id"]
    return label_repeats(rows, keys, order) if labelled else keep_first(rows, keys, order)


def meta_hits(source: Source) -> DataFrame:
    """Search hits passing the title and office tests, first hit per id."""
    return matched(source, ["meta"])


def amazon_fresh_pages(source: Source) -> DataFrame:
    """Pages per search term kept by the freshness stop rule."""
    return _fresh_pages(source, _roles(source, candidates(source, ["amazon"])))


def kept_workday_pages(responses: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Feed list pages a sequential pager would have read (see :mod:`paging`)."""
    return paging.page_prefix_complete(paging.workday_pages(responses, chosen))


def recency_filter_label(cands: DataFrame, hours: Column) -> DataFrame:
    """Workday posted labels: windows up to 24 h keep labels containing ``today``; wider keep all."""
    today = F.coalesce(F.lower(F.col("updated_raw")).contains("today"), F.lit(False))
    return cands.filter((hours > 24) | today)


def detail_pages(source: Source, providers: list[str]) -> DataFrame:
    """Readable detail pages: ``provider, run_id, detail_url, detail_html`` and what Meta's pages say about the posting."""
    r, chosen, parts = source.responses, source.chosen, []
    if "smartrecruiters" in providers:
        parts.append(details.smartrecruiters_details(r, chosen).filter("detail_ok").withColumn("provider", F.lit("smartrecruiters")))
    for name in {"workday", TENANTS} & set(providers):
        parts.append(details.workday_details(r, chosen).withColumn("provider", F.lit(name)))
    if "meta" in providers:
        docs = keep_first(ingest.ingest_jsonld(r, chosen).filter("ok"), ["run_id", "id"], ["id"])
        html = F.concat(F.coalesce("description", F.lit("")), F.lit(" "), F.coalesce("qualifications", F.lit("")))
        parts.append(docs.select("run_id", F.concat(F.lit(rules.META_JOBS_BASE + "/"), F.col("id"), F.lit("/")).alias("detail_url"), html.alias("detail_html"),
                                 F.lit("meta").alias("provider"), F.struct("title", "company", "location", "employment_type", "date_posted", "valid_through").alias("page")))
    page = "struct<title: string, company: string, location: string, employment_type: string, date_posted: string, valid_through: string>"
    return _union(p.select("provider", "run_id", "detail_url", "detail_html", F.col("board" if "board" in p.columns else "provider").alias("of"),
                           (F.col("page") if "page" in p.columns else F.lit(None)).cast(page).alias("of_page")) for p in parts)


def detail_worklist(source: Source, providers: list[str]) -> DataFrame:
    """Detail URLs still needed by candidates that passed the cheap screens."""
    needed = matched(source, providers).filter("detail_url is not null").select("run_id", "provider", "board", "detail_url")
    have = detail_pages(source, providers).select("provider", "run_id", "detail_url")
    return needed.join(have, ["provider", "run_id", "detail_url"], "left_anti").dropDuplicates(["run_id", "detail_url"]).select(*needed.columns)


def _with_details(source: Source, rows: DataFrame, providers: list[str]) -> DataFrame:
    """Descriptions from detail pages. A posting needs its page, except on SmartRecruiters, where it is empty without."""
    of = F.when(F.col("provider") == "smartrecruiters", F.col("board")).otherwise(F.col("provider"))
    rows = rows.withColumn("of", of).join(detail_pages(source, providers), ["provider", "run_id", "detail_url", "of"], "left")
    has_pages = F.col("provider").isin("smartrecruiters", "workday", TENANTS, "meta")
    rows = screen(rows, ~has_pages | (F.col("provider") == "smartrecruiters") | F.col("detail_html").isNotNull(), "detail")
    return rows.withColumn("description_html", F.when(has_pages, F.coalesce("detail_html", F.lit(""))).otherwise(F.col("description_html")))


def iso_keep_offset(raw: Column, ts: Column) -> Column:
    """ISO text keeping its own offset (``Z`` written ``+00:00``); other forms re-rendered in UTC."""
    canonical = raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{6})?([+-][0-9]{2}:[0-9]{2}|Z)$")
    return F.when(canonical, F.regexp_replace(raw, "Z$", "+00:00")).otherwise(iso_utc(ts))


def _from_pages(rows: DataFrame) -> DataFrame:
    """Meta's postings as their own pages describe them, and only recent ones."""
    meta, page = F.col("provider") == "meta", lambda name: F.col(f"of_page.{name}")
    filled = lambda c: F.when(c != "", c)
    rows = compute_once(rows, _posted=F.when(meta, parse_instant(page("date_posted"))["ts"]), _valid=F.when(meta, parse_instant(page("valid_through"))["ts"]))
    rows = screen(rows, ~meta | F.coalesce(F.col("_posted") >= minus_hours(F.col("as_of"), F.col("hours")), F.lit(False)), "recency")
    own = {"title": F.coalesce(filled(page("title")), F.col("title"), F.lit("")), "company": F.coalesce(filled(page("company")), F.lit("Meta")),
           "location": page("location"), "tags": F.array(F.coalesce(filled(page("employment_type")), F.lit("Engineering"))),
           "updated_raw": iso_keep_offset(page("date_posted"), F.col("_posted"))}
    return rows.withColumns({c: F.when(meta, value).otherwise(F.col(c)) for c, value in own.items()})


def _record(rows: DataFrame, providers: list[str]) -> DataFrame:
    """Where a posting comes from and its times, as each provider gives them."""
    provider, updated, published = F.col("provider"), F.col("updated_ts"), F.col("published_ts")
    estimate, raw = minus_hours(F.col("as_of"), F.col("age_hours")), F.coalesce("published_raw", F.lit(""))
    source = (F.when(provider.isin(BOARDS), F.concat("provider", F.lit(":"), "board")).when(provider == "workday", F.concat(F.lit("workday:"), "tenant", F.lit("/"), "site"))
              .when(provider == TENANTS, F.concat(F.lit("workday:"), "tenant")).otherwise(provider))
    posted_at = (F.when(provider.isin("lever", "google"), iso_utc(updated)).when(provider == "amazon", F.coalesce(iso_utc(estimate), raw))
                 .otherwise(F.col("updated_raw")))
    original = (F.when(provider == "lever", iso_utc(published)).when(provider == "google", F.coalesce(iso_utc(published), F.lit("")))
                .when(provider == "amazon", raw).when(provider == "meta", F.col("updated_raw")).when(provider.isin(BOARDS), F.col("published_raw")))
    reposted = (F.when(provider.isin(BOARDS), repost_flag(updated, published)).when(provider == "google", repost_flag(updated, published, rules.SEARCH_REPOST_HOURS))
                .when(provider == "amazon", repost_flag(estimate, month_day_year(F.col("published_raw")), rules.SEARCH_REPOST_HOURS)))
    if "meta" in providers:
        long_lived = F.floor(hours_between(F.col("_valid"), F.col("_posted")) / 24) > 90
        reposted = reposted.when(provider == "meta", long_lived & (F.col("_valid") < minus_hours(F.col("as_of"), F.lit(-24.0 * 60))))
    return rows.withColumns({"source": source, "posted_at": posted_at, "original_published_at": original, "is_reposted": F.coalesce(reposted, F.lit(False))})


def scan(source: Source, providers: list[str], per_feed: bool = False) -> DataFrame:
    """Postings of ``providers`` over all runs, with ``provider``, its ``provider_rank`` and the columns of arrival order.

    A posting that repeats is kept once per board, or per provider where requests overlap: career-site feeds (unless
    ``per_feed``) and searches.
    """
    rows = matched(source, providers)
    if {"smartrecruiters", "workday", TENANTS, "meta"} & set(providers):
        rows = _with_details(source, rows, providers)
    if "meta" in providers:
        rows = _from_pages(rows)
    rows = _record(experience_gate(with_description(rows)), providers)
    rank = F.array_position(F.array(*map(F.lit, rules.PROVIDER_ORDER)), F.col("provider")).cast("int")
    scope = F.when(F.col("provider").isin(*BOARDS, TENANTS, *(["workday"] if per_feed else [])), F.col("board"))
    rows = rows.withColumns({"provider_rank": rank, "_scope": scope})
    if source.labelled:
        rows = screen(rows, reduce(lambda x, y: x & y, (F.col(c).isNotNull() for c in REQUIRED_FIELDS)), "rejected")
        key = url_dedup_key(F.col("url"), F.col("company"), F.col("title"), F.col("location"))
        return label_repeats(rows, ["run_id", "provider", "_scope", key], ORDER)
    keep = ["provider", "provider_rank", "query_rank", "page", "pos", "response_id"]
    postings, _ = conform_postings(rows, keep=[*keep, "_scope"])
    return dedupe_by_url(postings, ["provider", "_scope"], ORDER).select(*POSTING_COLUMNS, *keep)
