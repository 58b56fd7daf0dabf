"""Runnable jobs: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as ``{name}.parquet``
(``responses``, ``scan_runs``, ``registry_lines``, ``feed_entries``,
``probes``, ``role_terms``, ``offices``, ``pages``). Every job reads the whole
tables - all runs, all boards - and returns a lazy DataFrame, except where
the job's purpose is to write something (snapshots, exports, registries,
streams); those write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Per-run jobs process every run in the table at once, each with its own
``as_of`` and look-back window, so their outputs carry ``run_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.classify import is_staff_title, is_tech_internship, target_region
from .functions.experience import year_mentions
from .functions.text import html_to_text, normalize_title
from .functions.times import minus_hours, parse_instant, relative_age_hours
from .operators import details, digest, matching, paging, quarantine, registry as registry_ops, reports
from .operators.records import POSTING_COLUMNS, compute_once, conformed, dedupe_by_identity, dedupe_by_url, keep_first
from .operators.screening import (
    experience_ok,
    recency_filter,
    region_classify,
    repost_flag,
    role_gate,
    run_windows,
    with_times,
)
from .plans import backlog, flagship, openings, scans
from .sinks import writers
from .sources import ingest, registry
from .streaming import incremental
from .tables import Tables, job_dir, output_dir, prepare_session, stage

SCAN_COLUMNS = POSTING_COLUMNS
CANDIDATE_KEY = ["run_id", "board", "response_id", "pos"]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, data_dir)


def _vocab(t: Tables) -> DataFrame:
    return matching.vocabularies(t.role_terms)


def _source(t: Tables, hours: float | None = None, **limits) -> scans.Source:
    """Input of the provider scans: a fixed look-back, or that of each run."""
    windows = flagship.scan_windows(t.scan_runs) if hours is None else _windows(t, hours)
    return scans.Source(t.responses, windows, _vocab(t), t.feed_entries, t.offices, **limits)


def _windows(t: Tables, hours: float) -> DataFrame:
    return run_windows(t.scan_runs, hours=hours)


def _set_aside(t: Tables, provider: str, base: str | None = None) -> None:
    """Write one provider's failed or malformed responses, with their reasons."""
    quarantine.response_quarantine(t.responses.filter(F.col("provider") == provider)).write.parquet(
        os.path.join(base or output_dir(t.spark, f"{provider}_scan"), "quarantine"))


# ---------------------------------------------------------------- provider scans


def greenhouse_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Greenhouse boards to early-career USA/India postings; writes the JSON snapshot, CSV export and quarantine."""
    t = _tables(spark, data_dir)
    out = scans.scan(_source(t, hours), ["greenhouse"]).select(*SCAN_COLUMNS)
    base = output_dir(spark, "greenhouse_scan")
    _set_aside(t, "greenhouse", base)
    writers.write_json_snapshot(out, os.path.join(base, "postings.json"))
    snapshot = writers.read_json_snapshot(spark, os.path.join(base, "postings.json"))
    writers.write_csv_export(snapshot, os.path.join(base, "postings.csv"))
    return snapshot


def lever_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Lever boards to early-career postings (epoch times rendered as ISO UTC); writes the quarantine."""
    t = _tables(spark, data_dir)
    _set_aside(t, "lever")
    return scans.scan(_source(t, hours), ["lever"]).select(*SCAN_COLUMNS)


def ashby_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Ashby boards to early-career postings; writes the quarantine."""
    t = _tables(spark, data_dir)
    _set_aside(t, "ashby")
    return scans.scan(_source(t, hours), ["ashby"]).select(*SCAN_COLUMNS)


def smartrecruiters_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """SmartRecruiters boards plus detail pages to early-career postings; writes the detail URLs still needed."""
    t = _tables(spark, data_dir)
    needed = scans.detail_worklist(_source(t, hours), ["smartrecruiters"])
    needed.write.parquet(os.path.join(output_dir(spark, "smartrecruiters_scan"), "worklist"))
    return scans.scan(_source(t, hours), ["smartrecruiters"]).select(*SCAN_COLUMNS)


def workday_feed_scan(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Career-site feeds plus list and detail pages to postings de-duplicated across feeds."""
    t = _tables(spark, data_dir)
    out = scans.scan(_source(t, hours), ["workday"]).select(*SCAN_COLUMNS)
    base = output_dir(spark, "workday_feed_scan")
    rejected = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries)).filter(
        F.col("reject_reason").isNotNull()
    )
    rejected.select("name", "url", "reject_reason").write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    writers.write_json_snapshot(out, os.path.join(base, "postings.json"))
    snapshot = writers.read_json_snapshot(spark, os.path.join(base, "postings.json"))
    writers.write_csv_export(snapshot, os.path.join(base, "postings.csv"), with_region=True)
    return snapshot


def workday_tenant_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Workday pages keyed by tenant or tenant/site to postings."""
    t = _tables(spark, data_dir)
    return scans.scan(_source(t, hours), ["workday_tenant"]).select(*SCAN_COLUMNS)


def amazon_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Amazon search pages to fresh postings with 48-hour repost flags."""
    t = _tables(spark, data_dir)
    return scans.scan(_source(t, hours), ["amazon"]).select(*SCAN_COLUMNS)


def google_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Google results pages to fresh US postings with 48-hour repost flags."""
    t = _tables(spark, data_dir)
    return scans.scan(_source(t, hours), ["google"]).select(*SCAN_COLUMNS)


def meta_scan(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Meta search hits and JSON-LD detail pages to fresh postings at US offices."""
    t = _tables(spark, data_dir)
    return scans.scan(_source(t, hours), ["meta"]).select(*SCAN_COLUMNS)


# ---------------------------------------------------------------- flagship and reports


def _union(t: Tables) -> DataFrame:
    return flagship.scan_union(t.responses, t.scan_runs, _vocab(t), t.feed_entries, t.offices, t.registry_lines)


def _fresh(t: Tables, union: DataFrame | None = None) -> DataFrame:
    return flagship.unique_postings(union if union is not None else _union(t))


def fresh_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job over every run: unique postings routed to USA and India.

    The provider scans run once: their union is written to the shared folder
    and every output (JSON snapshot, one output per channel, board status,
    run summary, digest outbox) is derived from the stored copy. The
    processed runs are recorded last.
    """
    t = _tables(spark, data_dir)
    base = output_dir(spark, "fresh_postings")
    windows = flagship.scan_windows(t.scan_runs)
    union_path = os.path.join(base, "union")
    flagship.scan_union(t.responses, t.scan_runs, _vocab(t), t.feed_entries, t.offices, t.registry_lines,
                        windows).write.mode("overwrite").parquet(union_path)
    union = spark.read.parquet(union_path)
    full_path = os.path.join(base, "ordered")
    flagship.unique_postings(union).write.mode("overwrite").parquet(full_path)
    stored = spark.read.parquet(full_path)
    writers.write_json_snapshot(stored, os.path.join(base, "postings.json"))
    writers.write_channels(stored, os.path.join(base, "channels"))
    status = flagship.board_run_status(t.responses, flagship.token_postings(union))
    status.write.mode("overwrite").parquet(os.path.join(base, "board_run_status"))
    summary = flagship.run_summary(t.responses, stored, spark.read.parquet(os.path.join(base, "board_run_status")))
    summary.write.mode("overwrite").parquet(os.path.join(base, "run_summary"))
    outbox = digest.digest_outbox(digest.digest_batches(stored), windows)
    outbox.write.mode("overwrite").parquet(os.path.join(base, "outbox"))
    windows.select("run_id").distinct().write.mode("overwrite").parquet(os.path.join(base, "processed_runs"))
    return writers.read_json_snapshot(spark, os.path.join(base, "postings.json"))


def union_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight provider scans' postings per run, with provider order kept."""
    t = _tables(spark, data_dir)
    return _union(t).select(*POSTING_COLUMNS, F.col("provider_rank").cast("int"))


def dedupe_by_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First posting per run and identity over the union of provider scans."""
    t = _tables(spark, data_dir)
    return _fresh(t).select(*POSTING_COLUMNS)


def region_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's unique postings split into USA and INDIA channels, one output per channel."""
    t = _tables(spark, data_dir)
    base = output_dir(spark, "region_route")
    writers.write_channels(_fresh(t), base)
    return writers.read_channels(spark, base)


def scan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-back window of every run: hours since the previous run, clamped to 0.25-24, else 1."""
    t = _tables(spark, data_dir)
    return flagship.scan_windows(t.scan_runs)


def _token_union(t: Tables) -> DataFrame:
    """The four token-provider scans over registry boards."""
    return scans.scan(_source(t, boards=flagship.registry_boards(t.registry_lines)), scans.BOARDS)


def _status(t: Tables, union: DataFrame | None = None) -> DataFrame:
    """Board status from the scan union; only the four token-provider scans are built when no union is given."""
    if union is None:
        union = _token_union(t)
    return flagship.board_run_status(t.responses, flagship.token_postings(union))


def board_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and board: failed, returned jobs (with the count) or empty."""
    return _status(_tables(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: unique, USA and India posting counts and failed boards."""
    t = _tables(spark, data_dir)
    union = _union(t)
    return flagship.run_summary(t.responses, _fresh(t, union), _status(t, union))


def board_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board over all runs: failed, ok and empty scans and the latest error."""
    t = _tables(spark, data_dir)
    return reports.board_error_history(_status(t), t.scan_runs)


def board_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered board, the share of its runs that yielded a kept posting, to retire boards that never produce."""
    t = _tables(spark, data_dir)
    # A board is not blamed for a posting that another feed also lists.
    source = _source(t, boards=flagship.registry_boards(t.registry_lines))
    postings = scans.scan(source, [*scans.BOARDS, "workday"], per_feed=True).select("run_id", "provider", "board")
    resolved = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries)).filter("reject_reason is null")
    boards = flagship.registry_boards(t.registry_lines).unionByName(
        resolved.select(F.lit("workday").alias("provider"), F.col("url").alias("board")).distinct())
    return reports.board_yield(boards, t.responses, postings, t.scan_runs)


def repost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and day, the share of kept postings that are flagged as reposts."""
    t = _tables(spark, data_dir)
    return reports.repost_rate(_fresh(t), t.scan_runs)


def _all_inputs(t: Tables) -> tuple[DataFrame, ...]:
    return t.responses, t.scan_runs, _vocab(t), t.feed_entries, t.offices, t.registry_lines


def open_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching posting that is still open, however old: the backlog a new subscriber starts from."""
    return backlog.open_matches(*_all_inputs(_tables(spark, data_dir)))


def missed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching postings that outages, cut-off runs or late landings kept out of every digest."""
    return backlog.missed_postings(*_all_inputs(_tables(spark, data_dir)))


def screen_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and provider, how many candidates each screen removed, to see which rule drives empty digests."""
    t = _tables(spark, data_dir)
    return flagship.screen_dropoff(flagship.scan_union(*_all_inputs(t), labelled=True), t.responses, t.scan_runs)


def relisted_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs taken down and posted again under a new link."""
    t = _tables(spark, data_dir)
    return backlog.relisted_postings(backlog.board_rows(t.responses, t.feed_entries), t.scan_runs)


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long matching openings stay up per provider and region, so that applicants know how soon to apply."""
    t = _tables(spark, data_dir)
    return openings.time_to_close(backlog.board_rows(t.responses, t.feed_entries), t.responses, t.scan_runs, _vocab(t))


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board listings that passed as good yet lacked open postings, so that digests missed jobs unnoticed."""
    t = _tables(spark, data_dir)
    return openings.incomplete_listings(backlog.board_rows(t.responses, t.feed_entries), t.responses, t.scan_runs)


def role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which roles are hiring in each region, and what share of their openings early-career applicants can take."""
    t = _tables(spark, data_dir)
    return openings.role_demand(t.responses, t.scan_runs, _vocab(t), t.feed_entries, t.offices)


def digest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's postings numbered per channel in arrival order, in batches of ten."""
    t = _tables(spark, data_dir)
    batched = digest.digest_batches(_fresh(t))
    return batched.select(*POSTING_COLUMNS, "row_number", "batch_no", "total")


def digest_outbox(spark: SparkSession, data_dir: str, notify_on_empty: bool = False) -> DataFrame:
    """Alert message rows: batches of ten cards per channel, a header on the first."""
    t = _tables(spark, data_dir)
    return digest.digest_outbox(digest.digest_batches(_fresh(t)), flagship.scan_windows(t.scan_runs),
                                notify_on_empty)


def freshness_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age labels of each run's postings at the run's start."""
    t = _tables(spark, data_dir)
    runs = t.scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    rows = _fresh(t).join(runs, "run_id")
    return rows.select("run_id", "url", "posted_at",
                       digest.freshness_label(F.col("posted_at"), F.col("as_of")).alias("label"))


def preview_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten Greenhouse postings of each run in arrival order (a top-k by position)."""
    t = _tables(spark, data_dir)
    out = scans.scan(_source(t, 1.0), ["greenhouse"])
    first = keep_first_n(out, ["run_id"], ["board", "pos", "response_id"], 10)
    return first.select(*POSTING_COLUMNS)


def keep_first_n(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """First ``n`` rows per key in order (Spark limits each group map-side first)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the JSON snapshot of every run's unique postings and reads it back."""
    t = _tables(spark, data_dir)
    path = output_dir(spark, "sink_json")
    writers.write_json_snapshot(_fresh(t), path)
    return writers.read_json_snapshot(spark, path)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the CSV export of every run's unique postings and reads it back."""
    t = _tables(spark, data_dir)
    path = output_dir(spark, "sink_csv")
    writers.write_csv_export(_fresh(t), path)
    return writers.read_csv_export(spark, path)


# ---------------------------------------------------------------- registries


def board_registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry lines to trimmed, distinct board tokens per file, sorted."""
    return registry.board_registry_scan(_tables(spark, data_dir).registry_lines)


def canonicalize_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenhouse registry entries to canonical board tokens, with rejects."""
    t = _tables(spark, data_dir)
    lines = registry.board_registry_scan(t.registry_lines).filter(F.col("path") == "greenhouse_boards.txt")
    return registry.canonicalize_boards(lines)


def feed_registry_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company feed entries to one row per enabled career-site URL."""
    return registry.feed_registry_expand(_tables(spark, data_dir).feed_entries)


def resolve_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career-site URLs to the feed dimension, with rejects."""
    return registry.resolve_feeds(registry.feed_registry_expand(_tables(spark, data_dir).feed_entries))


def registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct boards per provider registry file."""
    return registry_ops.registry_counts(_tables(spark, data_dir).registry_lines)


def provider_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's highest-priority successful probe."""
    return registry_ops.provider_attribution(_tables(spark, data_dir).probes)


def unresolved_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed companies with no successful probe."""
    t = _tables(spark, data_dir)
    return registry_ops.unresolved_companies(t.registry_lines, t.probes)


def registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewritten per-provider registries plus unresolved companies; writes one file per provider."""
    t = _tables(spark, data_dir)
    refreshed = registry_ops.registry_refresh(t.registry_lines, t.probes)
    base = output_dir(spark, "registry_refresh")
    writers.write_board_registries(refreshed, os.path.join(base, "registries"))
    registry_ops.registry_counts_from_entries(refreshed).write.mode("overwrite").parquet(os.path.join(base, "counts"))
    refreshed.filter(F.col("provider").isNull()).write.mode("overwrite").parquet(os.path.join(base, "unresolved"))
    return refreshed


def sink_board_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one sorted, distinct registry file per provider and reads them back."""
    t = _tables(spark, data_dir)
    path = output_dir(spark, "sink_board_registry")
    writers.write_board_registries(registry_ops.registry_refresh(t.registry_lines, t.probes), path)
    return writers.read_board_registries(spark, path)


def amazon_search_requests(spark: SparkSession, data_dir: str, categories: tuple[str, ...] = ("software-development", "data-science"),
                           countries: tuple[str, ...] = ("USA",)) -> DataFrame:
    """The Amazon search requests of one run for a choice of job categories and countries."""
    return registry_ops.amazon_search_requests(matching.role_vocabulary(_tables(spark, data_dir).role_terms), categories, countries)


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list requests one run must make."""
    t = _tables(spark, data_dir)
    return registry_ops.request_plan(t.registry_lines, t.feed_entries, _vocab(t))


# ---------------------------------------------------------------- ingest and screens


def ingest_greenhouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_greenhouse(_tables(spark, data_dir).responses)


def ingest_lever(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_lever(_tables(spark, data_dir).responses)


def ingest_ashby(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_ashby(_tables(spark, data_dir).responses)


def ingest_smartrecruiters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_smartrecruiters(_tables(spark, data_dir).responses)


def ingest_workday(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    feeds = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries))
    return ingest.ingest_workday(t.responses, feeds).drop("tenant", "site")


def ingest_workday_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_workday_tenant(_tables(spark, data_dir).responses).drop("tenant", "site")


def ingest_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_amazon(_tables(spark, data_dir).responses)


def ingest_google(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_google(_tables(spark, data_dir).responses)


def ingest_meta_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_meta_search(_tables(spark, data_dir).responses)


def ingest_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_jsonld(_tables(spark, data_dir).responses).drop("request_url")


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine.response_quarantine(_tables(spark, data_dir).responses)


def conform_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenhouse candidates conformed to the posting record (regions, flags and text computed); writes the rejects too."""
    t = _tables(spark, data_dir)
    c = ingest.ingest_greenhouse(t.responses)
    c = c.select(
        "*",
        target_region(F.col("location")).alias("region"),
        html_to_text(F.col("description_html")).alias("description"),
        F.concat(F.lit("greenhouse:"), F.col("board")).alias("source"),
        F.coalesce(F.when(F.col("updated_raw") != "", F.col("updated_raw")), F.col("published_raw")).alias(
            "posted_at"),
        F.col("published_raw").alias("original_published_at"),
    )
    c = with_times(c).withColumn("is_reposted", repost_flag(F.col("updated_ts"), F.col("published_ts")))
    postings, _ = writers.write_conformed(conformed(c), output_dir(spark, "conform_postings"))
    return postings


def region_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ingest.ingest_greenhouse(_tables(spark, data_dir).responses)
    return c.select(*CANDIDATE_KEY, "location", target_region(F.col("location")).alias("region"))


def seniority_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ingest.ingest_greenhouse(_tables(spark, data_dir).responses)
    return c.filter(~is_staff_title(F.col("title"))).select(*CANDIDATE_KEY, "title")


def internship_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ingest.ingest_greenhouse(_tables(spark, data_dir).responses)
    return c.select(*CANDIDATE_KEY, "title", is_tech_internship(F.col("title")).alias("is_internship"))


def _all_titles(t: Tables) -> DataFrame:
    feeds = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries))
    r = t.responses
    parts = [
        ingest.ingest_greenhouse(r), ingest.ingest_lever(r), ingest.ingest_ashby(r),
        ingest.ingest_smartrecruiters(r), ingest.ingest_workday(r, feeds), ingest.ingest_workday_tenant(r),
        ingest.ingest_amazon(r), ingest.ingest_google(r),
    ]
    out = parts[0].select("title")
    for p in parts[1:]:
        out = out.unionByName(p.select("title"))
    meta = ingest.ingest_meta_search(r).select("title")
    return out.unionByName(meta)


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised titles of every list response, with counts."""
    return matching.title_dictionary(_all_titles(_tables(spark, data_dir)))


def fuzzy_role_match(spark: SparkSession, data_dir: str, vocabulary: str = "base") -> DataFrame:
    """Distinct titles matching a role term at similarity 0.70 or more, with the best term."""
    t = _tables(spark, data_dir)
    titles = _all_titles(t).select(normalize_title(F.col("title")).alias("title_norm"))
    return matching.fuzzy_role_match(titles, _vocab(t), vocabulary)


def title_match_audit(spark: SparkSession, data_dir: str, vocabulary: str = "base") -> DataFrame:
    """Distinct titles that narrowly missed the role threshold, with their nearest term, to tune the vocabulary."""
    t = _tables(spark, data_dir)
    return matching.near_misses(stage(matching.title_dictionary(_all_titles(t)), "titles"), t.role_terms, vocabulary)


def role_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.role_vocabulary(_tables(spark, data_dir).role_terms)


def role_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    c = region_classify(ingest.ingest_greenhouse(t.responses))
    return role_gate(c, _vocab(t), "base").select(*CANDIDATE_KEY, "title", "region")


def _greenhouse_text(t: Tables) -> DataFrame:
    c = ingest.ingest_greenhouse(t.responses)
    return compute_once(c, description=html_to_text(F.col("description_html")))


def experience_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-requirement facts of every Greenhouse description, per rule and pattern."""
    c = _greenhouse_text(_tables(spark, data_dir))
    facts = c.select(
        *CANDIDATE_KEY,
        F.concat(
            F.transform(year_mentions(F.col("description"), "default"), lambda m: F.struct(F.lit("default").alias("rule"), m.alias("m"))),
            F.transform(year_mentions(F.col("description"), "india"), lambda m: F.struct(F.lit("india").alias("rule"), m.alias("m"))),
        ).alias("facts"),
    )
    ex = facts.select(*CANDIDATE_KEY, F.explode("facts").alias("f"))
    return ex.select(*CANDIDATE_KEY, F.col("f.rule").alias("rule"), F.col("f.m.pattern").alias("pattern"),
                     F.col("f.m.min_years").alias("min_years"), F.col("f.m.max_years").alias("max_years"))


def experience_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = region_classify(_greenhouse_text(_tables(spark, data_dir)), drop_unknown=False)
    usa = c.filter(F.col("region") == "USA")
    return usa.filter(experience_ok(F.col("description"), F.col("region"), F.col("title"))).select(
        *CANDIDATE_KEY, "title")


def experience_gate_india(spark: SparkSession, data_dir: str) -> DataFrame:
    c = region_classify(_greenhouse_text(_tables(spark, data_dir)), drop_unknown=False)
    india = c.filter(F.col("region") == "INDIA")
    return india.filter(experience_ok(F.col("description"), F.col("region"), F.col("title"))).select(
        *CANDIDATE_KEY, "title")


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's HTML as plain text."""
    pages = _tables(spark, data_dir).pages
    return pages.select("page_id", html_to_text(F.col("html")).alias("text"))


def html_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.html_description_text(t.responses, t.feed_entries)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw active and publish times of every ingest's candidates as UTC instants with status."""
    t = _tables(spark, data_dir)
    feeds = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries))
    r = t.responses
    cols = [*CANDIDATE_KEY, "updated_raw", "published_raw"]
    parts = [
        ingest.ingest_greenhouse(r), ingest.ingest_lever(r), ingest.ingest_ashby(r),
        ingest.ingest_smartrecruiters(r), ingest.ingest_workday(r, feeds), ingest.ingest_workday_tenant(r),
        ingest.ingest_amazon(r), ingest.ingest_google(r),
    ]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return with_times(out).select(*CANDIDATE_KEY, "updated_ts", "updated_status", "published_ts", "published_status")


def resolve_relative_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amazon candidates' estimated age in hours and posted instant at their run's start."""
    t = _tables(spark, data_dir)
    runs = t.scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    c = ingest.ingest_amazon(t.responses).join(runs, "run_id")
    age = relative_age_hours(F.col("updated_raw"), F.col("published_raw"), F.col("as_of"))
    return c.select(*CANDIDATE_KEY, "query_rank", "page", age.try_cast("int").alias("age_hours"),
                    minus_hours(F.col("as_of"), age).alias("posted_ts"))


def recency_filter_job(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Candidates of every provider active within the window before their run's start."""
    t = _tables(spark, data_dir)
    w = _windows(t, hours)
    r = t.responses
    parts = []
    for provider, df, active in [
        ("greenhouse", ingest.ingest_greenhouse(r), F.coalesce(F.when(F.col("updated_raw") != "", F.col("updated_raw")), F.col("published_raw"))),
        ("lever", ingest.ingest_lever(r), None),
        ("ashby", ingest.ingest_ashby(r), None),
        ("smartrecruiters", ingest.ingest_smartrecruiters(r), None),
        ("google", ingest.ingest_google(r), F.coalesce(F.col("updated_raw"), F.col("published_raw"))),
        ("amazon", ingest.ingest_amazon(r), None),
    ]:
        kept = recency_filter(df.join(w, "run_id"), provider, active)
        parts.append(kept.select(*CANDIDATE_KEY, F.lit(provider).alias("provider")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recency_filter_label(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Workday feed candidates by posted label: up to 24 h only 'today'; wider windows keep all."""
    t = _tables(spark, data_dir)
    feeds = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries))
    c = ingest.ingest_workday(t.responses, feeds)
    kept = scans.recency_filter_label(c, F.lit(float(hours)))
    return kept.select(*CANDIDATE_KEY, "page", F.col("updated_raw").alias("posted_on"))


def repost_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repost flags of every provider's candidates (5 h, 48 h for search providers, never for Workday)."""
    t = _tables(spark, data_dir)
    r = t.responses
    parts = []
    for provider, df in [("greenhouse", ingest.ingest_greenhouse(r)), ("lever", ingest.ingest_lever(r)),
                         ("ashby", ingest.ingest_ashby(r)), ("smartrecruiters", ingest.ingest_smartrecruiters(r))]:
        d = with_times(df)
        parts.append(d.select(*CANDIDATE_KEY, F.lit(provider).alias("provider"),
                              repost_flag(F.col("updated_ts"), F.col("published_ts")).alias("is_reposted")))
    g = ingest.ingest_google(r)
    from .functions.times import epoch_instant, month_day_year

    parts.append(g.select(*CANDIDATE_KEY, F.lit("google").alias("provider"), repost_flag(
        epoch_instant(F.coalesce(F.col("updated_raw"), F.col("published_raw"))), epoch_instant(F.col("published_raw")), 48
    ).alias("is_reposted")))
    runs = t.scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    a = ingest.ingest_amazon(r).join(runs, "run_id")
    age = relative_age_hours(F.col("updated_raw"), F.col("published_raw"), F.col("as_of"))
    parts.append(a.select(*CANDIDATE_KEY, F.lit("amazon").alias("provider"), repost_flag(
        minus_hours(F.col("as_of"), age), month_day_year(F.col("published_raw")), 48).alias("is_reposted")))
    feeds = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries))
    for d in (ingest.ingest_workday(r, feeds), ingest.ingest_workday_tenant(r)):
        parts.append(d.select(*CANDIDATE_KEY, F.lit("workday").alias("provider"), F.lit(False).alias("is_reposted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repost_flag_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta detail pages flagged when expiry lies over 90 days after posting and before as_of + 60 days."""
    t = _tables(spark, data_dir)
    runs = t.scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    d = ingest.ingest_jsonld(t.responses).join(runs, "run_id")
    from .functions.times import hours_between

    p = parse_instant(F.col("date_posted"))["ts"]
    v = parse_instant(F.col("valid_through"))["ts"]
    gap = F.floor(hours_between(v, p) / 24)
    flag = F.coalesce((gap > 90) & (v < minus_hours(F.col("as_of"), F.lit(-24.0 * 60))), F.lit(False))
    return d.select("run_id", "id", flag.alias("is_reposted"))


# ---------------------------------------------------------------- joins, dedup, paging


def office_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    hits = details.office_semi_join(ingest.ingest_meta_search(t.responses), t.offices)
    return hits.select("run_id", "response_id", "query_rank", "pos", "id")


def detail_join_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    c = ingest.ingest_smartrecruiters(t.responses).drop("description_html")
    j = details.detail_join_optional(c, details.smartrecruiters_details(t.responses))
    return j.select(*CANDIDATE_KEY, "detail_url", "description_html")


def detail_join_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workday and Meta candidates that have a successful detail page."""
    t = _tables(spark, data_dir)
    r = t.responses
    feeds = registry.resolve_feeds(registry.feed_registry_expand(t.feed_entries))
    wd = ingest.ingest_workday(r, feeds).select("run_id", "detail_url").unionByName(
        ingest.ingest_workday_tenant(r).select("run_id", "detail_url"))
    wd = wd.distinct().join(details.workday_details(r), ["run_id", "detail_url"]).select(
        "run_id", F.lit("workday").alias("provider"), "detail_url", F.col("detail_html").alias("description_html"))
    hits = ingest.ingest_meta_search(r).filter(F.coalesce(F.col("id"), F.lit("")) != "").select("run_id", "id").distinct()
    docs = ingest.ingest_jsonld(r).filter("ok")
    meta = hits.join(docs, ["run_id", "id"]).select(
        "run_id", F.lit("meta").alias("provider"), F.col("request_url").alias("detail_url"),
        F.concat(F.coalesce(F.col("description"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("qualifications"), F.lit(""))).alias("description_html"))
    return wd.unionByName(meta).dropDuplicates(["run_id", "detail_url"])


def detail_worklist(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Detail URLs still needed by candidates that passed the cheap screens."""
    return scans.detail_worklist(_source(_tables(spark, data_dir), hours), ["smartrecruiters", "workday", "meta"])


def dedupe_by_url_job(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Greenhouse screened postings, first per URL key within each board, with the key."""
    t = _tables(spark, data_dir)
    out = scans.scan(_source(t, hours), ["greenhouse"])
    return dedupe_by_url(out, ["board"], scans.ORDER).select(*POSTING_COLUMNS, "dedup_key")


def dedupe_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return scans.meta_hits(_source(t, 1.0)).select("run_id", "id", "title", "query_rank")


def page_prefix_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.kept_workday_pages(_tables(spark, data_dir).responses)


def page_prefix_fresh(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    t = _tables(spark, data_dir)
    return scans.amazon_fresh_pages(_source(t, hours))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.late_landings(t.responses, t.scan_runs)


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.posting_lifetimes(reports.list_candidates(t.responses, t.feed_entries), t.scan_runs)


# ---------------------------------------------------------------- streaming


def _stream_process(t: Tables, staging: str):
    """Per micro-batch: scan the ready runs once into ``staging``, then derive the outputs from it."""

    def process(ready: DataFrame) -> dict[str, DataFrame]:
        responses = t.responses.join(ready, "run_id", "left_semi")
        windows = flagship.scan_windows(t.scan_runs)
        union = flagship.scan_union(responses, t.scan_runs, _vocab(t), t.feed_entries, t.offices,
                                    t.registry_lines, windows)
        stored = incremental.stage_runs(union, staging, ready)
        postings = flagship.unique_postings(stored).select(*POSTING_COLUMNS)
        status = flagship.board_run_status(responses, flagship.token_postings(stored))
        summary = flagship.run_summary(responses, postings, status)
        return {"postings": postings, "board_status": status, "summary": summary}

    return process


def incremental_scan(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams the run log and writes each ready run's postings, status and summary once.

    ``state_dir`` holds the output tables and the stream checkpoint; each
    start processes the runs that became ready since the last one. By default
    it is one folder per data folder under the session's shared folder.
    """
    t = _tables(spark, data_dir)
    base = state_dir or job_dir(spark, "incremental_scan", data_dir)
    out, announced = os.path.join(base, "tables"), os.path.join(base, "ready_runs")
    incremental.announce_ready(t.scan_runs, announced)
    incremental.run_incremental(spark, announced, out,
                                _stream_process(t, os.path.join(base, "staging")), os.path.join(base, "checkpoint"))
    return incremental.read_postings(spark, out)


def cross_run_new_postings(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams ready runs and emits each posting URL only the first time a run lists it."""
    t = _tables(spark, data_dir)
    base = state_dir or job_dir(spark, "cross_run_new_postings", data_dir)
    tables, announced = os.path.join(base, "tables"), os.path.join(base, "ready_runs")
    incremental.announce_ready(t.scan_runs, announced)
    incremental.run_incremental(spark, announced, tables,
                                _stream_process(t, os.path.join(base, "staging")), os.path.join(base, "checkpoint"))
    new_dir = os.path.join(base, "new_urls")
    incremental.run_new_urls(spark, announced, tables, new_dir,
                             os.path.join(base, "checkpoint_new"))
    return incremental.read_new_urls(spark, new_dir)
