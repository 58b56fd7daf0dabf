"""Operational reports over the whole landed history.

These read every run at once: late landings, board error history, posting
lifetimes across runs and the full-volume description text. Each is a single
aggregation or join keyed by something that cannot be hot (a response, a
board, a posting URL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import html_to_text, py_strip
from ..sources import ingest
from .details import smartrecruiters_details, workday_details


# The same report in SQL over ``responses`` and ``scan_runs`` views (DuckDB dialect).
LATE_LANDINGS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, as_of FROM scan_runs),
starts AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS next_as_of FROM (SELECT DISTINCT as_of FROM runs)),
known AS (SELECT runs.run_id, starts.next_as_of FROM runs JOIN starts USING (as_of)),
landed AS (SELECT DISTINCT response_id, run_id, provider, board, fetched_at FROM responses)
SELECT l.response_id, l.run_id, l.provider, l.board, l.fetched_at,
       k.next_as_of,
       CASE WHEN k.run_id IS NULL THEN 'unknown_run' ELSE 'late' END AS reason
FROM landed AS l LEFT JOIN known AS k ON l.run_id = k.run_id
WHERE k.run_id IS NULL OR l.fetched_at > k.next_as_of
"""


def late_landings(responses: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Responses that landed after the next run started, or whose run is unknown.

    Exact re-deliveries (same ``response_id``) are collapsed first.
    """
    runs = scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    starts = runs.select("as_of").distinct()
    nxt = starts.withColumn("next_as_of", F.lead("as_of").over(Window.orderBy("as_of")))
    run_next = runs.join(nxt, "as_of").select("run_id", "next_as_of", F.lit(True).alias("_known"))
    one = responses.select("response_id", "run_id", "provider", "board", "fetched_at").dropDuplicates(["response_id"])
    joined = one.join(run_next, "run_id", "left")
    late = F.col("_known") & (F.col("fetched_at") > F.col("next_as_of"))
    unknown = F.col("_known").isNull()
    return joined.filter(late | unknown).select(
        "response_id", "run_id", "provider", "board", "fetched_at",
        F.when(~unknown, F.col("next_as_of")).alias("next_as_of"),
        F.when(unknown, F.lit("unknown_run")).otherwise(F.lit("late")).alias("reason"),
    )


def board_error_history(status: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per board over all runs: status counts and the error of its latest failed run."""
    with_time = status.join(scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"]), "run_id", "left")
    failed_key = F.when(F.col("status") == "error", F.struct(F.col("as_of"), F.col("run_id")))
    return with_time.groupBy("provider", "board").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "empty").alias("n_empty"),
        F.max_by(F.col("error"), failed_key).alias("last_error"),
    )


def board_yield(boards: DataFrame, responses: DataFrame, postings: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per registered board, in how many of its runs it yielded a kept posting.

    ``boards`` holds the distinct ``provider, board`` of the registries and
    ``postings`` the ``run_id, provider, board`` of kept postings. Every logged
    run with a list response of the board counts, failed ones included. A board
    without runs has a null share.
    """
    key = ["provider", "board"]
    runs = scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    listed = responses.filter(F.col("kind") == "list").select("run_id", *key).distinct()
    productive = postings.select("run_id", *key, F.lit(True).alias("productive")).distinct()
    per_board = listed.join(runs, "run_id").join(productive, ["run_id", *key], "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("productive").alias("n_productive"),
        F.max(F.when(F.col("productive"), F.col("as_of"))).alias("last_productive_at"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)
    return boards.join(per_board, key, "left").select(
        *key, count("n_runs"), count("n_productive"), (F.col("n_productive") / F.col("n_runs")).alias("yield_share"),
        "last_productive_at")


def repost_rate(postings: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per provider and UTC day of the run: kept postings, how many are flagged as reposts, and their share.

    A posting kept in several runs counts in each.
    """
    runs = scan_runs.select("run_id", F.to_date("as_of").alias("day")).dropDuplicates(["run_id"])
    reposted = F.count_if("is_reposted")
    return postings.join(runs, "run_id").groupBy(F.substring_index("source", ":", 1).alias("provider"), "day").agg(
        F.count(F.lit(1)).alias("n_postings"), reposted.alias("n_reposted"),
        (reposted / F.count(F.lit(1))).alias("repost_share"))


def list_candidates(responses: DataFrame, feed_entries: DataFrame) -> DataFrame:
    """Candidate rows of every list ingest, with their provider (no screening)."""
    from ..sources import registry

    feeds = registry.resolve_feeds(registry.feed_registry_expand(feed_entries))
    cols = ["run_id", "board", "response_id", "pos", "title", "url", "description_html"]
    parts = [
        ingest.ingest_greenhouse(responses).select(F.lit("greenhouse").alias("provider"), *cols),
        ingest.ingest_lever(responses).select(F.lit("lever").alias("provider"), *cols),
        ingest.ingest_ashby(responses).select(F.lit("ashby").alias("provider"), *cols),
        ingest.ingest_smartrecruiters(responses).select(F.lit("smartrecruiters").alias("provider"), *cols),
        ingest.ingest_workday(responses, feeds).select(F.lit("workday").alias("provider"), *cols),
        ingest.ingest_workday_tenant(responses).select(F.lit("workday").alias("provider"), *cols),
        ingest.ingest_amazon(responses).select(F.lit("amazon").alias("provider"), *cols),
        ingest.ingest_google(responses).select(F.lit("google").alias("provider"), *cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def posting_lifetimes(candidates: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per (provider, url): first and last run listing it, how many runs, how many titles.

    Repeated landings in one run count once (``count(distinct run_id)``).
    """
    runs = scan_runs.select("run_id", "as_of").dropDuplicates(["run_id"])
    rows = candidates.filter(F.coalesce(F.col("url"), F.lit("")) != "").join(runs, "run_id", "inner")
    return rows.groupBy("provider", "url").agg(
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.countDistinct("run_id").alias("n_runs"),
        F.countDistinct(py_strip(F.col("title"))).alias("n_titles"),
    )


def html_description_text(responses: DataFrame, feed_entries: DataFrame) -> DataFrame:
    """Every landed posting description as plain text: ``run_id, response_id, pos, text``.

    List descriptions keep their list position; detail pages (SmartRecruiters
    and Workday) are one description each, at position 0.
    """
    lists = list_candidates(responses, feed_entries).filter(
        ~F.col("provider").isin("smartrecruiters", "workday")
    ).select("run_id", "response_id", "pos", "description_html")
    pages = smartrecruiters_details(responses).filter("detail_ok").drop("board", "detail_ok").unionByName(workday_details(responses))
    allrows = lists.unionByName(pages.select(
        "run_id", "response_id", F.lit(0).alias("pos"), F.col("detail_html").alias("description_html")))
    return allrows.select("run_id", "response_id", F.col("pos").cast("int").alias("pos"),
                          html_to_text(F.col("description_html")).alias("text"))
