"""Page stop rules: which landed list pages a sequential pager would have read.

A pager reads pages 0, 1, 2, ... and stops at a rule; pages after the stop
may still have landed (a retry, a wider crawl) and must not count. Both rules
are windows over one request sequence - a (run, feed) or a (run, search
term) - ordered by page. A sequence holds at most a few dozen pages, so no
window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..sources.landing import landed, landings, parse_list_body, provider_responses


def _earlier_all(flag_col: str, keys: list[str]) -> Column:
    """Number of earlier pages in the sequence with ``flag_col`` set."""
    w = Window.partitionBy(*keys).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.col(flag_col).cast("int")).over(w), F.lit(0))


def workday_pages(responses: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Workday feed list pages: ``run_id, board, page, response_id, ok, n_rows, total``."""
    found = provider_responses(responses, "workday", "list").filter(F.col("board").contains("://"))
    parsed = found.withColumn("doc", F.try_parse_json("body"))
    items, ok = parse_list_body(F.col("doc"), "$.jobPostings")
    ok = ok & (F.col("status") == 200)
    pages = parsed.select(
        "run_id",
        "board",
        "page",
        "response_id",
        ok.alias("ok"),
        F.coalesce(F.size(items), F.lit(0)).alias("n_rows"),
        F.try_variant_get(F.col("doc"), "$.total", "bigint").alias("total"),
    )
    return landed(pages, landings(responses, "workday", "list", chosen), [])


def page_prefix_complete(pages: DataFrame, page_size: int = rules.FEED_PAGE_SIZE,
                         max_pages: int = rules.MAX_FEED_PAGES) -> DataFrame:
    """Keep a feed's pages up to the first short or total-reaching page.

    Page ``p`` is kept when ``p < max_pages``, it succeeded and is non-empty,
    and every earlier page succeeded, was full and had not yet reached the
    ``total`` stated on page 0. A failed or empty page stops before itself.
    """
    keys = ["run_id", "board"]
    w_all = Window.partitionBy(*keys)
    total0 = F.max(F.when(F.col("page") == 0, F.col("total"))).over(w_all)
    usable = F.col("ok") & (F.col("n_rows") > 0)
    under_total = F.coalesce((F.col("page") + 1) * page_size < F.col("_total0"), F.lit(True))
    cont = usable & (F.col("n_rows") >= page_size) & under_total
    staged = pages.withColumn("_total0", total0).withColumn("_usable", usable)
    staged = staged.withColumn("_cont", cont)
    staged = staged.withColumn("_earlier", _earlier_all("_cont", keys))
    kept = staged.filter(
        (F.col("page") < max_pages) & F.col("_usable") & (F.col("_earlier") == F.col("page"))
    )
    return kept.select("run_id", "board", "page", "response_id")


def page_prefix_fresh(page_flags: DataFrame, max_pages: int = rules.AMAZON_MAX_PAGES) -> DataFrame:
    """Keep a term's pages up to and including the first not-fresh or failed page.

    ``page_flags`` has ``run_id, query_rank, page, fresh`` (``fresh`` false for
    failed or empty pages). Later pages are excluded; at most ``max_pages``.
    """
    keys = ["run_id", "query_rank"]
    staged = page_flags.withColumn("_earlier", _earlier_all("fresh", keys))
    kept = staged.filter((F.col("page") < max_pages) & (F.col("_earlier") == F.col("page")))
    return kept.select("run_id", "query_rank", "page")
