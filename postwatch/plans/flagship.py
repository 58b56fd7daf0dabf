"""The hourly job: all providers of a run to unique postings, with run reports.

``fresh_postings`` takes the postings of all provider scans (each with the run's own
look-back window from :func:`scan_windows`) and keeps the first posting per
identity. ``board_run_status`` and ``run_summary`` report the same runs.
Everything runs over every run in the input at once; filter ``responses`` to
the runs wanted before calling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import hours_between
from ..operators.quarantine import with_failure
from ..operators.records import POSTING_COLUMNS, dedupe_by_identity, identity_key
from ..sources import registry
from . import scans

TOKEN_PROVIDERS = scans.BOARDS
ORDER = ["provider_rank", "board", "query_rank", "page", "pos", "response_id"]


# The same windows in SQL over a ``scan_runs`` view (DuckDB dialect).
SCAN_WINDOWS_SQL = """
WITH starts AS (SELECT DISTINCT as_of FROM scan_runs),
prev AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of FROM starts)
SELECT r.run_id, r.as_of, p.previous_as_of,
       CASE WHEN p.previous_as_of IS NULL THEN 1.0
            ELSE least(greatest((epoch_us(r.as_of) - epoch_us(p.previous_as_of)) / 3600000000.0, 0.25), 24.0)
       END AS hours
FROM scan_runs AS r JOIN prev AS p ON r.as_of = p.as_of
"""


def scan_windows(scan_runs: DataFrame) -> DataFrame:
    """Look-back per run: hours since the previous run's start, clamped to 0.25-24, else 1.

    The previous run is the latest strictly earlier ``as_of`` over the whole
    run log (cut-off runs count). The run log holds one row per hourly run,
    so ordering its distinct start times in one window is cheap.
    """
    starts = scan_runs.select("as_of").distinct()
    prev = starts.withColumn("previous_as_of", F.lag("as_of").over(Window.orderBy("as_of")))
    runs = scan_runs.select("run_id", "as_of").join(prev, "as_of")
    gap = hours_between(F.col("as_of"), F.col("previous_as_of"))
    hours = F.when(F.col("previous_as_of").isNull(), F.lit(1.0)).otherwise(
        F.least(F.greatest(gap, F.lit(0.25)), F.lit(24.0))
    )
    return runs.select("run_id", "as_of", "previous_as_of", hours.alias("hours"))


def registry_boards(registry_lines: DataFrame) -> DataFrame:
    """``(provider, board)`` listed in the token registries; Greenhouse entries canonicalised."""
    tokens = registry.board_registry_scan(registry_lines).withColumn(
        "provider", registry.registry_provider(F.col("path"))
    )
    green = registry.canonicalize_boards(tokens.filter(F.col("provider") == "greenhouse")).filter(
        F.col("token").isNotNull()
    ).select(F.lit("greenhouse").alias("provider"), F.col("token").alias("board"))
    others = tokens.filter(F.col("provider").isin(TOKEN_PROVIDERS[1:])).select("provider", "board")
    return green.unionByName(others).distinct()


def scan_union(responses: DataFrame, scan_runs: DataFrame, vocab: DataFrame, feed_entries: DataFrame,
               offices: DataFrame, registry_lines: DataFrame, windows: DataFrame | None = None,
               chosen: DataFrame | None = None, labelled: bool = False) -> DataFrame:
    """All providers' postings of every run, each with its run's look-back, with ``provider`` and its rank.

    Token providers read registry boards only. Both the unique postings
    (:func:`unique_postings`) and board status (:func:`token_postings`) are
    derived from this one table. ``chosen`` and ``labelled`` are those of :class:`scans.Source`.
    """
    source = scans.Source(responses, scan_windows(scan_runs) if windows is None else windows, vocab, feed_entries, offices,
                          registry_boards(registry_lines), chosen, labelled=labelled)
    return scans.scan(source, rules.PROVIDER_ORDER)


def unique_postings(union: DataFrame) -> DataFrame:
    """First posting per run and identity across providers, in arrival order."""
    return dedupe_by_identity(union, ORDER)


def fresh_postings(responses: DataFrame, scan_runs: DataFrame, vocab: DataFrame, feed_entries: DataFrame,
                   offices: DataFrame, registry_lines: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Unique postings of every run, routed to USA or INDIA, with arrival-order columns.

    Returns the posting record plus ``run_id, board`` and the ordering columns
    ``provider_rank, provider, query_rank, page, pos, response_id``.
    """
    return unique_postings(scan_union(responses, scan_runs, vocab, feed_entries, offices, registry_lines, windows))


def board_run_status(responses: DataFrame, postings: DataFrame) -> DataFrame:
    """Per run and token-provider board: ``error``, ``ok`` (with its job count) or ``empty``.

    ``postings`` is the union of the token providers' scan outputs (after
    per-board de-duplication, before cross-provider de-duplication). A board
    fails when every response it has in the run failed; ``error`` is the first
    failure's transport error, ``HTTP {status}`` or ``unparseable body``.
    """
    tagged = with_failure(responses.filter(F.col("provider").isin(TOKEN_PROVIDERS))).withColumnRenamed("reason", "_reason")
    message = (
        F.when(F.col("_reason") == "transport", F.coalesce(F.col("error"), F.lit("transport error")))
        .when(F.col("_reason") == "http", F.concat(F.lit("HTTP "), F.col("status").cast("string")))
        .when(F.col("_reason") == "error_object", F.lit("error object"))
        .when(F.col("_reason") == "unparseable", F.lit("unparseable body"))
    )
    per_board = tagged.groupBy("run_id", "provider", "board").agg(
        F.max(F.col("_reason").isNull().cast("int")).alias("_any_ok"),
        F.min_by(message, F.when(message.isNotNull(), F.struct("fetched_at", "response_id"))).alias("_first_error"),
    )
    counts = postings.groupBy("run_id", "provider", "board").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_board.join(counts, ["run_id", "provider", "board"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    failed = F.col("_any_ok") == 0
    return joined.select(
        "run_id",
        "provider",
        "board",
        F.when(failed, F.lit("error")).when(n > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
        F.when(failed, F.lit(0).cast("long")).otherwise(n).alias("n_jobs"),
        F.when(failed, F.col("_first_error")).alias("error"),
    )


def token_postings(union: DataFrame) -> DataFrame:
    """Token-provider rows of :func:`scan_union` (per-board de-duplicated), for board status."""
    return union.filter(F.col("provider").isin(TOKEN_PROVIDERS)).select("run_id", "provider", "board")


def run_summary(responses: DataFrame, postings: DataFrame, status: DataFrame) -> DataFrame:
    """Per run with responses: unique, USA and India posting counts and failed boards."""
    runs = responses.select("run_id").distinct()
    counts = postings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.count_if(F.col("region") == "USA").alias("n_usa"),
        F.count_if(F.col("region") == "INDIA").alias("n_india"),
    )
    failed = status.groupBy("run_id").agg(F.count_if(F.col("status") == "error").alias("failed_boards"))
    out = runs.join(counts, "run_id", "left").join(failed, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_unique", "n_usa", "n_india",
                                                                          "failed_boards"]],
    )


#: Screens in the order of the report's columns, and the names they go by in labelled scans.
SCREENS = ["recency", "region", "role", "detail", "experience", "rejected", "duplicate"]


def screen_dropoff(labelled: DataFrame, responses: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per run and provider, how many candidates each screen removed and how many postings were kept.

    ``labelled`` is :func:`scan_union` output with labels; every candidate counts under the first screen it fails. A
    posting that another provider has too counts as its duplicate. Every logged run has a row for each provider that answered in it.
    """
    key = ["run_id", "provider"]
    rows = scans.label_repeats(labelled, ["run_id", *identity_key(labelled)], ORDER)
    counts = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_candidates"), *(F.count_if(F.col("screen") == name).alias(f"n_{name}") for name in SCREENS),
        F.count_if(F.col("screen").isNull()).alias("n_kept"))
    answered = responses.select(*key).distinct().join(scan_runs.select("run_id").distinct(), "run_id", "left_semi")
    return answered.join(counts, key, "left").fillna(0).select(*key, *counts.columns[2:])


def posting_record(df: DataFrame) -> DataFrame:
    """Just the posting columns, in record order."""
    return df.select(*POSTING_COLUMNS)
