"""Alert digests: freshness labels, batch numbering and the message outbox.

Postings are numbered per (run, channel) in arrival order and cut into
batches of ten. A run has only two channels, so :mod:`numbering` spreads each of
them over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.times import parse_instant
from .numbering import number_rows

ARRIVAL_ORDER = ["provider_rank", "board", "query_rank", "page", "pos", "response_id"]


def freshness_label(posted_at: Column, as_of: Column) -> Column:
    """``just now``, ``Nm ago``, ``Nh ago``, ``Nd ago`` or ``Nmo ago`` (30-day months).

    Age is ``as_of`` minus the ISO time, truncated to whole minutes; under 2
    minutes or in the future is ``just now``. A null or empty value is
    ``unknown time``; unreadable text passes through unchanged.
    """
    parsed = parse_instant(posted_at)
    ts = F.when(~posted_at.rlike("^[0-9]+$"), parsed["ts"])
    seconds = (F.unix_micros(as_of) - F.unix_micros(ts)) / 1_000_000
    minutes = (seconds / 60).cast("long")
    hours = F.floor(minutes / 60)
    days = F.floor(hours / 24)
    label = (
        F.when(minutes < 2, F.lit("just now"))
        .when(minutes < 60, F.concat(minutes.cast("string"), F.lit("m ago")))
        .when(hours < 48, F.concat(hours.cast("string"), F.lit("h ago")))
        .when(days < 30, F.concat(days.cast("string"), F.lit("d ago")))
        .otherwise(F.concat(F.floor(days / 30).cast("string"), F.lit("mo ago")))
    )
    return (
        F.when(F.coalesce(posted_at, F.lit("")) == "", F.lit("unknown time"))
        .when(ts.isNull(), posted_at)
        .otherwise(label)
    )


def digest_batches(postings: DataFrame, batch_size: int = rules.DIGEST_BATCH_SIZE) -> DataFrame:
    """Add ``row_number`` (1..n per run and region in arrival order), ``batch_no`` and ``total``.

    ``postings`` carries the arrival-order columns ``provider_rank, board,
    query_rank, page, pos, response_id``.
    """
    numbered = number_rows(postings, ["run_id", "region"], ARRIVAL_ORDER)
    totals = numbered.groupBy(F.col("run_id").alias("_run"), F.col("region").alias("_channel")).agg(
        F.max("row_number").cast("int").alias("total"))
    same = (F.col("run_id") == F.col("_run")) & (F.col("region") == F.col("_channel"))
    return numbered.join(totals, same).select(
        *postings.columns, F.col("row_number").cast("int").alias("row_number"),
        (F.floor((F.col("row_number") - 1) / batch_size) + 1).cast("int").alias("batch_no"), "total")


def _card(title: Column, url: Column, company: Column, tags: Column, location: Column, posted: Column,
          reposted: Column, original: Column, as_of: Column) -> Column:
    """The blocks of one posting card: a section with an apply button, then a divider."""
    linked = F.when(F.coalesce(url, F.lit("")) != "", F.concat(F.lit("*<"), url, F.lit("|"), title, F.lit(">*")))
    heading = F.coalesce(linked, F.concat(F.lit("*"), title, F.lit("*")))
    badge = F.when(reposted, F.concat(F.lit(" (reposted, originally "), freshness_label(original, as_of), F.lit(")")))
    tag_text = F.when(F.size(tags) > 0, F.concat(F.lit("  -  "), F.array_join(tags, ", ")))
    text = F.concat(
        heading, F.coalesce(badge, F.lit("")), F.lit("\n"),
        F.upper(company), F.coalesce(tag_text, F.lit("")), F.lit("\n"),
        location, F.lit("   "), freshness_label(posted, as_of),
    )
    button_id = F.concat(F.lit("apply_"), F.substring(F.md5(F.concat_ws("\u0001", company, title, url)), 1, 12))
    section = F.struct(
        F.lit("section").alias("type"),
        F.struct(F.lit("mrkdwn").alias("type"), text.alias("text")).alias("text"),
        F.when(F.coalesce(url, F.lit("")) != "", F.struct(
            F.lit("button").alias("type"),
            F.struct(F.lit("plain_text").alias("type"), F.lit("Apply").alias("text")).alias("text"),
            url.alias("url"),
            button_id.alias("action_id"),
        )).alias("accessory"),
    )
    return F.array(F.to_json(section), F.to_json(F.struct(F.lit("divider").alias("type"))))


def _header(total: Column, as_of: Column, hours: Column) -> Column:
    clock = F.date_format(as_of, "MMM dd, yyyy  HH:mm 'UTC'")
    noun = F.when(total == 1, F.lit("posting")).otherwise(F.lit("postings"))
    window = F.format_string("%.2f", hours)
    head = F.struct(
        F.lit("header").alias("type"),
        F.struct(F.lit("plain_text").alias("type"),
                 F.concat(total.cast("string"), F.lit(" new "), noun, F.lit(" in the last "), window,
                          F.lit(" h")).alias("text")).alias("text"),
    )
    context = F.struct(
        F.lit("context").alias("type"),
        F.array(F.struct(F.lit("mrkdwn").alias("type"), F.concat(F.lit("Scanned at "), clock).alias("text")))
        .alias("elements"),
    )
    return F.array(F.to_json(head), F.to_json(context), F.to_json(F.struct(F.lit("divider").alias("type"))))


def digest_outbox(batched: DataFrame, runs: DataFrame, notify_on_empty: bool = False) -> DataFrame:
    """One message row per (run, region, batch): ``run_id, region, batch_no, n_jobs, total, payload``.

    ``batched`` is :func:`digest_batches` output; ``runs`` has ``run_id,
    as_of, hours`` for every run to report. A batch holds at most ten
    postings, so gathering its cards is bounded. The first batch adds three
    header blocks; with ``notify_on_empty`` a channel without postings gets
    one notice row with ``batch_no`` 0.
    """
    r = runs.select("run_id", "as_of", "hours")
    cards = batched.join(r, "run_id").select(
        "run_id", "region", "batch_no", "row_number", "total", "as_of", "hours",
        _card(F.col("title"), F.col("url"), F.col("company"), F.col("tags"), F.col("location"),
              F.col("posted_at"), F.col("is_reposted"), F.col("original_published_at"), F.col("as_of")).alias("blocks"),
    )
    per_batch = cards.groupBy("run_id", "region", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_jobs"),
        F.max("total").alias("total"),
        F.first("as_of").alias("as_of"),
        F.first("hours").alias("hours"),
        F.array_sort(F.collect_list(F.struct("row_number", "blocks"))).alias("_cards"),
    )
    body_blocks = F.flatten(F.transform(F.col("_cards"), lambda c: c["blocks"]))
    blocks = F.when(F.col("batch_no") == 1, F.concat(_header(F.col("total"), F.col("as_of"), F.col("hours")),
                                                      body_blocks)).otherwise(body_blocks)
    payload = F.concat(F.lit('{"blocks": ['), F.array_join(blocks, ", "), F.lit("]}"))
    out = per_batch.select("run_id", "region", "batch_no", "n_jobs", "total", payload.alias("payload"))
    if notify_on_empty:
        channels = r.withColumn("region", F.explode(F.array(F.lit("USA"), F.lit("INDIA"))))
        empty = channels.join(per_batch.select("run_id", "region").distinct(), ["run_id", "region"], "left_anti")
        clock = F.date_format(F.col("as_of"), "MMM dd, yyyy  HH:mm 'UTC'")
        notice = F.to_json(F.struct(F.array(F.struct(
            F.lit("section").alias("type"),
            F.struct(F.lit("mrkdwn").alias("type"),
                     F.concat(F.lit("No new postings at "), clock).alias("text")).alias("text"),
        )).alias("blocks")))
        out = out.unionByName(empty.select(
            "run_id", "region", F.lit(0).alias("batch_no"), F.lit(0).alias("n_jobs"), F.lit(0).alias("total"),
            notice.alias("payload"),
        ))
    return out
