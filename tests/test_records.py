"""Posting record, de-duplication and the compute-once helper on small hand-made rows."""

from pyspark.sql import functions as F

from postwatch.operators.records import compute_once, conform_postings, dedupe_by_identity, dedupe_by_url

COLS = "run_id bigint, board string, title string, company string, location string, url string, " \
       "description string, source string, posted_at string, tags array<string>, is_reposted boolean, " \
       "original_published_at string, region string, pos int, response_id bigint"


def _row(run, board, title, url, pos, company="Acme", location="NY", posted="t1"):
    return (run, board, title, company, location, url, "d", "src", posted, [], False, None, "USA", pos, 1)


def test_dedupe_by_url_keeps_first_in_arrival_order(spark):
    rows = [
        _row(1, "a", "SWE", "http://x/1", 2),
        _row(1, "a", "SWE dup", "http://x/1", 1),   # same URL, earlier position wins
        _row(1, "b", "SWE", "http://x/1", 0),       # other board: own scope
        _row(1, "a", "Data", "", 3),                # empty URL: company:title:location key
        _row(1, "a", "Data", None, 4),
        _row(2, "a", "SWE", "http://x/1", 9),       # other run
    ]
    df = spark.createDataFrame(rows, COLS)
    out = dedupe_by_url(df, ["board"], ["pos", "response_id"])
    got = sorted((r["run_id"], r["board"], r["pos"], r["dedup_key"]) for r in out.collect())
    assert got == [(1, "a", 1, "http://x/1"), (1, "a", 3, "Acme:Data:NY"), (1, "b", 0, "http://x/1"),
                   (2, "a", 9, "http://x/1")]
    again = dedupe_by_url(out.drop("dedup_key"), ["board"], ["pos", "response_id"])
    assert sorted(again.collect()) == sorted(out.collect())


def test_dedupe_by_identity_trims_and_is_case_sensitive(spark):
    rows = [
        _row(1, "a", " SWE ", "u", 1),
        _row(1, "b", "SWE", "u", 0),
        _row(1, "a", "swe", "u", 2),
        _row(1, "a", "SWE", "u", 3, posted=None),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = sorted(r["pos"] for r in dedupe_by_identity(df, ["pos"]).collect())
    assert got == [0, 2, 3]


def test_conform_rejects_missing_required_fields(spark):
    df = spark.createDataFrame(
        [(1, "a", None, "Acme", None, None, "d", "s", None, None, None, None, None),
         (1, "a", "T", "Acme", None, None, "d", "s", None, None, None, None, None)],
        "run_id bigint, board string, title string, company string, location string, url string, "
        "description string, source string, posted_at string, tags array<string>, is_reposted boolean, "
        "original_published_at string, region string",
    )
    ok, rejects = conform_postings(df)
    row = ok.first()
    assert ok.count() == 1 and row["location"] == "Unknown" and row["tags"] == [] and row["is_reposted"] is False
    assert [r["missing_field"] for r in rejects.collect()] == ["title"]


def test_compute_once_keeps_rows_and_values(spark):
    df = spark.range(5).withColumn("x", F.when(F.col("id") % 2 == 0, F.col("id")))
    out = compute_once(df, y=F.col("x") * 2).filter(F.col("y").isNull() | (F.col("y") > 2))
    assert sorted((r["id"], r["y"]) for r in out.collect()) == [(1, None), (2, 4), (3, None), (4, 8)]
