"""Raw time values to UTC instants and parse status."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from postwatch.functions.times import minus_hours, parse_instant, relative_age_hours


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc).replace(tzinfo=None)


CASES = [
    ("2026-03-01T10:00:00Z", _utc(2026, 3, 1, 10), "ok"),
    ("2026-03-01T10:00:00+05:30", _utc(2026, 3, 1, 4, 30), "ok"),
    ("2026-03-01T10:00:00-0400", _utc(2026, 3, 1, 14), "ok"),
    ("2026-03-01T10:00:00", _utc(2026, 3, 1, 10), "ok"),
    ("2026-03-01", _utc(2026, 3, 1), "ok"),
    ("1772359200000", _utc(2026, 3, 1, 10), "ok"),
    ("1772359200", _utc(2026, 3, 1, 10), "ok"),
    ("soon", None, "invalid"),
    ("Posted Today", None, "invalid"),
    ("", None, "missing"),
    ("   ", None, "invalid"),
    ("12.5", None, "invalid"),
    (None, None, "missing"),
]


def test_parse_instant(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    got = {r["i"]: (r["p"]["ts"], r["p"]["status"]) for r in df.select("i", parse_instant(F.col("raw")).alias("p")).collect()}
    for i, (raw, ts, status) in enumerate(CASES):
        assert got[i] == (ts, status), raw


def test_relative_age(spark):
    as_of = _utc(2026, 3, 10, 12)
    rows = [("3 hours ago", None), ("2 days ago", None), ("1 day 3 hours", None), ("an hour ago", None),
            ("30 minutes ago", "March 9, 2026"), (None, "March 10, 2026"), (None, "Smarch 1, 2026"), (None, None)]
    df = spark.createDataFrame([(i, a, b, as_of) for i, (a, b) in enumerate(rows)],
                               "i int, up string, posted string, as_of timestamp")
    got = dict(df.select("i", relative_age_hours(F.col("up"), F.col("posted"), F.col("as_of"))).collect())
    assert [got[i] for i in range(len(rows))] == [3.0, 48.0, 3.0, 1.0, 36.0, 12.0, None, None]


def test_values_out_of_range_do_not_stop_the_job(spark):
    row = spark.createDataFrame([("9" * 26, "Posted 99999999999999999999 hours ago", datetime(2026, 1, 1))], "t string, up string, as_of timestamp")
    age = relative_age_hours(F.col("up"), F.lit(None).cast("string"), F.col("as_of"))
    got = row.select(parse_instant(F.col("t")).alias("p"), minus_hours(F.col("as_of"), age).alias("posted")).first()
    assert (got["p"]["status"], got["posted"]) == ("invalid", None)
