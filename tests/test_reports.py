"""Operational reports on small made-up tables."""

import datetime as dt

from postwatch.operators.reports import board_yield, repost_rate


def test_repost_rate_counts_by_provider_and_day_of_the_run(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 12)), (2, dt.datetime(2024, 1, 2, 12)), (2, dt.datetime(2024, 1, 2, 12))],
        "run_id long, as_of timestamp")
    postings = spark.createDataFrame(
        [(1, "lever:a:b", True), (1, "lever:c", False), (1, "amazon", False), (2, "lever:c", True)],
        "run_id long, source string, is_reposted boolean")
    assert sorted(map(tuple, repost_rate(postings, runs).collect())) == [
        ("amazon", dt.date(2024, 1, 1), 1, 0, 0.0),
        ("lever", dt.date(2024, 1, 1), 2, 1, 0.5),
        ("lever", dt.date(2024, 1, 2), 1, 1, 1.0),
    ]


def test_board_yield_counts_each_run_of_a_registered_board_once(spark):
    runs = spark.createDataFrame([(n, dt.datetime(2024, 1, n)) for n in (1, 2, 3, 3)], "run_id long, as_of timestamp")
    boards = spark.createDataFrame([("lever", "a"), ("lever", "A"), ("ashby", "a")], "provider string, board string")
    responses = spark.createDataFrame(
        [(1, "lever", "a", "list"), (1, "lever", "a", "list"), (2, "lever", "a", "list"), (3, "lever", "a", "list"),
         (9, "lever", "a", "list"), (3, "lever", "A", "detail"), (1, "lever", "unlisted", "list"), (3, "ashby", "a", "list")],
        "run_id long, provider string, board string, kind string")
    postings = spark.createDataFrame(
        [(1, "lever", "a"), (2, "lever", "a"), (2, "lever", "a"), (1, "lever", "unlisted")],
        "run_id long, provider string, board string")
    assert sorted(map(tuple, board_yield(boards, responses, postings, runs).collect()), key=str) == [
        ("ashby", "a", 1, 0, 0.0, None),
        ("lever", "A", 0, 0, None, None),
        ("lever", "a", 3, 2, 2 / 3, dt.datetime(2024, 1, 2)),
    ]
