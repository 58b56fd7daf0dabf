"""Run windows, the hourly job's invariants on sample tables, and resuming the incremental job."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from postwatch import jobs
from postwatch.plans.flagship import scan_windows
from postwatch.streaming import incremental


def test_scan_windows(spark):
    runs = [(1, datetime(2026, 1, 1, 0), None), (2, datetime(2026, 1, 1, 1), datetime(2026, 1, 1, 1, 5)),
            (3, datetime(2026, 1, 1, 1, 5), None), (4, datetime(2026, 1, 3, 0), None),
            (5, datetime(2026, 1, 3, 2, 30), None)]
    df = spark.createDataFrame(runs, "run_id bigint, as_of timestamp, finished_at timestamp")
    got = {r["run_id"]: r["hours"] for r in scan_windows(df).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 0.25, 4: 24.0, 5: 2.5}


def test_fresh_postings_invariants(spark, data_dir):
    out = jobs.fresh_postings(spark, data_dir)
    rows = out.collect()
    assert {r["region"] for r in rows} <= {"USA", "INDIA"}
    keys = [(r["run_id"], *(str(r[c] or "").strip() for c in ["title", "company", "location", "url", "posted_at"]))
            for r in rows]
    assert len(keys) == len(set(keys))
    summary = {r["run_id"]: r for r in jobs.run_summary(spark, data_dir).collect()}
    per_run = {}
    for r in rows:
        per_run[r["run_id"]] = per_run.get(r["run_id"], 0) + 1
    for run_id, n in per_run.items():
        assert summary[run_id]["n_unique"] == n
        assert summary[run_id]["n_usa"] + summary[run_id]["n_india"] == n


def test_incremental_resume_leaves_one_copy(spark, data_dir):
    state = tempfile.mkdtemp(prefix="incremental-")
    first = jobs.incremental_scan(spark, data_dir, os.path.join(state, "s")).collect()
    again = jobs.incremental_scan(spark, data_dir, os.path.join(state, "s")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    ready = {r["run_id"] for r in spark.read.parquet(f"{data_dir}/scan_runs.parquet")
             .filter(F.col("finished_at").isNotNull()).collect()}
    assert {r["run_id"] for r in first} <= ready
    batch = [r for r in jobs.fresh_postings(spark, data_dir).collect() if r["run_id"] in ready]
    assert sorted(map(tuple, batch)) == sorted(map(tuple, first))


def test_incremental_picks_up_runs_finished_or_added_later(spark, data_dir, tmp_path):
    """The run log is rewritten between two starts: run 2 finishes and run 3 is new."""
    start = datetime(2026, 1, 1)
    seen = []

    def log(finished: dict[int, bool]):
        rows = [(r, start.replace(hour=r), start.replace(hour=r, minute=5) if done else None) for r, done in finished.items()]
        return spark.createDataFrame(rows, "run_id bigint, as_of timestamp, finished_at timestamp")

    def process(ready):
        seen.append(sorted(r["run_id"] for r in ready.collect()))
        return {"runs": ready.withColumn("seen", F.lit(True))}

    announced, out, checkpoint = (str(tmp_path / n) for n in ("announced", "out", "checkpoint"))
    for finished in ({1: True, 2: False}, {1: True, 2: True, 3: True}, {1: True, 2: True, 3: True}):
        incremental.announce_ready(log(finished), announced)
        incremental.run_incremental(spark, announced, out, process, checkpoint)
    assert seen == [[1], [2, 3]]
