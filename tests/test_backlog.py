"""Open, missed and relisted postings on a small made-up log of one board, and the counts of all screens."""

import pytest
from pyspark.sql import functions as F

from postwatch import jobs
from postwatch.plans import flagship
from run_log import Log, job


def test_every_candidate_is_counted_under_its_first_screen(spark):
    log = Log(spark)
    log.run(0, {"acme": [job("a/1"), job("a/1"), job("a/2", "Chef"), job("a/3", office="Paris, France"), job("a/4", "Chef", days_old=9),
                         {**job("a/5"), "content": None}, {**job("a/6"), "content": "10+ years of experience"}], "zeta": None, "other": [job("o/1")]})
    inputs = log.inputs()
    row = flagship.screen_dropoff(flagship.scan_union(*inputs, labelled=True), inputs[0], inputs[1]).first().asDict()
    assert row == {"run_id": 0, "provider": "greenhouse", "n_candidates": 7, "n_recency": 1, "n_region": 1, "n_role": 1, "n_detail": 0,
                   "n_experience": 1, "n_rejected": 1, "n_duplicate": 1, "n_kept": 1}


@pytest.fixture(scope="module")
def dropoff(spark, data_dir):
    return jobs.screen_dropoff(spark, data_dir).collect()


def test_counts_add_up_to_the_run_summary(spark, data_dir, dropoff):
    kept = {}
    for r in dropoff:
        assert r["n_candidates"] == sum(r[c] for c in r.asDict() if c.startswith("n_") and c != "n_candidates")
        kept[r["run_id"]] = kept.get(r["run_id"], 0) + r["n_kept"]
    summary = {r["run_id"]: r["n_unique"] for r in jobs.run_summary(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/scan_runs.parquet").select(F.col("run_id")), "run_id").collect()}
    assert kept == summary
