"""Queries with a SQL statement of their result, compared with DuckDB over the same sample tables."""

import datetime
import math
import os

import duckdb
import pytest

from postwatch.operators.matching import ROLE_VOCABULARY_SQL, role_vocabulary
from postwatch.operators.registry import REGISTRY_COUNTS_SQL, registry_counts
from postwatch.operators.reports import LATE_LANDINGS_SQL, late_landings
from postwatch.plans.flagship import SCAN_WINDOWS_SQL, scan_windows
from postwatch.sources.registry import BOARD_REGISTRY_SQL, board_registry_scan


def _plain(v):
    if isinstance(v, datetime.datetime):
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


CASES = [
    ("board_registry_scan", BOARD_REGISTRY_SQL, lambda t: board_registry_scan(t("registry_lines"))),
    ("registry_counts", REGISTRY_COUNTS_SQL, lambda t: registry_counts(t("registry_lines"))),
    ("scan_windows", SCAN_WINDOWS_SQL, lambda t: scan_windows(t("scan_runs"))),
    ("role_vocabulary", ROLE_VOCABULARY_SQL, lambda t: role_vocabulary(t("role_terms"))),
    ("late_landings", LATE_LANDINGS_SQL, lambda t: late_landings(t("responses"), t("scan_runs"))),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,build", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql, build):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ["registry_lines", "scan_runs", "role_terms", "responses"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(build(lambda n: spark.read.parquet(f"{data_dir}/{n}.parquet")).collect())
    assert got == want
