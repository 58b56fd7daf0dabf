"""Numbers in large groups, and digests cut by them."""

import random

from postwatch.operators.digest import digest_batches
from postwatch.operators.numbering import number_rows


def test_numbers_are_gapless_in_groups_of_any_size(spark):
    draw = random.Random(2)
    rows = [("hot" if i % 3 else None if i % 2 else f"g{i % 40}", draw.randrange(10**6), i, "clash") for i in range(3000)]
    table = spark.createDataFrame(rows, "key string, at int, id int, _n string").repartition(7)
    got = {r["id"]: r["row_number"] for r in number_rows(table, ["key"], ["at", "id"]).collect()}
    groups = {}
    for key, at, i, _ in rows:
        groups.setdefault(key, []).append((at, i))
    assert got == {i: n for group in groups.values() for n, (_, i) in enumerate(sorted(group), 1)}
    assert [r["nth"] for r in number_rows(table, [], ["id"], "nth").orderBy("id").collect()] == list(range(1, 3001))
    assert number_rows(table.limit(0), ["key"], ["at"]).count() == 0


def test_channels_are_cut_into_batches_in_arrival_order(spark):
    """A page's postings come by position, before those of the next page; a later response is not set apart."""
    rows = [(1, region, 1, "b", None, page, pos, 100 - pos, f"{region}{page}{pos}")
            for region, n in (("USA", 23), ("INDIA", 10)) for page, pos in ((i // 8, i % 8) for i in range(n))]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "run_id long, region string, provider_rank int, board string, query_rank int, page int, pos int, response_id long, title string")
    got = sorted((r["region"], r["page"], r["pos"], r["row_number"], r["batch_no"], r["total"]) for r in digest_batches(table).collect())
    assert got == [(region, i // 8, i % 8, i + 1, i // 10 + 1, n) for region, n in (("INDIA", 10), ("USA", 23)) for i in range(n)]
