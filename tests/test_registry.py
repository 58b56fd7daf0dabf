"""Board registries: token files and Greenhouse entry canonicalisation."""

from postwatch.sources.registry import board_registry_scan, canonicalize_boards


def test_board_registry_scan(spark):
    lines = [("ashby_boards.txt", 1, "  Acme\t"), ("ashby_boards.txt", 2, "acme"), ("ashby_boards.txt", 4, "Acme"),
             ("ashby_boards.txt", 7, "   "), ("ashby_boards.txt", 9, "two words"), ("lever_boards.txt", 1, "Acme"),
             ("lever_boards.txt", 3, "# comment")]
    df = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    got = [(r["path"], r["board"]) for r in board_registry_scan(df).collect()]
    assert sorted(got) == [("ashby_boards.txt", "Acme"), ("ashby_boards.txt", "acme"),
                           ("ashby_boards.txt", "two words"), ("lever_boards.txt", "# comment"),
                           ("lever_boards.txt", "Acme")]


def test_canonicalize_greenhouse_entries(spark):
    entries = ["acme", "/acme/", "https://boards.greenhouse.example/Acme", "https://job-boards.greenhouse.example/acme/jobs/123",
               "https://boards-api.greenhouse.example/v1/boards/beta/jobs", "https://example.org/acme", "/", "EOF"]
    df = spark.createDataFrame([(e,) for e in entries], "board string")
    got = {r["entry"]: (r["token"], r["reject_reason"] is None) for r in canonicalize_boards(df).collect()}
    assert got["acme"] == ("acme", True)
    assert got["/acme/"] == ("acme", True)
    assert got["https://boards.greenhouse.example/Acme"] == ("Acme", True)
    assert got["https://job-boards.greenhouse.example/acme/jobs/123"] == ("acme", True)
    assert got["https://boards-api.greenhouse.example/v1/boards/beta/jobs"] == ("beta", True)
    assert got["https://example.org/acme"] == (None, False)
    assert got["/"] == (None, False)
    assert len(got) == len(entries)
