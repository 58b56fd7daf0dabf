"""A small made-up run log of Greenhouse boards, for tests of what spans several runs."""

import json
from datetime import datetime, timedelta

from postwatch.operators.matching import vocabularies

START = datetime(2026, 3, 1, 12)
RESPONSE = ("response_id long, run_id long, provider string, board string, kind string, query string, query_rank int, page int, "
            "request_url string, status int, body string, error string, fetched_at timestamp")


def job(url, title="Software Engineer", days_old=0.0, office="Austin, TX"):
    """A made-up posting, updated ``days_old`` days before the log begins."""
    at = (START - timedelta(days=days_old)).isoformat() + "Z"
    return {"title": title, "absolute_url": url, "content": "Write code.", "updated_at": at, "first_published": at, "offices": [{"name": office}], "departments": []}


class Log:
    """Responses of hourly runs: run 0 starts at ``START``."""

    def __init__(self, spark):
        self.spark, self.rows, self.runs = spark, [], {}

    def run(self, run_id, boards, finished=True, late=(), hour=None):
        """One response per board: a list of jobs, or None for a failure."""
        at = START + timedelta(hours=run_id if hour is None else hour)
        self.runs[run_id] = (run_id, at, at + timedelta(minutes=9) if finished else None)
        for board, found in boards.items():
            body = None if found is None else json.dumps({"meta": {"name": board}, "jobs": found})
            landed = at + timedelta(minutes=5 if board not in late else 600)
            self.rows.append((len(self.rows), run_id, "greenhouse", board, "list", None, None, 0, f"https://{board}/{run_id}",
                              None if found is None else 200, body, None, landed))
        return self

    def inputs(self):
        table = self.spark.createDataFrame
        terms = vocabularies(table([("base", "software engineer", 1), ("extended", "data engineer", 1)], "vocabulary string, term string, rank int"))
        lines = table([("greenhouse_boards.txt", i, b) for i, b in enumerate(["acme", "zeta"])], "path string, line_no long, line string")
        feeds = table([], "name string, enabled boolean, url string, urls array<string>")
        return (table(self.rows, RESPONSE), table(list(self.runs.values()), "run_id long, as_of timestamp, finished_at timestamp"),
                terms, feeds, table([(1, "Austin, TX")], "office_rank int, office string"), lines)
