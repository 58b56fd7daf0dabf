"""HTML to text and title normalisation against straightforward Python versions."""

import re
from html.parser import HTMLParser

from pyspark.sql import functions as F

from postwatch.functions.text import html_to_text, normalize_title


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style", "template"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style", "template") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip and data.strip():
            self.parts.append(data.strip())


def brute_text(html):
    if html is None:
        return None
    p = _Text()
    p.feed(html)
    p.close()
    return " ".join(p.parts)


HTML_CASES = [
    "<p>Hello <b>world</b></p>",
    "<div>  padded   text  </div><p>second</p>",
    "Fish &amp; chips &lt;3 &#169; &#x2014; done",
    "<!-- hidden --><p>shown</p><script>var x = '<p>no</p>';</script><style>p {}</style>tail",
    "&amp;lt;p&amp;gt; stays escaped once",
    "<ul><li>one</li><li>two</li></ul>",
    "no markup at all",
    "",
    "<p>caf&eacute; &nbsp; na&iuml;ve</p>",
    None,
]


def test_html_to_text_matches_parser(spark):
    rows = [(i, h) for i, h in enumerate(HTML_CASES)]
    df = spark.createDataFrame(rows, "i int, html string")
    got = dict(df.select("i", html_to_text(F.col("html")).alias("t")).collect())
    for i, h in rows:
        assert got[i] == brute_text(h), (h, got[i])


def test_normalize_title(spark):
    titles = ["  Software Engineer II  ", "C++ / C# Developer", "ML-Engineer (New Grad)", "ÉCOLE", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(normalize_title(F.col("title"))).collect()]
    want = [None if t is None else re.sub(r"[^a-z0-9+#]+", " ", t.lower()).strip() for t in titles]
    assert got == want


def test_markup_with_quoted_brackets_open_scripts_and_long_references(spark):
    pages = {
        '<a title="x > y">link</a>': "link",
        "before<script>var a = 1;": "before",
        "&#xFFFFFFFFFFFFFFFFFFFFFFF;|&#0000000000000000000000065;": "\ufffd|A",
    }
    df = spark.createDataFrame(list(pages.items()), "page string, text string")
    assert [r["got"] for r in df.select(html_to_text(F.col("page")).alias("got")).collect()] == list(pages.values())
