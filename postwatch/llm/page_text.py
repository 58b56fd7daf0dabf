"""Web pages to text as a browser would lay it out.

A tree builder keeps the stack of open elements, adds the end tags that HTML
lets authors leave out, and knows which elements are shown. It writes all
visible text: blocks on lines of their own, paragraphs apart, list items with
their marks and indents, table cells in aligned columns, ``pre`` as it is.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.S)
BLANK = re.compile(r"[ \t\n\r\f]+")
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
#: Attributes without either word conceal nothing and need not be parsed.
MAY_CONCEAL = re.compile("hidden|style", re.I)
CSS_COMMENT = re.compile(r"/\*.*?\*/", re.S)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in "script style textarea title xmp iframe noembed noframes".split()}
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes datalist audio video canvas object".split())
#: Drawings and formulas, and what in them stands apart from its neighbours.
FOREIGN = frozenset("svg math text foreignobject mtd".split())
#: Parts of drawings and formulas that are not painted where they stand.
UNPAINTED = frozenset("defs symbol clippath mask pattern marker desc metadata annotation annotation-xml".split())
#: Blocks that stand apart by an empty line, and blocks that only start a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
LINES = frozenset("html body div section article header footer nav main aside address form fieldset legend details summary "
                  "li dt dd tr td th caption thead tbody tfoot figcaption option select center menu".split())
#: A start tag ends these open elements, unless one of the fences lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
#: Any of these start tags ends an open paragraph.
ENDS_P = (APART | LINES) - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "li", "dt", "dd", "option"}
SCOPE = frozenset("table td th caption button li".split())
#: Columns are aligned up to this width; longer cells keep their text and push the row on.
CELL_WIDTH = 40


class Canvas:
    """Lines of text under construction; one for the page and one for each open table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.indents: list[str] = []
        self.mark = ""

    def write(self, text: str, preserved: bool) -> None:
        if preserved:
            first, *more = text.split("\n")
            self.line += first
            for part in more:
                self.end_line(True)
                self.line = part
            return
        text = BLANK.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1] == " "):
            text = text[1:]
        self.line += text

    def end_line(self, even_empty: bool = False) -> None:
        if self.line.strip() or even_empty:
            indent = "".join(self.indents)
            if self.mark:
                indent, self.mark = indent[: len(indent) - len(self.mark)] + self.mark, ""
            self.lines.append((indent + self.line).rstrip(" "))
        self.line = ""

    def part(self) -> None:
        """End the line and leave one empty line before what follows."""
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as lines, each column as wide as its widest cell."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), CELL_WIDTH))
    return ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows if any(row)]


def concealed(attributes: str) -> bool:
    """Whether an element's own attributes keep it from being shown; a ``display`` style outweighs ``hidden``."""
    if not MAY_CONCEAL.search(attributes):
        return False
    # Of repeated attributes the first counts, of repeated declarations the last.
    values = {name.lower(): value.strip("\"'") for name, value in reversed(ATTRIBUTE.findall(attributes))}
    style = CSS_COMMENT.sub("", html.unescape(values.get("style", ""))).lower()
    rules = {name.strip(): value.partition("!")[0].strip() for name, _, value in (d.partition(":") for d in style.split(";"))}
    return rules.get("visibility") in ("hidden", "collapse") or rules.get("display", "none" if "hidden" in values else "") == "none"


def render(page: str | None) -> str:
    """The visible text of one page; '' for a null or empty one."""
    page = page or ""
    canvases = [Canvas()]
    opened: list[tuple[str, bool]] = []  # elements with their visibility
    tables: list[list[list[str]]] = []
    counters: list[int] = []
    foreign: list[str] = []  # open elements of FOREIGN
    preserved = 0

    def shown() -> bool:
        return not opened or opened[-1][1]

    def close() -> None:
        nonlocal preserved
        tag, visible = opened.pop()
        canvas = canvases[-1]
        if not visible:
            return
        if foreign and tag == foreign[-1]:
            foreign.pop()
            if tag in ("text", "mtd"):
                canvas.write(" ", False)
        if tag in ("td", "th") and tables and len(canvases) > len(tables):
            cell = BLANK.sub(" ", canvases.pop().text()).strip()
            (tables[-1] or tables[-1].append([]) or tables[-1])[-1].append(cell)
        elif tag == "table":
            rows = tables.pop()
            canvas.part()
            for line in aligned(rows):
                canvas.line = line
                canvas.end_line()
            canvas.part()
        elif tag in ("ul", "ol", "menu"):
            counters.pop()
            canvas.end_line()
            if not counters:
                canvas.part()
        elif tag in ("li", "dd", "blockquote"):
            canvas.end_line()
            canvas.mark = ""
            canvas.indents.pop()
        elif tag in APART:
            canvas.part()
        elif tag in LINES:
            canvas.end_line()
        preserved -= tag == "pre"

    def close_until(tags: set | frozenset, fences: set | frozenset) -> None:
        """End the outermost open element of ``tags`` this side of ``fences``, with all inside it."""
        depth = None
        for i in range(len(opened) - 1, -1, -1):
            if opened[i][0] in fences:
                break
            if opened[i][0] in tags:
                depth = i
        while depth is not None and len(opened) > depth:
            close()

    def start(tag: str, attributes: str) -> None:
        nonlocal preserved
        if tag in ENDS:
            close_until(*ENDS[tag])
        if tag in ENDS_P:
            close_until({"p"}, SCOPE)
        visible = shown() and tag not in UNSEEN and not (foreign and tag in UNPAINTED) and not (
            attributes and concealed(attributes))
        canvas = canvases[-1]
        if tag in VOID:
            if visible and tag == "br":
                canvas.end_line(True)
            elif visible and tag == "hr":
                canvas.part()
            return
        opened.append((tag, visible))
        if not visible:
            return
        if tag in FOREIGN and (foreign or tag in ("svg", "math")):
            foreign.append(tag)
            if tag in ("text", "mtd"):
                canvas.write(" ", False)
        if tag in ("td", "th") and tables:
            canvases.append(Canvas())
        elif tag == "tr" and tables:
            tables[-1].append([])
        elif tag == "table":
            canvas.part()
            tables.append([])
        elif tag in ("ul", "ol", "menu"):
            canvas.end_line() if counters else canvas.part()
            counters.append(0 if tag == "ol" else -1)
        elif tag in ("li", "dd", "blockquote"):
            canvas.part() if tag == "blockquote" else canvas.end_line()
            mark = "  "
            if tag == "li":
                mark = "- "
                if counters and counters[-1] >= 0:
                    counters[-1] += 1
                    mark = f"{counters[-1]}. "
                canvas.mark = mark
            canvas.indents.append(" " * len(mark))
        elif tag in APART:
            canvas.part()
        elif tag in LINES:
            canvas.end_line()
        preserved += tag == "pre"

    at = 0
    while at < len(page):
        found = TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        # A drawing paints only what its text elements hold.
        if text and shown() and not (foreign and foreign[-1] == "svg"):
            canvases[-1].write(html.unescape(text) if "&" in text else text, preserved > 0)
        if not found:
            break
        at = found.end()
        ending, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            if tag == "p" and not any(t == "p" for t, _ in opened):
                continue
            fences = () if tag in ("table", "body", "html") else ("table",)
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == tag:
                    while len(opened) > i:
                        close()
                    break
                if opened[i][0] in fences:
                    break
            continue
        start(tag, attributes)
        if attributes.endswith("/") and (tag in ("svg", "math") or foreign and foreign[-1] != "foreignobject" and tag not in VOID):
            close()
            continue
        if tag in RAW and not attributes.endswith("/"):
            end = RAW[tag].search(page, at)
            stop = end.start() if end else len(page)
            if shown():
                canvases[-1].write(html.unescape(page[at:stop]), False)
            at = stop
    while opened:
        close()
    return canvases[0].text()


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text`` of every row; null ids and repeated rows are kept as they are."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((render(page.as_py()) for page in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["page_id", "text"])

    return pages.select(F.col(id_col).cast("long"), html_col).mapInArrow(extract, "page_id long, text string")


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The laid-out text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
