"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn, number ranges, digit counts) give the spans
that are always redacted. People also write such data in other forms - "jo at
mail dot com", a phone number without its country code, a card number with odd
separators - which no pattern tells from order numbers and dates. For those,
wide patterns propose candidates, boosted trees score each from its format and
the words around it, and a threshold per kind, calibrated for precision on
examples held back from training, selects what is redacted as well.

There are no labelled examples of the other forms, so they are made from the
corpus: strict spans rewritten in those forms are the positive examples, and
candidates that cannot be personal data, or that are plainly other numbers, are
the negative ones. Neither of those is ever redacted. Candidates that may be
either teach nothing and judge nothing. Invented examples of every kind make sure
that a small corpus, or one with few addresses, is treated like any other.

Everything on the main path is Spark SQL: one pass without a shuffle. The trees
are trained by Spark ML and then written as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, let, stored, total

KINDS = ("email", "ip", "card", "phone")
#: Documents and examples the trees are trained on at most; hashing the id picks them.
TRAINING_DOCUMENTS = 5_000
TRAINING_EXAMPLES = 20_000
#: Share of the selected candidates that must be right on the calibration examples.
PRECISION = 0.98
#: Made examples of each kind and label, so that no kind depends on what the sample holds.
MADE_EXAMPLES = 400
#: Numbers that are summed in one go, and characters of the pieces that long texts are cut into.
BLOCK, PIECE = 256, 4096
#: Characters before and after a candidate that count as its context.
CONTEXT = 30


def _from_run_start(run: str, rest: str) -> str:
    """A pattern that is tried only where a run of ``run`` begins, or right after the last match.

    A match that starts inside a run also starts at its beginning, so this
    finds the same matches, in linear time on long runs.
    """
    return rf"(?:(?<!{run})|\G){run}++{rest}"


STRICT = {
    "email": _from_run_start("[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": _from_run_start("[0-9]", r"\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": _from_run_start("[A-Za-z0-9._%+-]", r"(?:\x20?[\[({]at[\])}]\x20?|\x20at\x20|\x20?@\x20?)[A-Za-z0-9-]++"
                             r"(?:(?:\x20?[\[({]dot[\])}]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]++)*+"),
    "ip": _from_run_start("[0-9]", r"(?:\x20?[\[(]?(?:\.|,|dot)[\])]?\x20?[0-9]++){2,}+"),
    "card": r"[0-9](?:[\x20./_-]{0,3}[0-9]){11,}+",
    "phone": r"\(?[0-9](?:[\x20()./_-]{0,3}[0-9]){5,}+",
}
#: An address whose name ends what looks like another address: "me at jo at mail dot com".
CHAINED = r"(?<=\x20at\x20|@|@\x20|at[\])}]|at[\])}]\x20)" + WIDE["email"]
#: Least and most digits of a number, and how many groups they come in at most.
PARTS = {"ip": (4, 12, 4), "card": (12, 19, 19), "phone": (6, 15, 15)}
#: Words that announce each kind of data, and words that announce other numbers.
CUES = {
    "email": "mail|write|contact|schreib|contacto|adresse",
    "ip": r"\bip\b|host|server|client|address",
    "card": "card|visa|credit|karte|carte|tarjeta|pay",
    "phone": r"phone|\btel|call|mobil|fax|anruf|appel|llam",
    "other": r"order|invoice|isbn|version|\bno\.|\bid\b|date|token|page|art\.",
}
#: Words right before a number, or before its first parts, that say what it is.
ANNOUNCED = r"(?i)\b(?:isbn|issn|ean|order|invoice|version|rev|art|no|nr|page|pages|id|token|sum|total)\b[\s0-9:#./_()-]*$"
#: Digits in groups of three, as in 1 234 567.
AMOUNT = r"^[0-9]{1,3}([\x20.])[0-9]{3}(?:\1[0-9]{3})*$"
#: A date; its parts are no numbers of their own.
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})$"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _running_sums(sizes: Column) -> Column:
    """The sum of all earlier numbers, for each. An array that grows is copied at every step, so it is made in blocks."""
    begin = lambda at: F.struct(at.cast("int").alias("at"), F.array().cast("array<int>").alias("out"))
    step = lambda acc, n: F.struct((acc["at"] + n).cast("int").alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out"))
    sums = lambda numbers, first: F.aggregate(numbers, begin(first), step, lambda acc: acc["out"])
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")), lambda i: F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK)))
    whole = lambda parts: F.flatten(F.zip_with(
        parts, sums(F.transform(parts, lambda part: total(part).cast("int")), F.lit(0)), sums))
    return F.when(F.size(sizes) <= BLOCK, sums(sizes, F.lit(0))).otherwise(let(blocks, whole))


def _pieces(text: Column) -> Column:
    """``text`` in pieces for :func:`_cut`: Spark counts the characters of a string from its beginning, which takes long on long texts."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / PIECE).cast("int")), lambda i: F.substring(text, i * PIECE + 1, F.lit(PIECE)))


def _cut(pieces: Column, start: Column, size: Column) -> Column:
    """The part of the text of these pieces that begins at ``start``."""
    first, last = (F.floor(at / PIECE).cast("int") for at in (start, start + size))
    return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start - first * PIECE + 1, size)


def found(text: Column, kind: str, pattern: str) -> Column:
    """All matches, leftmost first and without overlap, with their places in code points (end exclusive)."""

    def placed(matches: Column, gaps: Column) -> Column:
        gap = lambda i: F.length(F.get(gaps, i))
        return let(_running_sums(F.transform(matches, lambda value, i: gap(i) + F.length(value))), lambda before: F.transform(
            matches, lambda value, i: F.struct(
                F.lit(kind).alias("kind"), (F.get(before, i) + gap(i)).alias("start"),
                (F.get(before, i) + gap(i) + F.length(value)).alias("end"), value.alias("value"))))

    none = F.array().cast(f"array<{SPAN}>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(
        let(F.split(text, pattern, -1), lambda g: placed(m, g))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
            "^([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    digits = _digits(value)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15)


def strict_spans(text: Column) -> Column:
    """The spans that are always redacted, by kind and then by place."""
    def of_kind(kind: str) -> Column:
        return F.filter(found(text, kind, STRICT[kind]), lambda s: _valid(kind, s["value"]))

    return F.concat(*map(of_kind, KINDS))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` with ``mark(span, start, end)`` in place of each of the ``spans``, which may overlap.

    With the ends sorted as well, the text before the nth span is free exactly if the n-1 lowest ends lie before it.
    """
    def joined(v: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            last = F.coalesce(F.get(v["ends"], i - 1), F.lit(0))
            return F.concat(F.when(s["start"] > last, _cut(v["pieces"], last, s["start"] - last)).otherwise(""),
                            mark(s, F.greatest(s["start"], last), F.get(v["ends"], i)))

        return F.concat(F.array_join(F.transform(v["spans"], piece), ""), F.substring(text, F.array_max(v["ends"]) + 1, F.length(text)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    parts = F.struct(ordered.alias("spans"), F.sort_array(F.transform(spans, lambda s: s["end"])).alias("ends"), _pieces(text).alias("pieces"))
    return F.when(F.size(spans) == 0, text).otherwise(let(parts, joined))


def _beside(text: Column, strict: Column) -> Column:
    """``text`` with line ends in place of the strict spans: all else keeps its place, and no pattern reaches across."""
    return _replaced(text, strict, lambda s, start, end: F.repeat(F.lit("\n"), end - start))


def _parts(match: Column, kind: str) -> Column:
    """A match and all runs of its digit groups that have as many digits as the kind allows."""
    least, most, size = PARTS[kind]

    def runs(groups: Column) -> Column:
        def from_group(g: Column, i: Column) -> Column:
            ends = F.filter(F.slice(groups, i + 1, F.lit(size)), lambda h: (i > 0) | (h["end"] < F.element_at(groups, -1)["end"]))
            spans = F.transform(ends, lambda h: F.struct(
                F.lit(kind).alias("kind"), (match["start"] + g["start"]).alias("start"), (match["start"] + h["end"]).alias("end"),
                F.substring(match["value"], g["start"] + 1, h["end"] - g["start"]).alias("value")))
            return F.filter(spans, lambda s: F.length(_digits(s["value"])).between(least, most))

        return F.concat(F.array(match), F.flatten(F.transform(groups, from_group)))

    several = match["value"].rlike("[0-9][^0-9]+[0-9]") & ~match["value"].rlike(AMOUNT) & ~match["value"].rlike(DATE)
    return F.when(several, let(found(match["value"], kind, "[0-9]++"), runs)).otherwise(F.array(match))


def candidates(text: Column, strict: Column) -> Column:
    """What the wide patterns propose between the strict spans, with the words around it.

    Neighbouring numbers may look like one, so the parts of a match are
    proposed as well, and candidates overlap.
    """
    def proposed(rest: Column) -> Column:
        numbers = lambda kind: F.flatten(F.transform(found(rest, kind, WIDE[kind]), lambda m: _parts(m, kind)))
        return F.concat(found(rest, "email", WIDE["email"]), found(rest, "email", CHAINED), *map(numbers, PARTS))

    free = F.array_distinct(let(_beside(text, strict), proposed))
    return let(F.struct(free.alias("spans"), _pieces(text).alias("pieces")), lambda v: F.transform(v["spans"], lambda c: F.struct(
        *(c[x].alias(x) for x in ("kind", "start", "end", "value")),
        _cut(v["pieces"], F.greatest(c["start"] - CONTEXT, F.lit(0)), F.least(c["start"], F.lit(CONTEXT))).alias("before"),
        _cut(v["pieces"], c["end"], F.lit(CONTEXT)).alias("after"))))


def _impossible(c: Column) -> Column:
    """Whether a candidate cannot be what its kind says, whoever wrote it."""
    value, digits = c["value"], _digits(c["value"])
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    in_word = c["before"].rlike("[A-Za-z0-9]$") | c["after"].rlike("^[A-Za-z0-9]")
    date = value.rlike(DATE)
    return (F.when(c["kind"] == "email", ~value.rlike(r"(?i)(?:\.|\x20dot\x20|[\[({]dot[\])}])\x20?[a-z][a-z0-9-]+$"))
            .when(c["kind"] == "ip", (F.size(groups) != 4) | ~_valid("ip", F.array_join(groups, ".")))
            .when(c["kind"] == "card", in_word | ~F.call_function("luhn_check", digits))
            .otherwise(in_word | date | (F.length(digits) > 15)))


def _ordinary(c: Column) -> Column:
    """Whether a candidate is a number of another sort: announced as one, an amount, or a list of numbers."""
    amount = c["value"].rlike(AMOUNT) & ~c["before"].rlike(r"[0-9][\x20.]?$") & ~c["after"].rlike(r"^[\x20.]?[0-9]")
    cue = F.lower(c["before"]).rlike(CUES["phone"])
    return (F.when(c["kind"] == "email", False).when(c["kind"] == "ip", c["value"].rlike(r"[0-9][.,]\x20"))
            .otherwise(c["before"].rlike(ANNOUNCED) | (amount & ~cue)))


def features(c: Column) -> list[Column]:
    """What the trees see of a candidate: its kind, its format and its context."""
    value, around = c["value"], F.lower(F.concat(c["before"], F.lit(" "), c["after"]))
    groups = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)
    digits = _digits(value)
    own_cue = reduce(lambda a, k: F.when(c["kind"] == k, around.rlike(CUES[k])).otherwise(a), KINDS, F.lit(False))
    columns = [
        F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]), F.length(value), F.length(digits), F.size(groups),
        F.coalesce(F.array_max(groups), F.lit(0)), F.coalesce(F.get(groups, F.size(groups) - 1), F.lit(0)),
        F.coalesce(F.get(groups, F.lit(0)), F.lit(0)), F.size(F.array_distinct(F.split(digits, ""))),
        F.regexp_count(value, F.lit(r"[\[({]")), F.regexp_count(value, F.lit(r"[/:]")), F.regexp_count(value, F.lit(r"\.|\bdot\b")),
        F.length(F.regexp_extract(value, r"([A-Za-z]*)$", 1)), F.call_function("luhn_check", digits), own_cue, around.rlike(CUES["other"]),
    ]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in columns]


def _disguised(s: Column) -> Column:
    """A strict span rewritten as people write it to be read by people only."""
    value = s["value"]
    even = F.pmod(F.xxhash64(value), F.lit(2)) == 0
    spelled = F.pmod(F.xxhash64(value), F.lit(4)) > 1
    at, dot = F.when(even, " at ").otherwise("[at]"), F.when(spelled, " dot ").otherwise(".")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    joint = F.when(even, ".").otherwise(" / ")
    return (F.when(s["kind"] == "email", F.concat(name, at, F.replace(host, F.lit("."), dot)))
            .when(s["kind"] == "ip", F.replace(value, F.lit("."), F.when(even, F.lit("[.]")).otherwise(F.lit(" dot "))))
            .when(s["kind"] == "card", F.concat_ws("", *(x for i in range(4) for x in (
                F.substring(_digits(value), 4 * i + 1, 4 if i < 3 else 7), F.lit("") if i == 3 else joint))))
            .otherwise(F.trim(F.regexp_replace(value, r"^\+[0-9]{1,3}", ""))))


class SpanModel:
    """Boosted trees as a SQL expression, and the least score at which each kind is redacted."""

    def __init__(self, trees: list, limits: dict[str, float]):
        self.trees, self.limits = trees, limits

    def score(self, inputs: Column) -> Column:
        """``inputs``: the features as an array."""

        def branch(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, low, high = node
            return F.when(inputs[feature] <= limit, branch(low)).otherwise(branch(high))

        return reduce(lambda a, b: a + b, (F.lit(w) * branch(t) for w, t in self.trees), F.lit(0.0))


def _tree(node):
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def training_examples(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Candidates with ``label`` 1 (personal data in another form) or 0, from a bounded sample of documents."""
    rows = docs.count()
    share = min(1.0, TRAINING_DOCUMENTS / max(rows, 1))
    chosen = docs.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    text = F.coalesce(F.col(text_col), F.lit(""))

    def examples(strict: Column) -> Column:
        positive = F.transform(strict, lambda s: F.struct(
            s["kind"].alias("kind"), _disguised(s).alias("value"),
            F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after"), F.lit(1.0).alias("label")))
        # "See you at noon" is no address, nor is "see you at example.com", made with a host of the document.
        host = F.substring_index(F.get(F.filter(strict, lambda s: s["kind"] == "email"), F.lit(0))["value"], "@", -1)
        sited = lambda c: F.when(c["kind"] == "email", F.regexp_replace(c["value"], F.lit(r"(?<=\x20at\x20).*$"), host))
        negative = F.transform(F.filter(candidates(text, strict), lambda c: _impossible(c) | _ordinary(c)), lambda c: F.struct(
            c["kind"].alias("kind"), F.coalesce(sited(c), c["value"]).alias("value"),
            c["before"].alias("before"), c["after"].alias("after"), F.lit(0.0).alias("label")))
        return F.concat(positive, negative)

    return chosen.select(F.explode(let(strict_spans(text), examples)).alias("c")).select(
        "c", F.col("c.label").alias("label"), F.xxhash64("c.value", "c.before").alias("_order")).orderBy("_order").limit(
        TRAINING_EXAMPLES)


def made_examples(spark: SparkSession) -> DataFrame:
    """Invented examples of every kind: data in other forms, and ordinary numbers and phrases that look like it."""
    part = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    digits = lambda salt, n: F.lpad(part(salt, 10**n).cast("string"), n, "0")
    pick = lambda salt, *texts: F.element_at(F.array(*map(F.lit, texts)), part(salt, len(texts)) + 1)
    head = F.concat(F.lit("4"), digits("a", 7), digits("b", 7))
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(head, d.cast("string"))), lambda n: F.call_function("luhn_check", n))[0]
    groups = F.array(*(part(x, 256).cast("string") for x in "cdef"))
    good = {"email": (F.concat(pick("g", "jo", "ann.li", "kim7", "b_ray", "info"), F.lit("@"), pick("h", "mail", "post7", "my-site", "uni.example"), pick("j", ".com", ".org", ".net")),
                      pick("k", "write to ", "mail: ", "I am ", "ask for ")),
            "ip": (F.array_join(groups, "."), pick("k", "server ", "from ", "client at ", "it is ")),
            "card": (checked, pick("k", "card ", "pay with ", "mine is ", "use ")),
            "phone": (F.when(part("i", 2) == 0, F.concat_ws(" ", F.lit("+1"), digits("l", 3), digits("m", 3), digits("n", 4))).otherwise(
                F.concat(F.lit("+1 ("), digits("l", 3), F.lit(") "), digits("m", 3), F.lit("-"), digits("n", 4))), pick("k", "call ", "phone: ", "reach me on ", "try "))}
    bad = {"email": (F.concat(pick("o", "back", "meet", "look", "arrive"), F.lit(" at "), pick("p", "noon", "home", "work.", "the")), F.lit("we ")),
           "ip": (F.concat_ws(", ", digits("q", 1), digits("r", 1), digits("s", 2), digits("t", 2)), pick("k", "see pages ", "rev ", "steps ", "in ")),
           "card": (F.concat_ws(" ", digits("q", 4), digits("r", 4), digits("s", 4), digits("t", 4)), pick("k", "order ", "token ", "sum ", "no. ")),
           "phone": (F.when(part("u", 2) == 0, F.concat_ws(" ", part("q", 9) + 1, digits("r", 3), digits("s", 3), digits("t", 3))).otherwise(
               F.concat_ws(" ", F.lit("978"), digits("q", 1), digits("r", 2), digits("s", 6), digits("t", 1))), pick("k", "has ", "ISBN ", "about ", "invoice "))}
    rows = []
    for label, made in ((1.0, good), (0.0, bad)):
        for kind, (value, before) in made.items():
            span = F.struct(F.lit(kind).alias("kind"), value.alias("value"))
            rows.append(F.struct(F.lit(kind).alias("kind"), (let(span, _disguised) if label else value).alias("value"), before.alias("before"),
                                 pick("v", "", " today", ".", ", thanks").alias("after"), F.lit(label).alias("label")))
    return spark.range(MADE_EXAMPLES).select(F.explode(F.array(*rows)).alias("c")).select(
        "c", F.col("c.label").alias("label"), F.xxhash64("c.value", "c.before").alias("_order"))


def train_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """Train the trees and calibrate a threshold per kind, on examples of the corpus and made ones.

    A kind whose precision is never reached gets no threshold: only its strict spans count.
    """
    named = [f"f{i}" for i in range(15)]
    examples = training_examples(docs, id_col, text_col).unionByName(made_examples(docs.sparkSession))
    examples = stored(examples.select(
        "label", "_order", F.col("c.kind").alias("kind"), F.array(*features(F.col("c"))).alias("x")), "span_examples")
    examples = examples.withColumn("held_back", F.pmod("_order", F.lit(4)) == 0)
    vectors = VectorAssembler(inputCols=named, outputCol="features").transform(
        examples.filter(~F.col("held_back")).select("label", *(F.col("x")[i].alias(n) for i, n in enumerate(named))))
    fitted = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(vectors.coalesce(2))
    trees = [(w, _tree(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)]
    model = SpanModel(trees, {})
    # Held-back examples by score, in hundredths of a point: at most some hundred rows per kind.
    steps = examples.filter("held_back").groupBy("kind", F.round(model.score(F.col("x")), 2).alias("score")).agg(
        F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    steps.sort(key=lambda r: -r["score"])
    def least_score(rows: list) -> float | None:
        """Halfway from the last score that keeps the precision to the next one below it, but never under 0."""
        best, right, n = None, 0, 0
        for row, below in zip(rows, [*rows[1:], None]):
            right, n = right + row["right"], n + row["n"]
            if row["score"] > 0 and right >= PRECISION * n:
                best = max(0.0, (row["score"] + below["score"]) / 2) if below else row["score"]
        return best

    for kind in KINDS:
        limit = least_score([r for r in steps if r["kind"] == kind])
        if limit is not None:
            model.limits[kind] = limit
    return model


def _apart(rated: Column) -> Column:
    """The best of the ``rated`` spans that overlap; one within another gives way to it, so that no digit of a number stays."""
    within = lambda r, o: (o["c"]["kind"] == r["c"]["kind"]) & (o["c"]["start"] <= r["c"]["start"]) & (o["c"]["end"] >= r["c"]["end"]) & (
        o["c"]["end"] - o["c"]["start"] > r["c"]["end"] - r["c"]["start"])
    whole = F.filter(rated, lambda r: ~F.exists(rated, lambda o: within(r, o)))
    ranked = F.sort_array(F.transform(whole, lambda r: F.struct(
        (-r["score"]).alias("rank"), (r["c"]["start"] - r["c"]["end"]).alias("size"), r["c"]["start"].alias("start"), F.struct(
            *(r["c"][x].alias(x) for x in ("kind", "start", "end", "value"))).alias("span"))))
    return F.aggregate(ranked, F.array().cast(f"array<{SPAN}>"), lambda acc, r: F.when(
        F.exists(acc, lambda s: _overlap(s, r["span"])), acc).otherwise(F.concat(acc, F.array(r["span"]))))


def added_spans(text: Column, strict: Column, model: SpanModel) -> Column:
    """Personal data in other forms, as the model finds it between the strict spans; added spans overlap no other span."""
    if not model.limits:
        return F.array().cast(f"array<{SPAN}>")
    limits = F.create_map(*(F.lit(x) for kv in model.limits.items() for x in kv))
    rated = F.transform(candidates(text, strict), lambda c: F.struct(
        let(F.array(*features(c)), model.score).alias("score"), c.alias("c")))
    passed = F.filter(rated, lambda r: ~_impossible(r["c"]) & ~_ordinary(r["c"]) & (r["score"] >= F.coalesce(F.element_at(limits, r["c"]["kind"]), F.lit(float("inf")))))
    return let(passed, _apart)


def personal_spans(text: Column, model: SpanModel) -> Column:
    """A struct of ``strict`` spans and ``added`` ones."""
    return let(F.coalesce(text, F.lit("")), lambda t: let(strict_spans(t), lambda s: F.struct(
        s.alias("strict"), added_spans(text, s, model).alias("added"))))


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``strict`` and ``added`` spans of every row.

    A null text counts as empty and has none. Repeated rows, null ids and an
    empty table need no special care: each row is looked at by itself.
    """
    model = train_spans(docs, id_col, text_col)
    return docs.select(F.col(id_col).alias("doc_id"), personal_spans(F.col(text_col), model).alias("s")).select("doc_id", "s.*")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    return _replaced(text, spans, lambda s, start, end: F.when(
        s["start"] == start, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts redacted; a null text stays null.

    Spark resolves nested expressions level by level and gives up after some hundred. So each step is resolved before the
    next is built on it, and what the steps find travels in the text's own column.
    """
    model = train_spans(docs, id_col, text_col)
    steps = [
        lambda t: F.struct(t.alias("text"), strict_spans(F.coalesce(t, F.lit(""))).alias("strict")),
        lambda v: F.struct(v["text"].alias("text"), v["strict"].alias("strict"), added_spans(F.coalesce(v["text"], F.lit("")), v["strict"], model).alias("added")),
        lambda v: redacted(v["text"], F.concat(v["strict"], v["added"])),
    ]
    return reduce(lambda df, step: df.withColumn(text_col, let(F.col(text_col), step)), steps, docs)


def _digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and place, joined by commas."""
    keyed = F.sort_array(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict spans by kind, their digest, and all spans."""
    spans = detect(documents(spark, data_dir))
    count = lambda k: F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return spans.select("doc_id", *map(count, KINDS), F.sha2(_digest(F.col("strict")), 256).alias("base_sha256"),
                        _digest(F.concat("strict", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))
