"""Scoring texts with a hidden Markov language model.

Latent states follow each other as the text runs and emit word classes; a class
(a short word of its own, or an ending) emits its words by how often the corpus has
them. The states are trained by Baum-Welch: every task runs the forward and the
backward recursion over its whole texts and the expected counts are summed over
the cluster. A text's score is its exact likelihood by the scaled forward recursion.

Texts are read once and kept as blocks of word numbers with each block's own
vocabulary. Corpus-wide counts are summed per word over the blocks' vocabularies,
which are much smaller than the texts, and come back to each block the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, stored
from .words import Hasher, slabs

STATES = 6
#: Word classes: the end of a text, short words by themselves, longer words by their ending.
CLASSES = 256
#: Baum-Welch rounds over a bounded sample of blocks for a start, and then over all training texts.
FIRST_ROUNDS, SAMPLE_BLOCKS, SAMPLE_TEXTS = 12, 2, 1000
ROUNDS = 2
BLOCK_BYTES = 1 << 23
#: Words between two rescalings; texts are cut here so that all can be worked on side by side.
STRIDE = 64


def word_class(shape: np.ndarray) -> np.ndarray:
    """Class 1 to 255 from a word's length and last three bytes."""
    short, key = shape >> 24 <= 3, (shape & 0xFFFFFF) * 2654435761 >> 7
    return np.where(short, 1 + key % 127, 128 + (key & 0x1FFFFFFF) % 128).astype("u1")


def text_blocks(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of whole texts: their word numbers, and per word its fingerprint, class and count in training texts."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rows, held_bytes = Hasher(), [], 0

        def block() -> pa.RecordBatch:
            words, inverse = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
            sizes, held = np.concatenate([r[3] for r in rows]), np.concatenate([r[1] for r in rows])
            classes = np.zeros(len(words), "u1")
            classes[inverse] = np.concatenate([r[4] for r in rows])
            train = np.bincount(inverse, weights=~np.repeat(held, sizes), minlength=len(words)).astype("i8")
            # Frequent words get small numbers, which are stored in less space.
            order = np.argsort(-np.bincount(inverse, minlength=len(words)), kind="stable")
            number = np.empty(len(words), "<u4")
            number[order] = np.arange(len(words))
            ids = pa.chunked_array([r[0] for r in rows]).combine_chunks()
            lists = [ids, pa.array(held), pa.array(sizes), pa.array(words[order].view("i8")), pa.array(train[order])]
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), *(pa.array([x.tolist()], pa.list_(x.type)) if x is ids else
                                                       pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                 pa.array([classes[order].tobytes()]), pa.array([number[inverse].tobytes()])], names)

        for batch, texts in slabs(batches, 2):
            hashes, counts, shape = hasher(texts)
            rows.append((batch.column(0), np.array(batch.column(1).to_pylist(), bool), hashes, counts, word_class(shape)))
            held_bytes += sum(map(len, texts))
            if held_bytes >= BLOCK_BYTES:
                yield block()
                rows, held_bytes = [], 0
        if rows:
            yield block()

    names = ["block", "doc_ids", "held", "sizes", "words", "train", "classes", "numbers"]
    return docs.select(F.col(id_col).cast("long"), held_out, text_col).mapInArrow(
        blocks, "block long, doc_ids array<long>, held array<boolean>, sizes array<long>, words array<long>, "
                "train array<long>, classes binary, numbers binary")


class StateModel:
    """Transition and emission probabilities, with the distribution of the state before the first word."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def initial(cls) -> StateModel:
        noise = np.random.default_rng(5).dirichlet(np.full(CLASSES, 2.0), STATES)
        move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), move, noise)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> StateModel:
        share = lambda x, least: (x + least) / (x + least).sum(-1, keepdims=True)
        start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
        return cls(share(start, 1e-3), share(move.reshape(STATES, STATES), 1e-3), share(emit.reshape(STATES, CLASSES), 0.01))


class Strides:
    """Class sequences cut into strides, longest first, with each text's strides in order."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        per_text = -(-sizes // STRIDE)
        self.texts = np.repeat(np.arange(len(sizes)), per_text)
        nth = np.arange(len(self.texts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        length = np.minimum(STRIDE, sizes[self.texts] - nth * STRIDE)
        begin = np.repeat(np.cumsum(sizes) - sizes, per_text) + nth * STRIDE
        order = np.argsort(-length, kind="stable")
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
        self.begin, self.symbols, self.n_texts = begin[order], symbols, len(sizes)
        self.active = [int((length > t).sum()) for t in range(STRIDE)]
        by_nth = np.argsort(nth, kind="stable")
        bounds = np.searchsorted(nth[by_nth], np.arange(nth.max(initial=-1) + 2))
        #: For the 1st, 2nd, ... stride of every text that has one: the texts and the strides' places.
        self.steps = [(self.texts[s], place[s]) for s in (by_nth[a:b] for a, b in zip(bounds, bounds[1:]))]

    def at(self, t: int) -> np.ndarray:
        return self.symbols[self.begin[: self.active[t]] + t]


def _scaled(x: np.ndarray, logs: np.ndarray) -> np.ndarray:
    size = x.max(axis=tuple(range(1, x.ndim)))
    logs += np.log10(size)
    return x / size.reshape(-1, *[1] * (x.ndim - 1))


def forward(model: StateModel, strides: Strides, keep: bool = False) -> tuple:
    """log10 likelihood of each text; with ``keep`` also the strides' products and the states before each."""
    n, emit = len(strides.begin), model.emit.T.copy()
    products, logs = np.tile(np.eye(STATES), (n, 1, 1)), np.zeros(n)
    for t, live in enumerate(strides.active):
        if not live:
            break
        moved = (products[:live].reshape(-1, STATES) @ model.move).reshape(live, STATES, STATES)
        products[:live] = moved * emit[strides.at(t)][:, None]
        if t % 16 == 15:
            products[:live] = _scaled(products[:live], logs[:live])
    states, total = np.tile(model.start, (strides.n_texts, 1)), np.zeros(strides.n_texts)
    before = np.empty((n, STATES)) if keep else None
    for texts, places in strides.steps:
        if keep:
            before[places] = states[texts]
        here = total[texts] + logs[places]
        states[texts] = _scaled(np.einsum("tk,tkl->tl", states[texts], products[places]), here)
        total[texts] = here
    return total + np.log10(states.sum(1)), products, before


def expected_counts(model: StateModel, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Baum-Welch counts over whole texts: first states, moves and emissions."""
    strides = Strides(symbols, sizes)
    _, products, before = forward(model, strides, keep=True)
    after = np.ones((len(strides.begin), STATES))
    ahead = np.ones((strides.n_texts, STATES))
    for texts, places in reversed(strides.steps):
        after[places] = ahead[texts]
        ahead[texts] = _scaled(np.einsum("tkl,tl->tk", products[places], ahead[texts]), np.zeros(len(texts)))
    first = model.start * ahead
    emit = model.emit.T.copy()
    ahead_of, behind = [before], before
    for t, live in enumerate(strides.active):
        behind = (behind[:live] @ model.move) * emit[strides.at(t)]
        behind /= behind.sum(1, keepdims=True)
        ahead_of.append(behind)
    moves, seen = np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    for t in range(STRIDE - 1, -1, -1):
        live = strides.active[t]
        if not live:
            continue
        x = strides.at(t)
        here = emit[x] * after[:live]
        weight = ((ahead_of[t][:live] @ model.move) * here).sum(1, keepdims=True)
        moves += ahead_of[t][:live].T @ (here / weight)
        likely = ahead_of[t + 1] * after[:live]
        likely /= likely.sum(1, keepdims=True)
        for k in range(STATES):
            seen[:, k] += np.bincount(x, weights=likely[:, k], minlength=CLASSES)
        back = here @ model.move.T
        after[:live] = back / back.max(1, keepdims=True)
    return np.concatenate([(first / first.sum(1, keepdims=True)).sum(0), (moves * model.move).ravel(), seen.T.ravel()])


def with_ends(numbers: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Insert the end token after each text."""
    return np.insert(numbers, np.cumsum(sizes), end), sizes + 1


def training_symbols(classes: bytes, numbers: bytes, sizes: list[int], held: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    symbols, lengths = with_ends(np.frombuffer(classes, "u1")[np.frombuffer(numbers, "<u4")], np.array(sizes, "i8"), 0)
    train = ~np.array(held, bool)
    return symbols[np.repeat(train, lengths)], lengths[train]


def train_states(blocks: DataFrame) -> StateModel:
    """Fit the states to the training texts of all ``blocks``."""
    parts = blocks.select("classes", "numbers", "sizes", "held")
    model = StateModel.initial()
    sample = [training_symbols(*row) for row in blocks.orderBy("block").select(*parts.columns).limit(SAMPLE_BLOCKS).collect()]
    sample = [(x[: int(n[:SAMPLE_TEXTS].sum())], n[:SAMPLE_TEXTS]) for x, n in sample if len(n)]
    for _ in range(FIRST_ROUNDS if sample else 0):
        model = StateModel.from_counts(sum(expected_counts(model, x, n) for x, n in sample))
    for _ in range(ROUNDS if sample else 0):
        def count(batches: Iterator[pa.RecordBatch], model: StateModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES**2 + STATES * CLASSES)
            for batch in batches:
                for row in zip(*(batch.column(i) for i in range(4))):
                    symbols, sizes = training_symbols(*(x.as_py() for x in row))
                    if len(sizes):
                        total += expected_counts(model, symbols, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype="i4")), pa.array(total)], ["cell", "n"])

        cells = parts.mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
        model = StateModel.from_counts(np.array([r["n"] for r in sorted(cells)]))
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its length in tokens, its unigram score and its likelihood under the model, in log10.

    Tokens are the words and one end. A null or empty text has only the end.
    Texts where ``held_out`` is true are scored but not learnt from. Repeated
    rows count as often as they occur; null ids stay null. An empty table gives an
    empty result, and without training texts every token counts as unseen.
    """
    blocks = stored(text_blocks(docs, held_out, id_col, text_col), "text_blocks")
    size = blocks.select(F.explode(F.arrays_zip("held", "sizes")).alias("d")).filter(~F.col("d.held")).agg(
        F.count("*").alias("texts"), F.coalesce(F.sum("d.sizes"), F.lit(0)).alias("words")).first()
    # A word has one row per block that uses it, so even the most frequent word has few.
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "train"))).select(
        "block", "pos", F.col("col.words").alias("word"), F.col("col.train").alias("train"))
    same = Window.partitionBy("word")
    counted = entries.withColumn("n", F.sum("train").over(same)).withColumn(
        "first", F.row_number().over(same.orderBy("block")) == 1)
    counted_words = stored(counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pos", "n", "first"))).alias("e")).select(
        "block", F.col("e.n").alias("counts"), F.col("e.first").alias("firsts")), "word_counts")
    known = blocks.select("block", "classes").join(counted_words, "block")

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CLASSES))
        for batch in batches:
            for classes, counts, firsts in zip(*(batch.column(i) for i in range(3))):
                n = counts.values.to_numpy()
                new = firsts.values.to_numpy(zero_copy_only=False) & (n > 0)
                x = np.frombuffer(classes.as_py(), "u1")[new]
                total += np.bincount(x, n[new], CLASSES), np.bincount(x, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES, dtype="i4")), *map(pa.array, total)], ["class", "n", "v"])

    classes = known.select("classes", "counts", "firsts").mapInArrow(by_class, "class int, n double, v double").groupBy(
        "class").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in classes:
        class_tokens[row["class"]], class_words[row["class"]] = row["n"], row["v"]
    texts, tokens = size["texts"], size["words"] + size["texts"]
    vocabulary = class_words.sum() + (texts > 0)
    model = train_states(blocks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = np.log10(tokens + 0.5 * (vocabulary + 1))
        for batch in batches:
            for ids, held, sizes, kinds, numbers, counts in zip(*(batch.column(i) for i in range(6))):
                kinds, numbers, sizes = np.frombuffer(kinds.as_py(), "u1"), np.frombuffer(numbers.as_py(), "<u4"), sizes.values.to_numpy()
                n = np.append(counts.values.to_numpy(), texts)
                single = np.log10(n + 0.5)
                given = single - np.log10(class_tokens + 0.5 * (class_words + 1))[np.append(kinds, 0)]
                given[-1] = 0.0  # the class of ends holds nothing else
                numbers, lengths = with_ends(numbers, sizes, len(kinds))
                begins = np.cumsum(lengths) - lengths
                total = lambda x: np.add.reduceat(x[numbers], begins)
                likely = forward(model, Strides(np.append(kinds, 0)[numbers], lengths))[0] + total(given)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, held.values, pa.array(lengths), pa.array(total((n > 0).astype("i8"))),
                     pa.array(total(single - unit)), pa.array(likely)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    # A block of empty texts has no words and so no counts.
    counts = F.coalesce("counts", F.array().cast("array<long>"))
    scored = blocks.join(counted_words, "block", "left").select("doc_ids", "held", "sizes", "classes", "numbers", counts).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from four fifths of them; the id's checksum holds out the rest."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(documents(spark, data_dir), checksum % 5 == 1)
