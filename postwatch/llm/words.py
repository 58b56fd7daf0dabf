"""Words of many texts at once, as 64-bit fingerprints.

A-Z is lower-cased and ASCII white space separates words, both of which work on
UTF-8 bytes. All words of a batch are hashed with a handful of array operations: a
running sum of byte values times powers of a base gives every word's polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is still handled whole.
SLAB = 1 << 21
_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUES = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hasher:
    """Finds and fingerprints words; keeps its tables of powers between calls."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, SLAB * 2), _powers(_INVERSE, SLAB * 2)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints of all words in order, the number of words per text, and each word's length and last three bytes."""
        data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), "u1")]
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        space = _SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edge[::2], edge[1::2]
        sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_VALUES[data] * self.up[: len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts])
        sizes = np.fromiter((len(t) + 1 for t in texts), "i8", len(texts))
        counts = np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)
        last = [np.where(ends - k >= starts, data[ends - k], 0).astype("i8") for k in (1, 2, 3)]
        shape = np.minimum(ends - starts, 255) << 24 | last[2] << 16 | last[1] << 8 | last[0]
        return hashes, counts, shape


def slabs(batches: Iterator[pa.RecordBatch], column: int, size: int = SLAB) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in runs of about ``size`` bytes of text, with the texts as bytes (null: empty)."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        begin = total = 0
        run: list[bytes] = []
        for i, text in enumerate(texts):
            run.append(text.as_py() or b"")
            total += len(run[-1])
            if total >= size or i == len(texts) - 1:
                yield batch.slice(begin, i + 1 - begin), run
                begin, total, run = i + 1, 0, []
