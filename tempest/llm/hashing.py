"""Fingerprints of words, windows and phrases as numpy arrays.

All are 64-bit and depend on content alone, so every task gives equal content
the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

#: Bytes of text that are named together. Enough to spare small texts most of the
#: calls, and few enough for the arrays to stay in the processor's cache.
TOGETHER = 200_000
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads 64-bit values; one salt is one hash function."""
    x = x + np.uint64((salt * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & (1 << 64) - 1)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = np.ones((2, 1), np.uint64)


def powers(size: int) -> np.ndarray:
    """The first ``size`` powers of the base and of its inverse."""
    global _powers
    if _powers.shape[1] < size:
        grown = np.empty((2, max(size, 2 * _powers.shape[1])), np.uint64)
        grown[0], grown[1] = BASE, _INVERSE
        grown[:, 0] = 1
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers[:, :size]


class Ranges:
    """Fingerprints of any ranges of a sequence of hashes."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all windows of ``size`` in order."""
        return (self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size]


_LETTERS = mix(np.arange(256, dtype=np.uint64), 77)
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def named_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A name for each word between ASCII white space, all in a few array operations,
    and the byte at which it starts."""
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[letters].astype(np.int8), prepend=1, append=1))
    return mix(Ranges(_LETTERS[letters])(edges[::2], edges[1::2])), edges[::2]


def word_names(text: bytes) -> np.ndarray:
    """The names alone."""
    return named_words(text)[0]


def texts_together(texts: Iterable[str | None], at_once: int = TOGETHER) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Groups of consecutive texts: which they are, the names of their words in one
    array with a 0 after each text, and where each text begins in it (one entry
    more than texts). A null text has no words."""
    held, size, done = [], 0, 0

    def group() -> tuple[slice, np.ndarray, np.ndarray]:
        names, at = named_words(b" ".join(held))
        ends = np.searchsorted(at, np.cumsum([len(raw) + 1 for raw in held]))
        return slice(done, done + len(held)), np.insert(names, ends, 0), np.r_[0, ends + np.arange(1, len(held) + 1)]

    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        if held and size + len(raw) > at_once:
            yield group()
            done += len(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield group()


def sliding(values: np.ndarray, size: int, combine=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = combine(values[:-width], values[width:])
        width *= 2
    return combine(values[: len(values) - (size - width)], values[size - width:]) if size > width else values


def frames(rows: Iterator[tuple], columns: tuple[str, ...], at_once: int = 200_000) -> Iterator[pd.DataFrame]:
    """Joins many small tuples of equally long arrays into few tables."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= at_once:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
