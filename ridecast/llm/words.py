"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. All functions work on whole Arrow batches with
numpy, in slices of a few megabytes, so a task's memory does not depend on the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Words:
    """Words of several texts, one after the other.

    ``hashes[rows[i]:rows[i + 1]]`` are those of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``limit`` bytes; nulls become empty texts.

    A longer single text stays whole, in a slice of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield begin, texts.slice(begin, i - begin)
            begin, total = i, 0
        total += int(size)
    if begin < len(texts):
        yield begin, texts.slice(begin)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a large-binary array without nulls; ``lower`` folds A-Z only."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    white = _WHITE[data]
    before = np.concatenate(([True], white[:-1]))
    before[offsets[:-1][offsets[:-1] < n]] = True
    after = np.concatenate((white[1:], [True]))
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~white)
    ends = np.flatnonzero(after & ~white) + 1
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive word hashes (also across texts)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= np.uint64(_BASE)
        out += hashes[j:j + n]
    return mix(out)
