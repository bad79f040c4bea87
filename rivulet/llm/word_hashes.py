"""64-bit hashes of the words of many texts at once, with numpy on Arrow's string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z, all other characters as they are. Equal words get equal hashes in
every process. Different words share a hash with a chance of about one in 2^64 per pair, which
the callers accept in place of carrying the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [9, 10, 11, 12, 13, 32]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (one to one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    have = _POWERS.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES) + 1
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        have = (tables[0], tables[1])
        if size <= SLICE_BYTES + 1:
            _POWERS[0] = have
    return have


def _slice_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in ``data`` and, per text starting at ``starts``, how many words."""
    n = len(data)
    if n == 0:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), none, none, np.zeros(len(starts), np.int64)
    up, inverse = powers(n)
    values = _VALUES[data]
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = values != 0
    border = np.zeros(n + 1, dtype=bool)
    border[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverse[begin])
    edges = np.searchsorted(begin, np.append(starts, n))
    return hashes, begin, end, np.diff(edges)


@dataclass
class Words:
    """The words of some texts: ``hashes``, their places in the bytes ``data``, and each text's range in ``offsets``."""

    first: int
    data: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def located_words(texts: pa.Array) -> Iterator[Words]:
    """The words of all texts by slices; ``first`` is the index of a slice's first text.

    A slice holds whole texts of about a megabyte together, or one longer text. Null texts have
    no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first]:offsets[last]]
        hashes, begin, end, counts = _slice_hashes(part, offsets[first:last] - offsets[first])
        yield Words(first, part, hashes, begin, end, np.concatenate(([0], np.cumsum(counts))))
        first = last


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, offsets of each text's words) per slice of ``located_words``."""
    for words in located_words(texts):
        yield words.first, words.hashes, words.offsets


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of one text.

    A text with fewer words is one shingle; a text without words has none.
    """
    n = len(words)
    if n == 0:
        return np.empty(0, np.uint64)
    wide = max(n - width + 1, 1)
    out = np.full(wide, np.uint64(min(n, width)))
    for i in range(min(n, width)):
        out = mix(out + words[i:i + wide])
    return np.unique(out)
