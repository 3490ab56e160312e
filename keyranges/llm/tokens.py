"""Word splitting and hashing of whole Arrow batches with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Everything works on the UTF-8 bytes of many texts at
once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for the bytes that separate words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


@dataclass
class Words:
    """The words of several texts: byte spans in ``data``, grouped by text.

    Words ``first[i]`` to ``first[i + 1]`` belong to text ``i``, whose bytes
    are ``data[bounds[i]:bounds[i + 1]]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Split a string column into runs of about ``max_bytes``; nulls become empty texts.

    Yields (index of the first text, texts). A longer text gets a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
        yield at, texts.slice(at, end - at)
        at = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a large_string array without nulls, and the bounds of each text."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    whole = np.frombuffer(data, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = SEPARATOR) -> Words:
    """Find the words of every text; no word crosses from one text to the next."""
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = inside[bounds[filled]]
    ends[bounds[filled + 1] - 1] = inside[bounds[filled + 1] - 1]
    start = np.flatnonzero(begins)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_PIECE + 1, _BASE)
_DOWN = _powers(_PIECE + 1, pow(_BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base, and of its inverse."""
    return (_UP, _DOWN) if n <= len(_UP) else (_powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64)))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from running sums of the bytes.

    Spans must be in order. They are hashed in pieces, so memory stays bounded
    for texts of any length.
    """
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = int(np.searchsorted(end, low + _PIECE, "right"))
        if to <= at:  # one span longer than a piece
            h = 0
            for k in range(low, end[at], _PIECE):
                part = data[k:min(k + _PIECE, end[at])].astype(np.uint64) + np.uint64(1)
                h = (h * 31 + int((part * _UP[:len(part)]).sum(dtype=np.uint64))) % (1 << 64)
            out[at] = h
            at += 1
            continue
        size = int(end[to - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low:low + size].astype(np.uint64) + np.uint64(1)) * _UP[:size], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return mixed(out)


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``width`` words that lies within one text.

    Returns the window hashes and the index of each window's first word.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mixed(h[at]), at
