"""Seeded local alignment of short passages against the words of many texts.

Passages and texts are sequences of word hashes. Windows of words that both
share give the diagonals on which a passage may stand in a text; local alignment
in a band around the diagonal then says how much of it is there, and where.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyranges.llm.tokens import Words, hash_spans, split_words, utf8_bytes, window_hashes

#: Words are runs of letters and digits; all other ASCII characters separate them.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(b).isalnum() for b in range(128)]

MATCH, MISMATCH, GAP = 2, -1, -1
_SCORE, _MATCHED, _PLACE = 1 << 42, 1 << 21, (1 << 21) - 1


def hashed_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of a large_string array without regard to case, and their hashes."""
    words = split_words(*utf8_bytes(pc.utf8_lower(texts)), PUNCTUATION)
    return words, hash_spans(words.data, words.start, words.end)


@dataclass
class Passages:
    """Passages laid end to end: ``first`` bounds each, as for ``Words``."""

    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Passages:
        words, hashes = hashed_words(pa.array(texts, pa.large_string()))
        return cls(hashes, words.first)


@dataclass
class Seeds:
    """Inverted index from a window's hash to the passages that have it."""

    key: np.ndarray
    passage: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, passages: Passages, width: int, span: int = 1) -> Seeds:
        """Index the windows of ``width`` words; of every ``span`` in a row at least that with the lowest hash.

        A passage shorter than ``width`` has no window and cannot be found.
        """
        key, at = window_hashes(passages.hashes, passages.first, width)
        passage = np.searchsorted(passages.first, at, "right") - 1
        chosen = np.zeros(len(key), bool)
        for p in np.unique(passage):
            own = np.flatnonzero(passage == p)
            for k in range(max(1, len(own) - span + 1)):
                part = own[k:k + span]
                chosen[part[np.argmin(key[part])]] = True
        order = np.flatnonzero(chosen)[np.argsort(key[chosen], kind="stable")]
        return cls(key[order], passage[order], (at - passages.first[passage])[order])

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (index of a window, index of a seed) with equal hashes."""
        low = np.searchsorted(self.key, windows, "left")
        hit = np.flatnonzero(self.key[np.minimum(low, len(self.key) - 1)] == windows) if len(self.key) else low[:0]
        count = np.searchsorted(self.key, windows[hit], "right") - low[hit]
        seed = np.repeat(low[hit], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), seed


def align(text: np.ndarray, low: np.ndarray, high: np.ndarray, passages: Passages, passage: np.ndarray,
          diagonal: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
    """Best local alignment of each candidate: (score, matched words, first word, end word).

    Candidate c sets ``passage[c]`` against ``text[low[c]:high[c]]`` with its first
    word near position ``diagonal[c]``. Only cells at most ``reach[c]`` words off the
    diagonal are looked at.
    """
    n, band = len(passage), int(reach.max(initial=0))
    size = np.diff(passages.first)[passage]
    best, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    across = np.arange(2 * band + 1)
    slope = across * (-GAP * _SCORE)
    near = np.abs(across - band) <= reach[:, None]
    # A cell holds score, matched words and start in one integer, so one maximum keeps all three.
    before = np.full((n, 2 * band + 1), -_SCORE * 1_000_000)
    for i in range(int(size.max(initial=0))):
        at = diagonal[:, None] + (i - band) + across
        inside = near & (at >= low[:, None]) & (at < high[:, None]) & (i < size)[:, None]
        word = passages.hashes[np.minimum(passages.first[passage] + i, len(passages.hashes) - 1)]
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == word[:, None])
        fresh = _PLACE - (i + across)
        now = np.maximum(before, fresh) + np.where(same, MATCH * _SCORE + _MATCHED, MISMATCH * _SCORE)
        now[:, :-1] = np.maximum(now[:, :-1], before[:, 1:] + GAP * _SCORE)
        now = np.where(inside, now, -_SCORE * 1_000_000)
        now = np.maximum.accumulate(now + slope, 1) - slope
        top = now.argmax(1)
        value = now[np.arange(n), top]
        better = value > best
        best[better], end[better] = value[better], (at[np.arange(n), top] + 1)[better]
        before = now
    start = diagonal - band + _PLACE - (best & _PLACE)
    return best // _SCORE, best // _MATCHED % _MATCHED, start, end


def find_passages(texts: pa.Array, passages: Passages, seeds: Seeds, width: int, band: int) -> dict[str, np.ndarray]:
    """Alignments of all passages that share a seed with a text, as ``best_alignments`` returns them."""
    words, hashes = hashed_words(texts)
    windows, at = window_hashes(hashes, words.first, width)
    window, seed = seeds.find(windows)
    passage, diagonal = seeds.passage[seed], at[window] - seeds.offset[seed]
    text = np.searchsorted(words.first, at[window], "right") - 1
    # Hits on close diagonals are one candidate.
    _, one = np.unique(np.stack([text, passage, diagonal // (band + 1)]), axis=1, return_index=True)
    return best_alignments(words, hashes, passages, text[one], passage[one], diagonal[one], np.full(len(one), 2 * band))


def best_alignments(words: Words, hashes: np.ndarray, passages: Passages, text: np.ndarray, passage: np.ndarray,
                    diagonal: np.ndarray, reach: np.ndarray, batch: int = 1 << 20) -> dict[str, np.ndarray]:
    """Align each candidate passage with its text, near its diagonal.

    Of alignments of the same passage that overlap in a text, only the best is kept.
    Returns arrays: text, passage, score, matched, and first and end word within the text.
    """
    found = []
    rows = max(1, batch // (2 * int(reach.max(initial=0)) + 1))
    for k in range(0, len(text), rows):
        part = slice(k, k + rows)
        found.append(np.stack([text[part], passage[part], *align(
            hashes, words.first[text[part]], words.first[text[part] + 1], passages, passage[part],
            diagonal[part], reach[part])]))
    table = np.concatenate(found, 1) if found else np.zeros((6, 0), np.int64)
    order = np.lexsort((table[4], -table[2], table[1], table[0]))
    kept, last, spans = [], None, []
    for c in order.tolist():
        t, p, score, _, first, end = table[:, c].tolist()
        if (t, p) != last:
            last, spans = (t, p), []
        if score > 0 and all(end <= a or first >= b for a, b in spans):
            spans.append((first, end))
            kept.append(c)
    table = table[:, kept]
    base = words.first[table[0]]
    return dict(zip(("text", "passage", "score", "matched", "first", "end"),
                    [*table[:4], table[4] - base, table[5] - base]))


def character_span(text: str, first: int, end: int) -> tuple[int, int]:
    """Code points that the words ``first`` to ``end`` of ``text`` span."""
    words = split_words(*utf8_bytes(pa.array([text], pa.large_string())), PUNCTUATION)
    heads = np.cumsum((words.data & 0xC0) != 0x80)
    return int(heads[words.start[first]]) - 1, int(heads[words.end[end - 1] - 1])
