"""Lines that repeat across documents, exactly or with a few edits.

Two lines within k edits of each other agree on at least one of k + 1 segments of
the shorter one. So each line is indexed under its segments, and looks up the
substrings that could match a segment of a line of its own length or a little
less. Lines that meet are compared by a banded bit-parallel edit distance.

The same is done with whole words in place of characters, so that a long line is
linked to a copy with other words in it. The longer the line, the more words may
differ. The number of look-ups grows with the cube of the edits allowed, so these
grow with the cube root of the length, and the work stays in proportion to the text.

Lines go through the cluster as 64-bit hashes. Only lines that met another one
are fetched as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.linking import components, connect_groups, split_large_buckets, whole_groups
from keyranges.llm.storage import kept, small
from keyranges.llm.tokens import SEPARATOR, chunks, mixed, powers

MAX_EDITS = 2
#: Shorter lines repeat only if they are equal.
MIN_CHARS = 24
#: Words from which a line may differ by 1, 2, 3 ... whole words.
WORD_STEPS = np.array([10, *(-(-5 * k ** 3 // 2) for k in range(2, 400))])
WORD = re.compile(r"\S+", re.ASCII)
BUCKET_ROWS = 2000
#: Code points of text whose keys are sorted by one task, some twelve to a key.
TASK_CHARS = 16 << 20


class Lines:
    """All lines of several texts as code points, with hashes of any part in constant time."""

    def __init__(self, texts: pa.Array):
        self.text = "\n".join(texts.to_pylist())
        codes = np.frombuffer((self.text + "\n").encode("utf-32-le"), np.uint32)
        up, self._down = powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=self._sums[1:])
        breaks = np.flatnonzero(codes == 10)
        start, end = np.concatenate([[0], breaks[:-1] + 1]), breaks
        size = np.array([len(t) + 1 for t in texts.to_pylist()])
        heads = np.cumsum(size) - size
        self.document = np.searchsorted(heads, start, "right") - 1
        self.number = np.arange(len(start)) - np.searchsorted(start, heads)[self.document]
        blank = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(~SEPARATOR[np.minimum(codes, 255)] | (codes > 255), out=blank[1:])
        worded = np.flatnonzero(blank[end] > blank[start])
        self.document, self.number = self.document[worded], self.number[worded]
        self.start, self.end = start[worded], end[worded]
        self.key = self.hash(self.start, self.end).view(np.int64)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def of(self, k: int) -> str:
        return self.text[self.start[k]:self.end[k]]


class LineWords(Lines):
    """The same lines as sequences of words: ``start`` and ``end`` count words, not code points."""

    def __init__(self, lines: Lines):
        codes = np.frombuffer(("\n" + lines.text + "\n").encode("utf-32-le"), np.uint32)
        inside = ~SEPARATOR[np.minimum(codes, 255)] | (codes > 255)
        first = np.flatnonzero(inside[1:] & ~inside[:-1])
        words = lines.hash(first, np.flatnonzero(inside[:-1] & ~inside[1:]))
        up, self._down = powers(len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:len(words)], out=self._sums[1:])
        self.start, self.end = np.searchsorted(first, lines.start), np.searchsorted(first, lines.end)


def word_edits(n_words: np.ndarray) -> np.ndarray:
    """How many words may be added, removed or replaced in lines of which the longer has ``n_words``."""
    return np.searchsorted(WORD_STEPS, n_words, "right")


Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def word_segment_keys(lines: Lines, own: np.ndarray) -> Iterator[Keys]:
    """As ``segment_keys``, for edits of whole words."""
    words = LineWords(lines)
    size = words.end[own] - words.start[own]
    for k in range(1, int(word_edits(size.max(initial=0))) + 2):
        # A line that is a little too short for k edits can still be the shorter one of two.
        fit = own[(size >= WORD_STEPS[k - 1] - k) & (size < WORD_STEPS[k])]
        if len(fit):
            yield segment_keys(words, fit, k, k + 1)


@cache
def _look_ups(max_edits: int) -> np.ndarray:
    """How much shorter the other line is, its segment, and how far that may have moved: one column for each case."""
    # Edits before and after the segment bound how far it can have moved.
    return np.array([(shorter, i, shift) for shorter in range(max_edits + 1) for i in range(max_edits + 1)
                     for shift in range(max(-i, shorter - (max_edits - i)), min(i, shorter + max_edits - i) + 1)]).T


def segment_keys(lines: Lines, own: np.ndarray, max_edits: int, min_chars: int) -> Keys:
    """Index keys of lines and the keys they look up: keys, line positions, and 1 for each look-up."""
    parts = max_edits + 1
    shorter, i, shift = _look_ups(max_edits)
    size = (lines.end[own] - lines.start[own])[:, None]
    length = size - shorter
    low, high = i * length // parts, (i + 1) * length // parts
    line, case = np.nonzero((length >= min_chars) & (low + shift >= 0) & (high + shift <= size))
    start = lines.start[own[line]] + shift[case]
    salt = (length[line, case] * parts + i[case]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = mixed(lines.hash(start + low[line, case], start + high[line, case]) + salt)
    return keys, own[line], ((shorter != 0) | (shift != 0))[case].astype(np.int8)


def within_edits(a: str, b: str, k: int) -> bool:
    """Whether at most ``k`` code points must be inserted, deleted or replaced to turn a into b.

    ``reach[e]`` has a bit for each diagonal of the band on which e edits suffice so far.
    """
    if abs(len(a) - len(b)) > k:
        return False
    band = range(2 * k + 1)
    padded = "\0" * k + a + "\0" * (2 * k + 1)
    inside = [(1 << (2 * k + 1)) - 1] * (k + 1)
    reach = [sum(1 << k + d for d in range(e + 1)) for e in range(k + 1)]
    for j, c in enumerate(b):
        window = padded[j:j + 2 * k + 1]
        same = sum(1 << o for o in band if window[o] == c and 0 <= j + o - k < len(a)) if c in window else 0
        before, now = 0, []
        for e in range(k + 1):
            state = reach[e] & same
            if e:
                state |= before | before >> 1 | now[e - 1] << 1
            now.append(state & inside[e])
            before = reach[e]
        reach = now
        if not reach[k]:
            return False
    return bool(reach[k] >> (len(a) - len(b) + k) & 1)


def within_word_edits(a: list[str], b: list[str], k: int) -> bool:
    """Whether at most ``k`` words must be inserted, deleted or replaced to turn a into b.

    ``far[d]`` is how much of a can be matched with the edits so far, ending d words further on in b.
    """
    n, m = len(a), len(b)
    if abs(n - m) > k:
        return False
    far: dict[int, int] = {}
    for e in range(k + 1):
        now = {}
        for d in range(-min(e, n), min(e, m) + 1):
            i = min(max(far.get(d, -2) + 1, far.get(d - 1, -2), far.get(d + 1, -2) + 1), n, m - d) if e else 0
            if i < max(0, -d):
                continue
            while i < n and i + d < m and a[i] == b[i + d]:
                i += 1
            now[d] = i
        if now.get(m - n) == n:
            return True
        far = now
    return False


def letter_counts(texts: list[str]) -> np.ndarray:
    """Counts of each text's code points in 32 classes; one edit changes at most two of them by one."""
    size = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    place = np.repeat(np.arange(len(texts)) * 32, size) + (codes & 31)
    return np.bincount(place, minlength=32 * len(texts)).reshape(-1, 32).astype(np.int32)


def _mapped_lines(docs: DataFrame, make, schema: str) -> DataFrame:
    """Apply ``make(doc_ids, lines, seen)`` to all lines; ``seen`` is a set that lasts for the task."""
    def mapped(batches):
        seen: set[int] = set()
        for batch in batches:
            for at, texts in chunks(batch.column(1), 1 << 20):
                yield from make(batch.column(0).slice(at, len(texts)), Lines(texts), seen)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(mapped, schema)


def _new(lines: Lines, seen: set[int]) -> np.ndarray:
    """Positions of lines whose hash this task has not met before."""
    keys, first = np.unique(lines.key, return_index=True)
    new = [k not in seen for k in keys.tolist()]
    seen.update(keys.tolist())
    return first[np.array(new, bool)]


def similar_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links (a, b) between the hashes of different lines that connect all within ``max_edits`` or ``word_edits``."""
    def keys(ids, lines, seen):
        new = _new(lines, seen)
        found = [segment_keys(lines, new, max_edits, min_chars), *word_segment_keys(lines, new)]
        bucket, line, probe = map(np.concatenate, zip(*found))
        yield pa.record_batch([pa.array(bucket.view(np.int64)), pa.array(lines.key[line]), pa.array(probe)],
                              ["bucket", "line", "probe"])

    def met(batches):
        rows = pa.Table.from_batches(batches, arrow)
        if not len(rows):
            return
        bucket, line, probe = (rows[c].to_numpy() for c in arrow.names)
        order = np.argsort(bucket)
        bucket, line, probe = bucket[order], line[order], probe[order]
        head = np.diff(bucket, prepend=~bucket[0]) != 0
        starts = np.flatnonzero(head)
        use = ((np.minimum.reduceat(line, starts) != np.maximum.reduceat(line, starts))
               & (np.minimum.reduceat(probe, starts) == 0))
        left = use[np.cumsum(head) - 1]
        yield pa.record_batch([pa.array(x[left]) for x in (bucket, line, probe)], arrow.names)

    schema = "bucket long, line long, probe byte"
    arrow = pa.schema([("bucket", pa.int64()), ("line", pa.int64()), ("probe", pa.int8())])
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = kept(_mapped_lines(docs, keys, schema).repartition(max(32, size // TASK_CHARS), "bucket")
                   .mapInArrow(met, schema).distinct(), "line-buckets")
    wanted = kept(buckets.select("line").distinct(), "lines-met")

    def texts(ids, lines, seen):
        new = _new(lines, seen)
        yield pa.record_batch([pa.array(lines.key[new]), pa.array([lines.of(k) for k in new.tolist()], pa.string())],
                              ["line", "text"])

    written = (_mapped_lines(docs, texts, "line long, text string").join(small(wanted), "line")
               .groupBy("line").agg(F.first("text").alias("text")))
    rows = split_large_buckets(buckets, "bucket", "line", BUCKET_ROWS).join(written, "line")

    def compared(batches):
        for table, starts in whole_groups(batches, ["bucket", "cell"], 5000):
            line, probe, text = table["line"].to_numpy(), table["probe"].to_numpy(), table["text"].to_pylist()
            counts, size = letter_counts(text), np.array([len(t) for t in text])
            words = [WORD.findall(t) for t in text]
            n_words = np.array([len(w) for w in words])

            def alike(i, j):
                near = ((probe[i] == 0) & (np.minimum(size[i], size[j]) >= min_chars)
                        & (np.abs(counts[i] - counts[j]).sum(1) <= 2 * max_edits))
                for k in np.flatnonzero(near).tolist():
                    near[k] = within_edits(text[i[k]], text[j[k]], max_edits)
                edits = word_edits(np.maximum(n_words[i], n_words[j]))
                for k in np.flatnonzero(~near & (probe[i] == 0) & (np.abs(n_words[i] - n_words[j]) <= edits) & (edits > 0)).tolist():
                    near[k] = within_word_edits(words[i[k]], words[j[k]], int(edits[k]))
                return near

            root = connect_groups(starts, alike)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(line[linked]), pa.array(line[root[linked]])], ["a", "b"])

    return (rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "probe", "text")
            .mapInArrow(compared, "a long, b long").where("a <> b"))


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines to drop so that of all lines linked by few edits one stays.

    Linked are lines at most ``max_edits`` code points apart, and lines of ten words
    or more that differ in no more whole words than ``word_edits`` allows: 1 from 10
    words, 2 from 20, 3 from 68, 4 from 160, and so on.

    Returns one row per doc_id: n_lines (lines with a word) and ``repeats``, the
    lines that repeat an earlier one: line_no (from 0, all lines counted) and the
    first such line's kept_doc_id and kept_line_no, in order of doc_id and place.
    Lines under ``min_chars`` code points and ten words must be equal. Null and empty texts have
    no lines; rows with one doc_id, null included, count as one document; an empty
    table gives an empty result.
    """
    def listed(ids, lines, seen):
        bare = np.setdiff1d(np.arange(len(ids)), lines.document)
        yield pa.record_batch([ids.take(pa.array(lines.document)), pa.array(lines.number), pa.array(lines.key)],
                              ["doc_id", "line_no", "line"])
        yield pa.record_batch([ids.take(pa.array(bare)), pa.nulls(len(bare), pa.int64()), pa.nulls(len(bare), pa.int64())],
                              ["doc_id", "line_no", "line"])

    lines = kept(_mapped_lines(docs, listed, "doc_id long, line_no long, line long"), "lines")
    roots = components(similar_lines(docs, max_edits, min_chars))
    classed = (lines.join(roots, lines.line == roots.node, "left")
               .select("doc_id", "line_no", F.coalesce("root", "line").alias("class")))
    firsts = (classed.where("class is not null").groupBy("class")
              .agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    # A line that very many documents have would meet in one task if the rows were dealt by class.
    marked = classed.join(small(kept(firsts, "first-lines")), "class", "left")
    repeat = F.when(F.struct("doc_id", "line_no") > F.col("first"), F.struct(
        "line_no", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.line_no").alias("kept_line_no")))
    return (marked.groupBy("doc_id").agg(F.count("line_no").alias("n_lines"),
                                         F.sort_array(F.collect_list(repeat)).alias("repeats")))


def drop_lines(text, repeats):
    """The text without its repeated lines, as a column expression over a result row joined to its document."""
    lines = F.transform(F.split(text, "\n"), lambda line, k: F.struct(line.alias("line"), k.cast("long").alias("k")))
    left = F.filter(lines, lambda x: ~F.array_contains(F.transform(repeats, lambda r: r["line_no"]), x["k"]))
    return F.array_join(F.transform(left, lambda x: x["line"]), "\n")
