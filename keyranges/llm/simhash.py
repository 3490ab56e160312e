"""SimHash near-duplicate groups by generalised pigeonhole search.

A fingerprint holds, for each of 64 bits, whether more than half of a text's
word shingles have that bit set in their hash. Texts whose fingerprints differ
in few bits are near copies.

Search. The bits are grouped so that correlated bits stand together. The
groups are then joined into partitions, and each partition p gets a threshold
t[p], with ``sum(t[p] + 1) = max_distance + 1``: two fingerprints within the
maximum distance must agree within t[p] bits on at least one partition. Among
all such choices dynamic programming takes the cheapest, from exact counts of
the bit patterns of all fingerprints. Every fingerprint is looked up under its
own value and its neighbours' values of each partition, and what meets there is
verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.linking import components, connect_groups, split_large_buckets, whole_groups
from keyranges.llm.storage import kept
from keyranges.llm.tokens import LOWER, chunks, mixed, split_words, utf8_bytes

SEED = 42
GROUP_BITS = 8
#: Cost of comparing two fingerprints, in units of one looked-up row.
PAIR_COST = 0.004
#: Fingerprints of one bucket that are compared within one task.
BUCKET_ROWS = 20_000


def fingerprints(texts: pa.Array, width: int = 3) -> np.ndarray:
    """64-bit fingerprint of each text of a large_string array, as signed integers.

    A-Z count as a-z. A text of fewer words than ``width`` has one shingle of
    all its words; a text without words has fingerprint 0.
    """
    data, bounds = utf8_bytes(texts)
    words = split_words(LOWER[data], bounds)
    n_words = np.diff(words.first)
    out = np.zeros(len(texts), np.int64)
    if not len(words.start):
        return out
    # Join words by single spaces: keep each word's bytes and one byte after it.
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, words.start, 1)
    np.add.at(keep, words.end, -1)
    inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    after = words.end[words.end < len(data)]
    place = inside.copy()
    place[after] = True
    joined = words.data.copy()
    joined[~inside] = 32
    shift = np.concatenate([[0], np.cumsum(place)])
    # A word that ends where the next text begins has no byte after it, and needs none.
    start, end, line = shift[words.start], shift[words.end], joined[place].tobytes()
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    filled = np.flatnonzero(n_shingles)
    ends_at = np.cumsum(n_shingles)
    first = ends_at - n_shingles
    head = np.arange(ends_at[-1]) - np.repeat(first, n_shingles) + np.repeat(words.first[:-1], n_shingles)
    tail = np.minimum(head + width, np.repeat(words.first[1:], n_shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], SEED) for s, e in zip(start[head].tolist(), end[tail].tolist())),
                         np.uint64, len(head))
    # Count set bits in lanes of one integer: four of 16 bits, or two of 32 for long texts.
    lane = 16 if n_shingles.max() < 1 << 16 else 32
    ones = sum(1 << k for k in range(0, 64, lane))
    half, result = n_shingles[filled], np.zeros(len(filled), np.uint64)
    for shift_by in range(lane):
        counts = np.add.reduceat((hashes >> np.uint64(shift_by)) & np.uint64(ones), first[filled])
        for k in range(0, 64, lane):
            count = (counts >> np.uint64(k)) & np.uint64((1 << lane) - 1)
            result |= (2 * count > half).astype(np.uint64) << np.uint64(k + shift_by)
    out[filled] = result.view(np.int64)
    return out


def fingerprint_documents(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""
    def mapped(batches):
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(fingerprints(texts, width))],
                                      ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mapped, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(prints: DataFrame, count, size: int) -> np.ndarray:
    """Sum, over all batches, of the count vector that ``count`` makes of a batch."""
    def mapped(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch.column(0).to_numpy())
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["at", "n"])

    rows = prints.select("fingerprint").mapInArrow(mapped, "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    out = np.zeros(size)
    for at, n in rows:
        out[at] = n
    return out


def correlated_groups(together: np.ndarray, n: int) -> list[list[int]]:
    """Split 64 bits into groups of 8, each bit with those it correlates with most.

    ``together[i, j]`` counts the fingerprints with both bits set.
    """
    share = np.diag(together) / n
    cov = together / n - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    link = np.abs(cov / np.outer(spread, spread))
    left, groups = list(range(64)), []
    while left:
        own = link[np.ix_(left, left)] - np.eye(len(left)) * 9
        group = [left.pop(int(np.unravel_index(own.argmax(), own.shape)[0]))]
        while len(group) < GROUP_BITS:
            group.append(left.pop(int(link[np.ix_(group, left)].sum(0).argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(patterns: np.ndarray, n: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Choose partitions and thresholds of least estimated cost.

    ``patterns[g]`` counts the 256 values that the 8 bits of group g take.
    Returns (first group, end group, threshold) for each partition that is looked up.
    """
    values = np.arange(256)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    spread = []
    for counts in patterns:
        p = counts / max(counts.sum(), 1)
        spread.append(np.bincount(apart.ravel(), np.outer(p, p).ravel(), minlength=GROUP_BITS + 1))
    best = {(0, 0): (0.0, [])}
    for i in range(1, len(patterns) + 1):
        for used in range(max_distance + 2):
            options = []
            for j in range(i):
                near = np.ones(1)
                for g in range(j, i):
                    near = np.convolve(near, spread[g])
                for t in range(-1, used):
                    if (j, used - t - 1) in best:
                        cost, parts = best[j, used - t - 1]
                        if t >= 0:
                            rows = sum(comb((i - j) * GROUP_BITS, k) for k in range(t + 1))
                            cost += n * rows + PAIR_COST * n * n / 2 * near[:t + 1].sum()
                        options.append((cost, parts + [(j, i, t)] * (t >= 0)))
            if options:
                best[i, used] = min(options)
    return best[len(patterns), max_distance + 1][1]


def near_duplicate_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits."""
    n = prints.count()
    if n < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)

    def pairs(x):
        bits = _bits(x).astype(np.float32)
        return np.rint(sum((b.T @ b).astype(np.float64) for b in np.array_split(bits, len(bits) // 65536 + 1))
                       ).astype(np.int64).ravel()

    groups = correlated_groups(_summed(prints, pairs, 4096).reshape(64, 64), n)
    order = [b for g in groups for b in g]

    def values(x):
        packed = np.packbits(_bits(x)[:, order], axis=1, bitorder="little")
        return np.bincount((packed + np.arange(8) * 256).ravel(), minlength=2048)

    lookups = []
    for j, i, t in allocate_thresholds(_summed(prints, values, 2048).reshape(8, 256), n, max_distance):
        bits = [1 << b for g in groups[j:i] for b in g]
        flips = [sum(c) for k in range(t + 1) for c in combinations(bits, k)]
        lookups.append((sum(bits), np.array(flips, np.uint64), (len(lookups) + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))

    def looked_up(batches):
        for batch in batches:
            x = batch.column(0).to_numpy().view(np.uint64)
            for mask, flips, salt in lookups:
                for k in range(0, len(flips), 64):
                    part = flips[k:k + 64]
                    key = mixed(((x & np.uint64(mask))[:, None] ^ part[None, :]).ravel() + np.uint64(salt))
                    yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(np.repeat(x, len(part)).view(np.int64)),
                                           pa.array(np.tile((part != 0).astype(np.int8), len(x)))],
                                          ["bucket", "fingerprint", "probe"])

    rows = prints.select("fingerprint").mapInArrow(looked_up, "bucket long, fingerprint long, probe byte")
    rows = split_large_buckets(rows, "bucket", "fingerprint", BUCKET_ROWS)

    def verified(batches):
        for table, starts in whole_groups(batches, ["bucket", "cell"]):
            x, probe = table["fingerprint"].to_numpy().view(np.uint64), table["probe"].to_numpy()
            root = connect_groups(starts, lambda i, j: (probe[i] == 0) & (np.bitwise_count(x[i] ^ x[j]) <= max_distance))
            linked = np.flatnonzero(root != np.arange(len(root)))
            a, b = x[linked].view(np.int64), x[root[linked]].view(np.int64)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return (rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "probe")
            .mapInArrow(verified, "a long, b long").where("a <> b"))


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group. Null and empty texts have
    fingerprint zero and are linked like any other; a null doc_id keeps its row
    but never names a group. Other columns of ``docs`` are ignored, and an empty
    table gives an empty result.
    """
    marked = kept(fingerprint_documents(docs, width), "fingerprints")
    distinct = kept(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    roots = components(near_duplicate_links(distinct, max_distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
