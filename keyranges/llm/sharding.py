"""Contiguous shards with the smallest possible largest shard.

Texts stand in the order of their hash, and equal texts form one group that is
never cut. The smallest capacity at which the groups fit into the given number
of shards is found by binary search; a greedy fill tests each capacity.

The groups themselves stay on the cluster. The search sees sums over cells,
equal parts of the hash order, and asks for finer cells only where a cut may fall.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.llm.numbering import running_start
from keyranges.llm.storage import kept

CELL_BITS = 13
FINER_BITS = 6
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8


class Cells:
    """Consecutive parts of the hash order: first key, width in bits, bytes, groups."""

    def __init__(self, rows: np.ndarray):
        self.key, self.shift, size, self.groups = rows[np.argsort(rows[:, 0], kind="stable")].T
        self.edge = np.concatenate([[0], np.cumsum(size)])
        self.coarse = self.groups > 1

    def fill(self, at: int, capacity: int, inside: bool) -> int:
        """Where a shard that starts at byte ``at`` ends.

        At the last known edge within the capacity; with ``inside``, also anywhere
        within a cell of several groups, as its inner edges are unknown.
        """
        k = int(np.searchsorted(self.edge, at + capacity, "right")) - 1
        if inside and k < len(self.coarse) and self.coarse[k]:
            return at + capacity
        return int(self.edge[k])

    def ends(self, capacity: int, n: int, inside: bool) -> list[int]:
        out, at = [], 0
        for _ in range(n):
            at = max(at, self.fill(at, capacity, inside))
            out.append(at)
        return out

    def least_capacity(self, n: int, inside: bool) -> int:
        total = int(self.edge[-1])
        low, high = total // n, total
        while low < high:
            middle = (low + high) // 2
            if self.ends(middle, n, inside)[-1] >= total:
                high = middle
            else:
                low = middle + 1
        return low


def minimax_cuts(cells: Cells, n: int, finer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[int, list[int]]:
    """The smallest feasible capacity and the first key of each shard but the first.

    ``finer(keys, shifts)`` returns the rows of the parts of the given cells.
    Within the capacity, shards are cut as evenly as the groups allow.
    """
    while True:
        capacity, floor = cells.least_capacity(n, False), cells.least_capacity(n, True)
        # Every cut of a greedy fill at any capacity in between lies within these spans.
        need = np.zeros(len(cells.key), bool)
        for first, last in zip(cells.ends(floor, n, False), cells.ends(capacity, n, True)):
            a = int(np.searchsorted(cells.edge, first, "right")) - 1
            b = int(np.searchsorted(cells.edge, last, "left"))
            need[a:b] = True
        need &= cells.coarse
        if floor == capacity or not need.any():
            break
        rows = np.stack([cells.key, cells.shift, np.diff(cells.edge), cells.groups], 1)
        cells = Cells(np.concatenate([rows[~need], finer(cells.key[need], cells.shift[need])]))
    # From the back: the earliest start from which the remaining shards still suffice.
    total, earliest = int(cells.edge[-1]), [0] * (n + 1)
    earliest[n] = total
    for j in range(n - 1, 0, -1):
        earliest[j] = int(cells.edge[np.searchsorted(cells.edge, earliest[j + 1] - capacity, "left")])
    cuts, at = [], 0
    for j in range(1, n):
        even = at + (total - at) / (n - j + 1)
        a = np.searchsorted(cells.edge, max(earliest[j], at), "left")
        b = np.searchsorted(cells.edge, at + capacity, "right")
        k = a + int(np.abs(cells.edge[a:b] - even).argmin())
        at = int(cells.edge[k])
        cuts.append(int(cells.key[k]) if k < len(cells.key) else None)
    return capacity, cuts


def _shard_of(key: Column, cuts: list[int | None]) -> Column:
    """Number of cuts at or below ``key``, by binary search; None lies above every key."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        if cuts[middle] is None:
            return search(low, middle)
        return F.when(key < cuts[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(cuts))


def shard_documents(docs: DataFrame, n_shards: int = 24, carry: tuple[str, ...] = ()) -> DataFrame:
    """Assign each row of ``docs`` to one of ``n_shards`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text and 8 for the record),
    text_crc32, shard, slot (its place in the shard, from 0 without gaps) and
    the columns named in ``carry``. Equal texts share a shard, so one text with
    more than its part of all bytes makes its shard larger; the others stay even.
    Null texts count as empty; repeated rows and null ids keep their places; an
    empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_key"), *carry)
    groups = kept(rows.groupBy("_key").agg(F.sum("size").alias("size")), "text-groups")

    def summed(part: DataFrame, shift: Column) -> np.ndarray:
        cell = F.expr(f"shiftleft(shiftright(_key, {shift}), {shift})")
        found = (part.groupBy(cell.alias("key")).agg(F.sum("size").alias("size"), F.count("*").alias("groups"))
                 .select("key", F.lit(shift).cast("long"), "size", "groups").collect())
        return np.array([tuple(r) for r in found], np.int64).reshape(-1, 4)

    def finer(keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        out = []
        for shift in np.unique(shifts).tolist():
            wanted = groups.sparkSession.createDataFrame([(k,) for k in keys[shifts == shift].tolist()], "cell long")
            part = groups.join(F.broadcast(wanted), F.expr(f"shiftleft(shiftright(_key, {shift}), {shift}) = cell"))
            out.append(summed(part, max(0, shift - FINER_BITS)))
        return np.concatenate(out)

    cells = Cells(summed(groups, 64 - CELL_BITS))
    cuts = minimax_cuts(cells, n_shards, finer)[1] if len(cells.key) else []
    placed = rows.withColumn("shard", _shard_of(F.col("_key"), cuts))
    return (running_start(placed, "shard", ["doc_id", "_key"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot", *carry))
