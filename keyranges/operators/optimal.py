"""Exactly ``k`` contiguous key ranges whose largest range is as small as possible.

This is the min-max linear partition of the sorted distinct keys, keys never
divided. Its optimum ``B*`` lies in ``[L0, U0]`` with
``L0 = max(largest key, ceil(n / k))`` and ``U0 = ceil(n / k) + largest key``
(greedy packing with capacity ``U0`` never needs more than ``k`` parts).

Ranks come from distributed prefix sums over the range-partitioned distinct
keys, and stay on the cluster. The driver sees cells: the first and last rank
at which a key starts within equal stretches of the ranks. Greedy packing over
cells gives a lower and an upper bound of ``B*``, and only the cells in which a
cut may fall are asked for again, 64 times finer, until both bounds agree. So
the driver holds a number of cells that depends on ``k``, not on the table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of
from keyranges.session import checkpoint

#: Each look at a cell splits it into so many.
FINER = 64


def ranked_keys(keys: DataFrame, partitions: int) -> DataFrame:
    """Distinct keys with their row count ``c`` and ``before`` = rows with a
    smaller key, computed without a global single-partition window."""
    kc = keys.groupBy("_k").agg(F.count(F.lit(1)).alias("c"))
    parted = checkpoint(kc.repartitionByRange(partitions, "_k").sortWithinPartitions("_k")
                        .withColumn("_pid", F.spark_partition_id()))
    totals = sorted((r["_pid"], r["t"]) for r in
                    parted.groupBy("_pid").agg(F.sum("c").alias("t")).collect())
    offsets, run = [], 0
    for pid, t in totals:
        offsets.append((pid, run))
        run += t
    spark = keys.sparkSession
    off = F.broadcast(spark.createDataFrame(offsets, "_pid int, _off long"))

    def local_sums(batches):
        run = 0
        for pdf in batches:
            csum = pdf["c"].cumsum() + run
            run = int(csum.iloc[-1]) if len(pdf) else run
            yield pd.DataFrame({"_k": pdf["_k"], "c": pdf["c"], "_pid": pdf["_pid"],
                                "_local": csum - pdf["c"]})

    local = parted.mapInPandas(local_sums, "_k string, c long, _pid int, _local long")
    return local.join(off, "_pid").select("_k", "c", (F.col("_off") + F.col("_local")).alias("before"))


class _Cells:
    """Stretches of the ranks: the first and the last rank at which a key starts in each."""

    def __init__(self, rows: np.ndarray):
        self.first, self.last = rows[np.argsort(rows[:, 0])].T

    def start_by(self, rank: int, hopeful: bool) -> int:
        """The last start at or before ``rank``: never too late, or if ``hopeful`` never too early."""
        i = int(np.searchsorted(self.first, rank, "right")) - 1
        if rank >= self.last[i]:
            return int(self.last[i])
        return rank if hopeful else int(self.first[i])

    def cuts(self, capacity: int, parts: int, hopeful: bool) -> list[int]:
        """Where each part begins when all are filled up to ``capacity`` in turn."""
        out = [0]
        while len(out) < parts:
            out.append(self.start_by(out[-1] + capacity, hopeful))
        return out

    def least_capacity(self, low: int, n: int, parts: int, hopeful: bool) -> int:
        high = n
        while low < high:
            mid = (low + high) // 2
            if self.cuts(mid, parts, hopeful)[-1] + mid >= n:
                high = mid
            else:
                low = mid + 1
        return low

    def open_stretches(self, least: int, most: int, parts: int) -> np.ndarray:
        """Which cells may hold a cut of the best cutting at a start not known yet."""
        out = np.zeros(len(self.first), bool)
        for a, b in zip(self.cuts(least, parts, False), self.cuts(most, parts, True)):
            out[np.searchsorted(self.last, a):np.searchsorted(self.first, b, "right")] = True
        return out & (self.first < self.last)


def best_cuts(n: int, parts: int, low: int, look: Callable[[int, list | None], np.ndarray]) -> list[int]:
    """Starts of the parts of a cutting whose largest part is as small as possible.

    ``look(width, spans)`` returns the cells of ``width`` ranks, of all ranks or
    of the given spans. No key has more than ``low`` rows.
    """
    width = 1
    while width * FINER ** 2 < n:
        width *= FINER
    cells = _Cells(look(width, None))
    while True:
        least, most = (cells.least_capacity(low, n, parts, hopeful) for hopeful in (True, False))
        if least == most:
            return cells.cuts(most, parts, False)
        need, width = cells.open_stretches(least, most, parts), width // FINER
        edge = np.flatnonzero(np.diff(np.concatenate([[0], need, [0]])))
        spans = [(int(cells.first[a]), int(cells.last[b - 1])) for a, b in zip(edge[::2], edge[1::2])]
        known = np.stack([cells.first, cells.last], 1)[~need]
        cells = _Cells(np.concatenate([known, look(width, spans)]))


def fixed_count_ranges(df: DataFrame, key: str | Column, k: int = 20,
                       partitions: int | None = None) -> DataFrame:
    """Exactly ``min(k, distinct keys)`` contiguous ranges minimising the largest.

    Returns the range table ``range_id, lo, hi, n_rows``.
    """
    spark = df.sparkSession
    kk = col_of(key)
    keys = df.where(kk.isNotNull()).select(kk.alias("_k"))
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = checkpoint(ranked_keys(keys, partitions))
    st = ranked.agg(F.sum("c").alias("n"), F.max("c").alias("maxc"),
                    F.count(F.lit(1)).alias("d")).first()
    empty = "range_id int, lo string, hi string, n_rows bigint"
    if not st["d"]:
        return spark.createDataFrame([], empty)
    n, maxc, d = int(st["n"]), int(st["maxc"]), int(st["d"])
    parts = min(k, d)

    def look(width: int, spans: list | None) -> np.ndarray:
        part = ranked if spans is None else ranked.where(
            reduce(or_, [F.col("before").between(a, b) for a, b in spans]))
        found = part.groupBy(F.expr(f"before div {width}")).agg(F.min("before").alias("a"), F.max("before").alias("b"))
        return np.array([tuple(r) for r in found.select("a", "b").collect()], np.int64)

    best = set(best_cuts(n, parts, max(maxc, -(-n // parts)), look)) - {0}
    chosen = ranked.where(F.col("before").isin(sorted(best)))
    # Fewer parts may do; further cuts at any keys then make up the number.
    spare = (ranked.where((F.col("before") > 0) & ~F.col("before").isin(sorted(best)))
             .orderBy("before").limit(parts - 1 - len(best)))
    key_at = {int(r["before"]): r["_k"] for r in chosen.union(spare).select("before", "_k").collect()}
    cuts = sorted(key_at)
    bounds = [0] + cuts + [n]
    los = [""] + [key_at[c] for c in cuts]
    table = [(i, los[i], los[i + 1] if i + 1 < len(los) else None, bounds[i + 1] - bounds[i])
             for i in range(len(los))]
    return spark.createDataFrame(table, empty)
