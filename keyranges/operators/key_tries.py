"""Prefix counts from sorted keys, for plans with very many leaves.

Distinct keys are dealt into ranges of the key order. Keys with the same prefix
then stand next to each other, so each range counts its prefixes by itself, one
character deeper at a time and only below prefixes over the budget. Just the
prefixes of a range's first and last key can reach into a neighbouring range; their
counts are added up afterwards. The keys are shuffled twice and read a fixed number
of times, however many leaves there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.session import work_dir
from keyranges.sources.sinks import write_table

#: Distinct keys that one task counts the prefixes of.
KEYS_PER_TASK = 200_000

_COUNTS = ["rows", "weight", "self_rows", "self_weight"]
_NODES = "_gid string, prefix string, rows long, weight long, self_rows long, self_weight long, target long"


def local_prefixes(keys: pa.Table) -> Iterator[pa.RecordBatch]:
    """Prefix counts of sorted keys: ``_gid, _k, rows, weight, target``.

    Returned are the empty prefix of each group and every child of a prefix whose
    weight exceeds the target or that may go on beyond the first or last key.
    """
    n = len(keys)
    group = pc.dictionary_encode(keys["_gid"].combine_chunks()).indices.to_numpy()
    text = keys["_k"].to_pylist()
    rows, weight, target = (keys[c].to_numpy() for c in ("rows", "weight", "target"))
    codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
    size = pc.utf8_length(keys["_k"]).to_numpy().astype(np.int64)
    offset = np.cumsum(size) - size
    at, head, depth = np.arange(n), np.diff(group, prepend=-1) != 0, 0
    while len(at):
        starts = np.flatnonzero(head)
        first, length = at[starts], np.diff(starts, append=len(at))
        total = np.add.reduceat(weight[at], starts)
        whole = size[first] == depth  # the prefix itself is a key, and sorts first
        yield pa.RecordBatch.from_arrays(
            [keys["_gid"].combine_chunks().take(pa.array(first)), pa.array([text[k][:depth] for k in first.tolist()], pa.string()),
             pa.array(np.add.reduceat(rows[at], starts)), pa.array(total), pa.array(rows[first] * whole),
             pa.array(weight[first] * whole), pa.array(target[first])], ["_gid", "prefix", *_COUNTS, "target"])
        last = at[starts + length - 1]
        deeper = (total > target[first]) | (first == 0) | (last == n - 1)
        run = np.repeat(np.arange(len(starts)), length)
        left = np.flatnonzero(deeper[run] & (size[at] > depth))
        at, run = at[left], run[left]
        letter = codes[offset[at] + depth].astype(np.int64)
        head = (np.diff(run, prepend=-1) != 0) | (np.diff(letter, prepend=-1) != 0)
        depth += 1


def sorted_prefix_nodes(src: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact counts of all prefixes over their group's target and of their children.

    ``src`` has a row for each key (``_gid, _k, _w``), ``groups`` the ``target`` of
    each ``_gid``. Returns ``_gid, prefix, rows, weight, self_rows, self_weight, in_c``;
    ``in_c`` marks prefixes over the target.
    """
    keys = write_table(src.groupBy("_gid", "_k").agg(F.count(F.lit(1)).alias("rows"), F.sum("_w").alias("weight"))
                       .join(groups.select("_gid", "target"), "_gid"), work_dir(src.sparkSession, "distinct-keys"))
    tasks = max(1, keys.count() // KEYS_PER_TASK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from local_prefixes(pa.Table.from_batches(held))

    local = (keys.select("_gid", "_k", "rows", "weight", "target").repartitionByRange(tasks, "_gid", "_k")
             .sortWithinPartitions("_gid", "_k").mapInArrow(count, _NODES))
    return (local.groupBy("_gid", "prefix").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("target").alias("target"))
            .select("_gid", "prefix", *_COUNTS, (F.col("weight") > F.col("target")).alias("in_c")))
