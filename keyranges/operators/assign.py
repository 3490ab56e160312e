"""Range tables and the assignment of rows to key ranges.

A range table has ``range_id INT, lo STRING, hi STRING`` (plus counts where
they are known). A key ``k`` is in a range when ``lo <= k`` and ``hi`` is null
or ``k < hi``; a null key is in no range.

A plan of up to some thousand ranges becomes one expression: a balanced binary
search over the sorted lower bounds, code-generated and ``O(log R)`` per row.
Larger ones are joined in key order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keyranges.functions.keys import col_of
from keyranges.operators.range_join import OverlapError, join_ranges

RANGE_SCHEMA = "range_id int, lo string, hi string"
#: Ranges kept in one search expression; larger plans are joined.
MAX_EXPRESSION_RANGES = 4096


def range_table(spark: SparkSession, ranges) -> DataFrame:
    """A range table from ``(lo, hi)`` or ``(range_id, lo, hi)`` tuples.

    Without ids, ranges are numbered from 0 in the given order.
    """
    rows = []
    for i, r in enumerate(ranges):
        if len(r) == 2:
            rows.append((i, r[0], r[1]))
        else:
            rows.append((int(r[0]), r[1], r[2]))
    return spark.createDataFrame(rows, RANGE_SCHEMA)


def _sorted_nonempty(rs: list[tuple]) -> list[tuple]:
    live = [r for r in rs if r[1] is not None and (r[2] is None or r[1] < r[2])]
    return sorted(live, key=lambda r: r[1])


def overlaps(rs: list[tuple]) -> bool:
    """True when two non-empty ranges share a key."""
    live = _sorted_nonempty(rs)
    for a, b in zip(live, live[1:]):
        if a[2] is None or a[2] > b[1]:
            return True
    return False


def _search_udf(live: list[tuple]):
    """A vectorized binary search over sorted lower bounds, for plans too large
    for one expression. Python compares strings by code point, which is the
    same order as Spark's binary collation."""
    los = np.array([r[1] for r in live], dtype=object)
    his = [r[2] for r in live]
    ids = [int(r[0]) for r in live]

    @F.pandas_udf(IntegerType())
    def find(keys: pd.Series) -> pd.Series:
        out = [None] * len(keys)
        vals = keys.tolist()
        present = [i for i, v in enumerate(vals) if v is not None]
        pos = np.searchsorted(los, np.array([vals[i] for i in present], dtype=object), side="right") - 1
        for i, p in zip(present, pos.tolist()):
            if p >= 0 and (his[p] is None or vals[i] < his[p]):
                out[i] = ids[p]
        return pd.Series(out, dtype="Int32")

    return find


def range_index_expr(key: Column | str, rs: list[tuple]) -> Column:
    """``range_id`` of the range holding the key, for non-overlapping ranges.

    A balanced search over the sorted lower bounds picks the only candidate
    range; a final test against its upper bound rejects keys in gaps. Up to
    ``MAX_EXPRESSION_RANGES`` ranges the search is one generated expression;
    beyond that it runs as an Arrow-batched binary search.
    """
    k = col_of(key)
    live = _sorted_nonempty(rs)
    if not live:
        return F.lit(None).cast("int")
    if len(live) > MAX_EXPRESSION_RANGES:
        return _search_udf(live)(k)
    los = [r[1] for r in live]

    def search(i: int, j: int) -> Column:
        if j - i == 1:
            return F.lit(i)
        m = (i + j) // 2
        return F.when(k >= F.lit(los[m]), search(m, j)).otherwise(search(i, m))

    pos = F.when(k >= F.lit(los[0]), search(0, len(live)))
    his = F.array(*[F.lit(r[2]).cast("string") for r in live])
    ids = F.array(*[F.lit(int(r[0])) for r in live])
    hi = F.element_at(his, pos + 1)
    inside = hi.isNull() | (k < hi)
    return F.when(pos.isNotNull() & inside, F.element_at(ids, pos + 1)).cast("int")


def assign_ranges(df: DataFrame, key: Column | str, ranges, out: str = "range_id") -> DataFrame:
    """Add ``out``: the id of the range holding each row's key, or null.

    ``ranges`` is a range table or a list of tuples; the ranges must not
    overlap (:mod:`keyranges.operators.interval_totals` counts rows of ranges that do). Every input row is
    kept once. Up to ``MAX_EXPRESSION_RANGES`` ranges are looked up in one
    expression; more are joined in key order (:mod:`keyranges.operators.range_join`).
    """
    if isinstance(ranges, list):
        rs = [r if len(r) == 3 else (i, r[0], r[1]) for i, r in enumerate(ranges)]
    else:
        rs = [tuple(r) for r in ranges.select("range_id", "lo", "hi").limit(MAX_EXPRESSION_RANGES + 1).collect()]
    if len(rs) > MAX_EXPRESSION_RANGES:
        return join_ranges(df, key, range_table(df.sparkSession, rs) if isinstance(ranges, list) else ranges, out)
    if overlaps(rs):
        raise OverlapError("ranges overlap; a row could belong to several of them")
    return df.withColumn(out, range_index_expr(key, rs))
