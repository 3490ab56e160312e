"""Elementary intervals: one pass over the data serves any number of stored plans.

All bounds of all plans on one key column, sorted, cut the key space into
disjoint *elementary intervals*; every range of every plan is a union of
them. A row therefore needs only one lookup, the elementary interval holding
its key (a generated binary search over the bounds), and the data collapses
to ``(key column, interval, ...) -> rows`` in one partial aggregation. What
each plan and range holds, what no range holds, and what several ranges hold
then follows from that small table and the small cover table
``(plan, range, interval)``, without pairing data rows with plans.

Interval codes: ``-2`` for a null key, ``-1`` below the least bound, ``i >= 0``
for ``[bound_i, bound_i+1)`` (the last one open at the top).
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyranges.operators.assign import range_index_expr

NULL_KEY, BELOW_ALL = -2, -1
SPAN_SCHEMA = "plan_id bigint, collection string, key_field string, range_id int, first int, last int"

#: Most ranges of all stored plans together; they are collected.
MAX_RANGES = 1_000_000


class PlanIntervals:
    """Elementary intervals of a set of plan ranges, per collection and key column.

    ``ranges`` has ``plan_id, collection, key_field, range_id, lo, hi``; it is
    plan metadata and is collected (at most ``MAX_RANGES`` rows).
    """

    def __init__(self, spark: SparkSession, ranges: DataFrame):
        self.spark = spark
        rows = ranges.select("plan_id", "collection", "key_field", "range_id", "lo", "hi") \
            .limit(MAX_RANGES + 1).collect()
        if len(rows) > MAX_RANGES:
            raise ValueError(f"more than {MAX_RANGES} plan ranges are not supported")
        bounds: dict[tuple, set] = {}
        for r in rows:
            b = bounds.setdefault((r["collection"], r["key_field"]), set())
            if r["lo"] is not None:
                b.add(r["lo"])
            if r["hi"] is not None:
                b.add(r["hi"])
        self.bounds = {g: sorted(b) for g, b in bounds.items()}
        spans = []
        for r in rows:
            bs = self.bounds[(r["collection"], r["key_field"])]
            if r["lo"] is not None:
                first = bisect_left(bs, r["lo"])
                last = len(bs) if r["hi"] is None else bisect_left(bs, r["hi"])
                if first < last:
                    spans.append((r["plan_id"], r["collection"], r["key_field"], r["range_id"], first, last - 1))
        self.cover = spark.createDataFrame(spans, SPAN_SCHEMA).select(
            "plan_id", "collection", "key_field", "range_id", F.explode(F.sequence("first", "last")).alias("elem"))
        plans: dict[int, tuple] = {}
        for r in rows:
            plans[r["plan_id"]] = (r["collection"], r["key_field"])
        self.plans = plans

    def elem_expr(self, key: Column, group: tuple) -> Column:
        """The elementary interval code of ``key`` within ``group``."""
        bs = self.bounds[group]
        elems = [(i, b, bs[i + 1] if i + 1 < len(bs) else None) for i, b in enumerate(bs)]
        found = range_index_expr(key, elems) if elems else F.lit(None).cast("int")
        return (F.when(key.isNull(), F.lit(NULL_KEY))
                .otherwise(F.coalesce(found, F.lit(BELOW_ALL))).cast("int"))

    def tag(self, tables: dict, extra=(), id_col: str = "_id") -> DataFrame:
        """Rows with ``collection, key_field, elem, _id, key_value`` and ``extra``.

        A row appears once per key column that some plan of its collection
        cuts on (a handful), never once per plan.
        """
        parts = []
        by_coll: dict[str, list] = {}
        for coll, kf in self.bounds:
            by_coll.setdefault(coll, []).append(kf)
        for coll, fields in sorted(by_coll.items()):
            data = tables.get(coll)
            if data is None:
                continue
            fields = [f for f in fields if f in data.columns]
            if not fields:
                continue
            tagged = F.array(*[F.struct(F.lit(f).alias("key_field"),
                                        F.col(f).cast("string").alias("key_value"),
                                        self.elem_expr(F.col(f).cast("string"), (coll, f)).alias("elem"))
                               for f in fields])
            parts.append(data.select(F.lit(coll).alias("collection"), F.col(id_col).alias("_id"),
                                     *[F.col(c) for c in extra], F.inline(tagged)))
        if not parts:
            schema = "collection string, _id string, key_field string, key_value string, elem int"
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def elem_domain(self) -> DataFrame:
        """Every interval code of every plan's key column, with the plan."""
        rows = []
        for pid, g in self.plans.items():
            n = len(self.bounds[g])
            rows += [(pid, g[0], g[1], e) for e in range(NULL_KEY, n)]
        return self.spark.createDataFrame(rows, "plan_id bigint, collection string, key_field string, elem int")

    def coverage(self) -> DataFrame:
        """``plan_id, collection, key_field, elem, n_ranges`` for every interval
        code of every plan, zeros included."""
        per = self.cover.groupBy("plan_id", "elem").agg(F.count(F.lit(1)).cast("int").alias("n_ranges"))
        return (self.elem_domain().join(per, ["plan_id", "elem"], "left")
                .withColumn("n_ranges", F.coalesce("n_ranges", F.lit(0))))


def interval_counts(tagged: DataFrame, *dims: str) -> DataFrame:
    """Rows per key column, interval code and ``dims``."""
    return (tagged.groupBy("collection", "key_field", "elem", *dims)
            .agg(F.count(F.lit(1)).alias("n")))


def per_range(intervals: PlanIntervals, counts: DataFrame, *dims: str) -> DataFrame:
    """Rows per plan range (and ``dims``), from interval counts; a row counts
    once in each range holding it. Ranges holding nothing are absent."""
    return (counts.join(intervals.cover, ["collection", "key_field", "elem"])
            .groupBy("plan_id", "range_id", *dims).agg(F.sum("n").cast("long").alias("n_rows")))


def per_coverage(intervals: PlanIntervals, counts: DataFrame) -> DataFrame:
    """Rows per plan by how many of its ranges hold them (0 = none)."""
    return (counts.join(F.broadcast(intervals.coverage()), ["collection", "key_field", "elem"])
            .groupBy("plan_id", "n_ranges").agg(F.sum("n").cast("long").alias("n_rows")))
