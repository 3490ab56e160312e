"""Totals of rows in ranges that may overlap, without pairing rows with ranges.

The ranges' bounds cut the key space into elementary intervals. Rows are totalled
per interval once. Neighbouring intervals are then merged two by two into ever
longer blocks, and each range puts its total together from the few blocks that
exactly cover it. So any measure that can be merged works, sums as well as least
and greatest values, and the work grows with rows and ranges, not with how much the
ranges overlap.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of
from keyranges.operators.assign import MAX_EXPRESSION_RANGES, assign_ranges, overlaps, range_index_expr
from keyranges.session import checkpoint

#: A measure of rows, and the function that merges it from one level to the next.
Measures = Mapping[str, tuple[Column, Callable[[str], Column]]]
#: Number of the interval of keys below all bounds, and of null keys.
BELOW, NULL_KEY = -1, -2


def elementary_intervals(ranges: DataFrame) -> DataFrame:
    """The intervals between all bounds of the ranges, in key order: ``range_id, lo, hi, depth``.

    ``depth`` is the number of ranges that hold the interval. Empty ranges have no bounds.
    """
    live = ranges.where("lo is not null and (hi is null or lo < hi)")
    bounds = (live.select(F.col("lo").alias("bound"), F.lit(1).alias("step"))
              .union(live.where("hi is not null").select("hi", F.lit(-1)))
              .groupBy("bound").agg(F.sum("step").alias("step")))
    in_order = Window.orderBy("bound")
    return bounds.select((F.row_number().over(in_order) - 1).alias("range_id"), F.col("bound").alias("lo"),
                         F.lead("bound").over(in_order).alias("hi"), F.sum("step").over(in_order).alias("depth"))


def few_intervals(ranges: list[tuple]) -> list[tuple]:
    """As ``elementary_intervals``, for a list of ``(range_id, lo, hi)``."""
    steps = Counter()
    for _, lo, hi in ranges:
        if lo is not None and (hi is None or lo < hi):
            steps[lo] += 1
            if hi is not None:
                steps[hi] -= 1
    bounds = sorted(steps)
    return list(zip(range(len(bounds)), bounds, [*bounds[1:], None], accumulate(steps[b] for b in bounds)))


def interval_totals(df: DataFrame, key: str | Column, intervals: DataFrame | list[tuple], measures: Measures) -> DataFrame:
    """The measures of the rows of each interval, ``interval``, that has any."""
    k = col_of(key)
    number = F.when(k.isNull(), NULL_KEY).otherwise(F.coalesce("_interval", F.lit(BELOW)))
    placed = assign_ranges(df, k, intervals, "_interval")
    return placed.groupBy(number.alias("interval")).agg(*[rows.alias(name) for name, (rows, _) in measures.items()])


def covering_blocks(ranges: DataFrame, intervals: DataFrame, levels: int) -> DataFrame:
    """The blocks that make up each range: ``range_id, level, block``.

    Block b of a level holds the intervals from b * 2^level up to the next block. A
    range takes at most two blocks of each level: one at its start, if the level
    above cannot begin there, and one at its end likewise.
    """
    place = intervals.select(F.col("lo").alias("_bound"), F.col("range_id").alias("_place"))
    spans = (ranges.where("lo is not null and (hi is null or lo < hi)").select("range_id", "lo", "hi")
             .join(place.withColumnsRenamed({"_bound": "lo", "_place": "first"}), "lo")
             .join(place.withColumnsRenamed({"_bound": "hi", "_place": "end"}), "hi", "left")
             .select("range_id", "first", F.coalesce("end", F.lit(1 << levels).cast("long")).alias("end"),
                     F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")))
    first = F.expr("cast((first + shiftleft(1L, level) - 1) div shiftleft(1L, level) as long)")
    end = F.expr("cast(end div shiftleft(1L, level) as long)")
    own = spans.select("range_id", "level", first.alias("a"), end.alias("b")).where("a < b")
    blocks = F.expr("filter(array(if(a % 2 = 1, a, null), if(b % 2 = 1, b - 1, null)), x -> x is not null)")
    return own.select("range_id", "level", F.explode(blocks).alias("block"))


def overlapping_totals(df: DataFrame, key: str | Column, ranges: DataFrame, measures: Measures,
                       few: list[tuple] | None = None) -> tuple[DataFrame, DataFrame]:
    """Measures of the rows in each range, and of those in each interval.

    ``few`` are the same ranges as a list, if they are few; it saves some small jobs.

    The first table has ``range_id`` and the measures, for ranges with rows; the
    second ``interval``, ``depth`` (null for rows outside all bounds) and the measures.
    """
    if few is None:
        intervals = checkpoint(elementary_intervals(ranges))
        bounded, n = intervals.select("range_id", "lo", "hi"), intervals.count()
    else:
        listed = few_intervals(few)
        intervals = df.sparkSession.createDataFrame(listed, "range_id int, lo string, hi string, depth long")
        bounded, n = [row[:3] for row in listed], len(listed)
    levels = max(1, n).bit_length()
    single = checkpoint(interval_totals(df, key, bounded, measures))
    merged = [merge(name).alias(name) for name, (_, merge) in measures.items()]
    blocks = (single.where("interval >= 0").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
              .groupBy("level", F.expr("shiftright(cast(interval as long), level)").alias("block")).agg(*merged))
    held = covering_blocks(ranges, intervals, levels).join(blocks, ["level", "block"]).groupBy("range_id").agg(*merged)
    depth = intervals.select(F.col("range_id").alias("interval"), "depth")
    return held, single.join(depth, "interval", "left")


def range_totals(df: DataFrame, key: str | Column, ranges: DataFrame, measures: Measures) -> tuple[DataFrame, DataFrame]:
    """Measures of the rows in each range that has any, by ``range_id``, and of the rows in no range.

    A row counts in every range that holds it. Keys are looked up in one expression
    if the ranges are few and do not overlap, and else by their elementary intervals.
    """
    few = [tuple(r) for r in ranges.select("range_id", "lo", "hi").limit(MAX_EXPRESSION_RANGES + 1).collect()]
    if len(few) <= MAX_EXPRESSION_RANGES and not overlaps(few):
        found = (df.groupBy(range_index_expr(key, few).alias("range_id"))
                 .agg(*[rows.alias(name) for name, (rows, _) in measures.items()]))
        return found.where("range_id is not null"), found.where("range_id is null").drop("range_id")
    held, single = overlapping_totals(df, key, ranges, measures, few if len(few) <= MAX_EXPRESSION_RANGES else None)
    outside = single.where("coalesce(depth, 0) = 0").agg(*[merge(name).alias(name) for name, (_, merge) in measures.items()])
    return held, outside


def row_count() -> Measures:
    """The number of rows, ``n_rows``."""
    return {"n_rows": (F.count(F.lit(1)), F.sum)}


def count_by_range(df: DataFrame, key: Column | str, ranges: DataFrame) -> DataFrame:
    """Rows per range, zeros kept: ``range_id, lo, hi, n_rows``. A row counts once in every range holding it."""
    counts, _ = range_totals(df, key, ranges, row_count())
    return (ranges.select("range_id", "lo", "hi").join(counts, "range_id", "left")
            .select("range_id", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
