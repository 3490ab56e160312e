"""Stored range plans: check their shape, audit them against the data, and
repair or refresh them.

A stored plan is a set of rows of ``range_plans`` sharing a ``plan_id``: each
names its collection and key column and one range ``[min_key, max_key)``.
Stored plans may be stale, repeat a row, leave gaps or overlap.

Plans are small metadata. The data is read once per job and reduced to
rows per elementary interval of the plans' bounds (see
:mod:`keyranges.plans.intervals`); counts, audits and skew come from that
small table. Per-row results (rows no range reads, rows read twice) join the
data with the small table of matching intervals only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyranges.functions.keys import week_start
from keyranges.plans.intervals import NULL_KEY, PlanIntervals, interval_counts, per_coverage, per_range


def plan_ranges(plans: DataFrame, with_planned: bool = False) -> DataFrame:
    """Each plan's ranges: distinct ``(min_key, max_key)`` pairs numbered from 0
    by ``min_key``, then ``max_key`` with null last.

    Returns ``plan_id, collection, key_field, created_at, range_id, lo, hi``
    (plus ``planned_rows`` when ``with_planned``, from distinct whole rows).
    """
    cols = ["plan_id", "collection", "key_field", "min_key", "max_key"]
    if with_planned:
        cols.append("planned_count")
    meta = plans.groupBy("plan_id").agg(F.first("collection").alias("collection"),
                                        F.first("key_field").alias("key_field"),
                                        F.max("created_at").alias("created_at"))
    distinct = plans.select(*cols).distinct().drop("collection", "key_field")
    order = [F.col("min_key"), F.col("max_key").asc_nulls_last()]
    if with_planned:
        order.append(F.col("planned_count"))
    w = Window.partitionBy("plan_id").orderBy(*order)
    out = (distinct.withColumn("range_id", (F.row_number().over(w) - 1).cast("int"))
           .join(meta, "plan_id")
           .select("plan_id", "collection", "key_field", "created_at", "range_id",
                   F.col("min_key").alias("lo"), F.col("max_key").alias("hi"),
                   *([F.col("planned_count").alias("planned_rows")] if with_planned else [])))
    return out


def structure_check(plans: DataFrame) -> DataFrame:
    """Shape of each plan without reading data.

    Returns ``plan_id, n_ranges, repeated_rows, open_bottom, open_top, n_gaps,
    n_overlaps, n_empty, seq_in_key_order, contiguous``.
    """
    repeated = plans.groupBy("plan_id").agg(F.count(F.lit(1)).alias("_stored")).join(
        plans.distinct().groupBy("plan_id").agg(F.count(F.lit(1)).alias("_distinct")), "plan_id")
    distinct = plans.select("plan_id", "min_key", "max_key", "range_seq").distinct()
    w = Window.partitionBy("plan_id").orderBy("min_key", F.col("max_key").asc_nulls_last(), "range_seq")
    pairs = plans.select("plan_id", "min_key", "max_key").distinct()
    wp = Window.partitionBy("plan_id").orderBy("min_key", F.col("max_key").asc_nulls_last())
    seq = (distinct.withColumn("_prev_seq", F.lag("range_seq").over(w))
           .groupBy("plan_id").agg(F.sum(F.when(F.col("range_seq") <= F.col("_prev_seq"), 1).otherwise(0))
                                   .alias("_bad_seq")))
    nb = (pairs.withColumn("_i", F.row_number().over(wp))
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("plan_id")))
          .withColumn("_next_lo", F.lead("min_key").over(wp)))
    gap = F.col("_next_lo").isNotNull() & F.col("max_key").isNotNull() & (F.col("max_key") < F.col("_next_lo"))
    over = F.col("_next_lo").isNotNull() & (F.col("max_key").isNull() | (F.col("max_key") > F.col("_next_lo")))
    empty = F.col("max_key").isNotNull() & (F.col("max_key") <= F.col("min_key"))
    shape = nb.groupBy("plan_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_ranges"),
        F.max(F.when(F.col("_i") == 1, F.col("min_key") == "")).alias("open_bottom"),
        F.max(F.when(F.col("_i") == F.col("_n"), F.col("max_key").isNull())).alias("open_top"),
        F.sum(gap.cast("int")).cast("int").alias("n_gaps"),
        F.sum(over.cast("int")).cast("int").alias("n_overlaps"),
        F.sum(empty.cast("int")).cast("int").alias("n_empty"))
    return (shape.join(repeated, "plan_id").join(seq, "plan_id")
            .select("plan_id", "n_ranges",
                    (F.col("_stored") - F.col("_distinct")).cast("int").alias("repeated_rows"),
                    "open_bottom", "open_top", "n_gaps", "n_overlaps", "n_empty",
                    (F.col("_bad_seq") == 0).alias("seq_in_key_order"),
                    (F.col("open_bottom") & F.col("open_top") & (F.col("n_gaps") == 0)
                     & (F.col("n_overlaps") == 0) & (F.col("n_empty") == 0)).alias("contiguous")))


def _with_zeros(ranges: DataFrame, counted: DataFrame, *cols: str) -> DataFrame:
    out = ranges.join(counted, ["plan_id", "range_id"], "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    return out


def range_row_counts(intervals: PlanIntervals, counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows per plan range (a row counts in every range holding it), zeros kept."""
    return _with_zeros(ranges, per_range(intervals, counts), "n_rows")


def unassigned_counts(intervals: PlanIntervals, counts: DataFrame) -> DataFrame:
    """Rows per plan held by no range (null keys included)."""
    return (per_coverage(intervals, counts).where(F.col("n_ranges") == 0)
            .select("plan_id", F.col("n_rows").alias("unassigned_rows")))


def skew_summary(intervals: PlanIntervals, counts: DataFrame, ranges: DataFrame,
                 tasks: int = 20) -> DataFrame:
    """How evenly each plan spreads its collection's rows today."""
    sizes = range_row_counts(intervals, counts, ranges)
    plans = intervals.elem_domain().select("plan_id", "collection", "key_field").distinct()
    keyed = (counts.where(F.col("elem") != NULL_KEY).join(plans, ["collection", "key_field"])
             .groupBy("plan_id").agg(F.sum("n").alias("_n")))
    budget = F.greatest(F.lit(1).cast("long"), F.floor(F.coalesce(F.col("_n"), F.lit(0)) / tasks))
    stats = (sizes.join(keyed, "plan_id", "left")
             .groupBy("plan_id")
             .agg(F.count(F.lit(1)).cast("int").alias("n_ranges"),
                  F.max("n_rows").cast("long").alias("max_rows"),
                  F.min("n_rows").cast("long").alias("min_rows"),
                  F.avg("n_rows").cast("double").alias("mean_rows"),
                  F.sum((F.col("n_rows") > budget).cast("int")).cast("int").alias("over_budget")))
    return (stats.join(unassigned_counts(intervals, counts), "plan_id", "left")
            .select("plan_id", "n_ranges", "max_rows", "min_rows", "mean_rows",
                    F.when(F.col("mean_rows") != 0, F.col("max_rows") / F.col("mean_rows"))
                    .cast("double").alias("max_over_mean"),
                    "over_budget",
                    F.coalesce("unassigned_rows", F.lit(0)).cast("long").alias("unassigned_rows")))


def rows_by_coverage(intervals: PlanIntervals, tagged: DataFrame, keep) -> DataFrame:
    """Every (plan, row) pair where the row's interval meets ``keep``
    (a condition on ``n_ranges``), with ``n_ranges``. Only matching pairs are
    produced: the small coverage table is broadcast and joined on the interval."""
    wanted = intervals.coverage().where(keep)
    return tagged.join(F.broadcast(wanted), ["collection", "key_field", "elem"])


def gap_rows(intervals: PlanIntervals, tagged: DataFrame) -> DataFrame:
    """Rows of each plan's collection that no range of the plan would read."""
    return (rows_by_coverage(intervals, tagged, F.col("n_ranges") == 0)
            .select("plan_id", "_id", "key_value"))


def overlap_rows(intervals: PlanIntervals, tagged: DataFrame) -> DataFrame:
    """Rows that two or more ranges of a plan would read."""
    return (rows_by_coverage(intervals, tagged, F.col("n_ranges") >= 2)
            .select("plan_id", "_id", "key_value", F.col("n_ranges").cast("int")))


def arrival_period(intervals: PlanIntervals, arrival: Column, ranges: DataFrame):
    """A row's period: how many distinct plan creation times precede its
    arrival; and each plan's own period index. A plan counts a row as
    before when its period is at most the plan's index."""
    times = sorted({r["created_at"] for r in ranges.select("created_at").distinct().collect()
                    if r["created_at"] is not None})
    period = F.lit(0)
    for t in times:
        period = period + (arrival > F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")).cast("int")
    index = {t: i for i, t in enumerate(times)}
    plan_index = intervals.spark.createDataFrame(
        [(r["plan_id"], index.get(r["created_at"])) for r in
         ranges.select("plan_id", "created_at").distinct().collect()], "plan_id bigint, _plan_period int")
    return period, plan_index


def rows_since_plan(intervals: PlanIntervals, tagged: DataFrame, ranges: DataFrame,
                    arrival: str = "ingested_at") -> DataFrame:
    """Rows per plan range that arrived before and after the plan was made."""
    period, plan_index = arrival_period(intervals, F.col(arrival), ranges)
    counts = interval_counts(tagged.withColumn("_period", period), "_period")
    by_range = per_range(intervals, counts, "_period").join(plan_index, "plan_id")
    before = F.col("_period") <= F.col("_plan_period")
    split = by_range.groupBy("plan_id", "range_id").agg(
        F.sum(F.when(before, F.col("n_rows")).otherwise(0)).alias("rows_before"),
        F.sum(F.when(~before, F.col("n_rows")).otherwise(0)).alias("rows_after"))
    return _with_zeros(ranges, split, "rows_before", "rows_after").select(
        "plan_id", "range_id", "lo", "hi", "rows_before", "rows_after")


def audit(intervals: PlanIntervals, counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Recount each stored range and compare with its planned count; rows in
    no range show as ``range_id = -1``."""
    actual = per_range(intervals, counts).withColumnRenamed("n_rows", "actual_rows")
    assigned = _with_zeros(ranges, actual, "actual_rows").select(
        "plan_id", "range_id", "lo", "hi", F.col("planned_rows").cast("long"), "actual_rows")
    missing = unassigned_counts(intervals, counts).where(F.col("unassigned_rows") > 0).select(
        "plan_id", F.lit(-1).alias("range_id"), F.lit(None).cast("string").alias("lo"),
        F.lit(None).cast("string").alias("hi"), F.lit(0).cast("long").alias("planned_rows"),
        F.col("unassigned_rows").alias("actual_rows"))
    return (assigned.unionByName(missing)
            .withColumn("ok", (F.col("range_id") >= 0) & (F.col("planned_rows") == F.col("actual_rows"))))


def non_overlapping_stitched(ranges: DataFrame) -> DataFrame:
    """Stitch the plans whose ranges do not overlap; drop the others.

    A plan qualifies when, in ``lo`` order, each ``hi`` is at most the next
    ``lo`` and only the last ``hi`` is null. Stitched, the first range starts at
    '', each later one at the previous ``hi`` and the last ends at null.
    """
    w = Window.partitionBy("plan_id").orderBy("lo", F.col("hi").asc_nulls_last())
    marked = (ranges.withColumn("_next_lo", F.lead("lo").over(w))
              .withColumn("_prev_hi", F.lag("hi").over(w))
              .withColumn("_i", F.row_number().over(w) - 1))
    bad = marked.where(F.col("_next_lo").isNotNull()
                       & (F.col("hi").isNull() | (F.col("hi") > F.col("_next_lo"))))
    good = marked.join(bad.select("plan_id").distinct(), "plan_id", "left_anti")
    return good.select(
        "plan_id", "collection", "key_field", "created_at", F.col("_i").cast("int").alias("range_id"),
        F.when(F.col("_i") == 0, F.lit("")).otherwise(F.col("_prev_hi")).alias("lo"),
        F.when(F.col("_next_lo").isNull(), F.lit(None).cast("string")).otherwise(F.col("hi")).alias("hi"))


def weekly_growth(intervals: PlanIntervals, tagged: DataFrame, ranges: DataFrame,
                  arrival: str = "ingested_at") -> DataFrame:
    """Rows arriving per plan range and week, with the running total.

    Weeks start on Monday (of ``arrival``). Returns ``plan_id, range_id,
    week_start, n_rows, cumulative_rows`` for weeks in which a range gained
    rows; a row counts in every range holding it.
    """
    week = week_start(arrival)
    counts = interval_counts(tagged.withColumn("week_start", week), "week_start")
    grown = per_range(intervals, counts, "week_start")
    # One row per range and week: the running total is a window over a small table.
    w = Window.partitionBy("plan_id", "range_id").orderBy("week_start")
    return grown.select("plan_id", F.col("range_id").cast("int"), "week_start", "n_rows",
                        F.sum("n_rows").over(w).cast("long").alias("cumulative_rows"))


def range_sizes(intervals: PlanIntervals, tables: dict, ranges: DataFrame) -> DataFrame:
    """The ranges with their rows today (``n_rows``) and whether these share one key (``one_key``)."""
    group = ["collection", "key_field", "elem"]
    per_elem = intervals.tag(tables).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("key_value").alias("_least"), F.max("key_value").alias("_greatest"))
    held = per_elem.join(intervals.cover, group).groupBy("plan_id", "range_id").agg(
        F.sum("_n").alias("n_rows"), (F.min("_least") == F.max("_greatest")).alias("one_key"))
    return _with_zeros(ranges, held, "n_rows")


def best_fitting(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """The stored plan to use for each read configuration that one fits: ``config_id, plan_id``.

    ``sizes`` comes from ``range_sizes`` and ``budgets`` has ``config_id, collection,
    key_field, budget``. A plan on the same key fits if each range holds at most the
    budget, or rows of one key only. The plan with the smallest largest range is taken,
    of equal ones that with the greatest id.
    """
    fits = (F.col("n_rows") <= F.col("budget")) | F.coalesce("one_key", F.lit(True))
    return (sizes.join(F.broadcast(budgets), ["collection", "key_field"]).groupBy("config_id", "plan_id")
            .agg(F.max("n_rows").alias("_largest"), F.bool_and(fits).alias("_fits")).where("_fits")
            .groupBy("config_id").agg(F.min_by("plan_id", F.struct("_largest", -F.col("plan_id"))).alias("plan_id")))
