"""Reports and audits of range plans against the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of, utf8_bytes
from keyranges.operators.interval_totals import count_by_range, range_totals, row_count


def range_report(df: DataFrame, key: str | Column, ranges: DataFrame) -> DataFrame:
    """Ranges in key order with their row counts and the grand total.

    Returns ``range_id, lo, hi, n_rows, total_rows``.
    """
    counted = count_by_range(df, key, ranges)
    # The range table is small; one window over it carries the total.
    return (counted.withColumn("total_rows", F.sum("n_rows").over(Window.partitionBy()).cast("long"))
            .orderBy("lo", F.col("hi").asc_nulls_last()))


def print_range_report(report: DataFrame) -> None:
    """Print a range report (a plan is small) with its total."""
    rows = report.collect()
    for r in rows:
        print(f"range {r['range_id']}: [{r['lo']!r}, {r['hi']!r}) rows={r['n_rows']}")
    total = rows[0]["total_rows"] if rows else 0
    print(f"total rows: {total}")


def audit_ranges(df: DataFrame, key: str | Column, ranges: DataFrame,
                 planned: str = "planned_rows") -> DataFrame:
    """Recount every range and compare it with its planned count.

    Ranges may overlap; a row counts once in each range holding it. When some
    rows are in no range (null keys included), a row with ``range_id = -1``
    reports them. Planned counts come from ``planned`` (or from ``n_rows`` of
    a range table). Returns ``range_id, lo, hi, planned_rows, actual_rows, ok``.
    """
    if planned not in ranges.columns and "n_rows" in ranges.columns:
        planned = "n_rows"
    actual, outside = range_totals(df, key, ranges, row_count())
    assigned = (ranges.select("range_id", "lo", "hi", F.col(planned).cast("long").alias("planned_rows"))
                .join(actual, "range_id", "left")
                .select(F.col("range_id").cast("int"), "lo", "hi", "planned_rows",
                        F.coalesce("n_rows", F.lit(0)).cast("long").alias("actual_rows")))
    missing = (outside.where("n_rows > 0")
               .select(F.lit(-1).alias("range_id"), F.lit(None).cast("string").alias("lo"),
                       F.lit(None).cast("string").alias("hi"), F.lit(0).cast("long").alias("planned_rows"),
                       F.col("n_rows").alias("actual_rows")))
    return (assigned.unionByName(missing)
            .withColumn("ok", (F.col("planned_rows") == F.col("actual_rows")) & (F.col("range_id") >= 0)))


def range_size_report(df: DataFrame, key: str | Column, ranges: DataFrame,
                      text: str = "body", ts: str = "_ts") -> DataFrame:
    """Size each range by rows, text bytes, null texts and time span.

    Returns ``range_id, lo, hi, n_rows, body_bytes, null_bodies, min_ts, max_ts``.
    """
    k = col_of(key)
    rows = df.select(k.alias("_key"), utf8_bytes(text).alias("_bytes"),
                     F.col(text).isNull().cast("long").alias("_null"), F.col(ts).alias("_ts"))
    stats, _ = range_totals(rows, "_key", ranges, row_count() | {
        "body_bytes": (F.sum("_bytes"), F.sum), "null_bodies": (F.sum("_null"), F.sum),
        "min_ts": (F.min("_ts"), F.min), "max_ts": (F.max("_ts"), F.max)})
    return (ranges.select("range_id", "lo", "hi").join(stats, "range_id", "left")
            .select(F.col("range_id").cast("int"), "lo", "hi",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("body_bytes", F.lit(0)).cast("long").alias("body_bytes"),
                    F.coalesce("null_bodies", F.lit(0)).cast("long").alias("null_bodies"),
                    "min_ts", "max_ts"))
