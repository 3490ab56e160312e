"""Running positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyranges.llm.storage import kept

#: Rows of one group that are numbered by one window.
BUCKET_ROWS = 20_000
#: Rows of one sorted range.
SORTED_ROWS = 200_000


def running_start(rows: DataFrame, group: str, order: list[Column | str], weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same group that stand before.

    Rows stand in an order made from a hash of the ``order`` columns, the same in
    every run. Groups are dealt into hashed buckets; only bucket totals are summed
    in one place, so a group that holds most rows is still numbered in parallel.
    ``group`` must not be null.
    """
    buckets = max(32, rows.count() // BUCKET_ROWS)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))).withColumn("_weight", weight)
    totals = kept(dealt.groupBy(group, "_bucket").agg(F.sum("_weight").alias("_total")), "bucket-totals")
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    earlier = (Window.partitionBy(group, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("_within", F.coalesce(F.sum("_weight").over(earlier), F.lit(0)))
            .join(totals, [group, "_bucket"])
            .withColumn(name, (F.col("_base") + F.col("_within")).cast("long"))
            .drop("_bucket", "_weight", "_base", "_within"))


def sorted_positions(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's position, from 0, in the order of all rows.

    Rows are dealt into ranges of the order and written sorted. Only the number
    of rows of each range is summed up in one place.
    """
    source = kept(rows, "unsorted")
    ranges = max(32, source.count() // SORTED_ROWS)
    # The generated id holds the number of the range above 33 bits of the row's place in it.
    placed = kept(source.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                  .withColumn("_id", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_range", F.shiftright("_id", 33)).withColumn("_place", F.col("_id").bitwiseAND((1 << 33) - 1))
    sizes = kept(placed.groupBy("_range").count(), "range-sizes")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    return (placed.join(F.broadcast(bases), "_range").withColumn(name, F.col("_base") + F.col("_place"))
            .drop("_id", "_range", "_place", "_base"))
