"""Join of rows with any number of key ranges, both dealt by key and sorted.

The ranges' order is cut into blocks at some of their lower bounds. A row and the
range that can hold it are always in the same block, where one pass in key order
gives each row the last range that began before it. Blocks with very many rows are
dealt to several tasks, each with all of the block's ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from keyranges.functions.keys import col_of

#: Blocks of ranges; their bounds are looked up in one generated expression.
BLOCKS = 1024
#: Rows of one block that one task handles.
ROWS_PER_TASK = 2_000_000


class OverlapError(ValueError):
    """Ranges overlap, so a row could belong to several of them."""


def block_of(key: Column, lows: list) -> Column:
    """Number of the block, of those that begin at ``lows``, that holds the key; -1 for nulls and keys below all."""
    def search(i: int, j: int) -> Column:
        if j - i == 1:
            return F.lit(i)
        m = (i + j) // 2
        return F.when(key >= F.lit(lows[m]), search(m, j)).otherwise(search(i, m))

    return F.when(key >= F.lit(lows[0]), search(0, len(lows))).otherwise(F.lit(-1))


def join_ranges(df: DataFrame, key: Column | str, ranges: DataFrame, out: str = "range_id") -> DataFrame:
    """Add ``out``: the id of the range holding each row's key, or null.

    ``ranges`` has ``range_id, lo, hi``; they must not overlap and may leave gaps.
    Every input row is kept once. Only block bounds and block sizes are collected.
    """
    live = ranges.where("lo is not null and (hi is null or lo < hi)").select(F.col("range_id").cast("int"), "lo", "hi")
    lows = sorted(r["low"] for r in live.repartitionByRange(BLOCKS, "lo").groupBy(F.spark_partition_id())
                  .agg(F.min("lo").alias("low")).collect())
    if not lows:
        return df.withColumn(out, F.lit(None).cast("int"))
    ends = F.array(*[F.lit(x).cast("string") for x in [*lows[1:], None]])
    placed = live.withColumn("_block", block_of(F.col("lo"), lows))
    after = F.coalesce(F.lead("lo").over(Window.partitionBy("_block").orderBy("lo")), F.get(ends, F.col("_block")))
    if not placed.withColumn("_after", after).where("_after is not null and (hi is null or hi > _after)").isEmpty():
        raise OverlapError("ranges overlap; a row could belong to several of them")

    block = block_of(col_of(key), lows)
    tasks = [1] * (len(lows) + 1)
    for r in df.groupBy(block.alias("_block")).count().collect():
        tasks[r["_block"] + 1] = 1 + r["count"] // ROWS_PER_TASK
    parts = F.get(F.array(*map(F.lit, tasks)), F.col("_block") + 1)
    spread = F.xxhash64(*[f.name for f in df.schema if not isinstance(f.dataType, MapType)])
    rows = (df.withColumn("_key", col_of(key)).withColumn("_block", block)
            .withColumn("_part", F.when(parts > 1, F.pmod(spread, parts)).otherwise(F.lit(0)).cast("int")))
    bounds = placed.select(F.col("lo").alias("_key"), "_block", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"),
                           F.struct("range_id", "hi").alias("_range"))
    so_far = (Window.partitionBy("_block", "_part").orderBy("_key", F.col("_range").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.unionByName(bounds, allowMissingColumns=True)
             .withColumn("_last", F.last("_range", ignorenulls=True).over(so_far)).where("_range is null"))
    inside = F.col("_last.hi").isNull() | (F.col("_key") < F.col("_last.hi"))
    return found.withColumn(out, F.when(inside, F.col("_last.range_id"))).select(*df.columns, out)
