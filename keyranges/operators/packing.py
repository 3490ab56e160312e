"""Greedy packing of any number of pieces, without folding them one after another.

Every piece points to the piece that would open the next range if a range began with
it: the one that holds the weight just past the budget. Which pieces do open a range
then follows from the first one by doubling the pointers, in as many steps as the
number of ranges has binary digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyranges.operators.prefix_tree import leaf_ranges
from keyranges.operators.range_join import block_of
from keyranges.session import checkpoint


def _placed(pieces: DataFrame) -> tuple[DataFrame, list[int]]:
    """Pieces with the weight (``_at``) and the rows (``_before``) of all pieces before them.

    Also returns the weight at which each sorted partition begins; only the
    partitions' sums are collected.
    """
    parted = checkpoint(pieces.select("_gid", "lo", F.col("rows").cast("long"), F.col("weight").cast("long"))
                        .repartitionByRange("_gid", "lo").withColumn("_pid", F.spark_partition_id()))
    edges, at, before = [], 0, 0
    for r in parted.groupBy("_pid").agg(F.sum("weight").alias("w"), F.sum("rows").alias("n")).orderBy("_pid").collect():
        edges.append((r["_pid"], at, before))
        at, before = at + r["w"], before + r["n"]
    table = parted.sparkSession.createDataFrame(edges, "_pid int, _at long, _before long")
    earlier = Window.partitionBy("_pid").orderBy("_gid", "lo").rowsBetween(Window.unboundedPreceding, -1)
    plus = lambda start, column: F.col(start) + F.coalesce(F.sum(column).over(earlier), F.lit(0))
    placed = parted.join(F.broadcast(table), "_pid").select(
        "_gid", "lo", "rows", "weight", plus("_at", "weight").alias("_at"), plus("_before", "rows").alias("_before"))
    return checkpoint(placed), sorted({at for _, at, _ in edges})


def cells(pieces: DataFrame, size: int) -> DataFrame:
    """Join each group's neighbouring pieces into few: ``_gid, lo, last, rows``.

    All pieces in a row are cut into cells of weight ``size``. Those inside a cell become
    one piece, which thus weighs at most ``size``; one that crosses a border stays
    alone. ``last`` is the ``lo`` of the last piece joined.
    """
    cell = lambda at: F.floor(at / size)
    ends_in = cell(F.col("_at") + F.greatest(F.col("weight"), F.lit(1)) - 1)
    return (_placed(pieces)[0].groupBy("_gid", cell(F.col("_at")).alias("_cell"), (ends_in > cell(F.col("_at"))).alias("_crosses"))
            .agg(F.min("lo").alias("lo"), F.max("lo").alias("last"), F.sum("rows").alias("rows"))
            .drop("_cell", "_crosses"))


def _openers(pieces: DataFrame, targets: DataFrame, lows: list[int]) -> DataFrame:
    """For each piece, by its ``_at``, where the next range would begin: ``_from, _to, _to_before``.

    Pieces whose range would be the last of its group are left out.
    """
    past = F.col("_at") + F.greatest("target", "weight")
    asked = pieces.join(targets.select("_gid", "target"), "_gid").select("_gid", F.col("_at").alias("_from"), past.alias("_pos"))
    there = pieces.select(F.col("_at").alias("_pos"), F.struct(
        "_gid", "_at", "_before", (F.col("_at") + F.col("weight")).alias("end")).alias("_piece"))
    so_far = (Window.partitionBy("_slot").orderBy("_pos", F.col("_piece").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.unionByName(there, allowMissingColumns=True).withColumn("_slot", block_of(F.col("_pos"), lows))
            .withColumn("_next", F.last("_piece", ignorenulls=True).over(so_far))
            .where((F.col("_next._gid") == F.col("_gid")) & (F.col("_pos") < F.col("_next.end")))
            .select("_from", F.col("_next._at").alias("_to"), F.col("_next._before").alias("_to_before")))


def pack_in_parallel(pieces: DataFrame, targets: DataFrame) -> DataFrame:
    """Pack each group's contiguous pieces greedily into ranges of at most the group's budget.

    ``pieces`` has ``_gid, lo, rows, weight`` and ``targets`` has ``_gid, target``. The
    ranges are those of ``prefix_tree.pack_pieces``: a piece joins the open range if
    both fit the budget together or if one of them weighs nothing. Returns ``_gid,
    range_id, lo, hi, n_rows, n_weight``.
    """
    placed, lows = _placed(pieces)
    if not lows:
        return leaf_ranges(placed.select("_gid", F.col("lo").alias("leaf"), "rows", "weight"))
    groups = placed.groupBy("_gid").agg(
        F.min("lo").alias("_lo"), F.min("_at").alias("_start"), F.max(F.col("_at") + F.col("weight")).alias("_end"),
        F.min("_before").alias("_first_row"), F.max(F.col("_before") + F.col("rows")).alias("_last_row"))
    # Pieces without weight never open a range; their rows count by place.
    heavy = placed.where("weight > 0")
    nexts = checkpoint(_openers(heavy, targets, lows))
    opened, hops = checkpoint(groups.where("_end > _start").select(F.col("_start").alias("_at"))), nexts.select("_from", "_to")
    while not hops.isEmpty():
        further = opened.join(hops, opened["_at"] == hops["_from"]).select(F.col("_to").alias("_at"))
        opened = checkpoint(opened.unionByName(further))
        hops = checkpoint(hops.join(hops.select(F.col("_from").alias("_to"), F.col("_to").alias("_twice")), "_to")
                          .select("_from", F.col("_twice").alias("_to")))
    first_row = F.when(F.col("_at") == F.col("_start"), F.col("_first_row")).otherwise(F.col("_before"))
    ranges = (heavy.join(opened, "_at").join(nexts, F.col("_at") == F.col("_from"), "left").join(groups, "_gid")
              .select("_gid", F.col("lo").alias("leaf"), (F.coalesce("_to_before", "_last_row") - first_row).alias("rows"),
                      (F.coalesce("_to", "_end") - F.col("_at")).alias("weight")))
    weightless = groups.where("_end = _start").select(
        "_gid", F.col("_lo").alias("leaf"), (F.col("_last_row") - F.col("_first_row")).alias("rows"), F.lit(0).alias("weight"))
    return leaf_ranges(ranges.unionByName(weightless))
