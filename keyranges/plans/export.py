"""Restartable exports: one folder per range or per number, resumable after a
stop without losing or repeating rows.

Layout under the export folder::

    plan/          the plan the export follows (stored before any data)
    data/<piece>=N the rows of piece N, all columns unchanged
    done/          ids of pieces whose folders are complete

One Spark job writes every unfinished piece with dynamic partition overwrite.
Rows are first gathered by piece, a large piece in several tasks, so that folders
hold few files of good size. A piece's folder is replaced as a whole at job commit and a rerun never
duplicates rows. Pieces are marked done only after that commit; a stop
before the mark makes the next run rewrite them, a stop after it makes the
next run skip them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyranges.functions.keys import in_range
from keyranges.operators.interval_totals import count_by_range
from keyranges.sources.sinks import is_finished, read_if_exists


def export_pieces(df: DataFrame, piece: str, pieces: list[int], out_dir: str) -> DataFrame:
    """Write the rows of each unfinished piece into its own folder.

    ``df`` carries an integer column ``piece`` (null rows are not written);
    ``pieces`` lists every piece id of the export. Returns ``piece,
    rows_written`` for all pieces, zeros kept.
    """
    spark = df.sparkSession
    data_path, done_path = f"{out_dir}/data", f"{out_dir}/done"
    done_df = read_if_exists(spark, done_path, f"{piece} int")
    done = set() if done_df is None else {r[0] for r in done_df.distinct().collect()}
    todo = [p for p in pieces if p not in done]
    if todo:
        (df.where(F.col(piece).isin(todo)).hint("rebalance", F.col(piece)).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(piece).parquet(data_path))
        spark.createDataFrame([(p,) for p in todo], f"{piece} int").write.mode("append").parquet(done_path)
    written = read_if_exists(spark, data_path)
    all_pieces = spark.createDataFrame([(p,) for p in pieces], f"{piece} int")
    if written is None:
        return all_pieces.withColumn("rows_written", F.lit(0).cast("long"))
    counts = written.groupBy(F.col(piece).cast("int").alias(piece)).agg(
        F.count(F.lit(1)).alias("rows_written"))
    return (all_pieces.join(counts, piece, "left")
            .select(piece, F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")))


def stored_or_new_plan(make_plan: Callable[[], DataFrame], out_dir: str) -> DataFrame:
    """The plan stored with an export; ``make_plan`` runs only on the first run.

    A rerun follows the stored plan, so a resumed export keeps the same pieces
    even if the data changed meanwhile. A plan whose write was stopped is made
    anew; no data can have been written by it.
    """
    path = f"{out_dir}/plan"
    spark = SparkSession.active()
    if not is_finished(spark, path):
        make_plan().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def manifest_check(source: DataFrame, key: str, plan: DataFrame, out_dir: str,
                   piece: str = "range_id") -> DataFrame:
    """Compare an export with its stored plan and its source table.

    Returns ``range_id, lo, hi, planned_rows, source_rows, exported_rows,
    misplaced_rows, ok``: the plan's count, a recount of the source in the
    range, the rows in the range's folder, and the rows of that folder whose
    key is outside the range. ``ok`` when all three counts agree and nothing
    is misplaced.
    """
    spark = source.sparkSession
    ranges = plan.select(F.col(piece).alias("range_id"), "lo", "hi")
    source_rows = count_by_range(source, key, ranges).select("range_id", F.col("n_rows").alias("source_rows"))
    data = read_if_exists(spark, f"{out_dir}/data")
    if data is None:
        exported = spark.createDataFrame([], "range_id int, exported_rows long, misplaced_rows long")
    else:
        bounds = F.broadcast(ranges.select("range_id", F.col("lo").alias("_lo"), F.col("hi").alias("_hi")))
        exported = (data.select(F.col(piece).cast("int").alias("range_id"), F.col(key).alias("_key"))
                    .join(bounds, "range_id", "left")
                    .groupBy("range_id")
                    .agg(F.count(F.lit(1)).alias("exported_rows"),
                         F.sum((~F.coalesce(in_range("_key", F.col("_lo"), F.col("_hi")), F.lit(False)))
                               .cast("long")).alias("misplaced_rows")))
    planned = plan.select(F.col(piece).alias("range_id"), F.col("n_rows").alias("planned_rows"))
    out = (ranges.join(planned, "range_id").join(source_rows, "range_id", "left")
           .join(exported, "range_id", "left")
           .select(F.col("range_id").cast("int"), "lo", "hi", F.col("planned_rows").cast("long"),
                   F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
                   F.coalesce("exported_rows", F.lit(0)).cast("long").alias("exported_rows"),
                   F.coalesce("misplaced_rows", F.lit(0)).cast("long").alias("misplaced_rows")))
    return out.withColumn("ok", (F.col("planned_rows") == F.col("source_rows"))
                          & (F.col("source_rows") == F.col("exported_rows"))
                          & (F.col("misplaced_rows") == 0))
