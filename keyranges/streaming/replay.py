"""Replay an exported table as a stream of files in arrival order.

Backfills and tests of the streaming jobs need the export to arrive the way
the live feed did. The replay cuts the table at quantiles of an arrival column
(rows with equal arrival times stay together) and writes the slices one after
another, each into its own folder and with the same number of files, so a file
source that takes that many files at a time reads them in arrival order.

The cuts are stored before any slice. A replay that was stopped goes on from
there: finished slices stay and an unfinished one is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.sources.sinks import is_finished

#: Rows a file of a replay holds at most, about; larger slices get more files.
ROWS_PER_FILE = 1_000_000


def replay_as_files(df: DataFrame, order_col: str, out_dir: str, batches: int = 8,
                    rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` under ``out_dir/files`` in ``batches`` slices in ``order_col``
    order; return the folder to stream from. Rows without an arrival time come first."""
    spark = df.sparkSession
    files, cuts = f"{out_dir}/files", f"{out_dir}/cuts"
    if not is_finished(spark, cuts):
        shares = [i / batches for i in range(1, batches)]
        (df.agg(F.percentile_approx(order_col, shares, 10_000).alias("upto"),
                F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / (batches * rows_per_file))).cast("int").alias("n_files"))
         .write.mode("overwrite").parquet(cuts))
    plan = spark.read.parquet(cuts).first()
    arrived = F.col(order_col)
    upto = sorted(set(plan["upto"] or []))
    bounds = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") if hasattr(t, "isoformat") else F.lit(t) for t in upto]
    for i in range(len(bounds) + 1):
        folder = f"{files}/slice-{i:05d}"
        if is_finished(spark, folder):
            continue
        rows = df if not bounds else df.where(
            arrived.isNull() | (arrived <= bounds[0]) if i == 0
            else (arrived > bounds[i - 1]) & (arrived <= bounds[i]) if i < len(bounds)
            else arrived > bounds[-1])
        rows.repartition(plan["n_files"]).write.mode("overwrite").parquet(folder)
    return files


def read_replay(spark, files: str, schema: str) -> DataFrame:
    """The replayed files as a stream, one slice per micro-batch."""
    cuts = f"{files.removesuffix('/files')}/cuts"
    n_files = spark.read.parquet(cuts).first()["n_files"]
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", n_files).parquet(f"{files}/*")
