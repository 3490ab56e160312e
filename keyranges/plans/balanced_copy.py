"""A copy of a growing table, kept divided into balanced key ranges.

Rows are added in steps. Each row goes into the folder of the range that holds its key::

    rows/range_folder=F/added_in=S   the rows that step S put into folder F
    ranges/step=S                    the ranges after step S, with their folders

With n rows so far and a budget of ``n div parts`` rows a range, every step leaves the
copy so that a range exceeds the budget only when all its rows have the same key, and
any two neighbours together exceed it. There are thus at most some four times ``parts``
ranges, however large the copy is. A step writes its own rows, and the older rows of
only those ranges that it divides or joins.

The ranges are written last. A step that was stopped before is repeated: it starts from
the ranges of the step before it, whose folders are never changed by others, and
replaces what it had written itself. Folders that were divided or joined stay on disk.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyranges.operators.assign import assign_ranges
from keyranges.operators.packing import cells
from keyranges.sources.sinks import versions, write_table

FOLDER, STEP = "range_folder", "added_in"
RANGE_SCHEMA = "lo string, hi string, n_rows long, first_key string, last_key string, folder int, n_steps int"
#: Steps that may add files to a folder before its rows are gathered in a new one.
STEPS_PER_FOLDER = 100


@dataclass(frozen=True)
class CopyRange:
    """A range of the copy; ``first_key`` and ``last_key`` are the least and greatest key in it."""

    lo: str = ""
    hi: str | None = None
    n_rows: int = 0
    first_key: str | None = None
    last_key: str | None = None
    folder: int | None = None
    n_steps: int = 0


def _ranges_after(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, list[CopyRange]]:
    """The last finished step (before the given one) and its ranges in key order."""
    steps = [s for s in versions(spark, f"{path}/ranges", "step") if before is None or s < before]
    if not steps:
        return -1, []
    rows = spark.read.schema(RANGE_SCHEMA).parquet(f"{path}/ranges/step={steps[-1]}").collect()
    return steps[-1], sorted((CopyRange(*r) for r in rows), key=lambda r: r.lo)


def _read_folders(spark: SparkSession, path: str, folders: list[int], last_step: int) -> DataFrame:
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/{FOLDER}={f}" for f in folders])
    return rows.where(F.col(STEP) <= last_step)


def _with_arrivals(held: list[CopyRange], rows: DataFrame, key: str) -> list[CopyRange]:
    """The ranges with the counts and key bounds they have once ``rows`` are in them."""
    tagged = assign_ranges(rows.select(key), key, [(i, r.lo, r.hi) for i, r in enumerate(held)], "_range")
    out = list(held)
    for i, n, least, greatest in (tagged.where("_range is not null").groupBy("_range")
                                  .agg(F.count("*"), F.min(key), F.max(key)).collect()):
        r = held[i]
        out[i] = replace(r, n_rows=r.n_rows + n,
                         first_key=least if r.first_key is None else min(r.first_key, least),
                         last_key=greatest if r.last_key is None else max(r.last_key, greatest))
    return out


def _divided(over: dict[int, CopyRange], keys: DataFrame, key: str, budget: int) -> dict[int, list[CopyRange]]:
    """Pieces of each range in ``over`` that fit the budget or hold one key; ``keys`` has all their keys."""
    tagged = assign_ranges(keys, key, [(i, r.lo, r.hi) for i, r in over.items()], "_gid").where("_gid is not null")
    counted = tagged.groupBy("_gid", F.col(key).alias("lo")).agg(F.count("*").alias("rows"))
    out = {i: [] for i in over}
    for r in cells(counted.withColumn("weight", F.col("rows")), budget).orderBy("lo").collect():
        lo = r["lo"] if out[r["_gid"]] else over[r["_gid"]].lo
        out[r["_gid"]].append(CopyRange(lo, None, r["rows"], r["lo"], r["last"]))
    return out


def _packed(pieces: list[CopyRange], budget: int) -> list[CopyRange]:
    """Join neighbours in key order while they fit the budget together."""
    out: list[CopyRange] = []
    for piece in pieces:
        if out and out[-1].n_rows + piece.n_rows <= budget:
            out[-1] = replace(out[-1], n_rows=out[-1].n_rows + piece.n_rows, last_key=piece.last_key,
                              folder=None, n_steps=0)
        else:
            out.append(piece)
    return [replace(r, hi=after.lo if after else None) for r, after in zip(out, [*out[1:], None])]


def add_rows(rows: DataFrame, path: str, step: int, key: str = "_id", parts: int = 20) -> None:
    """Add ``rows`` to the copy at ``path`` as step number ``step``, and balance its ranges.

    Steps are numbered upwards from 0; a repeated step replaces its first try. Rows
    are copied unchanged, repeated ones each; rows without a key belong to no range
    and are left out.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(key).isNotNull())
    last, held = _ranges_after(spark, path, step)
    grown = _with_arrivals(held or [CopyRange()], rows, key)
    n_rows = sum(r.n_rows for r in grown)
    if n_rows == sum(r.n_rows for r in held):
        return
    budget = max(1, n_rows // parts)
    over = {i: r for i, r in enumerate(grown) if r.n_rows > budget and r.first_key != r.last_key}
    if over:
        keys, folders = rows.select(key), [r.folder for r in over.values() if r.folder is not None]
        if folders:
            keys = keys.unionByName(_read_folders(spark, path, folders, last).select(key))
        pieces = _divided(over, keys, key, budget)
        grown = [piece for i, r in enumerate(grown) for piece in pieces.get(i, [r])]
    ranges = [r if r.n_steps < STEPS_PER_FOLDER else replace(r, folder=None, n_steps=0) for r in _packed(grown, budget)]
    kept = {r.folder for r in ranges}
    left = [r.folder for r in held if r.folder not in kept]
    free = 1 + max((r.folder for r in held), default=-1)
    ranges = [replace(r, folder=free + i if r.folder is None else r.folder, n_steps=r.n_steps + 1)
              for i, r in enumerate(ranges)]
    if left:
        rows = rows.unionByName(_read_folders(spark, path, left, last).select(*rows.columns))
    (assign_ranges(rows, key, [(r.folder, r.lo, r.hi) for r in ranges], FOLDER).withColumn(STEP, F.lit(int(step)))
     .hint("rebalance", F.col(FOLDER)).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(FOLDER, STEP).parquet(f"{path}/rows"))
    write_table(spark.createDataFrame([astuple(r) for r in ranges], RANGE_SCHEMA).coalesce(1), f"{path}/ranges/step={step}")


def copied_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the copy with the ``range_folder`` they are in, or None when there are none."""
    last, ranges = _ranges_after(spark, path)
    return _read_folders(spark, path, [r.folder for r in ranges], last).drop(STEP) if ranges else None


def copy_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The copy's ranges with the rows counted in their folders: ``range_id, lo, hi, n_rows``."""
    table = spark.createDataFrame([(i, r.lo, r.hi, r.folder) for i, r in enumerate(_ranges_after(spark, path)[1])],
                                  f"range_id int, lo string, hi string, {FOLDER} int")
    rows = copied_rows(spark, path)
    if rows is None:
        return table.select("range_id", "lo", "hi", F.lit(0).cast("long").alias("n_rows"))
    return (table.join(rows.groupBy(FOLDER).agg(F.count("*").alias("n_rows")), FOLDER, "left")
            .select("range_id", "lo", "hi", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
