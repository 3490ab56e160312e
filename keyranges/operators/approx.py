"""Cheap estimates for sizing plans: distinct keys, key quantiles, heavy keys,
and a sampled range plan with exact counts.

Each estimate states its error bound and keeps it by construction or by an
exact check of the few candidates a sample proposes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of
from keyranges.operators import prefix_tree as pt
from keyranges.operators.assign import assign_ranges, range_table
from keyranges.operators.interval_totals import count_by_range
from keyranges.operators.counts import range_bounds
from keyranges.session import checkpoint


def approx_distinct(df: DataFrame, columns: dict, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, one column each.

    ``columns`` maps output names to input columns. With ``rsd=0.01`` the
    relative standard error is about 1%.
    """
    return df.agg(*[F.approx_count_distinct(col_of(c), rsd).cast("double").alias(name)
                    for name, c in columns.items()])


def approx_quantile_keys(df: DataFrame, key: str | Column, parts: int = 20,
                         resolution: int = 400) -> DataFrame:
    """``parts - 1`` cut keys splitting the rows into near-equal parts.

    The prefix tree for a budget of ``n / resolution`` cuts the key space into
    leaves of at most that many rows, or of a single key. Each cut is the
    least key of the leaf holding rank ``i * n / parts``, so its rank is off by
    less than ``n / resolution`` rows, or by the rows equal to it. Returns
    ``i, cut_key``.
    """
    k = col_of(key)
    keys = df.where(k.isNotNull()).select(k.alias("_k"))
    n = keys.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "i int, cut_key string")
    budget = max(1, n // resolution)
    tree = pt.build_prefix_tree(keys, "_k", target_rows=budget, max_depth=1 << 20)
    leaves = pt.leaf_ranges(pt.leaves(tree)).select("range_id", "lo", "hi", "n_rows").collect()
    leaves.sort(key=lambda r: r["range_id"])
    chosen, start, j = [], 0, 0
    for i in range(1, parts):
        target = i * n / parts
        while j < len(leaves) - 1 and start + leaves[j]["n_rows"] <= target:
            start += leaves[j]["n_rows"]
            j += 1
        chosen.append((i, j))
    ids = sorted({j for _, j in chosen})
    picked = range_table(spark, [(j, leaves[j]["lo"], leaves[j]["hi"]) for j in ids])
    firsts = {r["range_id"]: r["min_key"] for r in range_bounds(keys, "_k", picked).collect()}
    return spark.createDataFrame([(i, firsts[j]) for i, j in chosen], "i int, cut_key string")


def approx_heavy_keys(df: DataFrame, key: str | Column, share: float = 0.05,
                      sample_rows: int = 20000, seed: int = 11) -> DataFrame:
    """Key values holding at least ``share`` of the rows, found from a sample.

    A Bernoulli sample of about ``sample_rows`` rows proposes values whose
    sampled share is at least ``0.6 * share``; only those are then counted
    exactly (an ``IN`` filter pushed into the scan). Returns ``key, est_rows``.
    """
    k = col_of(key)
    name = key if isinstance(key, str) else "key"
    keyed = df.where(k.isNotNull()).select(k.alias(name))
    n = keyed.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], f"{name} string, est_rows double")
    rate = min(1.0, sample_rows / n)
    sampled = keyed.sample(fraction=rate, seed=seed)
    m = sampled.count()
    cands = [r[0] for r in sampled.groupBy(name).count()
             .where(F.col("count") >= 0.6 * share * max(m, 1)).collect()]
    if not cands:
        return spark.createDataFrame([], f"{name} string, est_rows double")
    exact = (keyed.where(F.col(name).isin(cands)).groupBy(name)
             .agg(F.count(F.lit(1)).cast("double").alias("est_rows")))
    return exact.where(F.col("est_rows") >= share * n)


def sampled_balanced_ranges(df: DataFrame, key: str | Column, tasks: int = 20,
                            sample_per_range: int = 64, seed: int = 5) -> DataFrame:
    """Contiguous ranges cut at sampled keys, with exact counts.

    Bounds are the least keys of ``2 * tasks`` equal tiles of a sorted
    Bernoulli sample (about ``sample_per_range`` keys per tile), aiming at
    ranges of half a budget each; one exact pass counts them. A range that still
    holds more than twice the budget ``T`` and more than one key is re-split
    exactly on its own rows, and light neighbours are then joined. So no range
    of several keys exceeds ``2T``, and there are at most ``2 * tasks`` ranges
    plus one per key with more than ``T`` rows. Returns the range table.
    """
    k = col_of(key)
    keys = df.where(k.isNotNull()).select(k.alias("_k"))
    spark = df.sparkSession
    n = keys.count()
    budget = max(1, n // tasks)
    if n == 0:
        return spark.createDataFrame([], "range_id int, lo string, hi string, n_rows bigint")
    want = 2 * tasks * sample_per_range
    sampled = keys.sample(fraction=min(1.0, want / n), seed=seed)
    # The sample is small and sorted once: its distinct keys fall into 2 * tasks
    # equal tiles, and each tile's least key bounds a range.
    from pyspark.sql import Window
    w = Window.orderBy("_k")
    bounds = [r["lo"] for r in sampled.select("_k").distinct()
              .withColumn("_tile", F.ntile(2 * tasks).over(w))
              .groupBy("_tile").agg(F.min("_k").alias("lo"))
              .where(F.col("_tile") > 1).orderBy("lo").collect()]
    los = [""] + [b for b in bounds if b != ""]
    plan = range_table(spark, [(lo, los[i + 1] if i + 1 < len(los) else None) for i, lo in enumerate(los)])
    counted = checkpoint(count_by_range(keys, "_k", plan))
    stats = range_bounds(keys, "_k", counted.where(F.col("n_rows") > 2 * budget))
    wide = [r["range_id"] for r in stats.collect() if r["min_key"] != r["max_key"]]
    merged = counted.select("lo", "n_rows")
    if wide:
        tagged = assign_ranges(keys, "_k", counted.where(F.col("range_id").isin(wide)))
        tagged = tagged.where(F.col("range_id").isNotNull())
        longest = tagged.agg(F.max(F.length("_k"))).first()[0]
        split = pt.build_prefix_tree(tagged, "_k", by=["range_id"], target_rows=budget, max_depth=max(1, longest))
        pieces = pt.pack_pieces(pt.leaves(split), split.groups, lo_col="leaf").join(
            split.groups.select("_gid", F.col("range_id").alias("_rid")), "_gid")
        old = counted.select(F.col("range_id").alias("_rid"), F.col("lo").alias("_lo"))
        pieces = (pieces.join(old, "_rid")
                  .select(F.when(F.col("range_id") == 0, F.col("_lo")).otherwise(F.col("lo")).alias("lo"),
                          "n_rows"))
        merged = counted.where(~F.col("range_id").isin(wide)).select("lo", "n_rows").unionByName(pieces)
    # Neighbours that fit one and a half budgets together become one range, so
    # re-split ranges do not add to the number of ranges.
    merged = merged.select(F.lit("").alias("_gid"), "lo", F.col("n_rows").alias("rows"), F.col("n_rows").alias("weight"))
    room = spark.createDataFrame([("", max(budget, 3 * budget // 2))], "_gid string, target long")
    return pt.pack_pieces(merged, room).select("range_id", "lo", "hi", "n_rows")
