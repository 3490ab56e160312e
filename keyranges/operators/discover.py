"""Range discovery: from a table to contiguous key-range tables.

Every function here returns a *contiguous* range table (the first ``lo`` is
``''``, each ``hi`` is the next ``lo`` and the last ``hi`` is null), so every
non-null key belongs to exactly one range, including keys inserted after
planning. Counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyranges.functions.keys import MAX_KEY_DEPTH, col_of, common_prefix_len
from keyranges.operators import prefix_tree as pt
from keyranges.operators.interval_totals import count_by_range
from keyranges.operators.packing import pack_in_parallel

#: Pieces (or prefixes they come from) that are packed one after another; more are packed in parallel.
MAX_FOLDED_PIECES = 1_000_000


def read_tasks(rows_per_second: int = 1000, batch_size: int = 50) -> int:
    """Number of parallel read tasks implied by the throughput settings.

    ``rows_per_second div batch_size``; settings that are not positive, or a
    batch larger than the rate (which would give no task), are rejected.
    """
    if rows_per_second is None or batch_size is None:
        raise ValueError("rows_per_second and batch_size are required")
    if rows_per_second <= 0 or batch_size <= 0:
        raise ValueError("rows_per_second and batch_size must be positive")
    if rows_per_second < batch_size:
        raise ValueError("rows_per_second must be at least batch_size")
    return rows_per_second // batch_size


def _attach_groups(ranges: DataFrame, tree: pt.PrefixTree) -> DataFrame:
    if not tree.by:
        return ranges
    return ranges.join(tree.groups.select("_gid", *tree.by), "_gid")


def balanced_ranges(df: DataFrame, key: str | Column, rows_per_second: int = 1000,
                    batch_size: int = 50, target_rows: int | None = None, *, by=(),
                    weight: Column | str | None = None, tasks: int | str | None = None,
                    max_depth: int = MAX_KEY_DEPTH) -> DataFrame:
    """Near-equal contiguous ranges of a string key.

    The row budget is ``target_rows`` or ``max(1, rows div tasks)`` with
    ``tasks = rows_per_second div batch_size`` (or a per-group ``tasks``
    column). Keys count by their first ``max_depth`` code points. Leaves of the
    prefix tree are packed greedily in key order. A range exceeds the budget
    only when it holds a single (cut) key, and any two neighbours together
    exceed it. With ``by``, each group gets its own plan and budget.

    Returns ``by..., range_id, lo, hi, n_rows`` (plus ``n_weight`` with a
    ``weight``).
    """
    if tasks is None:
        tasks = read_tasks(rows_per_second, batch_size)
    tree = pt.build_prefix_tree(df, key, by=by, weight=weight, target_rows=target_rows,
                                tasks=tasks, max_depth=max_depth)
    if tree.nodes.count() <= MAX_FOLDED_PIECES:
        packed = pt.packed_ranges(tree)
    else:
        packed = pack_in_parallel(pt.leaves(tree).withColumnRenamed("leaf", "lo"), tree.groups)
    out = _attach_groups(packed, tree)
    cols = [*tree.by, "range_id", "lo", "hi", "n_rows"] + (["n_weight"] if weight is not None else [])
    return out.select(*cols)


def adaptive_ranges(df: DataFrame, key: str | Column, target_rows: int,
                    max_depth: int = MAX_KEY_DEPTH, *, by=()) -> DataFrame:
    """Split the key space deeper only where it is dense (no packing).

    Each range is a leaf of the prefix tree for ``target_rows``: it holds at
    most ``target_rows`` rows, or a single (cut) key.
    """
    tree = pt.build_prefix_tree(df, key, by=by, target_rows=target_rows, max_depth=max_depth)
    out = _attach_groups(pt.leaf_ranges(pt.leaves(tree)), tree)
    return out.select(*tree.by, "range_id", "lo", "hi", "n_rows")


def heavy_prefixes(df: DataFrame, key: str | Column, target_rows: int | None = None,
                   tasks: int = 20, max_depth: int = MAX_KEY_DEPTH) -> DataFrame:
    """Prefixes (of keys cut to ``max_depth``) holding more than the budget.

    Returns ``prefix, n_rows, is_key``; every prefix of a listed prefix is
    listed too.
    """
    tree = pt.build_prefix_tree(df, key, target_rows=target_rows, tasks=tasks,
                                max_depth=max_depth)
    return pt.heavy_prefixes(tree).select(
        "prefix", F.col("rows").alias("n_rows"), "is_key")


def prefix_split(df: DataFrame, key: str | Column) -> DataFrame:
    """One level of splitting below the keys' common prefix.

    With ``L`` the length of the common prefix of all keys, each key's head is
    its first ``L + 1`` code points; the distinct heads are the range bounds.
    """
    k = col_of(key)
    keys = df.where(k.isNotNull()).select(k.alias("_k"))
    plen = keys.agg(F.min("_k").alias("a"), F.max("_k").alias("b")) \
        .select(common_prefix_len("a", "b").alias("_plen")).first()["_plen"] or 0
    heads = (keys.groupBy(F.substring("_k", 1, plen + 1).alias("head"))
             .agg(F.count(F.lit(1)).alias("n_rows")))
    # The heads are few (one per distinct next character), so one ordered
    # window over them is cheap.
    w = Window.orderBy("head")
    return (heads.withColumn("range_id", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("hi", F.lead("head").over(w))
            .select("range_id",
                    F.when(F.col("range_id") == 0, F.lit("")).otherwise(F.col("head")).alias("lo"),
                    "hi", F.col("n_rows").cast("long")))


def stitched(ranges: DataFrame) -> DataFrame:
    """Close the gaps of non-overlapping ranges and open both ends.

    In ``lo`` order the first ``lo`` becomes '', every later ``lo`` becomes the
    previous range's ``hi`` and the last ``hi`` becomes null. Ranges are
    renumbered from 0 in that order.
    """
    w = Window.orderBy(F.col("lo"), F.col("hi").asc_nulls_last())
    return (ranges
            .withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_prev_hi", F.lag("hi").over(w))
            .withColumn("_next", F.lead("lo").over(w))
            .select((F.col("_i")).cast("int").alias("range_id"),
                    F.when(F.col("_i") == 0, F.lit("")).otherwise(F.col("_prev_hi")).alias("lo"),
                    F.when(F.col("_next").isNull(), F.lit(None).cast("string"))
                    .otherwise(F.col("hi")).alias("hi")))


def stitch_ranges(df: DataFrame, key: str | Column, ranges: DataFrame) -> DataFrame:
    """Stitch the given ranges (see :func:`stitched`) and recount them."""
    return count_by_range(df, key, stitched(ranges))


def merge_ranges(df: DataFrame, key: str | Column, ranges: DataFrame,
                 target_rows: int | None = None, tasks: int = 20) -> DataFrame:
    """Recount contiguous ranges, then pack neighbours greedily up to the budget.

    The budget is ``target_rows`` or ``max(1, rows div tasks)`` over all rows.
    """
    counted = count_by_range(df, key, ranges)
    if target_rows is None:
        n = df.count()
        target_rows = max(1, n // tasks)
    targets = df.sparkSession.createDataFrame([("", int(target_rows))], "_gid string, target long")
    pieces = counted.select(F.lit("").alias("_gid"), "lo", F.col("n_rows").alias("rows"),
                            F.col("n_rows").alias("weight"))
    pack = pt.pack_pieces if ranges.count() <= MAX_FOLDED_PIECES else pack_in_parallel
    packed = pack(pieces, targets)
    return packed.select("range_id", "lo", "hi", "n_rows")


def least_possible_budget(key_rows: list[int], n: int, max_ranges: int, floor: int) -> int:
    """A budget below which no plan has at most ``max_ranges`` ranges.

    Only a single key's range exceeds the budget, so the keys above it and full
    ranges beside them must together hold all ``n`` rows. ``key_rows`` lists the
    rows of every key with more than ``floor`` rows; the result is at least that.
    """
    def possible(budget: int) -> bool:
        over = [c for c in key_rows if c > budget]
        return len(over) <= max_ranges and sum(over) + (max_ranges - len(over)) * budget >= n

    lo, hi = floor, max(n, floor)
    while lo < hi:
        mid = (lo + hi) // 2
        lo, hi = (lo, mid) if possible(mid) else (mid + 1, hi)
    return lo


def least_budget_plan(nodes, n: int, max_ranges: int, floor: int):
    """The plan of the least budget from ``floor`` on with at most ``max_ranges``
    ranges, from a prefix tree's node table (a pandas helper).

    The number of ranges may rise with the budget, so none is skipped: a plan
    stays the same until the budget reaches the weight of a heavy prefix or of a
    range with the leaf after it, and the search goes from one such budget to the
    next. Returns the ranges and the budget.
    """
    import pandas as pd
    prefixes = nodes[nodes["in_c"]]["weight"].tolist()
    whole_keys = nodes[nodes["in_c"] & (nodes["self_rows"] > floor)]["self_rows"].tolist()
    budget = least_possible_budget(whole_keys, n, max_ranges, floor)
    lighter = budget
    while True:
        if lighter <= budget:  # some prefix is no longer heavy
            pieces = pd.DataFrame(pt.leaves_of_group(nodes, budget), columns=["lo", "rows", "weight"])
            lighter = min((w for w in prefixes if w > budget), default=n + 1)
        plan = pt.pack_sorted(pieces, budget)
        if len(plan) <= max_ranges:
            return plan, budget
        first = dict(zip(pieces["lo"], pieces["weight"])) | {"": pieces["weight"].iat[0]}
        joined = [w + first[lo] for w, lo in zip(plan["n_weight"], plan["lo"].iloc[1:])]
        budget = min([lighter, *joined])


def budget_search_ranges(df: DataFrame, key: str | Column, max_ranges: int = 20,
                         max_depth: int = MAX_KEY_DEPTH) -> DataFrame:
    """The plan for the least row budget that yields at most ``max_ranges`` ranges.

    The prefix tree is built for a budget that is proven too low, or for 1; the
    search over the budgets above it is one step over the tree's small node
    table. Returns the plan with ``target_rows``.
    """
    k = col_of(key)
    n = df.where(k.isNotNull()).count()
    if n == 0:
        return balanced_ranges(df, key, target_rows=1).withColumn("target_rows", F.lit(1).cast("long"))
    floor = max(1, n // (2 * max_ranges))
    while True:
        tree = pt.build_prefix_tree(df, key, target_rows=floor, max_depth=max_depth)
        hot = [r[0] for r in tree.nodes.where(F.col("in_c") & (F.col("self_rows") > floor)).select("self_rows").collect()]
        if floor == 1 or least_possible_budget(hot, n, max_ranges, floor) > floor:
            break
        floor = max(1, floor // 4)

    def search(nodes):
        plan, budget = least_budget_plan(nodes, n, max_ranges, floor)
        return plan.assign(target_rows=budget)[["range_id", "lo", "hi", "n_rows", "target_rows"]]

    return tree.nodes.groupBy("_gid").applyInPandas(
        search, "range_id int, lo string, hi string, n_rows long, target_rows long")
