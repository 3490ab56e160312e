"""Exact prefix counts of a string key, the statistics behind balanced ranges.

Planning balanced key ranges needs, for a row budget ``T``, the *heavy*
prefixes (those whose rows number more than ``T``) and the counts of their
children. Exploding every key into all of its prefixes would shuffle
``distinct keys x key length`` rows. This module avoids that:

1. A small Bernoulli sample proposes candidate prefixes ``C`` (prefix-closed,
   always containing ``''``). Its size is bounded by ``tasks x depth`` per group.
2. One scan of the key column finds, for every row, the longest prefix of its
   key that is in ``C`` (a binary search of at most seven broadcast-join probes,
   valid because ``C`` is prefix-closed) and aggregates rows by the next
   character down. Partial aggregation leaves a shuffle of a few thousand rows.
3. From that small table the exact count of every candidate and of every child
   of a candidate follows. A child outside ``C`` that is heavy means the sample
   missed it; such prefixes (extended to the shared prefix of their keys) join
   ``C`` and step 2 repeats. With no miss, every heavy prefix is in ``C`` and the
   counts are exact, whatever the sample was.

With very many leaves a sample would be as large as the data. The counts then come
from sorted keys instead (:mod:`keyranges.operators.key_tries`), with the same result.

The result is a *prefix tree* table: per group, every candidate and every child
of a candidate with its exact row count and weight, and the rows equal to it.
Heavy prefixes, leaves and ranges for any budget at least the one used to
build the tree come from this table alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType)

from keyranges.functions.keys import MAX_KEY_DEPTH, col_of, common_prefix_len
from keyranges.operators.key_tries import sorted_prefix_nodes
from keyranges.session import checkpoint, work_dir
from keyranges.sources.sinks import write_table

#: Expected sampled rows under a prefix whose weight equals the budget.
SAMPLE_ROWS_PER_BUDGET = 256
#: Plans that would need more sampled rows than this have so many leaves that all keys are sorted instead.
MAX_SAMPLE_ROWS = 2_000_000
#: Candidate tables above this size are joined by shuffle instead of broadcast.
MAX_BROADCAST_CANDIDATES = 2_000_000
#: Candidate sets of one group up to this size are probed as an IN set.
MAX_INLINE_CANDIDATES = 4096


@dataclass
class PrefixTree:
    """Exact prefix statistics of one key, per group.

    ``nodes``: ``_gid, prefix, rows, weight, self_rows, self_weight, in_c``.
    ``groups``: ``_gid, <group columns>, total_rows, total_weight, target``.
    ``by``: the group column names (empty for one global group).
    """

    nodes: DataFrame
    groups: DataFrame
    by: list


def group_id(by: list) -> Column:
    """A non-null string that identifies a group; null is its own group."""
    if not by:
        return F.lit("")
    if len(by) == 1:
        return F.coalesce(F.concat(F.lit("v"), F.col(by[0]).cast("string")), F.lit("n"))
    return F.to_json(F.struct(*[F.col(c) for c in by]))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage of a small intermediate table with a reliable checkpoint."""
    return checkpoint(df)


def build_prefix_tree(df: DataFrame, key: str | Column, *, by=(), weight=None,
                      target_rows=None, tasks=20, max_depth: int = MAX_KEY_DEPTH,
                      seed: int = 7) -> PrefixTree:
    """Exact prefix counts of ``key`` (cut to ``max_depth`` code points).

    Rows with a null key are dropped. ``weight`` is a column giving each row's
    weight (default 1, i.e. row counts). The budget of a group is
    ``target_rows`` when given, else ``max(1, total weight div tasks)``;
    ``tasks`` is an int or the name of a column constant within each group.
    The tree is exact for every budget at least the group's budget.
    """
    by = list(by)
    k = col_of(key)
    w = F.lit(1).cast("long") if weight is None else col_of(weight).cast("long")
    src_cols = [F.col(c) for c in by] + [group_id(by).alias("_gid"),
                                          F.substring(k, 1, max_depth).alias("_k"),
                                          w.alias("_w")]
    if isinstance(tasks, str):
        src_cols.append(F.col(tasks).cast("long").alias("_tasks"))
    src = df.where(k.isNotNull()).select(*src_cols)
    if weight is not None:
        # A weight may come from wide columns, so these are read once, not in every pass.
        src = write_table(src, work_dir(df.sparkSession, "weighted-keys"))

    aggs = [F.count(F.lit(1)).alias("total_rows"), F.sum("_w").alias("total_weight")]
    if isinstance(tasks, str):
        aggs.append(F.max("_tasks").alias("_tasks"))
    groups = src.groupBy("_gid", *by).agg(*aggs)
    if target_rows is not None:
        target = F.lit(int(target_rows)).cast("long")
    else:
        t = F.col("_tasks") if isinstance(tasks, str) else F.lit(int(tasks))
        target = F.greatest(F.lit(1).cast("long"), F.floor(F.col("total_weight") / t).cast("long"))
    groups = groups.withColumn("target", target)
    groups = groups.select("_gid", *by, "total_rows", "total_weight", "target")
    if by:
        groups = _checkpoint(groups)
    else:
        # One group: its single row becomes a local table, which cuts lineage
        # without another job.
        spark = src.sparkSession
        groups = spark.createDataFrame(groups.collect(), groups.schema)

    rate = F.least(F.lit(1.0), float(SAMPLE_ROWS_PER_BUDGET) * F.col("total_weight")
                   / (F.col("target") * F.col("total_rows")))
    stats = groups.agg(F.count(F.lit(1)).alias("n_groups"),
                       F.sum(rate * F.col("total_rows")).alias("expected_sample")).first()
    n_groups = stats["n_groups"]
    if n_groups == 0:
        return PrefixTree(_empty_nodes(src.sparkSession), groups, by)
    gsmall = groups.select("_gid", "total_rows", "total_weight", "target")
    if n_groups <= MAX_BROADCAST_CANDIDATES:
        gsmall = F.broadcast(gsmall)

    if (stats["expected_sample"] or 0) > MAX_SAMPLE_ROWS:
        return PrefixTree(_checkpoint(sorted_prefix_nodes(src, gsmall)), groups, by)
    cands = _sample_candidates(src, gsmall, seed)
    cands = _checkpoint(cands)

    for _ in range(max_depth + 2):
        nodes = _checkpoint(_count_under_candidates(src, cands, gsmall, n_groups == 1))
        missed = (nodes.where(~F.col("in_c"))
                  .join(gsmall, "_gid")
                  .where(F.col("weight") > F.col("target"))
                  .select("_gid", "prefix"))
        if missed.isEmpty():
            return PrefixTree(nodes, groups, by)
        missed = _checkpoint(missed)
        cands = _checkpoint(cands.unionByName(_shared_prefix_chain(src, missed)).distinct())
    raise RuntimeError("prefix candidates did not converge")


def _empty_nodes(spark) -> DataFrame:
    schema = StructType([
        StructField("_gid", StringType()), StructField("prefix", StringType()),
        StructField("rows", LongType()), StructField("weight", LongType()),
        StructField("self_rows", LongType()), StructField("self_weight", LongType()),
        StructField("in_c", BooleanType())])
    return spark.createDataFrame([], schema)


def _sample_candidates(src: DataFrame, groups: DataFrame, seed: int) -> DataFrame:
    """Candidate prefixes proposed by a bounded per-group Bernoulli sample.

    A group's sampling rate makes a prefix weighing one budget expect
    ``SAMPLE_ROWS_PER_BUDGET`` sampled rows; prefixes whose estimated weight
    exceeds half a budget are proposed. Every group also gets ``''``.
    """
    s = float(SAMPLE_ROWS_PER_BUDGET)
    roots = groups.select("_gid", F.lit("").alias("prefix"))
    rate = F.least(F.lit(1.0), s * F.col("total_weight")
                   / (F.col("target") * F.col("total_rows")))
    sampled = (src.join(groups.select("_gid", rate.alias("_rate"), "target"), "_gid")
               .where(F.rand(seed) < F.col("_rate")))
    est = (sampled
           .withColumn("_len", F.explode(F.sequence(F.lit(1), F.length("_k"))))
           .where(F.col("_len").between(F.lit(1), F.length("_k")))
           .select("_gid", F.col("_k").substr(F.lit(1), F.col("_len")).alias("prefix"),
                   (F.col("_w") / F.col("_rate")).alias("_est"), "target")
           .groupBy("_gid", "prefix")
           .agg(F.sum("_est").alias("_est"), F.first("target").alias("target"))
           .where(F.col("_est") * 2 > F.col("target"))
           .select("_gid", "prefix"))
    return roots.unionByName(est).distinct()


def _deepest_candidate(src: DataFrame, cands: DataFrame, n_cands: int, depth: int,
                       single_group: bool) -> DataFrame:
    """Add ``_d``: length of the longest prefix of ``_k`` that is a candidate.

    Candidates are prefix-closed, so membership is monotone in the prefix
    length and a binary search needs ``ceil(log2(depth + 1))`` probes. A small
    candidate set of one group is probed as an ``IN`` set inside one generated
    projection; otherwise each probe is a join against the (broadcast)
    candidate table.
    """
    in_set = None
    if single_group and n_cands <= MAX_INLINE_CANDIDATES:
        in_set = [r[0] for r in cands.select("prefix").limit(MAX_INLINE_CANDIDATES).collect()]
    else:
        probe_tab = cands.select("_gid", F.col("prefix").alias("_probe"),
                                 F.lit(True).alias("_hit"))
        if n_cands <= MAX_BROADCAST_CANDIDATES:
            probe_tab = F.broadcast(probe_tab)
    cur = src.withColumn("_lo", F.lit(0)).withColumn("_hi", F.least(F.length("_k"), F.lit(depth)))
    steps = max(1, depth).bit_length()
    for _ in range(steps):
        cur = cur.withColumn("_mid", F.floor((F.col("_lo") + F.col("_hi") + 1) / 2).cast("int"))
        cur = cur.withColumn("_probe", F.col("_k").substr(F.lit(1), F.col("_mid")))
        if in_set is not None:
            cur = cur.withColumn("_hit", F.col("_probe").isin(in_set))
        else:
            cur = cur.join(probe_tab, ["_gid", "_probe"], "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        cur = cur.select(
            *[c for c in cur.columns if c not in ("_lo", "_hi", "_mid", "_probe", "_hit")],
            F.when(hit, F.col("_mid")).otherwise(F.col("_lo")).alias("_lo"),
            F.when(hit, F.col("_hi")).otherwise(
                F.greatest(F.col("_lo"), F.col("_mid") - 1)).alias("_hi"))
    return cur.withColumnRenamed("_lo", "_d").drop("_hi")


def _count_under_candidates(src: DataFrame, cands: DataFrame, groups: DataFrame,
                            single_group: bool) -> DataFrame:
    """Exact counts of every candidate and every child of a candidate."""
    info = cands.agg(F.count(F.lit(1)).alias("n"),
                     F.max(F.length("prefix")).alias("depth")).first()
    with_d = _deepest_candidate(src, cands, info["n"], info["depth"] or 0, single_group)
    is_self = F.col("_d") == F.length("_k")
    # Each row lands on the child of its deepest candidate, or on the candidate
    # itself when the key is exactly that candidate.
    below = (with_d
             .select("_gid", "_w", is_self.alias("_self"),
                     F.when(is_self, F.col("_k"))
                     .otherwise(F.col("_k").substr(F.lit(1), F.col("_d") + 1)).alias("_g"))
             .groupBy("_gid", "_g", "_self")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("_w").alias("weight")))
    below = _checkpoint(below)
    # A prefix's rows are the rows of every landing entry that starts with it.
    starts = (below
              .withColumn("_len", F.explode(F.sequence(F.lit(1), F.length("_g"))))
              .where(F.col("_len").between(F.lit(1), F.length("_g")))
              .groupBy("_gid", F.col("_g").substr(F.lit(1), F.col("_len")).alias("prefix"))
              .agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")))
    root = groups.select("_gid", F.lit("").alias("prefix"),
                         F.col("total_rows").alias("rows"),
                         F.col("total_weight").alias("weight"))
    selfs = below.where("_self").select("_gid", F.col("_g").alias("prefix"),
                                        F.col("rows").alias("self_rows"),
                                        F.col("weight").alias("self_weight"))
    nodes = (starts.unionByName(root)
             .join(selfs, ["_gid", "prefix"], "left")
             .join(cands.withColumn("in_c", F.lit(True)), ["_gid", "prefix"], "left")
             .select("_gid", "prefix", "rows", "weight",
                     F.coalesce("self_rows", F.lit(0)).cast("long").alias("self_rows"),
                     F.coalesce("self_weight", F.lit(0)).cast("long").alias("self_weight"),
                     F.coalesce("in_c", F.lit(False)).alias("in_c")))
    return nodes


def _shared_prefix_chain(src: DataFrame, missed: DataFrame) -> DataFrame:
    """All prefixes, from each missed prefix down to the shared prefix of its keys."""
    lens = [r[0] for r in missed.select(F.length("prefix")).distinct().collect()]
    probes = (src.withColumn("_plen", F.explode(F.array(*[F.lit(n) for n in lens])))
              .select("_gid", "_k", F.col("_k").substr(F.lit(1), F.col("_plen")).alias("prefix")))
    n_missed = missed.count()
    table = F.broadcast(missed) if n_missed <= MAX_BROADCAST_CANDIDATES else missed
    bounds = (probes.join(table, ["_gid", "prefix"])
              .groupBy("_gid", "prefix").agg(F.min("_k").alias("_a"), F.max("_k").alias("_b")))
    chain = (bounds
             .withColumn("_n", common_prefix_len("_a", "_b"))
             .withColumn("_len", F.explode(F.sequence(F.length("prefix"), F.col("_n"))))
             .select("_gid", F.col("_a").substr(F.lit(1), F.col("_len")).alias("prefix")))
    return chain


def heavy_prefixes(tree: PrefixTree, target_rows=None) -> DataFrame:
    """Heavy prefixes: candidates whose weight exceeds the budget.

    Columns ``_gid, prefix, rows, weight, is_key``.
    """
    t = tree.groups.select("_gid", (F.lit(int(target_rows)).cast("long") if target_rows
                                    else F.col("target")).alias("_t"))
    return (tree.nodes.join(t, "_gid")
            .where(F.col("in_c") & (F.col("weight") > F.col("_t")))
            .select("_gid", "prefix", "rows", "weight", (F.col("self_rows") > 0).alias("is_key")))


def leaves(tree: PrefixTree, target_rows=None) -> DataFrame:
    """Leaf prefixes for a budget, with the rows and weight each one holds.

    A leaf is a non-heavy prefix that is empty or whose parent is heavy, or a
    heavy prefix equal to a whole key (holding only the rows equal to it).
    Leaves sorted by code point cut the key space into contiguous ranges.
    Columns ``_gid, leaf, rows, weight``.
    """
    heavy = heavy_prefixes(tree, target_rows)
    t = tree.groups.select("_gid", (F.lit(int(target_rows)).cast("long") if target_rows
                                    else F.col("target")).alias("_t"))
    nodes = tree.nodes.join(t, "_gid").withColumn(
        "_heavy", F.col("in_c") & (F.col("weight") > F.col("_t")))
    parent = F.col("prefix").substr(F.lit(1), F.length("prefix") - 1)
    light = nodes.where(~F.col("_heavy"))
    under_heavy = (light.where(F.length("prefix") > 0)
                   .withColumn("_parent", parent)
                   .join(heavy.select("_gid", F.col("prefix").alias("_parent")),
                         ["_gid", "_parent"], "left_semi"))
    light_root = light.where(F.length("prefix") == 0)
    whole_keys = (nodes.where(F.col("_heavy") & (F.col("self_rows") > 0))
                  .select("_gid", "prefix", F.col("self_rows").alias("rows"),
                          F.col("self_weight").alias("weight")))
    cols = ["_gid", "prefix", "rows", "weight"]
    return (under_heavy.select(*cols).unionByName(light_root.select(*cols))
            .unionByName(whole_keys.select(*cols))
            .withColumnRenamed("prefix", "leaf"))


PACKED_SCHEMA = StructType([
    StructField("_gid", StringType()), StructField("range_id", IntegerType()),
    StructField("lo", StringType()), StructField("hi", StringType()),
    StructField("n_rows", LongType()), StructField("n_weight", LongType())])


def pack_sorted(pdf, target: int, lo_col: str = "lo", rows_col: str = "rows",
                weight_col: str = "weight", open_first: bool = True):
    """Greedy packing of pieces already in key order (a pandas helper).

    A piece joins the open group when the group's weight plus its own stays at
    or below ``target``, or when the piece or the group weighs nothing;
    otherwise it opens a new group. Returns one row per group with the first
    piece's lower bound, summed rows and weight; with ``open_first`` the first
    bound becomes ''.
    """
    import pandas as pd
    los, rows, weights = [], [], []
    cur_w = None
    for lo, r, w in zip(pdf[lo_col].tolist(), pdf[rows_col].tolist(), pdf[weight_col].tolist()):
        r, w = int(r), int(w)
        if cur_w is not None and (cur_w + w <= target or w == 0 or cur_w == 0):
            cur_w += w
            rows[-1] += r
            weights[-1] += w
        else:
            los.append(lo)
            rows.append(r)
            weights.append(w)
            cur_w = w
    if los and open_first:
        los[0] = ""
    his = los[1:] + [None]
    return pd.DataFrame({"range_id": list(range(len(los))), "lo": los, "hi": his,
                         "n_rows": rows, "n_weight": weights})


def pack_pieces(pieces: DataFrame, targets: DataFrame, *, lo_col="lo", rows_col="rows",
                weight_col="weight") -> DataFrame:
    """Pack each group's contiguous pieces greedily into ranges.

    ``pieces`` has ``_gid`` and the piece columns; ``targets`` has ``_gid`` and
    ``target``. The sequential fold runs per group over that group's pieces (a
    small, size-checked table, never data rows) with pandas, and groups run in
    parallel. Returns ``_gid, range_id, lo, hi, n_rows, n_weight``.
    """
    joined = pieces.join(targets.select("_gid", "target"), "_gid").select(
        "_gid", F.col(lo_col).alias("lo"), F.col(rows_col).cast("long").alias("rows"),
        F.col(weight_col).cast("long").alias("weight"), "target")

    def fold(pdf):
        import pandas as pd
        pdf = pdf.iloc[sorted(range(len(pdf)), key=lambda i: pdf["lo"].iat[i])]
        out = pack_sorted(pdf, int(pdf["target"].iat[0]))
        out.insert(0, "_gid", pdf["_gid"].iat[0])
        return out[["_gid", "range_id", "lo", "hi", "n_rows", "n_weight"]] if len(out) else \
            pd.DataFrame(columns=["_gid", "range_id", "lo", "hi", "n_rows", "n_weight"])

    return joined.groupBy("_gid").applyInPandas(fold, PACKED_SCHEMA)


def leaf_ranges(leaf_df: DataFrame) -> DataFrame:
    """Turn each group's leaves into contiguous ranges without packing.

    The leaves may be as many as the data allows, so they are numbered in
    parallel: sorted into partitions by key, numbered there, and shifted by the
    leaves of the partitions before.
    """
    place = F.struct("_gid", "leaf")
    parted = checkpoint(leaf_df.repartitionByRange("_gid", "leaf").withColumn("_pid", F.spark_partition_id()))
    heads = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).orderBy("_pid").collect()
    edges, before = [], 0
    for here, after in zip(heads, [*heads[1:], None]):
        edges.append((here["_pid"], before, after and after["first"]))
        before += here["n"]
    edges = leaf_df.sparkSession.createDataFrame(
        edges, "_pid int, _before long, _after struct<_gid: string, leaf: string>")
    w = Window.partitionBy("_pid").orderBy("_gid", "leaf")
    placed = (parted.join(F.broadcast(edges), "_pid")
              .withColumn("_i", F.col("_before") + F.row_number().over(w) - 1)
              .withColumn("_next", F.coalesce(F.lead(place).over(w), "_after")))
    starts = placed.groupBy("_gid").agg(F.min("_i").alias("_start"))
    return (placed.join(starts, "_gid")
            .withColumn("range_id", (F.col("_i") - F.col("_start")).cast("int"))
            .select("_gid", "range_id",
                    F.when(F.col("range_id") == 0, F.lit("")).otherwise(F.col("leaf")).alias("lo"),
                    F.when(F.col("_next._gid") == F.col("_gid"), F.col("_next.leaf")).alias("hi"),
                    F.col("rows").alias("n_rows"), F.col("weight").alias("n_weight")))


def leaves_of_group(pdf, target: int):
    """Leaves of one group's node table for a budget (a pandas helper).

    A leaf is a non-heavy node that is the root or has a heavy parent (with
    the rows starting with it), or a heavy node equal to a whole key (with
    the rows equal to it). Returns ``(leaf, rows, weight)`` in key order.
    """
    heavy = {p for p, w, c in zip(pdf["prefix"], pdf["weight"], pdf["in_c"]) if c and w > target}
    out = []
    for p, r, w, sr, sw in zip(pdf["prefix"], pdf["rows"], pdf["weight"],
                               pdf["self_rows"], pdf["self_weight"]):
        if p in heavy:
            if sr > 0:
                out.append((p, int(sr), int(sw)))
        elif p == "" or p[:-1] in heavy:
            out.append((p, int(r), int(w)))
    return sorted(out)


def packed_ranges(tree: PrefixTree, target_rows=None) -> DataFrame:
    """Balanced ranges from a prefix tree: leaves packed greedily, per group.

    One grouped pandas step per group works on that group's node table (a
    small, size-checked table, never data rows): it picks the leaves for the
    budget and packs them in key order. Returns ``_gid, range_id, lo, hi,
    n_rows, n_weight``.
    """
    t = (F.lit(int(target_rows)).cast("long") if target_rows else F.col("target")).alias("target")
    nodes = tree.nodes.join(tree.groups.select("_gid", t), "_gid")

    def plan(pdf):
        import pandas as pd
        found = leaves_of_group(pdf, int(pdf["target"].iat[0]))
        pieces = pd.DataFrame(found, columns=["lo", "rows", "weight"])
        out = pack_sorted(pieces, int(pdf["target"].iat[0]))
        out.insert(0, "_gid", pdf["_gid"].iat[0])
        return out[["_gid", "range_id", "lo", "hi", "n_rows", "n_weight"]]

    return nodes.groupBy("_gid").applyInPandas(plan, PACKED_SCHEMA)
