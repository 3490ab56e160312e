"""Links between similar rows: bucketed comparison and connected components.

Rows that share a bucket are compared inside tasks, and each task returns only
enough links to connect what it found similar, so a bucket of near copies
yields as many rows as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.storage import kept, small


def split_large_buckets(rows: DataFrame, bucket: str, member: str, limit: int) -> DataFrame:
    """Deal every bucket of over ``limit`` rows into cells that cover all its pairs.

    A large bucket is cut into parts by a hash of ``member``; cell (i, j) holds
    parts i and j, so any two rows still meet in some cell and no cell holds
    many more than ``2 * limit`` rows. Adds the column ``cell``.
    """
    sizes = kept(rows.groupBy(bucket).count().where(F.col("count") > limit), "bucket-sizes")
    n_large = sizes.count()
    if n_large == 0:
        return rows.withColumn("cell", F.lit(0))
    sizes = sizes.select(bucket, F.ceil(F.col("count") / limit).cast("int").alias("_parts"))
    dealt = rows.join(small(sizes, n_large), bucket, "left")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_parts")).cast("int")
    other = F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return (dealt.withColumn("_own", F.coalesce(own, F.lit(0))).withColumn("_other", other)
            .withColumn("cell", F.least("_own", "_other") * F.coalesce("_parts", F.lit(1))
                        + F.greatest("_own", "_other"))
            .drop("_parts", "_own", "_other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 target_rows: int = 50_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup key-sorted batches so that no key is cut between two tables.

    Yields each table with the start of every group in it, and its row count last.
    """
    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for k in keys:
            values = table[k].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < target_rows:
            continue
        table = pa.Table.from_batches(held)
        at = starts(table)
        target_rows = max(target_rows, 2 * (len(table) - at[-1]))
        if at[-1]:
            yield table.slice(0, at[-1]), at
        held = table.slice(at[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(starts(table), len(table))


def local_roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """Smallest index connected to each of ``n`` items by the links (a, b)."""
    root = np.arange(n) if root is None else root
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def connect_groups(starts: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Compare all pairs within each group; return each row's smallest connected row.

    ``alike(i, j)`` says which of the row pairs are similar. All groups advance
    together, one offset at a time, and pairs that are already connected are skipped.
    """
    n = int(starts[-1])
    stop = np.repeat(starts[1:], np.diff(starts))
    root = np.arange(n)
    left = np.arange(n)
    step = 1
    while True:
        left = left[left + step < stop[left]]
        if not len(left):
            return root
        open_ = left[root[left] != root[left + step]]
        if len(open_):
            found = open_[alike(open_, open_ + step)]
            if len(found):
                root = local_roots(n, found, found + step, root)
        step += 1


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of undirected links: (node, root), root the smallest node.

    Alternates large-star and small-star steps until the links form stars.
    Each step is one grouped minimum and one join; the links are written to the
    shared folder after each round. Nodes without links, null ends and links of
    a node to itself do not appear.
    """
    edges = kept(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.hash("u", "v").cast("long")).alias("h")).first()
        if state == seen or not state["n"]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = kept(small.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct(), "links")
