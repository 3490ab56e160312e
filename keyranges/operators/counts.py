"""Counting and bounding rows by key: budgets, bounds, per-range and
per-number counts.

All aggregations are partial-then-final (map-side combine), so a hot key or a
hot range costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of, common_prefix, common_prefix_len, int_text_value
from keyranges.operators.interval_totals import Measures, count_by_range, range_totals, row_count
from keyranges.operators.discover import read_tasks
from keyranges.operators.filters import numbered_key_filter


def matched_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: the rows of ``df`` (after the caller's filter)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def row_budget(df: DataFrame, rows_per_second: int = 1000, batch_size: int = 50) -> DataFrame:
    """``n_rows, tasks, target_rows`` with ``target_rows = max(1, n_rows div tasks)``."""
    tasks = read_tasks(rows_per_second, batch_size)
    return (df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select("n_rows", F.lit(tasks).cast("int").alias("tasks"),
                    F.greatest(F.lit(1).cast("long"),
                               F.floor(F.col("n_rows") / tasks).cast("long")).alias("target_rows")))


def key_bounds(df: DataFrame, key: str | Column) -> DataFrame:
    """Smallest and largest non-null key in code point order."""
    k = col_of(key)
    return df.agg(F.min(k).alias("min_key"), F.max(k).alias("max_key"))


def common_prefix_of(df: DataFrame, key: str | Column, by=()) -> DataFrame:
    """Longest prefix shared by every non-null key (of each group).

    It is the common prefix of the least and greatest key, so only those two
    are aggregated. Returns ``by..., prefix, prefix_len``.
    """
    k = col_of(key)
    by = list(by)
    agg = df.groupBy(*by).agg(F.min(k).alias("_a"), F.max(k).alias("_b"))
    if not by:
        agg = df.agg(F.min(k).alias("_a"), F.max(k).alias("_b"))
    return agg.select(*by, common_prefix("_a", "_b").alias("prefix"),
                      F.coalesce(common_prefix_len("_a", "_b"), F.lit(0)).cast("int").alias("prefix_len"))


def _key_bounds(key: Column) -> Measures:
    return {"min_key": (F.min(key), F.min), "max_key": (F.max(key), F.max)}


def range_bounds(df: DataFrame, key: str | Column, ranges: DataFrame) -> DataFrame:
    """Each range tightened to the least and greatest key inside it.

    Empty ranges are kept with null bounds. Returns ``range_id, min_key, max_key``.
    """
    held, _ = range_totals(df, key, ranges, _key_bounds(col_of(key)))
    return ranges.select("range_id").join(held, "range_id", "left").select(
        F.col("range_id").cast("int"), "min_key", "max_key")


def range_counts(df: DataFrame, key: str | Column, ranges: DataFrame) -> DataFrame:
    """The range table with ``n_rows`` per range, zeros kept."""
    return count_by_range(df, key, ranges)


def oversize_ranges(df: DataFrame, key: str | Column, ranges: DataFrame,
                    target_rows: int | None = None, tasks: int = 20) -> DataFrame:
    """Ranges holding more than the budget, telling a single hot key
    (``single_key``) from a range that can still be split.

    The budget defaults to ``max(1, n div tasks)`` over rows with a non-null key.
    Returns ``range_id, n_rows, min_key, max_key, single_key``.
    """
    k = col_of(key)
    keys = df.select(k.alias("_key"))
    stats, _ = range_totals(keys, "_key", ranges, row_count() | _key_bounds(F.col("_key")))
    if target_rows is None:
        target_rows = max(1, keys.where(F.col("_key").isNotNull()).count() // tasks)
    return (stats.where(F.col("n_rows") > F.lit(int(target_rows)))
            .select(F.col("range_id").cast("int"), "n_rows", "min_key", "max_key",
                    (F.col("min_key") == F.col("max_key")).alias("single_key")))


def numbered_key_counts(df: DataFrame, key: str | Column, lowest: int, highest: int) -> DataFrame:
    """Rows per number of ``[lowest, highest]`` by exact decimal text, zeros kept.

    Returns ``bucket, key_value, n_rows``; ``lowest > highest`` gives no rows.
    """
    spark = df.sparkSession
    domain = spark.range(lowest, highest + 1).select(
        (F.col("id") - lowest).cast("int").alias("bucket"), F.col("id").cast("int").alias("key_value"))
    if highest < lowest:
        return domain.withColumn("n_rows", F.lit(0).cast("long"))
    counts = (numbered_key_filter(df.select(col_of(key).alias("_key")), "_key", lowest, highest)
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows")))
    return (domain.join(counts, "bucket", "left")
            .select("bucket", "key_value", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def counts_of_domains(df: DataFrame, domains: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per number for several number domains over one scan of a table.

    ``domains`` has ``config_id, partition_key, lowest, highest``, and ``keys``
    lists the key columns they name. Returns ``config_id, bucket, key_value,
    n_rows``, zeros kept; a domain with ``lowest > highest`` gives no rows.
    """
    rows = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("partition_key"), int_text_value(k).alias("key_value")) for k in keys])))
    found = (rows.where(F.col("key_value").isNotNull()).groupBy("partition_key", "key_value")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    # Wide domains unfold in two steps, so no row ever holds a whole domain.
    block = 10_000
    low, high = F.col("lowest").cast("long"), F.col("highest").cast("long")
    numbers = (domains.where(low <= high)
               .withColumn("_from", F.explode(F.sequence(low, high, F.lit(block).cast("long"))))
               .withColumn("_v", F.explode(F.sequence("_from", F.least(high, F.col("_from") + block - 1))))
               .select("config_id", "partition_key", (F.col("_v") - low).cast("int").alias("bucket"),
                       F.col("_v").cast("int").alias("key_value")))
    return (numbers.join(found, ["partition_key", "key_value"], "left")
            .select("config_id", "bucket", "key_value", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def store_overview(documents: DataFrame, articles: DataFrame) -> DataFrame:
    """Each store's documents and articles side by side.

    ``documents`` has one row per document, ``articles`` one per article. A row
    belongs to the store whose number its ``storeId`` is the canonical text of;
    other rows are left out. Null amounts, quantities and prices add nothing.
    Both sides are totalled before they meet.
    """
    def per_store(df: DataFrame, rows: str, value: Column, total: str) -> DataFrame:
        return (df.withColumn("store", int_text_value("storeId")).where(F.col("store").isNotNull())
                .groupBy("store").agg(F.count(F.lit(1)).alias(rows), F.sum(value).alias(total)))

    stock = F.col("qty").cast("decimal(10,0)") * F.col("price")
    both = per_store(documents, "n_documents", F.col("amount"), "total_amount").join(
        per_store(articles, "n_articles", stock, "stock_value"), "store", "full")
    types = {"n_documents": "long", "total_amount": "decimal(22,2)", "n_articles": "long", "stock_value": "decimal(31,2)"}
    return both.select("store", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in types.items()])
