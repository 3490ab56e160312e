"""Physical layout: one Spark partition per key range or per number.

``repartitionById`` places each row in the partition whose index is given by
a column, so the partition index *is* the range id or bucket. One extra
partition collects rows in no range, so no row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.operators.assign import assign_ranges, range_table
from keyranges.operators.filters import numbered_key_filter


def partition_by_ranges(df: DataFrame, key: str | Column, ranges) -> DataFrame:
    """Lay rows out with one partition per range (partition index = range id).

    Range ids must be ``0..R-1``. Rows whose key is in no range (null keys
    included) go to partition ``R``. Adds ``range_id``.
    """
    table = range_table(df.sparkSession, ranges) if isinstance(ranges, list) else ranges
    n, different, least, greatest = table.agg(F.count("*"), F.countDistinct("range_id"), F.min("range_id"),
                                              F.max("range_id")).first()
    if n and (different, least, greatest) != (n, 0, n - 1):
        raise ValueError("range ids must be 0..R-1 to serve as partition indexes")
    tagged = assign_ranges(df, key, ranges)
    return tagged.repartitionById(n + 1, F.coalesce(F.col("range_id"), F.lit(n)))


def partition_by_number(df: DataFrame, key: str | Column, lowest: int, highest: int) -> DataFrame:
    """Keep rows whose key is the canonical text of a number in the domain and
    lay them out with one partition per number (partition index = bucket).

    Numbers with no rows keep their (empty) partition. ``lowest > highest``
    gives no rows.
    """
    if highest < lowest:
        return numbered_key_filter(df, key, lowest, highest).limit(0)
    kept = numbered_key_filter(df, key, lowest, highest)
    return kept.repartitionById(highest - lowest + 1, F.col("bucket"))


def with_partition_index(df: DataFrame, name: str = "part_index") -> DataFrame:
    """Add the index of the Spark partition holding each row."""
    return df.withColumn(name, F.spark_partition_id())
