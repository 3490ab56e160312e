"""Document versions and repeated rows in an export.

Exports can repeat rows (overlapping reads) and hold several versions of a
document. These jobs report, remove and merge them. They aggregate with
partial aggregation, so a document or row repeated many times costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_documents(df: DataFrame, key: str = "_id", version: str = "_version",
                        copies_share_version: bool = True) -> DataFrame:
    """Keys held by two or more rows, telling exact repeats from versions.

    Returns ``key, n_rows, n_versions, repeated_rows, max_version`` where
    ``repeated_rows = n_rows - distinct rows``. Exports guarantee that rows
    equal in key and version are copies, so distinct rows are distinct
    ``(key, version)`` pairs and only those two columns are shuffled. With
    ``copies_share_version=False`` whole rows are compared instead.
    """
    cols = [key, version] if copies_share_version else df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_copies").cast("long").alias("n_rows"),
                 F.count_distinct(version).cast("long").alias("n_versions"),
                 F.count(F.lit(1)).cast("long").alias("_distinct"),
                 F.max(version).cast("long").alias("max_version"))
            .where(F.col("n_rows") >= 2)
            .select(key, "n_rows", "n_versions",
                    (F.col("n_rows") - F.col("_distinct")).alias("repeated_rows"), "max_version"))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (all columns compared, nested values included)."""
    return df.dropDuplicates()


def latest_versions(df: DataFrame, key: str = "_id", version: str = "_version") -> DataFrame:
    """The row with the greatest version of each key, all columns unchanged.

    ``max_by`` over a struct of the row is a partial aggregate, so a document
    with very many versions never gathers in one place. The key is the grouped one,
    so a join on it needs no further shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(row, F.col(version)).alias("_row"))
            .select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in cols]))
