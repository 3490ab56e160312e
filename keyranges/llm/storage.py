"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.session import work_dir
from keyranges.sources.sinks import write_table


#: Rows of a few numbers each that may be broadcast, some 20 MB; larger tables are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows are few enough."""
    return F.broadcast(df) if (df.count() if n_rows is None else n_rows) <= BROADCAST_ROWS else df


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs one task, not the whole lineage. The folder is new for each
    call; it goes when the cluster clears its checkpoint folder.
    """
    return write_table(df, work_dir(df.sparkSession, name))
