"""Row selection by key: one range, one value, or a number domain.

These are plain ``where`` clauses, so Catalyst pushes the comparisons (and the
``IN`` list of a small number domain) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of, in_range, int_text_value, numbered_key_match


def key_range_filter(df: DataFrame, key: str | Column, lo: str, hi: str | None) -> DataFrame:
    """Rows with ``lo <= key < hi`` by code point; ``hi=None`` opens the top."""
    return df.where(in_range(col_of(key), lo, hi))


def key_equals_filter(df: DataFrame, key: str | Column, value: str) -> DataFrame:
    """Rows whose key equals ``value`` exactly; a null value is an error."""
    if value is None:
        raise ValueError("the key value must not be null")
    return df.where(col_of(key) == F.lit(value))


def numbered_key_filter(df: DataFrame, key: str | Column, lowest: int, highest: int,
                        bucket: str = "bucket") -> DataFrame:
    """Rows whose key is the canonical decimal text of a number in
    ``[lowest, highest]``, with ``bucket = number - lowest``.

    '01', ' 1', '+1', '1.0' and '-0' are not canonical and never match.
    """
    k = col_of(key)
    n = int_text_value(k)
    b = (n.cast("long") - F.lit(lowest).cast("long")).cast("int")
    return df.where(numbered_key_match(k, lowest, highest) & n.isNotNull()).withColumn(bucket, b)
