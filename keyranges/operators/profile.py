"""Profiles of candidate partition keys: bounds, shared prefixes, hot values,
look-alike values, values that break planning, and numbered-key domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keyranges.functions import keys as K
from keyranges.operators.prefix_tree import pack_sorted


def _unpivot(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value`` with one row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def key_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: counts, distinct values, bounds, shared prefix, length.

    Returns ``column_name, n_rows, n_null, n_empty, n_distinct, min_key,
    max_key, prefix, prefix_len, max_len``.
    """
    long = _unpivot(df, columns)
    v = F.col("value")
    # Counting per distinct value first turns the distinct count into a plain
    # count and lets hot values collapse map-side.
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    stats = (per_value.groupBy("column_name")
             .agg(F.sum("_c").cast("long").alias("n_rows"),
                  F.sum(F.when(v.isNull(), F.col("_c")).otherwise(0)).cast("long").alias("n_null"),
                  F.sum(F.when(v == "", F.col("_c")).otherwise(0)).cast("long").alias("n_empty"),
                  F.count(v).cast("long").alias("n_distinct"),
                  F.min(v).alias("min_key"), F.max(v).alias("max_key"),
                  F.max(F.length(v)).cast("int").alias("max_len")))
    return stats.select(
        "column_name", "n_rows", "n_null", "n_empty", "n_distinct", "min_key", "max_key",
        K.common_prefix("min_key", "max_key").alias("prefix"),
        F.coalesce(K.common_prefix_len("min_key", "max_key"), F.lit(0)).cast("int").alias("prefix_len"),
        "max_len")


#: Rules of the key quality check, in report order.
QUALITY_RULES = ["null", "empty", "edge_space", "control", "not_nfc", "non_ascii", "astral"]


def key_quality_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count key values that break range planning or compare unexpectedly.

    Every column gets every rule, zeros kept. ``n_rows`` counts rows,
    ``n_keys`` distinct values (0 for 'null'). Rules are evaluated once per
    distinct value; the NFC test is the only Python step.
    """
    per_value = (_unpivot(df, columns).groupBy("column_name", "value")
                 .agg(F.count(F.lit(1)).alias("_c")))
    v = F.col("value")
    flags = per_value.select(
        "column_name", "value", "_c",
        F.array(
            F.when(v.isNull(), F.lit("null")),
            F.when(v == "", F.lit("empty")),
            F.when(K.has_edge_space(v), F.lit("edge_space")),
            F.when(K.has_control(v), F.lit("control")),
            F.when(v.isNotNull() & K.is_not_nfc(v), F.lit("not_nfc")),
            F.when(K.has_non_ascii(v), F.lit("non_ascii")),
            F.when(K.has_astral(v), F.lit("astral"))).alias("_rules"))
    hits = (flags.select("column_name", "value", "_c", F.explode("_rules").alias("rule"))
            .where(F.col("rule").isNotNull())
            .groupBy("column_name", "rule")
            .agg(F.sum("_c").cast("long").alias("n_rows"), F.count("value").cast("long").alias("n_keys")))
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, r, i, j) for i, c in enumerate(columns)
                                  for j, r in enumerate(QUALITY_RULES)],
                                 "column_name string, rule string, _i int, _j int")
    return (grid.join(hits, ["column_name", "rule"], "left")
            .orderBy("_i", "_j")
            .select("column_name", "rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys")))


def prefix_histogram(df: DataFrame, key: str | Column, depth: int = 2) -> DataFrame:
    """Rows and distinct keys per key head (first ``depth`` code points)."""
    k = K.col_of(key)
    per_key = (df.where(k.isNotNull()).groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("_c")))
    return (per_key.groupBy(F.substring("_k", 1, depth).alias("prefix"))
            .agg(F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_keys")))


def hot_keys(df: DataFrame, key: str | Column, tasks: int = 20) -> DataFrame:
    """Key values holding more rows than the default budget on their own.

    The budget is ``max(1, n div tasks)`` with ``n`` the rows with a non-null key.
    Returns ``key, n_rows, share``.
    """
    k = K.col_of(key)
    name = key if isinstance(key, str) else "key"
    n = df.where(k.isNotNull()).count()
    budget = max(1, n // tasks)
    counts = df.where(k.isNotNull()).groupBy(k.alias(name)).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return (counts.where(F.col("n_rows") > budget)
            .select(name, "n_rows", (F.col("n_rows") / F.lit(max(n, 1))).alias("share")))


def key_variant_groups(df: DataFrame, key: str | Column) -> DataFrame:
    """Key values that fold to the same form (NFC, trimmed, lower case).

    Returns ``folded_key, n_variants, n_rows, variants`` for folded forms shared
    by two or more exact values. Folding runs once per distinct value.
    """
    k = K.col_of(key)
    per_value = df.where(k.isNotNull()).groupBy(k.alias("value")).agg(F.count(F.lit(1)).alias("_c"))
    folded = per_value.withColumn("folded_key", K.folded_key("value"))
    return (folded.groupBy("folded_key")
            .agg(F.count(F.lit(1)).cast("int").alias("n_variants"),
                 F.sum("_c").cast("long").alias("n_rows"),
                 F.array_sort(F.collect_list("value")).alias("variants"))
            .where(F.col("n_variants") >= 2))


def numbered_domain_bounds(df: DataFrame, key: str | Column) -> DataFrame:
    """The number domain a numbered read would need.

    Returns ``lowest, highest, n_rows, n_numbers, n_other``: bounds and count
    of rows whose key is canonical integer text, distinct numbers, and all
    other rows (nulls included).
    """
    n = K.int_text_value(K.col_of(key))
    per_num = df.select(n.alias("_n")).groupBy("_n").agg(F.count(F.lit(1)).alias("_c"))
    return per_num.agg(
        F.min("_n").cast("int").alias("lowest"), F.max("_n").cast("int").alias("highest"),
        F.coalesce(F.sum(F.when(F.col("_n").isNotNull(), F.col("_c"))), F.lit(0)).cast("long").alias("n_rows"),
        F.count("_n").cast("long").alias("n_numbers"),
        F.coalesce(F.sum(F.when(F.col("_n").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("n_other"))


def numbered_key_rejects(df: DataFrame, key: str | Column, lowest: int, highest: int,
                         keep: list[str] | None = None) -> DataFrame:
    """Rows a numbered read of ``[lowest, highest]`` leaves out, with the reason.

    ``reason`` is 'null', 'out_of_domain' (canonical integer text outside the
    domain) or 'not_canonical'.
    """
    k = K.col_of(key)
    n = K.int_text_value(k)
    reason = (F.when(k.isNull(), F.lit("null"))
              .when(n.isNull(), F.lit("not_canonical"))
              .when(~n.between(lowest, highest), F.lit("out_of_domain")))
    keep = keep if keep is not None else df.columns
    return df.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def numbered_bucket_packing(counts: DataFrame, tasks: int = 20,
                            target_rows: int | None = None) -> DataFrame:
    """Pack consecutive numbers into groups that fit the row budget.

    ``counts`` is the output of ``numbered_key_counts`` (zeros kept). The
    budget defaults to ``max(1, total div tasks)``. Returns ``group_id,
    lowest, highest, n_rows``; groups cover the domain without gaps.
    """
    schema = StructType([StructField("group_id", IntegerType()), StructField("lowest", IntegerType()),
                         StructField("highest", IntegerType()), StructField("n_rows", LongType())])

    def fold(pdf):
        import pandas as pd
        pdf = pdf.sort_values("key_value").reset_index(drop=True)
        total = int(pdf["n_rows"].sum())
        t = int(target_rows) if target_rows else max(1, total // tasks)
        packed = pack_sorted(pdf.assign(w=pdf["n_rows"]), t, lo_col="key_value",
                             rows_col="n_rows", weight_col="w", open_first=False)
        hi_vals = [int(v) - 1 for v in packed["hi"].tolist()[:-1]] + [int(pdf["key_value"].max())]
        return pd.DataFrame({"group_id": packed["range_id"].astype("int32"),
                             "lowest": packed["lo"].astype("int32"),
                             "highest": pd.Series(hi_vals, dtype="int32"),
                             "n_rows": packed["n_rows"].astype("int64")})

    # The per-number table is as small as the domain; packing is one fold.
    return counts.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(fold, schema)
