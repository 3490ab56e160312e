"""Read configurations: raw option rows turned into typed, validated settings.

A configuration names a partitioner class and sets options as text. Option
names match case-insensitively; identical repeated rows count once; an option
set twice with different values is a conflict. Configurations are small
metadata tables, so all of this is a couple of aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Partitioner class-name endings and the kind of read they perform.
STRING_PARTITIONER_SUFFIX = "StringRangePartitioner$"
NUMBER_PARTITIONER_SUFFIX = "NumberedKeyPartitioner$"

#: Options read by each kind: setting name, lower-cased option name, type, default.
STRING_OPTIONS = [("partition_key", "partitionkey", "string", "_id"),
                  ("rows_per_second", "approxdocspersecond", "int", 1000),
                  ("batch_size", "readbatchsize", "int", 50)]
NUMBER_OPTIONS = [("partition_key", "partitionkey", "string", None),
                  ("lowest", "lowestnumber", "int", None),
                  ("highest", "highestnumber", "int", None)]

INT_PATTERN = "^[+-]?[0-9]+$"


def _parse_int(text: Column) -> Column:
    """Optional sign then digits, fitting 32 bits; anything else is null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def validate_configs(options: DataFrame) -> DataFrame:
    """One row per configuration with typed settings, ``valid`` and ``reason``.

    Returns ``config_id, collection, kind, partition_key, rows_per_second,
    batch_size, lowest, highest, valid, reason``.
    """
    rows = options.distinct().withColumn("_name", F.lower("option_name"))
    # Per configuration and option: how many different values it was given
    # (null counts as a value) and the value when there is just one.
    per_option = (rows.groupBy("config_id", "_name")
                  .agg(F.count_distinct("option_value").alias("_n_values"),
                       F.max(F.col("option_value").isNull().cast("int")).alias("_has_null"),
                       F.max("option_value").alias("_value")))
    per_option = per_option.withColumn("_n_values", F.col("_n_values") + F.col("_has_null"))
    opts = per_option.groupBy("config_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_name", F.struct("_n_values", "_value")))).alias("_opts"))
    meta = rows.groupBy("config_id").agg(F.first("collection").alias("collection"),
                                         F.first("partitioner").alias("partitioner"))
    cfg = meta.join(opts, "config_id", "left")
    kind = (F.when(F.col("partitioner").endswith(STRING_PARTITIONER_SUFFIX), F.lit("string"))
            .when(F.col("partitioner").endswith(NUMBER_PARTITIONER_SUFFIX), F.lit("number"))
            .otherwise(F.lit("unsupported")))
    cfg = cfg.withColumn("kind", kind)

    settings, problems = {}, []
    for spec_kind, specs in (("string", STRING_OPTIONS), ("number", NUMBER_OPTIONS)):
        for setting, opt, typ, default in specs:
            entry = F.col("_opts")[opt]
            present = entry.isNotNull()
            conflict = present & (entry["_n_values"] > 1)
            raw = entry["_value"]
            value = raw if typ == "string" else _parse_int(raw)
            bad_value = present & ~conflict & value.isNull()
            is_kind = F.col("kind") == spec_kind
            if default is None:
                missing = ~present
                typed = F.when(present & ~conflict, value)
            else:
                missing = F.lit(False)
                typed = F.when(~present, F.lit(default)).when(~conflict, value)
            settings.setdefault(setting, []).append((is_kind, typed))
            problems += [
                F.when(is_kind & missing, F.lit(f"missing {opt}")),
                F.when(is_kind & conflict, F.lit(f"{opt} given different values")),
                F.when(is_kind & bad_value, F.lit(f"{opt} is not a valid {typ}")),
            ]
    typed_cols = []
    for setting, cases in settings.items():
        expr = None
        for is_kind, typed in cases:
            expr = F.when(is_kind, typed) if expr is None else expr.when(is_kind, typed)
        typed_cols.append(expr.cast("string" if setting == "partition_key" else "int").alias(setting))
    cfg = cfg.select("config_id", "collection", "kind", "_opts", *typed_cols)
    rps, bs = F.col("rows_per_second"), F.col("batch_size")
    is_string = F.col("kind") == "string"
    problems += [
        F.when(F.col("kind") == "unsupported", F.lit("unsupported partitioner")),
        F.when(is_string & (rps <= 0), F.lit("rows_per_second must be positive")),
        F.when(is_string & (bs <= 0), F.lit("batch_size must be positive")),
        F.when(is_string & (rps > 0) & (bs > 0) & (rps < bs),
               F.lit("rows_per_second is below batch_size")),
    ]
    reasons = F.filter(F.array(*problems), lambda x: x.isNotNull())
    return cfg.select(
        "config_id", "collection", "kind", "partition_key", "rows_per_second", "batch_size",
        "lowest", "highest", (F.size(reasons) == 0).alias("valid"),
        F.when(F.size(reasons) > 0, F.array_join(reasons, "; ")).alias("reason"))
