"""What documents looked like over time, from their exported versions.

At any time a document's state is its row with the greatest version among those
modified by then. A version is therefore the state from its own time until the
earliest time of any later version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of

#: Versions of a document that are put in order together.
VERSIONS_PER_BLOCK = 4096


def version_periods(df: DataFrame, time: Column | str, key: str = "_id", version: str = "_version",
                    carry: tuple = ()) -> DataFrame:
    """When each version was a document's state: ``key, version, *carry, valid_from, valid_to``.

    ``valid_to`` is exclusive, and null for the greatest version. Versions that were
    never the state are left out; rows equal in key and version count once. A
    document with very many versions is handled in blocks of them.
    """
    block = F.floor(F.col(version) / VERSIONS_PER_BLOCK)
    rows = (df.select(key, version, *carry, col_of(time).alias("valid_from")).distinct()
            .withColumn("_block", block))
    later = lambda *by, order: (Window.partitionBy(*by).orderBy(F.col(order).desc())
                                .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (df.groupBy(key, block.alias("_block")).agg(F.min(col_of(time)).alias("_first"))
              .withColumn("_later", F.min("_first").over(later(key, order="_block")))
              .where("_later is not null").select(key, "_block", "_later"))
    return (rows.withColumn("_next", F.min("valid_from").over(later(key, "_block", order=version)))
            .join(blocks, [key, "_block"], "left")
            .withColumn("valid_to", F.least("_next", "_later"))
            .where("valid_to is null or valid_to > valid_from")
            .select(key, version, *carry, "valid_from", "valid_to"))


def document_history(df: DataFrame, time: str = "_ts", key: str = "_id", version: str = "_version") -> DataFrame:
    """Each version that was a document's state at some time, with its period.

    All columns stay as they are; ``valid_from`` and ``valid_to`` are added. The
    periods of a document neither overlap nor leave gaps. Periods are found from the
    three columns that decide them, so whole rows are shuffled only once.
    """
    periods = version_periods(df, time, key, version)
    return df.dropDuplicates([key, version]).join(periods, [key, version]).select(*df.columns, "valid_from", "valid_to")


def _changes(periods: DataFrame, group: str, amount: str, months: Column, view: str) -> DataFrame:
    """Documents and amounts that enter (or leave, below 0) a group's total, by month end.

    A document counts at every month end after ``valid_from`` and up to ``valid_to``.
    """
    value = F.coalesce(F.col(amount), F.lit(0).cast("decimal(12,2)"))
    ends_after = lambda t: F.array_min(F.filter(months, lambda m: m >= F.trunc(t.cast("date"), "month")))
    edge = lambda time, sign: F.struct(ends_after(F.col(time)).alias("month"), F.lit(sign).alias("_n"),
                                       (value * sign).cast("decimal(12,2)").alias("_amount"))
    edges = F.array(edge("valid_from", 1), edge("valid_to", -1))
    return (periods.select(group, F.inline(edges)).where("month is not null").groupBy(group, "month")
            .agg(F.sum("_n").alias(f"documents_{view}"), F.sum("_amount").alias(f"amount_{view}")))


def month_end_totals(df: DataFrame, group: str = "pk", amount: str = "amount", time: str = "_ts",
                     arrival: str = "ingested_at", key: str = "_id", version: str = "_version") -> DataFrame:
    """Each group's documents and amounts at every month end, as known then and as known now.

    Months are those in which some row was modified. What was known at a month's end
    rests on the rows that had arrived by then. Returns ``month, group,
    documents_then, amount_then, documents_now, amount_now`` for groups with a
    document in either view.

    A document adds to the month where its state begins and subtracts where it
    ends; running sums over these changes give the totals, so documents that stay
    unchanged for years are not repeated for every month. Only the list of calendar
    months is collected.
    """
    listed = sorted(r[0] for r in df.select(F.trunc(F.col(time).cast("date"), "month")).distinct().collect() if r[0])
    months = F.array(*[F.lit(m) for m in listed]).cast("array<date>")
    views = {"now": F.col(time), "then": F.greatest(time, arrival)}
    now, then = [_changes(version_periods(df, at, key, version, (group, amount)), group, amount, months, view)
                 for view, at in views.items()]
    sums = [f"{what}_{view}" for view in ("then", "now") for what in ("documents", "amount")]
    changes = (now.unionByName(then, allowMissingColumns=True).groupBy(group, "month")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
    in_order = Window.partitionBy(group).orderBy("month")
    totals = changes.select(group, "month", F.lead("month").over(in_order).alias("_until"),
                            *[F.sum(c).over(in_order).alias(c) for c in sums])
    held = F.filter(months, lambda m: (m >= F.col("month")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return (totals.where("documents_then > 0 or documents_now > 0")
            .select(F.explode(held).alias("month"), group,
                    *[F.col(c).cast("long" if c.startswith("documents") else "decimal(22,2)") for c in sums]))
