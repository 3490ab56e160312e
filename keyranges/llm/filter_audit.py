"""What each filter removes, in every order in which the filters could run.

Documents are counted once, by the set of filters that they fail. From these few
counts a recursive query extends every order by each filter not yet in it and
reports the step that this adds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyranges.llm.quality import SPACE
from keyranges.llm.storage import kept

#: SQL conditions under which a text fails, by the letter that names the filter.
#: They may use text, n_words, n_distinct (different words), n_capitals and n_chars.
TEXT_FILTERS: dict[str, str] = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that removes a text equal to that of a smaller doc_id.
REPEAT_FILTER = "E"

def _total(field: str, condition: str) -> str:
    """SQL for the sum of a field over the cells that meet a condition."""
    return f"aggregate(filter(cells, c -> {condition}), 0L, (sum, c) -> sum + c.{field})"


_REMOVED = "c.failed & applied = 0 and c.failed & bit > 0"
_ORDERS = f"""
with recursive orders (part, filter_order, applied, steps) as (
    select part, '', 0, cast(array() as array<struct<
               step: int, filter: string, kept: bigint, removed: bigint, redundant: bigint,
               unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
    from {{cells}}
    union all
    select part, filter_order || letter, applied | bit,
           steps || array(named_struct(
               'step', size(steps) + 1,
               'filter', letter,
               'kept', {_total("n", "c.failed & (applied | bit) = 0")},
               'removed', {_total("n", _REMOVED)},
               'redundant', {_total("n", "c.failed & applied > 0 and c.failed & bit > 0")},
               'unique_fails', {_total("n", "c.failed = bit")},
               'good_lost', {_total("good", _REMOVED)},
               'toxic_lost', {_total("toxic", _REMOVED)}))
    from (select o.part, filter_order, applied, steps, cells, letter, 1 << place as bit
          from orders o join {{cells}} c on o.part = c.part
          lateral view posexplode(split({{letters}}, '')) f as place, letter
          where applied & (1 << place) = 0)
)
select part, filter_order, inline(steps) from orders where length(filter_order) = length({{letters}}) limit all
"""


def text_failures(docs: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """doc_id, part (the language), a digest of the text, and ``failed``: a bit for each failed filter."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACE), "")
    counts = texts.select("*", F.size(words).cast("long").alias("n_words"),
                          F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
                          F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
                          F.length("text").cast("long").alias("n_chars"))
    bits = [F.when(F.expr(condition), 1 << k).otherwise(0) for k, condition in enumerate(filters.values())]
    return counts.select("doc_id", "part", F.unhex(F.md5("text")).alias("digest"), sum(bits, F.lit(0)).alias("failed"))


def failure_cells(failures: DataFrame, labels: DataFrame, repeat_bit: int) -> DataFrame:
    """Documents, good and toxic ones, for each part and set of failed filters.

    Adds ``repeat_bit`` where a smaller doc_id has the same text. Rows of equal
    text are counted before they meet, so a text with very many copies is spread.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = failures.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kind = ["digest", "part", "failed", "good", "toxic"]
    named = F.col("doc_id").isNotNull()
    copies = (marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.when(named, F.struct("doc_id", "n"))).alias("least"),
                                  F.sum(F.when(~named, F.col("n")).otherwise(0)).alias("unnamed")))
    smallest = F.min("least.doc_id").over(Window.partitionBy("digest"))
    first = F.col("unnamed") + F.when(F.col("least.doc_id") == smallest, F.col("least.n")).otherwise(0)
    split = copies.withColumn("first", first).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("failed"), F.col("first").alias("n")),
            F.struct(F.col("failed").bitwiseOR(F.lit(repeat_bit)).alias("failed"), (F.col("n") - F.col("first")).alias("n")))))
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return split.groupBy("part", "failed").agg(F.sum("n").alias("n"), count(F.col("good")).alias("good"),
                                               count(F.col("toxic")).alias("toxic"))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters ``letters``, step by step, from counts per set of failed filters."""
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    steps = cells.sparkSession.sql(_ORDERS, cells=kept(by_part, "filter-cells"), letters=letters)
    ever = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.withColumn("shapley", ever)


def filter_audit(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step of that order.

    Within the part: documents kept after the step, removed by it, redundant
    (failing its filter but removed before), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed ones labelled so), and shapley,
    what the filter removes in all orders together. The number of rows grows
    with the factorial of the number of filters.

    Null texts and languages count as empty. A row without doc_id is never a
    repeat. Repeated rows count each; repeated labels count if any of them
    holds. An empty table gives no rows; further columns are ignored.
    """
    cells = failure_cells(text_failures(docs, filters), labels.select("doc_id", "quality", "toxic"), 1 << len(filters))
    return audit_orders(cells, "".join(filters) + REPEAT_FILTER)
