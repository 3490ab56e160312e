"""The planning job: balanced string-key ranges from throughput settings,
stored, audited against the data, and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import MAX_KEY_DEPTH, col_of
from keyranges.operators.assign import assign_ranges
from keyranges.operators.audit import print_range_report
from keyranges.operators.discover import balanced_ranges
from keyranges.sources.sinks import write_table


#: More code points than any key has.
WHOLE_KEY = 1 << 30


class PlanAuditError(RuntimeError):
    """A stored plan's counts do not match a recount of the data."""


def plan_string_ranges(df: DataFrame, key: str | Column, out_path: str, *,
                       rows_per_second: int = 1000, batch_size: int = 50,
                       target_rows: int | None = None, max_depth: int | None = MAX_KEY_DEPTH,
                       report: bool = True) -> DataFrame:
    """Plan balanced ranges of ``key``, store them, audit them, report them.

    The plan is written as a range table at ``out_path``. The audit recounts
    every stored range with one pass over the key column and raises :class:`PlanAuditError` on any
    mismatch, on rows with a key left outside the plan, or when the plan's
    total differs from the number of rows with a key.
    Keys count by their first ``max_depth`` code points, or whole if that is None.
    Returns the stored plan.
    """
    plan = balanced_ranges(df, key, rows_per_second, batch_size, target_rows, max_depth=max_depth or WHOLE_KEY)
    stored = write_table(plan, out_path)
    tally = (assign_ranges(df.select(col_of(key).alias("_key")), "_key", stored)
             .groupBy("range_id", F.col("_key").isNotNull().alias("keyed")).count().collect())
    per_range = {r["range_id"]: r["count"] for r in tally if r["range_id"] is not None}
    keyed = sum(r["count"] for r in tally if r["keyed"])
    planned = {r["range_id"]: r["n_rows"] for r in stored.select("range_id", "n_rows").collect()}
    wrong = [rid for rid, n in planned.items() if per_range.get(rid, 0) != n]
    if wrong:
        raise PlanAuditError(f"{len(wrong)} ranges differ from a recount: {sorted(wrong)[:10]}")
    if sum(per_range.values()) != keyed or sum(planned.values()) != keyed:
        raise PlanAuditError(f"plan holds {sum(planned.values())} rows, data has {keyed} with a key")
    if report:
        print_range_report(stored.withColumn("total_rows", F.lit(keyed).cast("long"))
                           .orderBy("range_id"))
    return stored
