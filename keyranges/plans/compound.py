"""Balanced ranges over two keys together, so that a hot first key is divided too.

The pair becomes one string that sorts as the pair does: the first key, an end mark
below every other character, and the second key. The prefix tree of these strings
goes on into the second key wherever one value of the first holds too many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of
from keyranges.plans.string_plan import plan_string_ranges

#: Ends the first key. A NUL within that key is followed by U+0001, so the mark stays unique.
END = "\0\0"
_NUL, _ESCAPED = "\0", "\0\1"


def compound_key(first: Column | str, second: Column | str) -> Column:
    """One string for two keys, in the order of the pairs; null where ``first`` is.

    A null second key counts as empty.
    """
    head = F.replace(col_of(first), F.lit(_NUL), F.lit(_ESCAPED))
    return F.concat(head, F.lit(END), F.coalesce(col_of(second), F.lit("")))


def key_pair(bound: Column | str) -> Column:
    """The least pair (struct ``first, second``) whose compound key is at or above a bound.

    A bound may end anywhere within a compound key.
    """
    b = col_of(bound)
    end = F.instr(b, END)
    whole = end > 0
    head = F.when(whole, F.substring(b, F.lit(1), end - 1)).otherwise(F.regexp_replace(b, "\\x00$", ""))
    pair = F.struct(F.replace(head, F.lit(_ESCAPED), F.lit(_NUL)).alias("first"),
                    F.when(whole, F.substring(b, end + 2, F.length(b))).otherwise(F.lit("")).alias("second"))
    return F.when(b.isNotNull(), pair)


def compound_ranges(df: DataFrame, first: str, second: str, out_path: str, *, rows_per_second: int = 1000,
                    batch_size: int = 50, target_rows: int | None = None) -> DataFrame:
    """Near-equal ranges of the pairs (``first``, ``second``), stored and recounted.

    Returns ``range_id, lo_<first>, lo_<second>, hi_<first>, hi_<second>, n_rows``:
    a range holds the pairs from the lower bound up to, but without, the upper one.
    The first range starts at two empty strings and the last has no upper bound.
    Rows without a first key are left out. A range exceeds the row budget only when
    all its rows have one pair of keys, and any two neighbours together exceed it.
    The plan over compound keys is written to ``out_path``; a recount that differs
    from it raises :class:`keyranges.plans.string_plan.PlanAuditError`.
    """
    plan = plan_string_ranges(df, compound_key(first, second), out_path, rows_per_second=rows_per_second,
                              batch_size=batch_size, target_rows=target_rows, max_depth=None, report=False)
    name = lambda side, pair: [pair["first"].alias(f"{side}_{first}"), pair["second"].alias(f"{side}_{second}")]
    return plan.select("range_id", *name("lo", key_pair("lo")), *name("hi", key_pair("hi")), "n_rows")
