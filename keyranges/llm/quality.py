"""Heuristic quality rules as a short-circuit cascade of column expressions.

A few counts are made for every text. The other rules stand in one ``OR``, which
Spark evaluates from the left and leaves at the first rule that rejects a text.
Their order comes from a sample: the rule that rejects most texts per second of
its own cost stands first. The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]"
SYMBOL = "[#*$%&|<>]"

#: A text is rejected where the SQL condition holds. Conditions may use the text and the counts.
RULES: dict[str, str] = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "2 * length(regexp_replace(text, '[^\\\\p{L}]+', '')) < word_chars",
    "open_ends": "10 * regexp_count(text, '(\\\\.\\\\.\\\\.|\\u2026)[ \\\\t\\\\r]*(\\n|$)') > 3 * n_lines",
    "bullets": "10 * regexp_count(text, '(^|\\n)[ \\\\t]*[-\\u2022\\u25cf\\u25aa]') > 9 * n_lines",
}
SAMPLE_ROWS = 2000


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that every text gets; a null text counts as empty.

    n_words; word_chars, code points within words; n_symbols; n_lines, lines
    with a word; n_dup_lines, those equal to an earlier one; n_repeat_words,
    words within three-word windows that the text has at least twice.
    """
    # Each step reads the arrays of the step before several times, which keeps
    # Spark from merging the steps and making those arrays once per element.
    words = (docs.withColumn("text", F.coalesce("text", F.lit("")))
             .withColumn("_words", F.array_remove(F.split("text", SPACE), ""))
             .withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))))
    windows = words.select(
        "doc_id", "text", F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""case when size(_words) < 4 then array() else
                  transform(sequence(0, size(_words) - 3),
                            i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) end""").alias("_windows"))
    ordered = windows.withColumn("_sorted", F.expr("""
        case when size(array_distinct(_windows)) < size(_windows)
             then sort_array(transform(_windows, (h, i) -> struct(h, i))) end"""))
    repeated = ordered.withColumn("_at", F.expr("""
        transform(filter(_sorted, (x, i) -> x.h <=> get(_sorted, i - 1).h or x.h <=> get(_sorted, i + 1).h), x -> x.i)"""))
    return (repeated.withColumn("n_repeat_words", F.expr("""
                cast(coalesce(size(array_distinct(flatten(array(
                    _at, transform(_at, i -> i + 1), transform(_at, i -> i + 2))))), 0) as long)"""))
            .withColumn("n_repeat_words", F.when(F.col("_at").isNull(), F.lit(0).cast("long"))
                        .otherwise(F.col("n_repeat_words")))
            .drop("_windows", "_sorted", "_at"))


def order_rules(docs: DataFrame, rules: Mapping[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by texts rejected per second on a sample of ``docs``.

    A rule's cost is the time of a pass that evaluates it alone, less the time
    of a pass that evaluates none.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = text_counts(docs.select("doc_id", "text").sample(share, seed=7)).persist()
    try:
        sample.count()

        def timed(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            rejected = sample.agg(F.sum(condition.cast("int"))).first()[0] or 0
            return time.perf_counter() - began, rejected

        base = min(timed(F.lit(False))[0] for _ in range(2))
        rate = {}
        for name, condition in rules.items():
            seconds, rejected = timed(F.expr(condition))
            rate[name] = rejected / max(seconds - base, 1e-4)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -rate[name])


def quality_report(docs: DataFrame, rules: Mapping[str, str] = RULES, min_words: int = 50,
                   max_repeat_percent: int = 50) -> DataFrame:
    """Counts and verdict of every text, one row per row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows. ``kept``: the
    base holds and no rule rejects the text. Null, empty and blank texts have
    zero counts and fail the base; repeated rows and null ids are judged like
    any other; further columns of ``docs`` are ignored.
    """
    base = F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_percent} * n_words")
    cascade = reduce(or_, (F.expr(rules[name]) for name in order_rules(docs, rules)), F.lit(False))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # As a generated row, the result keeps a caller's filter from being merged
    # into the steps above, where it would make the word arrays again and again.
    row = F.struct(*counts, base.alias("base_failed"), (~base & ~F.coalesce(cascade, F.lit(False))).alias("kept"))
    return text_counts(docs.select("doc_id", "text")).select("doc_id", F.inline(F.array(row)))
