"""Row-to-range assignment: overlapping ranges, very large plans, odd keys."""

import random

import pytest
from pyspark.sql import functions as F

from keyranges.operators import interval_totals, range_join
from keyranges.operators.assign import MAX_EXPRESSION_RANGES, assign_ranges, range_table
from keyranges.operators.audit import audit_ranges
from keyranges.operators.documents import duplicate_documents
from keyranges.operators.interval_totals import count_by_range, range_totals

import brute

KEYS = ["", " ", "0", "00", "1", "10", "9", "A", "a", "ab", "b", "é", "é", "中", "😀", "~", None, "a", "a"]


def test_overlapping_counts_match_brute_force(spark):
    rnd = random.Random(3)
    bounds = sorted(set(k for k in KEYS if k is not None))
    ranges = []
    for i in range(12):
        lo = rnd.choice(bounds)
        hi = rnd.choice(bounds + [None])
        ranges.append((i, lo, hi))
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    got = {r["range_id"]: r["n_rows"] for r in count_by_range(df, "k", range_table(spark, ranges)).collect()}
    want = {i: sum(1 for k in KEYS if brute.in_range(k, lo, hi)) for i, lo, hi in ranges}
    assert got == want


@pytest.mark.parametrize("seed, n_ranges, most_listed", [(4, 1, 4096), (5, 7, 4096), (6, 60, 4096), (7, 40, 5)])
def test_measures_of_overlapping_ranges_match_brute_force(spark, monkeypatch, seed, n_ranges, most_listed):
    """Sums, least and greatest values, with empty, repeated and open ranges."""
    monkeypatch.setattr(interval_totals, "MAX_EXPRESSION_RANGES", most_listed)
    rnd = random.Random(seed)
    text = lambda: "".join(rnd.choice("ab1é") for _ in range(rnd.randrange(4)))
    ranges = [(i, rnd.choice([text(), text(), None]), rnd.choice([text(), text(), None])) for i in range(n_ranges)]
    ranges += [(900, "a", None), (901, "a", None), (902, "b", "b")]
    rows = [(rnd.choice([text(), None, "a"]), rnd.randrange(100)) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, v long")
    measures = {"total": (F.sum("v"), F.sum), "least": (F.min("v"), F.min), "most": (F.max("k"), F.max)}
    held, outside = range_totals(df, "k", range_table(spark, ranges), measures)
    measured = lambda own: (sum(v for _, v in own), min(v for _, v in own), max((k for k, _ in own if k is not None), default=None))
    inside = {i: [r for r in rows if lo is not None and brute.in_range(r[0], lo, hi)] for i, lo, hi in ranges}
    assert {r["range_id"]: tuple(r)[1:] for r in held.collect()} == {i: measured(own) for i, own in inside.items() if own}
    left = [r for r in rows if not any(r in own for own in inside.values())]
    assert tuple(outside.first()) == (measured(left) if left else (None, None, None))


def test_audit_with_overlaps_and_unassigned(spark):
    ranges = spark.createDataFrame([(0, "0", "b", 5), (1, "a", None, 3), (2, "x", "x", 0)],
                                   "range_id int, lo string, hi string, planned_rows bigint")
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    got = {r["range_id"]: (r["actual_rows"], r["ok"]) for r in audit_ranges(df, "k", ranges).collect()}
    inside = lambda lo, hi: sum(1 for k in KEYS if brute.in_range(k, lo, hi))
    nowhere = sum(1 for k in KEYS if not (brute.in_range(k, "0", "b") or brute.in_range(k, "a", None)))
    assert got == {0: (inside("0", "b"), inside("0", "b") == 5), 1: (inside("a", None), inside("a", None) == 3),
                   2: (0, True), -1: (nowhere, False)}


@pytest.mark.parametrize("seed, rows_per_task, blocks", [(1, 2_000_000, 1024), (2, 3, 4), (3, 1, 1)])
def test_joined_ranges_match_brute_force(spark, monkeypatch, seed, rows_per_task, blocks):
    """Ranges with gaps, a key that many rows share, nulls, and columns of every kind."""
    monkeypatch.setattr(range_join, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(range_join, "BLOCKS", blocks)
    rnd = random.Random(seed)
    bounds = sorted({k for k in KEYS if k is not None} | {"".join(rnd.choice("ab1é") for _ in range(3)) for _ in range(20)})
    ranges = [(i, lo, hi) for i, (lo, hi) in enumerate(zip(bounds, [*bounds[1:], None])) if rnd.random() < 0.7]
    ranges += [(900, "b", "b"), (901, None, "a")]
    keys = KEYS + ["ab1"] * 30 + ["".join(rnd.choice("ab1é") for _ in range(rnd.randrange(5))) for _ in range(60)]
    df = spark.createDataFrame([(k, i, {"a": i}) for i, k in enumerate(keys)], "k string, n int, m map<string, int>")
    got = range_join.join_ranges(df, "k", range_table(spark, ranges), "held_by")
    assert got.columns == ["k", "n", "m", "held_by"]
    want = [next((i for i, lo, hi in ranges if lo is not None and brute.in_range(k, lo, hi)), None) for k in keys]
    assert [(r["n"], r["held_by"]) for r in got.orderBy("n").collect()] == list(enumerate(want))


def test_joined_ranges_must_not_overlap(spark):
    df = spark.createDataFrame([("a",)], "k string")
    for ranges in ([(0, "a", "c"), (1, "b", "d")], [(0, "a", None), (1, "b", "d")], [(0, "a", "b"), (1, "a", "b")]):
        with pytest.raises(ValueError):
            range_join.join_ranges(df, "k", range_table(spark, ranges))
    assert range_join.join_ranges(df, "k", range_table(spark, [(0, "b", "b")])).first()["range_id"] is None


def test_large_plans_are_joined_in_key_order(spark):
    n = MAX_EXPRESSION_RANGES + 500
    bounds = [f"{i:06d}" for i in range(0, 2 * n, 2)]
    ranges = [(i, b, bounds[i + 1] if i + 1 < len(bounds) else None) for i, b in enumerate(bounds)]
    keys = [f"{i:06d}" for i in range(0, 2 * n, 7)] + ["", None, "zzz"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["range_id"] for r in assign_ranges(df, "k", ranges).collect()}
    for k in keys:
        want = next((i for i, lo, hi in ranges if brute.in_range(k, lo, hi)), None)
        assert got[k] == want


def test_repeated_documents_whole_row_comparison(spark):
    rows = [("d1", 1, "x"), ("d1", 1, "x"), ("d1", 2, "y"), ("d2", 1, "z"), ("d3", 1, "p"), ("d3", 1, "p")]
    df = spark.createDataFrame(rows, "_id string, _version long, body string")
    for exact in (True, False):
        got = {r["_id"]: tuple(r)[1:] for r in duplicate_documents(df, copies_share_version=exact).collect()}
        assert got == {"d1": (3, 2, 1, 2), "d3": (2, 1, 1, 1)}


def test_ranges_must_not_overlap_for_tagging(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        assign_ranges(df, "k", [(0, "a", "c"), (1, "b", None)])
    assert df.where(F.col("k") == "a").count() == 1
