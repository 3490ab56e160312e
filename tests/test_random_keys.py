"""Seeded random keys: exact agreement with the plain-Python definition and
the laws of a balanced plan, whatever the input partitioning."""

import random

import numpy as np
import pytest

from keyranges.operators import discover
from keyranges.operators.approx import sampled_balanced_ranges
from keyranges.operators.optimal import best_cuts, fixed_count_ranges

import brute

ALPHABET = ["a", "b", "ab", "abc", "0", "1", "10", "é", "é", "😀", "~", " ", "A", "中"]


def random_keys(seed, n):
    rnd = random.Random(seed)
    keys = []
    for _ in range(n):
        if rnd.random() < 0.03:
            keys.append(None)
        elif rnd.random() < 0.15:
            keys.append("hot")
        else:
            keys.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 6))))
    return keys


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 3), (3, 7)])
def test_balanced_matches_definition(spark, seed, parts):
    keys = random_keys(seed, 600)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = [tuple(r) for r in discover.balanced_ranges(df, "k").orderBy("range_id").collect()]
    assert got == brute.balanced(keys)


@pytest.mark.parametrize("seed", [4, 5])
def test_balanced_laws(spark, seed):
    keys = random_keys(seed, 800)
    live = [k for k in keys if k is not None]
    t = max(1, len(live) // 20)
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(5)
    plan = [tuple(r) for r in discover.balanced_ranges(df, "k").orderBy("range_id").collect()]
    assert plan[0][1] == "" and plan[-1][2] is None
    assert all(a[2] == b[1] for a, b in zip(plan, plan[1:]))
    assert sum(r[3] for r in plan) == len(live)
    for _, lo, hi, n in plan:
        assert n == sum(1 for k in live if brute.in_range(k, lo, hi))
        if n > t:
            assert len({k for k in live if brute.in_range(k, lo, hi)}) == 1
    assert all(a[3] + b[3] > t for a, b in zip(plan, plan[1:]))


def test_weighted_plan_matches_definition(spark):
    rnd = random.Random(9)
    keys = random_keys(9, 400)
    weights = [rnd.choice([0, 0, 1, 5, 40]) for _ in keys]
    df = spark.createDataFrame(list(zip(keys, weights)), "k string, w long")
    got = [tuple(r)[:4] for r in discover.balanced_ranges(df, "k", weight="w")
           .orderBy("range_id").collect()]
    total = sum(w for k, w in zip(keys, weights) if k is not None)
    t = max(1, total // 20)
    lv = brute.leaves(keys, t, weights=weights)
    groups = brute.pack([(lo, r, w) for lo, (r, w) in sorted(lv.items())], t)
    los = [""] + [g[0] for g in groups[1:]]
    want = [(i, los[i], los[i + 1] if i + 1 < len(los) else None, g[1]) for i, g in enumerate(groups)]
    assert got == want


def test_grouped_plans_match_definition(spark):
    rows = [(g, k) for g in ("x", "y", None) for k in random_keys(hash(str(g)) % 97, 150)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {}
    for r in discover.balanced_ranges(df, "k", by=["g"]).collect():
        got.setdefault(r["g"], []).append((r["range_id"], r["lo"], r["hi"], r["n_rows"]))
    for g in ("x", "y", None):
        keys = [k for gg, k in rows if gg == g]
        assert sorted(got[g]) == brute.balanced(keys)


def test_deep_shared_prefix(spark):
    keys = ["acct/eu-west/orders/" + f"{i:06d}" for i in range(400)] + ["b"] * 5
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [tuple(r) for r in discover.balanced_ranges(df, "k").orderBy("range_id").collect()]
    assert got == brute.balanced(keys)


def test_fixed_count_is_optimal(spark):
    keys = random_keys(11, 300)
    live = sorted(k for k in keys if k is not None)
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    plan = [tuple(r) for r in fixed_count_ranges(df, "k", k=6).orderBy("range_id").collect()]
    distinct = sorted(set(live))
    counts = [live.count(k) for k in distinct]
    # Smallest largest part over all cuttings into 6 parts, by dynamic programming.
    n = len(counts)
    best = [[float("inf")] * (n + 1) for _ in range(7)]
    best[0][0] = 0
    pre = [0]
    for c in counts:
        pre.append(pre[-1] + c)
    for p in range(1, 7):
        for j in range(1, n + 1):
            best[p][j] = min(max(best[p - 1][i], pre[j] - pre[i]) for i in range(j))
    assert len(plan) == 6
    assert plan[0][1] == "" and plan[-1][2] is None
    assert sum(r[3] for r in plan) == len(live)
    assert max(r[3] for r in plan) == best[6][n]
    for _, lo, hi, c in plan:
        assert c == sum(1 for k in live if brute.in_range(k, lo, hi))


@pytest.mark.parametrize("seed", range(60))
def test_cuts_found_from_cells_are_optimal(seed):
    """Tables far larger than one look at the ranks shows, some with keys that hold most rows."""
    rnd = np.random.default_rng(seed)
    sizes = np.minimum(rnd.zipf(1.3 + seed % 4 / 4, rnd.integers(1, 3000)), 10 ** rnd.integers(1, 8))
    starts, n = np.cumsum(sizes) - sizes, int(sizes.sum())
    parts = int(min(rnd.integers(1, 30), len(sizes)))

    def look(width, spans):
        inside = np.concatenate([starts[(starts >= a) & (starts <= b)] for a, b in spans or [(0, n)]])
        cells = [inside[inside // width == c] for c in np.unique(inside // width)]
        return np.array([(c.min(), c.max()) for c in cells])

    def fits(capacity):
        at = 0
        for _ in range(parts - 1):
            at = starts[np.searchsorted(starts, at + capacity, "right") - 1]
        return at + capacity >= n

    cuts = sorted(set(best_cuts(n, parts, max(int(sizes.max()), -(-n // parts)), look)))
    largest = int(np.diff([*cuts, n]).max())
    assert set(cuts) <= set(starts.tolist()) and cuts[0] == 0 and len(cuts) <= parts
    assert largest == sizes.max() or not fits(largest - 1)


def test_fixed_count_of_a_large_table(spark):
    """A third of the rows share one key; the others are looked at in several steps."""
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 'hot', lpad(id, 6, '0')) k")
    plan = [tuple(r) for r in fixed_count_ranges(df, "k", k=5).orderBy("range_id").collect()]
    assert [r[3] for r in plan if r[1] == "hot"] == [10_000]
    assert len(plan) == 5 and max(r[3] for r in plan) == 10_000 and sum(r[3] for r in plan) == 30_000
    even = spark.range(30_000).selectExpr("lpad(id, 6, '0') k")
    assert [r.n_rows for r in fixed_count_ranges(even, "k", k=7).collect()] == [4286] * 6 + [4284]


def test_sampled_plan_bounds(spark):
    keys = random_keys(12, 2000)
    live = [k for k in keys if k is not None]
    t = max(1, len(live) // 20)
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    plan = [tuple(r) for r in sampled_balanced_ranges(df, "k").orderBy("range_id").collect()]
    assert plan[0][1] == "" and plan[-1][2] is None
    assert all(a[2] == b[1] for a, b in zip(plan, plan[1:]))
    assert sum(r[3] for r in plan) == len(live)
    for _, lo, hi, n in plan:
        assert n == sum(1 for k in live if brute.in_range(k, lo, hi))
        if n > 2 * t:
            assert len({k for k in live if brute.in_range(k, lo, hi)}) == 1
