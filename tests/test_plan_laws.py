"""Laws of planned ranges on skewed keys made for the tests."""

import random

import pytest

import brute
from keyranges.operators.approx import sampled_balanced_ranges
from keyranges.operators.discover import adaptive_ranges, budget_search_ranges


def skewed_keys(seed: int) -> list[str]:
    rng = random.Random(seed)
    keys = []
    for _ in range(rng.randint(5, 40)):
        key = "".join(rng.choice("abc") for _ in range(rng.randint(0, 5)))
        keys += [key] * (min(60, int(rng.paretovariate(0.8))) if rng.random() < 0.9 else rng.randint(20, 60))
    return keys


@pytest.mark.parametrize("seed", range(6))
def test_no_smaller_budget_gives_few_enough_ranges(spark, seed):
    keys = skewed_keys(seed)
    most = 2 + seed
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [tuple(r) for r in budget_search_ranges(df, "k", max_ranges=most).orderBy("range_id").collect()]
    least = next(t for t in range(1, len(keys) + 1) if len(brute.balanced(keys, target=t)) <= most)
    assert [r[:4] for r in got] == brute.balanced(keys, target=least)
    assert {r[4] for r in got} == {least}


@pytest.mark.parametrize("hot", [0, 1, 4])
def test_sampled_plan_keeps_its_number_of_ranges(spark, hot):
    shared = "p" * 70  # keys that agree in their first 64 characters
    keys = [f"{shared}{i:05d}" for i in range(3000)] + [f"{i:04x}" for i in range(3000)]
    for i in range(hot):
        keys += [f"{shared}{i * 700:05d}x"] * 1500
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    plan = sampled_balanced_ranges(df, "k").orderBy("range_id").collect()
    budget = len(keys) // 20
    assert len(plan) <= 40 + hot
    assert plan[0]["lo"] == "" and plan[-1]["hi"] is None
    assert [r["hi"] for r in plan[:-1]] == [r["lo"] for r in plan[1:]]
    for r in plan:
        held = [k for k in keys if brute.in_range(k, r["lo"], r["hi"])]
        assert r["n_rows"] == len(held)
        assert len(held) <= 2 * budget or len(set(held)) == 1


def test_adaptive_ranges_of_many_leaves(spark):
    keys = [f"{i:05d}" for i in range(0, 40000, 7)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    plan = [tuple(r) for r in adaptive_ranges(df, "k", 1).orderBy("range_id").collect()]
    leaves = sorted(brute.leaves(keys, 1))
    los = ["", *leaves[1:]]
    assert plan == [(i, lo, hi, 1) for i, (lo, hi) in enumerate(zip(los, [*los[1:], None]))]
