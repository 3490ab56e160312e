"""Prefix counts from sorted keys: the same plans as from a sample, whatever the number of leaves."""

import random

import pytest

from keyranges.operators import discover, key_tries, prefix_tree

import brute
from test_random_keys import random_keys


@pytest.fixture(params=[1, 25, 200_000])
def sorted_keys(request, monkeypatch):
    """Plan from sorted keys with this many keys in a task, and fail if a sample is drawn."""
    monkeypatch.setattr(prefix_tree, "MAX_SAMPLE_ROWS", 0)
    monkeypatch.setattr(key_tries, "KEYS_PER_TASK", request.param)
    monkeypatch.setattr(prefix_tree, "_sample_candidates", None)


def test_leaves_equal_definition(spark, sorted_keys):
    keys = random_keys(11, 500) + ["", "", "x" * 70 + "1", "x" * 70 + "2"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(4)
    got = [tuple(r) for r in discover.adaptive_ranges(df, "k", 3).orderBy("range_id").collect()]
    leaves = sorted(brute.leaves([k for k in keys if k is not None], 3).items())
    lows = [""] + [lo for lo, _ in leaves[1:]]
    assert got == [(i, lo, hi, n)
                   for i, (lo, hi, (_, (n, _))) in enumerate(zip(lows, lows[1:] + [None], leaves))]


def test_balanced_plans_equal_definition(spark, sorted_keys):
    rows = [(g, k) for g in ("x", "y", None) for k in random_keys(len(str(g)), 120)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {}
    for r in discover.balanced_ranges(df, "k", by=["g"]).collect():
        got.setdefault(r["g"], []).append((r["range_id"], r["lo"], r["hi"], r["n_rows"]))
    assert {g: sorted(p) for g, p in got.items()} == {
        g: brute.balanced([k for own, k in rows if own == g]) for g in ("x", "y", None)}


def test_nodes_stay_few_below_light_prefixes(spark, monkeypatch):
    """Only prefixes over the budget, their children and the edges of the tasks are counted one by one."""
    monkeypatch.setattr(key_tries, "KEYS_PER_TASK", 1000)
    rnd = random.Random(5)
    df = spark.createDataFrame([("", "".join(rnd.choice("0123456789") for _ in range(30)), 1) for _ in range(4000)],
                               "_gid string, _k string, _w long")
    nodes = key_tries.sorted_prefix_nodes(df, spark.createDataFrame([("", 500)], "_gid string, target long"))
    assert nodes.where("in_c").count() == 1 and nodes.count() < 600
