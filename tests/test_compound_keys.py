"""Ranges over two keys: bounds, counts and budgets, with a tenant far above the budget."""

import os
import random

import pytest

from keyranges import jobs
from keyranges.operators import prefix_tree
from keyranges.plans.compound import compound_key, compound_ranges, key_pair

from exports import data_root


def check_laws(ranges, pairs, budget):
    lows = [tuple(r)[1:3] for r in ranges]
    assert [r[0] for r in ranges] == list(range(len(ranges))) and lows[0] == ("", "")
    assert [tuple(r)[3:5] for r in ranges] == lows[1:] + [(None, None)]
    held = [[p for p in pairs if low <= p and (high is None or p < high)] for low, high in zip(lows, lows[1:] + [None])]
    assert [r["n_rows"] for r in ranges] == [len(h) for h in held]
    assert all(h and (len(h) <= budget or len(set(h)) == 1) for h in held)
    assert all(len(a) + len(b) > budget for a, b in zip(held, held[1:]))


@pytest.mark.parametrize("sample_rows", [2_000_000, 0])
def test_laws_on_odd_keys(spark, tmp_path, monkeypatch, sample_rows):
    monkeypatch.setattr(prefix_tree, "MAX_SAMPLE_ROWS", sample_rows)
    rnd = random.Random(2)
    part = lambda n: "".join(rnd.choice("a\0\1é😀 ") for _ in range(rnd.randrange(n)))
    pairs = [(part(4), part(5)) for _ in range(300)] + [("hot", f"{i:03}" + "x" * 80 + str(i % 7)) for i in range(200)]
    pairs += [("hot", "one")] * 60 + [("hot\0", "")] * 9
    df = spark.createDataFrame(pairs + [(None, "x")], "a string, b string")
    got = compound_ranges(df, "a", "b", str(tmp_path / "plan")).orderBy("range_id").collect()
    check_laws(got, pairs, len(pairs) // 20)


def test_compound_keys_sort_as_pairs_do(spark):
    pairs = [(a, b) for a in ("", "a", "a\0", "a\0\0", "a\1", "b") for b in ("", "\0", "z")]
    rows = (spark.createDataFrame(pairs, "a string, b string").select("a", "b", compound_key("a", "b").alias("k"))
            .select("a", "b", "k", key_pair("k").alias("p")).orderBy("k").collect())
    assert [(r["a"], r["b"]) for r in rows] == sorted(pairs)
    assert all(tuple(r["p"]) == (r["a"], r["b"]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_large_tenant_is_divided(spark, folder):
    data = os.path.join(data_root(), folder)
    pairs = [tuple(r) for r in spark.read.parquet(f"{data}/collection_docs.parquet").where("pk is not null")
             .select("pk", "_id").collect()]
    got = jobs.compound_key_ranges(spark, data).orderBy("range_id").collect()
    check_laws(got, pairs, len(pairs) // 20)
    assert sum(r["lo_pk"] == "tenant-0007" for r in got) > 1


def test_no_rows(spark, tmp_path):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert compound_ranges(df, "a", "b", str(tmp_path / "plan")).collect() == []
