"""Packing in parallel gives the ranges that packing piece by piece gives."""

import random

from keyranges import jobs
from keyranges.operators import discover
from keyranges.operators import prefix_tree as pt
from keyranges.operators.packing import pack_in_parallel

from compare import spark_rows


def test_parallel_packing_equals_the_fold(spark):
    rng = random.Random(4)
    rows, targets = [], []
    for g, (n, heaviest, target) in enumerate([(900, 9, 20), (300, 1, 7), (200, 60, 20), (50, 0, 5), (1, 3, 1), (400, 3, 10_000)]):
        weights = [rng.choice([0, rng.randint(0, heaviest)]) for _ in range(n)]
        rows += [(f"g{g}", f"{k:05d}", rng.randint(0, 5), w) for k, w in enumerate(weights)]
        targets.append((f"g{g}", target))
    rng.shuffle(rows)
    pieces = spark.createDataFrame(rows, "_gid string, lo string, rows long, weight long")
    targets = spark.createDataFrame(targets, "_gid string, target long")
    want = spark_rows(pt.pack_pieces(pieces, targets))
    assert spark_rows(pack_in_parallel(pieces, targets)) == want
    assert pack_in_parallel(pieces.limit(0), targets).collect() == []


def test_plans_are_the_same_when_packed_in_parallel(spark, sf0001, monkeypatch):
    want = [spark_rows(job(spark, sf0001)) for job in (jobs.balanced_ranges, jobs.merge_ranges)]
    monkeypatch.setattr(discover, "MAX_FOLDED_PIECES", 0)
    assert [spark_rows(job(spark, sf0001)) for job in (jobs.balanced_ranges, jobs.merge_ranges)] == want
