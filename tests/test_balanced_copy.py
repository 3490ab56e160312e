"""A growing copy stays balanced, holds every row once and survives repeated steps."""

import os
import random
import tempfile
from collections import Counter

from keyranges.plans import balanced_copy
from keyranges.plans.balanced_copy import FOLDER, add_rows, copied_rows, copy_ranges
from keyranges.sources.tables import SCHEMAS, read_table
from keyranges.streaming import replay, running

from compare import spark_rows
from test_restart import _drop_last_commit, _split_replay, _with_seconds


def check_laws(ranges, keys, parts=20):
    """The ranges hold all keys, none is too large without need, and no two neighbours fit together."""
    ranges = sorted(ranges, key=lambda r: r.range_id)
    budget, count = max(1, len(keys) // parts), Counter(keys)
    assert [r.range_id for r in ranges] == list(range(len(ranges)))
    assert ranges[0].lo == "" and ranges[-1].hi is None
    assert all(a.hi == b.lo and a.n_rows + b.n_rows > budget for a, b in zip(ranges, ranges[1:]))
    for r in ranges:
        inside = [k for k in count if r.lo <= k and (r.hi is None or k < r.hi)]
        assert r.n_rows == sum(count[k] for k in inside) > 0
        assert r.n_rows <= budget or len(inside) == 1


def test_ranges_stay_balanced_as_keys_drift(spark, monkeypatch):
    monkeypatch.setattr(balanced_copy, "STEPS_PER_FOLDER", 3)
    rng, path, keys = random.Random(3), tempfile.mkdtemp(), []
    long = "x" * 100
    steps = [["only"], [], ["only", "a", "", "\U0001f600", "￿"],
             [f"{rng.randrange(1000):03}" for _ in range(400)],
             ["hot"] * 300 + [f"{long}{k}" for k in range(200)],
             [f"{rng.randrange(100):03}" for _ in range(900)], ["zz"], ["zz"], ["zz"]]
    for step, new in enumerate(steps):
        rows = spark.createDataFrame([(k, len(keys) + i) for i, k in enumerate(new)] + [(None, -1)], "_id string, n long")
        keys += new
        add_rows(rows, path, step)
        if step % 3 == 0:
            add_rows(rows, path, step)
        check_laws(copy_ranges(spark, path).collect(), keys)
    copied = copied_rows(spark, path)
    assert sorted((r.n, r._id) for r in copied.collect()) == list(enumerate(keys))


def test_only_changed_ranges_are_written_anew(spark):
    path = tempfile.mkdtemp()
    rows = lambda low, high: spark.range(low, high).selectExpr("lpad(cast(id as string), 6, '0') as _id")
    add_rows(rows(0, 10000), path, 0)
    before = {r[0] for r in copied_rows(spark, path).select(FOLDER).distinct().collect()}
    add_rows(rows(500, 510), path, 1)
    after = {r[0] for r in copied_rows(spark, path).select(FOLDER).distinct().collect()}
    assert len(before - after) <= 2
    # A step stopped before its ranges were written does not count.
    want = spark_rows(copy_ranges(spark, path))
    add_rows(rows(0, 3000), path, 2)
    os.remove(f"{path}/ranges/step=2/_SUCCESS")
    assert spark_rows(copy_ranges(spark, path)) == want
    add_rows(rows(0, 3000), path, 2)
    assert copied_rows(spark, path).count() == 13010


def test_stream_resumes(spark, sf0001):
    docs = read_table(spark, sf0001, "collection_docs")
    folder = tempfile.mkdtemp()
    files, late = _split_replay(spark, _with_seconds(docs), folder)
    run = lambda: running.stream_balanced_copy(replay.read_replay(spark, files, SCHEMAS["collection_docs"]), f"{folder}/c")
    first = spark_rows(run())
    _drop_last_commit(f"{folder}/c/checkpoint")
    assert spark_rows(run()) == first
    late.coalesce(1).write.parquet(f"{files}/late")
    _drop_last_commit(f"{folder}/c/checkpoint")
    check_laws(run().collect(), [r[0] for r in docs.select("_id").collect()])
    assert spark_rows(copied_rows(spark, f"{folder}/c/copy").select(*docs.columns)) == spark_rows(docs)


def test_empty_copy(spark):
    path = tempfile.mkdtemp()
    add_rows(spark.createDataFrame([], "_id string"), path, 0)
    assert copied_rows(spark, path) is None and copy_ranges(spark, path).collect() == []
    assert copy_ranges(spark, path).columns == ["range_id", "lo", "hi", "n_rows"]
