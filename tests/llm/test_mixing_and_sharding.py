import random
import zlib
from collections import defaultdict

import numpy as np
from helpers import ODD_TEXTS, documents, words

from keyranges.llm import sharding
from keyranges.llm.mixing import capped_targets, draw_counts, mix_report, mixed_documents, permuted, taken_texts


def least_capacity(sizes, n):
    capacity = max(sizes)
    while True:
        shards, room = 1, capacity
        for s in sizes:
            if s > room:
                shards, room = shards + 1, capacity
            room -= s
        if shards <= n:
            return capacity
        capacity += 1


def test_shards_have_the_least_largest_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_BITS", 3)
    monkeypatch.setattr(sharding, "FINER_BITS", 2)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["x" * rng.randrange(90) + str(k % 70) for k in range(200)] + ["same"] * 30
    docs = documents(spark, texts)
    rows = sharding.shard_documents(docs, 7).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        k: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)}
    sizes, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    in_order = docs.selectExpr("xxhash64(coalesce(text, '')) k", "octet_length(coalesce(text, '')) + 8 s").groupBy("k").sum("s")
    assert max(sizes.values()) == least_capacity([r[1] for r in in_order.orderBy("k").collect()], 7)
    assert sharding.shard_documents(docs.limit(0), 7).collect() == []


def test_targets_are_capped_and_reshared():
    target = capped_targets(np.array([10, 1000, 0, 500]), np.array([3.0, 1.0, 2.0, 1.0]))
    assert target.tolist() == [30, 740, 0, 740]


def test_permutations_and_draws():
    for n in (1, 2, 7, 64, 1000):
        image = permuted(np.arange(n), np.full(n, n), np.full(n, 5, np.uint64))
        assert sorted(image.tolist()) == list(range(n))
    counts = draw_counts(np.array([5, 0, 90]), 10, np.random.default_rng(1))
    assert sum(counts).tolist() == [5, 0, 90] and {c.sum() for c in counts[:-1]} == {10}


def test_mix_takes_near_its_targets(spark):
    texts = ODD_TEXTS + [" ".join(f"w{k}" for k in range(3 + n % 90)) for n in range(300)]
    docs = documents(spark, texts)
    report = mix_report(docs, block_words=16)
    rows = report.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, report.collect()))
    assert {r.doc_id: r["size"] for r in rows} == {k: len(words(t)) for k, t in enumerate(texts)}
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.doc_id % 3] += r.taken
        target[r.doc_id % 3] = r.target
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    mixed = defaultdict(int)
    for r in mixed_documents(docs, block_words=16).collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        mixed[r.doc_id] += len(words(r.text))
    assert mixed == {r.doc_id: r.taken for r in rows if r.taken}
    assert mix_report(docs.limit(0)).collect() == [] and mixed_documents(docs.limit(0)).collect() == []


def test_stretches_of_a_text():
    assert taken_texts("a b\nc d e", [(0, 2), (2, 2), (2, 2)]) == ["a b\nc d", "c d"]
    assert taken_texts(" a b ", [(0, 2)]) == [" a b "]
