import random

import numpy as np
import pytest
import xxhash
from helpers import ODD_TEXTS, documents, groups_of, words

from keyranges.llm import simhash
from keyranges.llm.linking import components


def plain_fingerprint(text):
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [" ".join(rng.choice(["sun", "Sea", "of", "the", "tide", "moon"]) + str(rng.randrange(40))
                     for _ in range(60)) for _ in range(12)]
    near = [t.replace(" of", f" {k}", 1) for k, t in enumerate(base * 8)]
    return ODD_TEXTS + base + base[:3] + near


@pytest.mark.parametrize("bucket_rows", [20_000, 4])
def test_groups_equal_brute_force(spark, texts, bucket_rows, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    want = groups_of(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k].component_id for k in range(len(texts))] == want


def test_empty_table_and_null_ids(spark):
    docs = documents(spark, ["a b c", "a b c"])
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []
    rows = simhash.near_duplicate_groups(docs.selectExpr("nullif(doc_id, 0) as doc_id", "text")).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, 1), (1, 1)}


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_thresholds_leave_no_pair_out(distance):
    rng = np.random.default_rng(1)
    patterns = rng.integers(0, 50, (8, 256))
    for n in (10, 10**6, 10**10):
        parts = simhash.allocate_thresholds(patterns, n, distance)
        assert sum(t + 1 for _, _, t in parts) == distance + 1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 60)}
