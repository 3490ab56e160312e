import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from helpers import ODD_TEXTS, documents

from keyranges.llm.importance import importance_draw
from keyranges.llm.packing import from_planes, planes

TEXTS = ODD_TEXTS + ["Storm_over the-sea, 24 boats", "Été été 海海 sea", "a" * 70_000] + [
    " ".join(f"w{(k * i) % 17}" for i in range(15 + k)) for k in range(30)]
TARGET = ["the sea w1 w2 w3", None, "24 boats on the sea"]


def grams(text):
    own = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return own, [zlib.crc32(" ".join(own[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def test_equals_a_plain_version(spark):
    s, t = np.zeros(10000), np.zeros(10000)
    for counts, texts in ((s, TEXTS), (t, TARGET)):
        for text in texts:
            np.add.at(counts, grams(text)[1], 1)
    want = []
    for k, text in enumerate(TEXTS):
        own, buckets = grams(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 10000) / ((s[b] + 1) * (t.sum() + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        want.append([k, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((k for k, text in enumerate(TEXTS) if len(grams(text)[0]) >= 20), key=lambda k: (-want[k][3], k))
    for rank, k in enumerate(fit[:40 * len(fit) // 100], 1):
        want[k][4] = rank
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    got = importance_draw(documents(spark, TEXTS), target, percent=40).orderBy("doc_id").collect()
    assert [list(r) for r in got] == want


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["w " * 30] * 4)
    none = docs.limit(0)
    assert importance_draw(none, docs).collect() == []
    got = importance_draw(docs.selectExpr("nullif(doc_id, 1) as doc_id", "text"), none, percent=50).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 1, 2]


@pytest.mark.parametrize("dtype", [np.uint16, np.int64])
def test_planes_round_trip(dtype):
    values = np.array([0, 1, 255, 256, 60_000], dtype)
    assert (from_planes(planes(values), dtype) == values).all()
    assert len(from_planes(planes(values[:0]), dtype)) == 0
