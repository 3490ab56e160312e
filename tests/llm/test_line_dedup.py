import random

import pytest
from helpers import ODD_TEXTS, documents, edit_distance, groups_of, words
from pyspark.sql import functions as F

from keyranges.llm import line_dedup


def edited(rng, line):
    line = list(line)
    for _ in range(rng.randrange(4)):
        k = rng.randrange(len(line))
        line[k:k + 1] = rng.choice([[], ["x"], [line[k], "y"]])
    return "".join(line)


def test_edit_distance_within_a_band():
    rng = random.Random(8)
    for _ in range(2000):
        a, b = ("".join(rng.choice("ab\0") for _ in range(rng.randrange(9))) for _ in range(2))
        for k in range(4):
            assert line_dedup.within_edits(a, b, k) == (edit_distance(a, b) <= k)


@pytest.mark.parametrize("bucket_rows", [2000, 3])
def test_repeats_equal_brute_force(spark, bucket_rows, monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(20, 40))) for _ in range(20)]
    texts = ODD_TEXTS + ["\n".join(edited(rng, rng.choice(base)) for _ in range(rng.randrange(6))) for _ in range(60)]
    docs = documents(spark, texts)
    result = line_dedup.repeated_lines(docs)
    got = {r.doc_id: r for r in result.collect()}
    lines = [(d, k, x) for d, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if words(x)]
    root = groups_of(len(lines), lambda i, j: lines[i][2] == lines[j][2] or (
        min(len(lines[i][2]), len(lines[j][2])) >= 24 and edit_distance(lines[i][2], lines[j][2]) <= 2))
    want = {d: [] for d in range(len(texts))}
    for i, (d, k, _) in enumerate(lines):
        if root[i] != i:
            want[d].append((k, *lines[root[i]][:2]))
    assert {d: list(map(tuple, r.repeats)) for d, r in got.items()} == want
    cut = docs.join(result, "doc_id").select("doc_id", line_dedup.drop_lines(F.col("text"), F.col("repeats")).alias("t"))
    for r in cut.where("t is not null").collect():
        gone = {x[0] for x in want[r.doc_id]}
        assert r.t == "\n".join(x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in gone)
    assert line_dedup.repeated_lines(docs.limit(0)).collect() == []


def test_word_edits_equal_edit_distance():
    rng = random.Random(4)
    for _ in range(2000):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(9))] for _ in range(2))
        for k in range(6):
            assert line_dedup.within_word_edits(a, b, k) == (edit_distance(a, b) <= k)


def test_long_lines_with_other_words_are_repeats(spark):
    """Lines of words made up for the test, with whole words replaced, added and removed."""
    rng = random.Random(9)
    texts = []
    for size in [9, 10, 11, 15, 18, 19, 20, 21, 30, 66, 67, 68, 70, 165]:
        line = [f"word{rng.randrange(10 ** 6)}" for _ in range(size)]
        texts.append(" ".join(line))
        for n_edits in [1, 1, 1, 2, 2, 2, 3, 3, 4, 5]:
            copy = list(line)
            for k in rng.sample(range(size), n_edits):
                copy[k] = rng.choice(["", "other" + str(rng.random()), copy[k] + " another" + str(rng.random())])
            texts.append(" ".join(filter(None, copy)))
    split = [t.split(" ") for t in texts]

    def linked(i, j):
        longer = max(len(split[i]), len(split[j]))
        allowed = sum(longer >= n for n in (10, 20, 68, 160))
        return abs(i - j) < 11 and edit_distance(split[i], split[j]) <= allowed

    root = groups_of(len(texts), linked)
    got = {r.doc_id: r.repeats[0].kept_doc_id if r.repeats else r.doc_id
           for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert got == dict(enumerate(root))
    assert root[12:15] == [11, 11, 11]
