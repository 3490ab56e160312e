import re
from itertools import permutations

from helpers import ODD_TEXTS, words

from keyranges.llm.filter_audit import filter_audit

LONG = " ".join(f"word{k}" for k in range(210))
TEXTS = ODD_TEXTS + [LONG, LONG, LONG.upper(), LONG + " $", "same " * 220, "same " * 220, "Same $ " * 9, "", LONG, None]
LANGUAGES = ["en", None, "fr", ""]


def failed(k):
    text = TEXTS[k] or ""
    own = words(text)
    conditions = {"A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": text in [t or "" for t in TEXTS[:k]]}
    return {letter for letter, holds in conditions.items() if holds}


def test_every_order_equals_a_plain_version(spark):
    n = len(TEXTS)
    docs = spark.createDataFrame([(k, TEXTS[k], LANGUAGES[k % 4], "x") for k in range(n)],
                                 "doc_id long, text string, lang string, part string").repartition(4)
    labels = spark.createDataFrame([(k, int(k % 3 == 0), int(k % 5 == 0)) for k in range(0, n, 2)] + [(None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {(r["part"], r.filter_order, r.step): r for r in filter_audit(docs, labels).collect()}
    assert len(got) == 3 * 120 * 5
    want, ever = {}, {}
    for part in ("en", "fr", ""):
        own = {k: failed(k) for k in range(n) if (LANGUAGES[k % 4] or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, letter in enumerate(order, 1):
                fails = {k for k, f in own.items() if letter in f}
                out = left & fails
                left -= out
                good = sum(k % 2 == 0 and k % 3 == 0 for k in out)
                toxic = sum(k % 2 == 0 and k % 5 == 0 for k in out)
                want[part, order, step] = (len(left), len(out), len(fails - out), sum(own[k] == {letter} for k in fails), good, toxic)
                ever[part, letter] = ever.get((part, letter), 0) + len(out)
    for at, row in got.items():
        assert tuple(row)[4:10] == want[at] and row.shapley == ever[at[0], at[1][at[2] - 1]], at


def test_repeated_and_null_ids(spark):
    """Rows that share the smallest doc_id, and rows without one, repeat nothing."""
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "a")], "doc_id long, text string").selectExpr("*", "'en' as lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (3, 1)
    assert filter_audit(docs.limit(0), labels).collect() == []
