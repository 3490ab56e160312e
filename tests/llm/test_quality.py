from collections import Counter

from helpers import ODD_TEXTS, documents, words

from keyranges.llm.quality import quality_report

PROSE = " ".join(f"word{k} follows another" for k in range(40))


def plain_counts(text):
    own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_their_definition(spark):
    texts = ODD_TEXTS + [PROSE, "a b a b a b", "a a a a", "to be or not to be or\nto be or\nto be or", PROSE + "\n" + PROSE]
    got = {r.doc_id: tuple(r)[1:6] for r in quality_report(documents(spark, texts)).collect()}
    assert got == {k: plain_counts(t) for k, t in enumerate(texts)}


def test_verdicts(spark):
    texts = [PROSE, PROSE.replace(" follows", "### $$$"), "short", (PROSE + " ") * 2, None]
    result = quality_report(documents(spark, texts))
    assert {r.doc_id: (r.base_failed, r.kept) for r in result.collect()} == {
        0: (False, True), 1: (False, False), 2: (True, False), 3: (True, False), 4: (True, False)}
    assert [r.doc_id for r in result.where("kept").collect()] == [0]
    assert quality_report(documents(spark, texts).limit(0)).collect() == []


def test_runs_without_python(spark):
    plan = quality_report(documents(spark, [PROSE]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
