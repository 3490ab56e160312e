import math
from collections import Counter

import numpy as np
import pytest
from helpers import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from keyranges.llm import language_model as lm

TEXTS = ODD_TEXTS + ["the sea and the Sea and the tide", "the tide and the moon", "moon of the sea", "", "the sea " * 300,
                     "unseen words only", "the unseen sea"]
TRAINING = f"doc_id < {len(TEXTS) - 2}"


def tokens(text):
    return words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def plain_scores(texts, n_training):
    """The same model as counts in dictionaries."""
    single, pairs = Counter(), Counter()
    for text in texts[:n_training]:
        own = tokens(text)
        single.update(own)
        pairs.update(zip([None] + own, own))
    total = sum(single.values())
    root = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))

    def probability(before, w):
        weight = lm.ROOT_WEIGHT if single[before] else 1
        return (pairs[before, w] + weight * root(w)) / (single[before] + weight)

    for text in texts:
        own = tokens(text)
        yield (len(own), sum(single[w] > 0 for w in own), total, sum(math.log10(root(w)) for w in own),
               sum(math.log10(probability(*p)) for p in zip([None] + own, own)))


@pytest.mark.parametrize("block_bytes, lane", [(4 << 20, 256), (40, 2)])
def test_scores_equal_a_plain_model(spark, monkeypatch, block_bytes, lane):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm, "LANE", lane)
    got = {r.doc_id: r for r in lm.text_scores(documents(spark, TEXTS), F.expr(TRAINING)).collect()}
    assert len(got) == len(TEXTS)
    for k, want in enumerate(plain_scores(TEXTS, len(TEXTS) - 2)):
        r = got[k]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want, rel=1e-9)


def test_probabilities_after_each_word_sum_to_one():
    counts = np.array([5, 3, 2, 0])  # the last one stands for all unseen words
    pairs, pair_counts = np.array([0 * 4 + 1, 0 * 4 + 2, 1 * 4 + 0, 2 * 4 + 2]), np.array([3, 2, 3, 2])
    model = lm.Automaton(counts, pairs, pair_counts, types=3, total=10)
    for before in range(4):
        after = [10 ** model.read(np.array([before, w]))[0] for w in range(4)]
        assert sum(after) == pytest.approx(1)


def test_no_training_and_empty_table(spark):
    docs = documents(spark, ["a b", None])
    rows = {r.doc_id: r for r in lm.text_scores(docs, F.lit(None).cast("boolean")).collect()}
    assert (rows[0].n_tokens, rows[0].n_known, rows[0].train_tokens, rows[1].n_tokens) == (3, 0, 0, 1)
    assert rows[0].score == rows[0].base_score == 0
    assert lm.text_scores(docs.limit(0), F.lit(True)).collect() == []


def test_held_out_texts_are_likelier_than_by_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.pmod(F.hash("doc_id"), F.lit(5)) == 0
    scores = lm.text_scores(docs, ~held).where(held).agg(F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
    assert scores[0] > 0.2 * scores[1]
