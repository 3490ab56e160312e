import random

from helpers import ODD_TEXTS, documents

from keyranges.llm.toxicity import toxicity_scores, train_classifier


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    # Made up for the test: nonsense words, some of which stand for insults.
    calm, rude = [f"calm{k}" for k in range(300)], [f"grob{k}ian" for k in range(12)]
    texts, toxic = [], []
    for k in range(400):
        text = [rng.choice(calm) for _ in range(rng.randrange(5, 200))]
        toxic.append(k % 4 == 0)
        if toxic[-1]:
            text[rng.randrange(len(text))] = rng.choice(rude)
        texts.append(" ".join(text))
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic) if k % 5] + [(None, 1)], "doc_id long, toxic int")
    model = train_classifier(docs, labels)
    score = {r.doc_id: r.score for r in toxicity_scores(docs, model).collect()}
    assert len(score) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in score.values())
    held = range(0, 400, 5)
    assert sum((score[k] >= 0.5) == toxic[k] for k in held) >= 0.95 * len(held)
    assert toxicity_scores(docs.limit(0), model).collect() == []


def test_labels_of_one_class(spark):
    docs = documents(spark, ["a", "b"])
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    for own, want in ((labels, 0.0), (labels.limit(0), 0.0), (labels.selectExpr("doc_id", "1 as toxic"), 1.0)):
        assert {r.score for r in toxicity_scores(docs, train_classifier(docs, own)).collect()} == {want}
