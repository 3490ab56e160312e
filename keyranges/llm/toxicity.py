"""A convolutional text classifier for toxicity, trained and applied with numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
bytes, so unseen forms of a known stem are recognised. Filters over one, two and
three words slide over the whole text and the strongest response of each counts,
wherever in the text it is. Thresholds are set per language, which is guessed
from the words of the text, and are part of the score: 0.5 is the threshold. They are
set on all labelled texts that the network was not trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyranges.llm.alignment import hashed_words
from keyranges.llm.storage import kept
from keyranges.llm.tokens import chunks, hash_spans

#: Most labelled rows of each class that the classifier is fitted on, and most bytes of their texts.
SAMPLE_ROWS = 2500
SAMPLE_BYTES = 20 << 20

#: Bytes of texts whose words are scored at once; each takes some fifty bytes of memory.
SCORED_BYTES = 1 << 18

BUCKETS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEMS = (4, 6)
EPOCHS = 4
BATCH = 64
SEED = 11
_PAD = BUCKETS
#: One in so many texts of the sample is not trained on, so that it can help to set the thresholds.
ASIDE = 5
#: Steps that a unit of the network's output is divided into when texts are counted for the thresholds.
STEPS = 20
#: As how many toxic texts those of all other languages count, at most, in a language's threshold.
OTHER_TEXTS = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word of all texts, and where each text begins.

    Two empty words stand after each text, so that no filter reaches into the next.
    """
    words, whole = hashed_words(texts)
    columns = [whole] + [hash_spans(words.data, words.start, np.minimum(words.end, words.start + n)) ^ np.uint64(n)
                         for n in STEMS]
    gap = max(WIDTHS) - 1
    starts = words.first[:-1] + gap * np.arange(len(texts))
    out = np.full((len(whole) + gap * len(texts), len(columns)), _PAD, np.int32)
    place = np.arange(len(whole)) + gap * words.text_of_word()
    for k, column in enumerate(columns):
        out[place, k] = column % np.uint64(BUCKETS)
    return out, starts


@dataclass
class Classifier:
    """Parameters of the network, and the languages' word profiles and thresholds."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    profile: np.ndarray
    thresholds: np.ndarray

    def responses(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors and, for each place, the response of every filter that starts there."""
        vectors = self.embedding[ids].sum(1)
        out = []
        for width, weights in zip(WIDTHS, self.filters):
            total = vectors @ weights[0]
            for k in range(1, width):
                total[:-k] += vectors[k:] @ weights[k]
            out.append(total)
        return vectors, np.concatenate(out, 1)

    def logits(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        strongest = np.maximum.reduceat(self.responses(ids)[1], starts) + self.bias
        return np.maximum(strongest, 0) @ self.output + self.intercept

    def languages(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The language whose frequent words fit each text best."""
        return np.add.reduceat(self.profile[ids[:, 0]], starts).argmax(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        ids, starts = features(texts)
        logit = self.logits(ids, starts) - self.thresholds[self.languages(ids, starts)]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _document_counts(texts: list[np.ndarray], group: np.ndarray, n_groups: int) -> np.ndarray:
    """In how many texts of each group an embedding row occurs."""
    out = np.zeros((n_groups, BUCKETS + 1), np.float32)
    for ids, g in zip(texts, group.tolist()):
        out[g, np.unique(ids)] += 1
    out[:, _PAD] = 0
    return out


def _train(model: Classifier, texts: list[tuple[np.ndarray, int]], rng: np.random.Generator) -> None:
    """Stochastic gradient steps with AdaGrad; only the places of maxima carry gradients."""
    steps = [np.full_like(x, 1e-3) for x in (*model.filters, model.bias, model.output)]
    n = FILTERS * len(WIDTHS)
    column = np.arange(n)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for b in range(0, len(order), BATCH):
            part = [texts[i] for i in order[b:b + BATCH]]
            ids, y = np.concatenate([x for x, _ in part]), np.array([label for _, label in part], np.float32)
            sizes = np.array([len(x) for x, _ in part])
            starts = np.cumsum(sizes) - sizes
            vectors, response = model.responses(ids)
            place = np.stack([s + response[s:s + m].argmax(0) for s, m in zip(starts, sizes)])
            strongest = response[place, column] + model.bias
            active = np.maximum(strongest, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ model.output + model.intercept, -30, 30)))
            error = (p - y) / len(y)
            down = error[:, None] * model.output * (strongest > 0)
            grads = [np.zeros_like(w) for w in model.filters] + [down.sum(0), active.T @ error]
            for w, width in enumerate(WIDTHS):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                for k in range(width):
                    at = np.minimum(place[:, own] + k, len(ids) - 1)
                    grads[w][k] = np.einsum("df,dfe->ef", down[:, own], vectors[at])
                    pull = down[:, own, None] * model.filters[w][k].T[None]
                    for j in range(ids.shape[1]):
                        np.add.at(model.embedding, ids[at, j], -0.5 * pull)
            model.embedding[_PAD] = 0
            model.intercept -= 0.1 * float(error.sum())
            for x, g, s in zip((*model.filters, model.bias, model.output), grads, steps):
                s += g * g
                x -= 0.05 * g / np.sqrt(s)


def _threshold(step: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest cut with the fewest errors; 0 where a class is missing.

    ``clean`` and ``toxic`` count the texts of each step of the network's output.
    """
    if not clean.sum() or not toxic.sum():
        return 0.0
    order = np.argsort(step)
    step, clean, toxic = step[order] + 0.5, clean[order], toxic[order]
    error = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    edges = np.concatenate([[step[0] - 1], step, [step[-1] + 1]])
    best = np.flatnonzero(error <= error.min() + 1e-9)
    k = best[np.diff(edges)[best].argmax()]
    return float((edges[k] + edges[k + 1]) / 2 / STEPS)


def fit(texts: list[str], toxic: list[int], languages: list[str | None]) -> Classifier:
    """Train on labelled texts; the thresholds are left at 0."""
    rng = np.random.default_rng(SEED)
    y, names = np.array(toxic), sorted({x for x in languages if x is not None}) or ["-"]
    language = np.array([names.index(x) if x in names else 0 for x in languages])
    ids, starts = features(pa.array(texts, pa.large_string()))
    parts = np.split(ids, starts[1:])
    del ids
    # Embeddings start from how much likelier a word is in toxic texts, less so for rare words.
    count = _document_counts(parts, y, 2)
    share = (count + 1) / (np.bincount(y, minlength=2)[:, None] + 2)
    embedding = rng.normal(0, 0.02, (BUCKETS + 1, SIZE)).astype(np.float32)
    embedding[:, 0] += np.log(share[1] / share[0]) * (1 - np.exp(-count.sum(0) / 8))
    embedding[_PAD] = 0
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w in filters:
        w[:, 0] = np.abs(w[:, 0]) + 0.3 / len(w)
    spoken = np.log(_document_counts(parts, language, len(names)) + 0.5)
    spoken -= np.log(np.bincount(language, minlength=len(names)) + 1)[:, None]
    spoken[:, _PAD] = 0
    n = FILTERS * len(WIDTHS)
    model = Classifier(embedding, filters, np.zeros(n, np.float32), np.full(n, 0.1, np.float32), -1.0,
                       np.ascontiguousarray((spoken - spoken.mean(0)).T, dtype=np.float32), np.zeros(len(names)))
    _train(model, list(zip(parts, y.tolist())), rng)
    return model


def set_thresholds(model: Classifier, docs: DataFrame, labels: DataFrame, toxic_odds: float) -> None:
    """Set each language's threshold where its labelled texts are told apart with the fewest errors.

    ``labels`` has doc_id and toxic, one row each. Texts are counted by guessed language,
    label and step of the network's output, so any number of them comes down to a small
    table. Texts of other languages count a little too, for languages with few toxic texts.
    ``toxic_odds`` is the number of toxic texts to each clean one where the classifier will be used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language int, step int>")
    def place(texts: pa.Array) -> pa.Array:
        found = [(np.zeros(0, int), np.zeros(0))]
        for _, part in chunks(texts, SCORED_BYTES):
            ids, starts = features(part)
            found.append((shared.value.languages(ids, starts), shared.value.logits(ids, starts)))
        language, logit = (np.concatenate(x) for x in zip(*found))
        step = np.floor(np.clip(logit, -30, 30) * STEPS)
        return pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (language, step)], ["language", "step"])

    rows = (docs.where("text is not null").select("doc_id", place("text").alias("_at")).join(labels, "doc_id")
            .groupBy("_at.language", "_at.step").agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).collect())
    shared.unpersist()
    language, step, clean, toxic = np.array(rows, float).reshape(-1, 4).T
    clean_value = toxic.sum() / max(clean.sum(), 1) / toxic_odds
    for k in range(len(model.thresholds)):
        own = language == k
        weight = np.where(own, 1, OTHER_TEXTS / max(toxic[~own].sum(), OTHER_TEXTS))
        model.thresholds[k] = _threshold(step, clean * weight * clean_value, toxic * weight)


def train_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                     sample_bytes: int = SAMPLE_BYTES) -> Classifier | float:
    """Fit on at most ``sample_rows`` labelled texts of each class, chosen by a hash of doc_id.

    The thresholds are then set on all other labelled texts.

    ``labels`` has doc_id and toxic (0 or 1). Only whole texts are used, up to
    ``sample_bytes`` in all. Without texts of both classes the result is a
    constant score: 1 if all labels are toxic, else 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return float(1 in n)
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for k in (0, 1)]
    sample = kept(docs.select("doc_id", "text", "lang").where("text is not null")
                  .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"), "labelled-texts")
    sizes = sample.select("doc_id", F.octet_length("text").alias("size")).orderBy(F.xxhash64("doc_id"), "doc_id")
    total, last = 0, None
    chosen = []
    for row in sizes.collect():
        if row["doc_id"] != last and total + row["size"] <= sample_bytes:
            chosen.append((row["doc_id"],))
            total += row["size"]
        last = row["doc_id"]
    ids = docs.sparkSession.createDataFrame(chosen, "doc_id long")
    rows = (sample.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
            .orderBy("toxic", F.xxhash64("doc_id"), "doc_id").select("doc_id", "text", "toxic", "lang").collect())
    rows = [r for k, r in enumerate(rows) if k % ASIDE]
    if len({r["toxic"] for r in rows}) < 2:
        return float(n[1] > n[0])
    model = fit([r["text"] for r in rows], [r["toxic"] for r in rows], [r["lang"] for r in rows])
    fitted = docs.sparkSession.createDataFrame([(r["doc_id"],) for r in rows], "doc_id long")
    set_thresholds(model, docs, known.join(F.broadcast(fitted), "doc_id", "left_anti"), n[1] / n[0])
    return model


def toxicity(model: Classifier | float, text: Column) -> Column:
    """Score of a text column, toxic from 0.5 on; null and empty texts are scored as texts without words."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        parts = [np.full(len(part), model) if isinstance(model, float) else model.scores(part)
                 for _, part in chunks(texts, SCORED_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)


def toxicity_scores(docs: DataFrame, model: Classifier | float) -> DataFrame:
    """Score the whole text of every row: doc_id and score.

    Repeated rows are scored each; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxicity(model, F.col("text")).alias("score"))
