"""Log-probabilities of texts under a smoothed model of word pairs.

The model is a weighted automaton. Each word seen in training is a state with an
arc for each word that followed it, and a failure arc to the root, which has an
arc for every word. Reading a text once from left to right carries the state along
and adds up the weights.

The model of a large corpus fits no single machine. Texts are therefore grouped in
blocks: a block asks for the training counts of the words and pairs in it, which
are summed by hash across all blocks, and builds just its part of the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.llm.packing import from_squeezed, squeezed
from keyranges.llm.storage import kept
from keyranges.llm.tokens import LOWER, chunks, hash_spans, mixed, split_words, utf8_bytes

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Words and pairs whose counts are summed in one task.
SLICE_GRAMS = 1_000_000
#: Count added to each word of the root, unseen words included.
ROOT_COUNT = 0.5
#: Weight of the root in a state, in occurrences of the state's word. Held-out texts are likeliest near this value.
ROOT_WEIGHT = 300.0
#: Words that are read in one go; all lanes of a block are read side by side.
LANE = 256

_END = np.uint64(0x9C6D2A5B3F1E8E47)


def _encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbered tokens of some texts, the hash of each number, and how many tokens each text has.

    Texts stand end to end, each closed by an end token; one more stands before the first.
    """
    data, bounds = utf8_bytes(texts)
    words = split_words(LOWER[data], bounds)
    hashes = np.full(len(words.start) + len(texts) + 1, _END)
    hashes[1 + np.arange(len(words.start)) + words.text_of_word()] = hash_spans(words.data, words.start, words.end)
    vocabulary, tokens = np.unique(hashes, return_inverse=True)
    return tokens.astype(np.uint32), vocabulary, np.diff(words.first) + 1


def text_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """The tokens of all texts, one row per block; a block holds training texts only, or none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trained in (True, False):
                part = batch.filter(pa.compute.equal(batch["training"], trained))
                for at, texts in chunks(part["text"], BLOCK_BYTES):
                    tokens, vocabulary, sizes = _encoded(texts)
                    yield pa.RecordBatch.from_pylist([{
                        "training": trained, "doc_ids": part["doc_id"].slice(at, len(texts)).to_pylist(),
                        "sizes": sizes.tolist(), "tokens": squeezed(tokens), "vocabulary": squeezed(vocabulary)}], schema=schema)

    schema = pa.schema([("training", pa.bool_()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("tokens", pa.binary()), ("vocabulary", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(encode, "training boolean, doc_ids array<long>, sizes array<long>, tokens binary, vocabulary binary")


def _grams(tokens: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of a block, their counts, and the hashes of all words and then all pairs.

    The lowest bit of a hash tells a pair from a word.
    """
    n = len(vocabulary)
    pairs, counts = np.unique(tokens[:-1].astype(np.int64) * n + tokens[1:], return_counts=True)
    joined = mixed(vocabulary[pairs // n] * np.uint64(0xD6E8FEB86659FD93) + vocabulary[pairs % n])
    return pairs, counts, np.concatenate([vocabulary & ~np.uint64(1), joined | np.uint64(1)])


def training_counts(blocks: DataFrame, slices: int) -> DataFrame:
    """Training counts of each block's words and pairs, by slice of their hashes.

    One more row for each slice, with a null block, has the number of different
    words (``types``) and of all words (``total``) in training.
    """
    edges = np.array([(k << 64) // slices for k in range(slices)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tokens = from_squeezed(batch["tokens"][row].as_buffer(), np.uint32)
                _, counts, hashes = _grams(tokens, from_squeezed(batch["vocabulary"][row].as_buffer(), np.uint64))
                counts = np.concatenate([np.bincount(tokens[1:], minlength=len(hashes) - len(counts)), counts])
                order = np.argsort(hashes)
                hashes, counts = hashes[order], counts[order] * batch["training"][row].as_py()
                cuts = np.append(np.searchsorted(hashes, edges), len(hashes))
                filled = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[k], cuts[k + 1]) for k in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int64()), pa.repeat(batch["block"][row], len(filled)),
                     pa.array([squeezed(np.diff(hashes[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                     pa.array([squeezed(counts[p]) for p in parts], pa.binary())], ["slice", "block", "hashes", "counts"])

    def add(asked: pa.Table) -> pa.Table:
        hashes = [np.cumsum(from_squeezed(x.as_buffer(), np.uint64), dtype=np.uint64) for x in asked["hashes"]]
        grams, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.zeros(len(grams), np.int64)
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        places = np.split(place, ends)
        for at, counts in zip(places, asked["counts"]):
            total[at] += from_squeezed(counts.as_buffer(), np.int64)
        words = total[(grams & np.uint64(1)) == 0]
        n = len(asked) + 1
        return pa.table({"slice": pa.repeat(asked["slice"][0], n), "block": pa.array(asked["block"].to_pylist() + [None], pa.int64()),
                         "counts": pa.array([squeezed(total[at]) for at in places] + [None], pa.binary()),
                         "types": pa.array([0] * (n - 1) + [int((words > 0).sum())], pa.int64()),
                         "total": pa.array([0] * (n - 1) + [int(words.sum())], pa.int64())})

    asked = blocks.select("block", "training", "tokens", "vocabulary").mapInArrow(
        ask, "slice long, block long, hashes binary, counts binary")
    return asked.groupBy("slice").applyInArrow(add, "slice long, block long, counts binary, types long, total long")


class Automaton:
    """States 1 and up are words seen in training; state 0 is the root."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, types: int, total: int):
        n = len(words)
        root = (words + ROOT_COUNT) / (total + ROOT_COUNT * (types + 1))
        seen = pair_counts > 0
        first, second = pairs[seen] // n, pairs[seen] % n
        self.root = np.log10(root)
        self.state = np.where(words > 0, np.arange(1, n + 1), 0)
        self.failure = np.concatenate([[0.0], np.log10(ROOT_WEIGHT / (words + ROOT_WEIGHT))])
        self.arcs = np.append((first + 1) * n + second, np.iinfo(np.int64).max)
        self.weights = np.log10((pair_counts[seen] + ROOT_WEIGHT * root[second]) / (words[first] + ROOT_WEIGHT))

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Log10 probability of each token but the first, which only sets the state.

        The tokens are cut into lanes that are read in step; each lane starts in
        the state that the token before it leads to.
        """
        n = len(tokens) - 1
        lanes = np.zeros((-(-n // LANE), LANE), np.int64)
        lanes.ravel()[:n] = tokens[1:]
        out = np.empty(lanes.shape)
        state = self.state[tokens[:-1:LANE]]
        for k in range(LANE):
            word = lanes[:, k]
            arc = state * len(self.root) + word
            at = np.searchsorted(self.arcs, arc)
            known = self.arcs[at] == arc
            out[:, k] = self.failure[state] + self.root[word]
            out[known, k] = self.weights[at[known]]
            state = self.state[word]
        return out.ravel()[:n]


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text by a model of the rows where ``training`` holds.

    Words are told apart after lower-casing A-Z; an end token follows each text
    and stands before its first word. Returns doc_id, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (by word counts alone) and
    score, both log10 probabilities of the text.

    Null and empty texts are one end token. Where ``training`` is null it does
    not hold; without training rows all words are equally likely. Repeated rows
    are scored, and learnt, each; further columns are ignored.
    """
    blocks = kept(text_blocks(docs, training).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    counts = kept(training_counts(blocks, max(32, size // SLICE_GRAMS)), "training-counts")
    types, total = counts.where("block is null").agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = from_squeezed(texts["tokens"][0].as_buffer(), np.uint32).astype(np.int64)
        vocabulary = from_squeezed(texts["vocabulary"][0].as_buffer(), np.uint64)
        pairs, _, hashes = _grams(tokens, vocabulary)
        found = np.empty(len(hashes), np.int64)
        found[np.argsort(hashes)] = np.concatenate([from_squeezed(x.as_buffer(), np.int64)
                                                    for x in answers.sort_by("slice")["counts"]])
        words = found[:len(vocabulary)]
        model = Automaton(words, pairs, found[len(vocabulary):], types, total)
        sizes = np.array(texts["sizes"][0].as_py())
        starts = np.cumsum(sizes) - sizes
        each = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table({"doc_id": pa.array(texts["doc_ids"][0].as_py(), pa.int64()), "n_tokens": pa.array(sizes),
                         "n_known": each((words[tokens[1:]] > 0).astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(sizes), total)),
                         "base_score": each(model.root[tokens[1:]]), "score": each(model.read(tokens))})

    asking = blocks.select("block", "doc_ids", "sizes", "tokens", "vocabulary").groupBy("block")
    answers = counts.where("block is not null").select("block", "slice", "counts").groupBy("block")
    return asking.cogroup(answers).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
