"""Passages of evaluation items within training documents.

A copy that scores high enough has many of the item's neighbouring words next to
each other, or with one word between. Places where a document has enough of these
pairs are aligned with the item by Smith-Waterman, which also finds copies with
changed, missing or added words. As so many pairs must be there, a few of each item
need no look-up; leaving out those most frequent in the corpus saves most work and
loses no copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.alignment import MATCH, Passages, best_alignments, character_span, hashed_words
from keyranges.llm.tokens import chunks, mixed

#: Share of the score of an exact copy from which an item counts as contained.
MIN_SCORE = 0.5
#: An item's text is handled together with others up to so many bytes.
BLOCK_BYTES = 4 << 20
#: Pairs found in a run of texts are handled for so many at a time, or for one item.
MAX_HITS = 1 << 21


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of bounded size, so that any number of them can be searched for."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def pair_hashes(hashes: np.ndarray, first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word with the one ``step`` further on in its text: (hashes, index of the first word)."""
    at = np.flatnonzero(np.arange(len(hashes)) + step < np.repeat(first[1:], np.diff(first)))
    return mixed(hashes[at] * np.uint64(0xD6E8FEB86659FD93) + hashes[at + step]), at


def pairs_in(hashes: np.ndarray, first: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts have one of the sorted pairs ``known``, a word between or not: (index of the pair, place)."""
    pairs, places = [], []
    for step in (1, 2):
        key, at = pair_hashes(hashes, first, step)
        pair = np.minimum(np.searchsorted(known, key), len(known) - 1)
        hit = known[pair] == key
        pairs.append(pair[hit])
        places.append(at[hit])
    return np.concatenate(pairs), np.concatenate(places)


def pair_frequencies(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each of the sorted, distinct pairs ``known`` occurs in all texts of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def mapped(batches):
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                words, hashes = hashed_words(texts)
                total += np.bincount(pairs_in(hashes, words.first, known)[0], minlength=len(known))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["at", "n"])

    out = np.zeros(len(known), np.int64)
    for at, n in docs.select("text").mapInArrow(mapped, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out


@dataclass
class ItemPairs:
    """Pairs of words to look up for each item, in order of the items.

    ``pair`` points into the sorted hashes ``known``. A copy of item p has at least
    ``need[p]`` of its pairs, on diagonals at most ``drift[p]`` apart.
    """

    known: np.ndarray
    pair: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    need: np.ndarray
    drift: np.ndarray

    @classmethod
    def of(cls, items: Passages, min_score: float) -> ItemPairs:
        size = np.diff(items.first)
        key, at = pair_hashes(items.hashes, items.first, 1)
        # Of three words, the first and the last are enough for half the score.
        far, far_at = pair_hashes(items.hashes, items.first, 2)
        short = size[np.searchsorted(items.first, far_at, "right") - 1] == 3
        key, at = np.concatenate([key, far[short]]), np.concatenate([at, far_at[short]])
        item = np.searchsorted(items.first, at, "right") - 1
        order = np.flatnonzero(size[item] >= 3)
        order = order[np.argsort(item[order], kind="stable")]
        known, pair = np.unique(key[order], return_inverse=True)
        # With g such pairs in place, n words score at most 1.5 g + (n + 3) / 2: any other
        # step from match to match skips a word of the item or passes two of the text.
        need = np.maximum(1, np.ceil((4 * min_score * size - size - 3) / 3 - 1e-9)).astype(np.int64)
        drift = np.ceil(MATCH * size * (1 - min_score)).astype(np.int64)
        return cls(known, pair, item[order], (at - items.first[item])[order], need, drift)

    def without_frequent(self, frequency: np.ndarray) -> ItemPairs:
        """Leave out the most frequent pairs of each item, up to half of those a copy must have."""
        order = np.lexsort((-frequency[self.pair], self.item))
        place = np.arange(len(order)) - np.searchsorted(self.item, self.item[order])
        left = np.sort(order[place >= self.need[self.item[order]] // 2])
        return ItemPairs(self.known, self.pair[left], self.item[left], self.offset[left],
                         self.need - self.need // 2, self.drift)

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Places where enough pairs of an item meet: (text, item, diagonal), some items at a time."""
        pair, place = pairs_in(hashes, first, self.known)
        place = place[np.argsort(pair, kind="stable")]
        count = np.bincount(pair, minlength=len(self.known))
        low, count = (np.cumsum(count) - count)[self.pair], count[self.pair]
        hits = np.bincount(self.item, count, len(self.need)).astype(np.int64)
        part = ((np.cumsum(hits) - hits) // MAX_HITS)[self.item]
        for p in np.unique(part[count > 0]):
            own = np.flatnonzero((part == p) & (count > 0))
            n = count[own]
            at = place[np.repeat(low[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            item, diagonal = np.repeat(self.item[own], n), at - np.repeat(self.offset[own], n)
            text = np.searchsorted(first, at, "right") - 1
            order = np.lexsort((diagonal, text, item))
            text, item, diagonal = text[order], item[order], diagonal[order]
            last = np.arange(len(order)) + self.need[item] - 1
            inside = np.flatnonzero(last < len(order))
            last = last[inside]
            met = inside[(text[last] == text[inside]) & (item[last] == item[inside])
                         & (diagonal[last] - diagonal[inside] <= self.drift[item[inside]])]
            # Close diagonals are one candidate.
            _, one = np.unique(np.stack([text[met], item[met], diagonal[met] // (self.drift[item[met]] // 4 + 1)]),
                               axis=1, return_index=True)
            yield text[met[one]], item[met[one]], diagonal[met[one]]


def find_items(texts: pa.Array, items: Passages, pairs: ItemPairs) -> Iterator[dict[str, np.ndarray]]:
    """Alignments of items with texts, some items at a time, as ``best_alignments`` returns them."""
    words, hashes = hashed_words(texts)
    for text, item, diagonal in pairs.candidates(hashes, words.first):
        # The narrow band tells copies that follow each other apart; the wide one holds every shift.
        narrow, drift = np.diff(items.first)[item] // 2 + 1, pairs.drift[item]
        yield best_alignments(words, hashes, items, np.tile(text, 2), np.tile(item, 2), np.tile(diagonal, 2),
                              np.concatenate([narrow, drift + drift // 4 + 1]))


def contained_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Where documents contain evaluation items, whole or edited.

    ``items`` has item_id and text. Returns one row for each place: doc_id,
    item_id, score (1 for an exact copy), matched_words, start_char, end_char.
    Words are compared without case and punctuation. Every copy is found that scores
    ``min_score``, if that is 0.5 or more. Items of fewer than three words are left to
    ``short_items``, as a single word would be half of them; null and empty texts contain
    nothing; repeated rows are searched each; no items or no documents give an
    empty result. A pass over ``docs`` is made for each block of items.
    """
    spark = docs.sparkSession
    schema = ("doc_id long, item_id long, score double, matched_words long, start_char long, end_char long")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    out = spark.createDataFrame([], schema)
    wanted = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    for block in _blocks(wanted):
        passages = Passages.of([text for _, text in block])
        pairs = ItemPairs.of(passages, min_score)
        if not len(pairs.pair):
            continue
        pairs = pairs.without_frequent(pair_frequencies(docs, pairs.known))
        shared = spark.sparkContext.broadcast((passages, pairs, [i for i, _ in block]))

        def mapped(batches, shared=shared):
            passages, pairs, ids = shared.value
            full = MATCH * np.diff(passages.first)
            for batch in batches:
                for at, texts in chunks(batch.column(1)):
                    rows = []
                    for found in find_items(texts, passages, pairs):
                        score = found["score"] / full[found["passage"]]
                        for k in np.flatnonzero(score >= min_score).tolist():
                            text = int(found["text"][k])
                            span = character_span(texts[text].as_py(), int(found["first"][k]), int(found["end"][k]))
                            rows.append((batch.column(0)[at + text].as_py(), ids[found["passage"][k]], float(score[k]),
                                         int(found["matched"][k]), *span))
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        names = ["doc_id", "item_id", "score", "matched_words", "start_char", "end_char"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
        out = out.union(docs.mapInArrow(mapped, schema))
    return out


def short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents contain items of one or two words, word for word.

    Takes and returns what ``contained_items`` does. Such short texts also occur by
    chance, so a place is no sign of a copied benchmark. Every place counts, also where
    two overlap. Items without words are nowhere.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, matched_words long, start_char long, end_char long"
    names, kinds = zip(*[(f.name, pa.int64() if f.dataType.typeName() == "long" else pa.float64())
                         for f in spark.createDataFrame([], schema).schema])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    out = spark.createDataFrame([], schema)
    # Texts of more than two words are left out before any is fetched.
    words = F.size(F.filter(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != ""))
    wanted = items.where("text is not null").where(words.between(1, 2)).select(F.col("item_id").cast("long"), "text").distinct()
    for block in _blocks(wanted):
        passages = Passages.of([text for _, text in block])
        size, first = np.diff(passages.first), passages.first[:-1]
        pairs, at = pair_hashes(passages.hashes, passages.first, 1)
        key = passages.hashes[first]
        key[np.searchsorted(first, at)] = pairs
        ids = np.array([i if i is not None else -1 for i, _ in block])
        known = [i is not None for i, _ in block]
        shared = spark.sparkContext.broadcast([(n, key[size == n], np.flatnonzero(size == n)) for n in (1, 2)])

        def mapped(batches, shared=shared, ids=ids, known=np.array(known)):
            for batch in batches:
                for begin, texts in chunks(batch.column(1)):
                    found, hashes = hashed_words(texts)
                    text_of = found.text_of_word()
                    heads = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
                    for n, keys, item in shared.value:
                        own, at = (hashes, np.arange(len(hashes))) if n == 1 else pair_hashes(hashes, found.first, 1)
                        order = np.argsort(keys, kind="stable")
                        low = np.searchsorted(keys[order], own, "left")
                        count = np.searchsorted(keys[order], own, "right") - low
                        place = np.repeat(at, count)
                        nth = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
                        hit = item[order][np.repeat(low, count) + nth]
                        text = text_of[place]
                        base = heads[found.bounds[text]]
                        columns = [batch.column(0).take(pa.array(begin + text)), pa.array(ids[hit], mask=~known[hit]),
                                   pa.array(np.ones(len(hit))), pa.array(np.full(len(hit), n)),
                                   pa.array(heads[found.start[place]] - base), pa.array(heads[found.end[place + n - 1]] - base)]
                        if len(hit):
                            yield pa.record_batch([c.cast(t) for c, t in zip(columns, kinds)], list(names))

        out = out.union(docs.mapInArrow(mapped, schema))
    return out
