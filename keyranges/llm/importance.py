"""Draw the documents that look most like a target, by weights of hashed n-grams.

Every run of one to three words counts in one of a fixed number of buckets. A
bucket's gain is how much likelier it is in the target texts than in all
documents. A document weighs the sum of its gains; a random term for each doc_id
then makes the best scores a draw in proportion to these weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.numbering import sorted_positions
from keyranges.llm.packing import from_planes, planes
from keyranges.llm.storage import kept
from keyranges.llm.tokens import chunks, utf8_bytes

BUCKETS = 10_000
MAX_WORDS = 3

#: Maps A-Z to a-z, other letters, digits and all bytes of non-ASCII characters to themselves, the rest to spaces.
PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_GAPS = regex.compile(rb" {2,}")
_GRAMS = [regex.compile(rb" ([^ ]++(?: [^ ]++){%d})(?= )" % more) for more in range(MAX_WORDS)]


def gram_buckets(text: bytes) -> tuple[np.ndarray, int]:
    """Buckets of all runs of one to three words of a text, sorted, and its number of words.

    Single spaces stand between the words and around them. An overlapping match
    begins at each word, so the spans are the runs themselves.
    """
    spaced = _GAPS.sub(b" ", b" " + text.translate(PLAIN) + b" ")
    found = [np.fromiter(map(zlib.crc32, map(itemgetter(1), grams.finditer(spaced, overlapped=True))), np.uint32)
             for grams in _GRAMS]
    return np.sort(np.concatenate(found) % BUCKETS).astype(np.uint16), len(found[0])


def _buckets(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(from_planes(packed.as_buffer(), np.uint16), dtype=np.int64)


def hashed_grams(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features and the buckets, as packed steps, of every text; a null text has none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"], 1 << 20):
                data, bounds = utf8_bytes(texts)
                rows = [gram_buckets(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array([n for _, n in rows], pa.int64()),
                     pa.array([len(b) for b, _ in rows], pa.int64()), pa.array([planes(np.diff(b, prepend=np.uint16(0))) for b, _ in rows], pa.binary())],
                    ["doc_id", "n_words", "n_features", "buckets"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, n_words long, n_features long, buckets binary"))


def bucket_counts(grams: DataFrame) -> np.ndarray:
    """How many features of all rows fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(_buckets(packed), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in grams.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents."""
    all_s, all_t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weighed(grams: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and ``weight``, the sum of gains over a row's features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gains[_buckets(packed)].sum()) for packed in batch["buckets"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_features"],
                                              pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return grams.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and rank of every document; ``percent`` of those with ``min_words`` words have a rank.

    ``target`` has a column text. Ranks run from 1 by falling score, equal
    scores by doc_id; documents that are not drawn have none. The draw depends
    on ``seed`` and the doc_ids alone. Null and empty texts weigh 0. Rows without
    doc_id share one random term and stand last among equal scores; repeated
    rows are drawn each. Without target texts all gains come from the documents
    alone. Further columns are ignored; an empty table gives an empty result.
    """
    grams = kept(hashed_grams(docs), "document-grams")
    wanted = hashed_grams(target.select(F.lit(None).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(grams), bucket_counts(wanted))
    number = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(number, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (weighed(grams, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .withColumn("fit", F.col("n_words") >= min_words))
    placed = sorted_positions(scored, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    n = placed.where("fit").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("fit") & (F.col("place") < n), F.col("place") + 1).alias("rank"))
