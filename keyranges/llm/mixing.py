"""A training mix of several sources with given weights, in fixed-length blocks.

The words of each source are laid end to end and cut into blocks of equal length.
The mix is a row of slots. Each output shard draws how many of its slots go to
each source, and a pseudorandom permutation of the source's blocks says which
block a slot holds; a source that is used up starts over with a new permutation.
Slots and blocks are joined by block index.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.numbering import running_start
from keyranges.llm.storage import kept, small
from keyranges.llm.tokens import mixed

BLOCK_WORDS = 256
SHARD_BLOCKS = 16384
MAX_REPEATS = 3
SEED = 20240


def capped_targets(sizes: np.ndarray, weights: np.ndarray, repeats: int = MAX_REPEATS) -> np.ndarray:
    """Split the sum of ``sizes`` by weight, no part above ``repeats`` times its size.

    What a capped source leaves goes to the others by weight, until none is above.
    """
    total, target = float(sizes.sum()), np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = total - target[~open_].sum()
        target[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (target > repeats * sizes)
        if not above.any():
            break
        target[above] = repeats * sizes[above]
        open_ &= ~above
    return target


def draw_counts(quota: np.ndarray, shard_blocks: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Slots of each source in each output shard.

    Every shard is a multinomial draw from what the sources still have to give,
    so the shards differ by chance and all quotas are met in the end.
    """
    left, out = quota.astype(np.int64).copy(), []
    while left.sum():
        room, counts = min(shard_blocks, int(left.sum())), np.zeros(len(left), np.int64)
        while room:
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            counts += drawn
            left -= drawn
            room -= int(drawn.sum())
        out.append(counts)
    return out


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of each index under a keyed permutation of 0 to n - 1.

    A four-round Feistel network permutes the next power of four; values outside
    the range are sent through again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, k = half[todo], key[todo]
        low_bits = (np.uint64(1) << h) - np.uint64(1)
        left, right = out[todo] >> h, out[todo] & low_bits
        for turn in range(4):
            left, right = right, left ^ (mixed(right + k * np.uint64(2 * turn + 3)) & low_bits)
        out[todo] = left << h | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def lay_out(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Place each row's words in its source's row of words.

    Returns (doc_id, text_hash, size, source_no, start) and the sources with
    their number by code point order, null last, and their words.
    """
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+"), ""))
    sized = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                             size.cast("long").alias("size"), F.col("source").cast("string").alias("source")),
                 "document-sizes")  # the only pass over the texts
    words = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
    words.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sources = docs.sparkSession.createDataFrame([(k, *r) for k, r in enumerate(words)],
                                                "source_no long, name string, source_size long")
    placed = (sized.join(small(sources, len(words)), sized.source.eqNullSafe(F.col("name")))
              .select("doc_id", "text_hash", "size", "source_no"))
    return (kept(running_start(placed, "source_no", ["doc_id", "text_hash"], F.col("size"), "start"), "placed-documents"),
            sources.select("source_no", "source_size"))


def mix_slots(sources: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Draw the mix over numbered sources, which weigh 1, 2, 3, 1, 2, 3 and so on.

    Returns the slots (output_shard, source_no, block) and the sources with their targets.
    """
    spark = sources.sparkSession
    rows = np.array([tuple(r) for r in sources.orderBy("source_no").collect()], np.int64).reshape(-1, 2)
    number, size = rows.T
    target = capped_targets(size, number % 3 + 1.0)
    blocks = -(-size // block_words)
    quota = np.where(size > 0, np.rint(target * blocks / np.maximum(size, 1)), 0).astype(np.int64)
    counts = draw_counts(quota, SHARD_BLOCKS, np.random.default_rng(SEED))
    plan, used = [], np.zeros(len(size), np.int64)
    for shard, drawn in enumerate(counts):
        plan += [(shard, int(number[s]), int(used[s]), int(drawn[s]), int(blocks[s])) for s in np.flatnonzero(drawn)]
        used += drawn
    drawn = spark.createDataFrame(plan, "output_shard long, source_no long, first long, n long, blocks long")

    def mapped(batches):
        for batch in batches:
            shard, source, at, n = (batch.column(k).to_numpy() for k in range(4))
            key = mixed((source * 1_000_003 + at // n + SEED).astype(np.uint64))
            yield pa.record_batch([pa.array(shard), pa.array(source), pa.array(permuted(at % n, n, key))],
                                  ["output_shard", "source_no", "block"])

    slots = (drawn.repartition(max(1, min(len(plan), 4 * spark.sparkContext.defaultParallelism)))
             .select("output_shard", "source_no", F.explode(F.expr("sequence(first, first + n - 1)")).alias("at"), "blocks")
             .mapInArrow(mapped, "output_shard long, source_no long, block long"))
    targets = spark.createDataFrame(list(zip(number.tolist(), size.tolist(), target.tolist())),
                                    "source_no long, source_size long, target double")
    return slots, targets


def mix_documents(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Fill the slots: one row for each part of a document that a slot takes.

    Returns the columns of ``placed``, output_shard, and first and n_words: which
    of the document's words.
    """
    parts = (placed.where("size > 0").withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    # Spark takes the slots for as few as the rows they were spread out from, so the join is named.
    return (slots.join(parts.hint("merge"), ["source_no", "block"])
            .select("output_shard", *placed.columns, (first - F.col("start")).alias("first"),
                    (last - first).alias("n_words")))


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of each row of ``docs``.

    Returns doc_id, size (words of the text), source_size, target (words the mix
    should take of the source) and taken, repeats counted. Null and empty texts
    have size 0 and are not taken; a null source is a source of its own; repeated
    rows are separate documents; an empty table gives an empty result.
    """
    placed, sources = lay_out(docs)
    slots, targets = mix_slots(sources, block_words)
    taken = (mix_documents(placed, slots, block_words).groupBy("source_no", "start")
             .agg(F.sum("n_words").alias("taken")).withColumn("filled", F.lit(True)))
    return (placed.withColumn("filled", F.col("size") > 0).join(taken, ["source_no", "start", "filled"], "left")
            .join(small(targets), "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def taken_texts(text: str, parts: list[tuple[int, int]]) -> list[str]:
    """The stretches of ``text`` that the parts (first word, number of words) make up.

    Parts that follow each other are one stretch; parts taken twice make a second
    one. White space within a stretch stays as it is.
    """
    times, out, spans = Counter(parts), [], None
    while times:
        run: list[int] = []
        for first, n in [*sorted(times), (-1, 0)]:
            if run and first != run[1]:
                spans = spans or [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
                whole = run == [0, len(spans)]
                out.append(text if whole else text[spans[run[0]][0]:spans[run[1] - 1][1]])
                run = []
            run = [run[0], first + n] if run else [first, first + n]
        times = Counter({part: k - 1 for part, k in times.items() if k > 1})
    return out


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The texts of the mix: doc_id, text, lang, source and n_chars.

    A document that is taken whole appears whole, one taken in part appears with
    each stretch taken, and one taken several times appears as often.
    """
    placed, sources = lay_out(docs)
    taken = (mix_documents(placed, mix_slots(sources, block_words)[0], block_words)
             .groupBy(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_list(F.struct("first", "n_words")).alias("_parts")))

    @F.arrow_udf("array<string>")
    def stretches(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([taken_texts(t, [(p["first"], p["n_words"]) for p in own])
                         for t, own in zip(texts.to_pylist(), parts.to_pylist())], pa.list_(pa.string()))

    # Rows equal in id and text have their parts together, so one of them stands for all.
    rows = (docs.select("doc_id", "text", "lang", "source", F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                        F.xxhash64("text").alias("_hash")).dropDuplicates(["_id", "_hash"]))
    return (rows.join(taken, ["_id", "_hash"])
            .select("doc_id", F.explode(stretches("text", "_parts")).alias("text"), "lang", "source")
            .withColumn("n_chars", F.length("text").cast("long")))
