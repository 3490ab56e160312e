"""The corpus operators applied to the tables of a corpus folder.

Each function takes (spark, data_dir), reads whole tables and returns the whole
result of its operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyranges.llm import line_dedup
from keyranges.llm.decontamination import contained_items, short_items
from keyranges.llm.filter_audit import filter_audit
from keyranges.llm.importance import importance_draw
from keyranges.llm.language_model import text_scores
from keyranges.llm.licenses import license_notices
from keyranges.llm.mixing import mix_report
from keyranges.llm.quality import quality_report
from keyranges.llm.sharding import shard_documents
from keyranges.llm.simhash import near_duplicate_groups
from keyranges.llm.token_counts import section_token_counts
from keyranges.llm.toxicity import toxicity_scores, train_classifier


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document, with coverage and place."""
    return license_notices(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of documents: 3-word shingles, fingerprints at most 3 bits apart."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), width=3, max_distance=3)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for each document."""
    return quality_report(_table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id", fold: int = 0) -> Column:
    """One document in five, by a checksum of its id; a model that is tested on this fold never learns from it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == fold, F.lit(False))


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, by a classifier trained on the labels not held out."""
    docs = _table(spark, data_dir, "documents")
    model = train_classifier(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return (toxicity_scores(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where documents contain benchmark items, whole or edited; very short ones word for word."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return contained_items(docs, items).union(short_items(docs, items))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return section_token_counts(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, exactly or with a few edits."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes; equal texts stay together."""
    placed = shard_documents(_table(spark, data_dir, "documents"), n_shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    return mix_report(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document by a model of all documents but every fifth."""
    docs = _table(spark, data_dir, "documents")
    scored = text_scores(docs, ~held_out(fold=1))
    return scored.select("doc_id", held_out(fold=1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each document for a corpus like the benchmark, and a draw of five percent."""
    return importance_draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each language, in every order and at each step."""
    audit = filter_audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return audit.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                        "toxic_lost", "shapley")
