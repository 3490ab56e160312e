"""A snapshot table holding the newest version of each document.

The snapshot is divided into buckets by a hash of the key. A merge writes, as a new
version of the table, only the rows that are newer than the stored ones. It adds them
to their buckets as one more part, so stored rows are neither moved nor written again.
Readers take the newest row of each key among a bucket's parts. A bucket that has
``MOST_PARTS`` parts is written whole at its next change, and a table that has outgrown
its buckets is written anew with more of them.

With n buckets, a power of two, they are numbered n to 2n - 1. A bucket's number thus
tells how many there are, and after a change those of the older division are passed over.
A whole bucket is in the folder with its number, and a part added to it in the folder
with that number negated.
A merge that is stopped half-way leaves an unfinished version, which readers
pass over, and rerunning a merge with the same input changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyranges.operators.documents import latest_versions
from keyranges.session import checkpoint
from keyranges.sources.sinks import folder_names, versions, write_new_version

VERSION_COLUMN = "snapshot_version"
BUCKET_COLUMN = "key_bucket"
#: Buckets of a small snapshot.
LEAST_BUCKETS = 32
#: Rows a bucket is made for; with more than four times as many the table is divided anew.
ROWS_PER_BUCKET = 250_000
#: Parts of a bucket, the whole one included, before it is written whole again.
MOST_PARTS = 8
#: Incoming rows of one key from which they are reduced to the newest before they are sorted into buckets.
MANY_ROWS = 10_000


def _division(bucket: int) -> int:
    """How many buckets there are where one has this number."""
    return 1 << (bucket.bit_length() - 1)


def _bucket_parts(spark, path: str) -> dict[int, list[str]]:
    """The finished folders that make up each bucket."""
    parts = {}
    for version in versions(spark, path, VERSION_COLUMN):
        folder = f"{path}/{VERSION_COLUMN}={version}"
        for name in folder_names(spark, folder):
            if name.startswith(f"{BUCKET_COLUMN}="):
                number = int(name.split("=")[1])
                before = parts.get(-number, []) if number < 0 else []
                parts[abs(number)] = [*before, f"{folder}/{name}"]
    n_buckets = _division(max(parts, default=1))
    return {bucket: folders for bucket, folders in parts.items() if bucket >= n_buckets}


def _buckets_for(n_rows: int, rows_per_bucket: int) -> int:
    return max(LEAST_BUCKETS, 1 << (n_rows // rows_per_bucket).bit_length())


def _bucket(key: str, n_buckets: int) -> Column:
    return (n_buckets + F.pmod(F.xxhash64(key), F.lit(n_buckets))).cast("int")


def _read(spark, parts) -> DataFrame:
    return spark.read.parquet(*[folder for folders in parts for folder in folders])


def current_snapshot(spark, path: str, key: str = "_id", version: str = "_version") -> DataFrame | None:
    """The snapshot at ``path``, or None when no merge has written rows yet."""
    parts = _bucket_parts(spark, path).values()
    whole, divided = [p for p in parts if len(p) == 1], [p for p in parts if len(p) > 1]
    found = [_read(spark, whole)] if whole else []
    if divided:
        found.append(latest_versions(_read(spark, divided), key, version))
    return reduce(DataFrame.unionByName, found) if found else None


def _newer_keys(incoming: DataFrame, stored: DataFrame, key: str, version: str) -> DataFrame:
    """Keys with an incoming version newer than the stored one, or with none stored."""
    held = stored.groupBy(key).agg(F.max(version).alias("_held"))
    return (incoming.groupBy(key).agg(F.max(version).alias("_new")).join(held, key, "left")
            .where(F.col("_held").isNull() | (F.col("_new") > F.col("_held"))).select(key))


def _thinned(incoming: DataFrame, key: str, version: str) -> DataFrame:
    """``incoming`` with only the newest row of keys that have very many, so that no task gets them all."""
    many = checkpoint(incoming.groupBy(key).count().where(F.col("count") > MANY_ROWS).select(key))
    if many.isEmpty():
        return incoming
    return (incoming.join(F.broadcast(many), key, "left_anti")
            .unionByName(latest_versions(incoming.join(F.broadcast(many), key, "left_semi"), key, version)))


def upsert_latest(incoming: DataFrame, path: str, key: str = "_id", version: str = "_version",
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Merge ``incoming`` into the snapshot: a newer version replaces the
    stored row; older or equal versions change nothing. Returns the snapshot."""
    spark, columns = incoming.sparkSession, incoming.columns
    parts = _bucket_parts(spark, path)
    newer, rewritten = None, []
    if parts:
        stored = _read(spark, parts.values())
        n_buckets, n_rows = _division(max(parts)), stored.count()
        if n_rows > 4 * n_buckets * rows_per_bucket:
            n_buckets, rewritten = _buckets_for(n_rows, rows_per_bucket), list(parts)
        else:
            newer = checkpoint(_newer_keys(incoming, stored, key, version))
            touched = [r[0] for r in newer.select(_bucket(key, n_buckets)).distinct().collect()]
            if not touched:
                return current_snapshot(spark, path, key, version)
            rewritten = [bucket for bucket in touched if not 0 < len(parts.get(bucket, ())) < MOST_PARTS]
    else:
        n_buckets = _buckets_for(incoming.count(), rows_per_bucket)

    def rows(df: DataFrame, is_stored: bool) -> DataFrame:
        # Of equal versions the stored row stays.
        order = F.when(F.col(version).isNotNull(), F.struct(F.col(version), F.lit(is_stored)))
        return df.select(key, order.alias("_order"), F.struct(*columns).alias("_row"), F.lit(is_stored).alias("_keep"))

    merged = rows(_thinned(incoming, key, version), False)
    old = [parts[bucket] for bucket in rewritten if bucket in parts]
    if old:
        merged = merged.unionByName(rows(_read(spark, old), True))
    bucket = _bucket(key, n_buckets)
    if newer is not None:
        merged = merged.unionByName(newer.withColumn("_keep", F.lit(True)), allowMissingColumns=True)
        bucket = F.when(bucket.isin(rewritten), bucket).otherwise(-bucket)
    # Ranges of (bucket, key) give few files a bucket and several tasks to a large one. All rows
    # of a key are then in one task, so finding the newest moves no row a second time.
    merged = (merged.withColumn(BUCKET_COLUMN, bucket).repartitionByRange(BUCKET_COLUMN, key)
              .groupBy(BUCKET_COLUMN, key).agg(F.max_by("_row", "_order").alias("_row"), F.max("_keep").alias("_keep")))
    if newer is not None:
        merged = merged.where("_keep")
    write_new_version(merged.select(*[F.col("_row")[c].alias(c) for c in columns], BUCKET_COLUMN),
                      path, VERSION_COLUMN, (BUCKET_COLUMN,))
    snapshot = current_snapshot(spark, path, key, version)
    return incoming.limit(0) if snapshot is None else snapshot


def catch_up(docs: DataFrame, copied_at: str, path: str, arrival: str = "ingested_at",
             key: str = "_id", version: str = "_version") -> DataFrame:
    """Bring a bulk copy made at ``copied_at`` up to date with later arrivals.

    The copy is a snapshot at ``path`` of what had arrived by then. Returns the
    newest later row of every document that the copy lacked (``change`` is
    'insert') or held in an older version ('update', with that version as
    ``copied_version``), after merging these rows into the copy.
    """
    at = F.lit(copied_at).cast("timestamp_ntz")
    copied = upsert_latest(docs.where(F.col(arrival) <= at), path, key, version)
    late = latest_versions(docs.where(F.col(arrival) > at), key, version)
    changes = checkpoint(
        late.join(copied.select(key, F.col(version).alias("copied_version")), key, "left")
        .where(F.col("copied_version").isNull() | (F.col(version) > F.col("copied_version")))
        .select(*docs.columns, F.when(F.col("copied_version").isNull(), "insert").otherwise("update").alias("change"),
                "copied_version"))
    upsert_latest(changes.select(*docs.columns), path, key, version)
    return changes
