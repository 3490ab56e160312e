"""Streaming jobs over arriving documents.

Each job reads a stream, keeps its results in tables under an output folder
and a checkpoint under the same folder, and stops once all available input
is processed (``availableNow``). Restarting with the same folder resumes
from the checkpoint:

* running counts use Spark's own state store (complete mode), and the sink
  rewrites the whole count table each batch, so a replayed batch changes
  nothing;
* jobs with their own state write it, and their outputs, as versions keyed by
  the micro-batch id with dynamic partition overwrite, so a batch that is
  replayed after a failure overwrites exactly what it wrote before.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyranges.functions.keys import col_of, hour_start
from keyranges.operators.assign import range_index_expr
from keyranges.operators.documents import latest_versions
from keyranges.operators.filters import numbered_key_filter
from keyranges.plans.balanced_copy import add_rows, copy_ranges
from keyranges.plans.snapshot import current_snapshot, upsert_latest
from keyranges.session import checkpoint
from keyranges.sources.sinks import is_finished, read_if_exists, write_table


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id))).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("batch_id").parquet(path))


def _version_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The newest version written by a batch before ``batch_id``."""
    table = read_if_exists(spark, path)
    empty = spark.createDataFrame([], schema)
    if table is None:
        return empty
    older = table.where(F.col("batch_id") < batch_id)
    last = older.agg(F.max("batch_id")).first()[0]
    if last is None:
        return empty
    return older.where(F.col("batch_id") == last).drop("batch_id")


def _latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _version_before(spark, path, 1 << 62, schema)


# Running counts ----------------------------------------------------------------

def running_counts(stream: DataFrame, group: Column, out_dir: str) -> DataFrame:
    """Keep ``group_id -> n_rows`` up to date as rows arrive; return the table."""
    spark = stream.sparkSession
    table = f"{out_dir}/counts"
    agg = stream.select(group.alias("group_id")).where(F.col("group_id").isNotNull()) \
        .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_rows"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(sink), f"{out_dir}/checkpoint")
    got = read_if_exists(spark, table)
    return got if got is not None else spark.createDataFrame([], "group_id int, n_rows long")


def stream_range_counts(stream: DataFrame, key: str | Column, ranges: list, out_dir: str) -> DataFrame:
    """Running rows per range of a fixed non-overlapping plan, zeros kept."""
    spark = stream.sparkSession
    counts = running_counts(stream, range_index_expr(col_of(key), ranges), out_dir)
    plan = spark.createDataFrame(ranges, "range_id int, lo string, hi string")
    return (plan.join(counts.withColumnRenamed("group_id", "range_id"), "range_id", "left")
            .select("range_id", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def stream_numbered_counts(stream: DataFrame, key: str | Column, lowest: int, highest: int,
                           out_dir: str) -> DataFrame:
    """Running rows per number of the domain by exact decimal text, zeros kept."""
    spark = stream.sparkSession
    tagged = numbered_key_filter(stream.select(col_of(key).alias("_key")), "_key", lowest, highest)
    counts = running_counts(tagged, F.col("bucket"), out_dir)
    domain = spark.range(lowest, highest + 1).select(
        (F.col("id") - lowest).cast("int").alias("bucket"), F.col("id").cast("int").alias("key_value"))
    return (domain.join(counts.withColumnRenamed("group_id", "bucket"), "bucket", "left")
            .select("bucket", "key_value", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


# Budget crossings ----------------------------------------------------------------

CROSSING_SCHEMA = "range_id int, n_rows long, crossed_at timestamp_ntz, alert boolean"


def _minute_of_day(time: str) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def _first_over(per_time: DataFrame, seen: DataFrame, target_rows: int) -> DataFrame:
    """The arrival time at which each range of ``seen`` grows past its budget.

    ``per_time`` has ``range_id, _t, _n`` and ``seen`` has ``range_id, _seen``,
    the rows from before. The day is found first, then the minute in that day,
    then the time in that minute, so no running sum goes over more than that.
    """
    earlier = Window.partitionBy("range_id").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    for unit in (F.col("_t").cast("date"), _minute_of_day("_t"), F.col("_t")):
        seen = (per_time.join(seen, "range_id").groupBy("range_id", "_seen", unit.alias("_unit"))
                .agg(F.sum("_n").alias("_n"))
                .withColumn("_seen", F.col("_seen") + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                .where((F.col("_seen") <= target_rows) & (F.col("_seen") + F.col("_n") > target_rows)))
        found = seen.select("range_id", F.col("_unit").alias("_found"))
        seen = seen.select("range_id", "_seen")
        per_time = per_time.join(found, "range_id").where(unit.eqNullSafe(F.col("_found"))).drop("_found")
    return found.withColumnRenamed("_found", "_crossed")


def stream_budget_crossings(stream: DataFrame, key: str | Column, ranges: list, target_rows: int,
                            arrival: str, out_dir: str) -> DataFrame:
    """Watch a fixed plan and record when each range first exceeds its budget.

    Spark counts a batch's rows per range and arrival time; what is kept from
    batch to batch is one row per range, with its rows so far and the first
    arrival time at which they exceeded ``target_rows``. The batch in which that
    happens marks the range's row as an alert. Returns ``range_id, lo, hi,
    n_rows, crossed_at``.
    """
    spark = stream.sparkSession
    tagged = stream.select(range_index_expr(col_of(key), ranges).alias("range_id"),
                           F.col(arrival).alias("_t")).where(F.col("range_id").isNotNull())
    table = f"{out_dir}/progress"

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = _version_before(spark, table, batch_id, CROSSING_SCHEMA).drop("alert")
        per_time = checkpoint(batch.groupBy("range_id", "_t").agg(F.count(F.lit(1)).alias("_n")))
        added = per_time.groupBy("range_id").agg(F.sum("_n").alias("_added"))
        totals = checkpoint(before.join(added, "range_id", "full").select(
            "range_id", F.coalesce("n_rows", F.lit(0)).alias("_seen"), "crossed_at",
            (F.coalesce("n_rows", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("n_rows")))
        crossing = totals.where(F.col("crossed_at").isNull() & (F.col("n_rows") > target_rows))
        crossed = _first_over(per_time, crossing.select("range_id", "_seen"), target_rows)
        _write_version(totals.join(crossed, "range_id", "left").select(
            "range_id", "n_rows", F.coalesce("crossed_at", "_crossed").alias("crossed_at"),
            F.col("_crossed").isNotNull().alias("alert")), table, batch_id)

    _run(tagged.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    plan = spark.createDataFrame(ranges, "range_id int, lo string, hi string")
    return (plan.join(_latest(spark, table, CROSSING_SCHEMA), "range_id", "left")
            .select("range_id", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    "crossed_at"))


# Snapshot ----------------------------------------------------------------

def stream_latest_snapshot(stream: DataFrame, out_dir: str, key: str = "_id",
                           version: str = "_version") -> DataFrame:
    """Upsert arriving versions into a snapshot of the newest version per key.

    The merge is idempotent (older or equal versions change nothing), so a
    batch replayed after a restart leaves the snapshot as it was.
    """
    spark = stream.sparkSession
    path = f"{out_dir}/snapshot"

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, path, key, version)

    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    snap = current_snapshot(spark, path, key, version)
    return snap if snap is not None else spark.createDataFrame([], stream.schema)


def stream_balanced_copy(stream: DataFrame, out_dir: str, key: str = "_id", parts: int = 20) -> DataFrame:
    """Copy arriving rows into one folder per key range, and divide ranges anew as they outgrow the budget.

    The budget is the arrived rows ``div parts``. Returns the ranges with the rows in
    their folders: ``range_id, lo, hi, n_rows``. A micro-batch is one step of the
    copy (:mod:`keyranges.plans.balanced_copy`), so a replayed one replaces itself.
    """
    path = f"{out_dir}/copy"

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, path, batch_id, key, parts)

    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return copy_ranges(stream.sparkSession, path)


# Totals of current documents ----------------------------------------------------

def stream_group_totals(stream: DataFrame, group: str, amount: str, out_dir: str, key: str = "_id",
                        version: str = "_version") -> DataFrame:
    """Number of documents and total amount per group, over the newest version of each.

    A newer version takes the older one's amount out of its group and puts its own
    in. A batch first writes these changes, then merges them into a snapshot
    of the current versions and into the totals. The changes of a batch that is
    replayed are read back, not found anew from the snapshot that already holds them.
    Returns ``group, n_documents, total_amount``; groups without documents have no row.
    """
    spark = stream.sparkSession
    snapshot, table = f"{out_dir}/current", f"{out_dir}/totals"
    kind = stream.schema[group].dataType.simpleString()
    schema = f"{group} {kind}, n_documents long, total_amount decimal(22,2)"

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/changes/batch-{batch_id}"
        if not is_finished(spark, path):
            newest = latest_versions(batch, key, version)
            held = current_snapshot(spark, snapshot, key, version)
            held = batch.limit(0) if held is None else held
            old = held.select(key, *[F.col(c).alias(f"_old_{c}") for c in (version, group, amount)])
            write_table(newest.join(old, key, "left").where(
                F.col(f"_old_{version}").isNull() | (F.col(version) > F.col(f"_old_{version}"))), path)
        changes = spark.read.parquet(path)
        upsert_latest(changes.select(*batch.columns), snapshot, key, version)
        value = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(12,2)")
        added = changes.select(group, F.lit(1).alias("_n"), value(amount).alias("_value"))
        removed = changes.where(f"_old_{version} is not null").select(
            F.col(f"_old_{group}").alias(group), F.lit(-1).alias("_n"), (-value(f"_old_{amount}")).alias("_value"))
        before = _version_before(spark, table, batch_id, schema)
        totals = (before.toDF(group, "_n", "_value").unionByName(added).unionByName(removed).groupBy(group)
                  .agg(F.sum("_n").alias("n_documents"), F.sum("_value").cast("decimal(22,2)").alias("total_amount")))
        _write_version(totals.where("n_documents > 0"), table, batch_id)

    _run(stream.select(key, version, group, amount).writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return _latest(spark, table, schema)


# Late rows ----------------------------------------------------------------

LATE_STATE = "before_last timestamp_ntz, last_t timestamp_ntz, at_last timestamp_ntz"


def _ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime (no time zone involved)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _late_flags(batch: DataFrame, state: DataFrame, arrival: str, event: str,
                lateness: timedelta):
    """Flag rows arriving more than ``lateness`` behind the newest event time
    among rows that arrived strictly earlier; return (flagged rows, new state).

    The state carries the newest event time of rows before the last arrival
    time seen (``before_last``) and at it (``at_last``), so arrival-time ties
    split across batches are handled. Within a batch the running maximum is
    taken over the distinct arrival times of each minute in parallel; tables of
    one row per minute and per day carry in the maximum of earlier ones.
    """
    per_t = (batch.groupBy(F.col(arrival).alias("_t")).agg(F.max(event).alias("_mx"))
             .withColumn("_day", F.col("_t").cast("date")).withColumn("_minute", _minute_of_day("_t")))
    s = state.first()
    before_last, last_t, at_last = (s["before_last"], s["last_t"], s["at_last"]) if s else (None,) * 3
    def before(*within: str, order: str):
        return Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    minutes = per_t.groupBy("_day", "_minute").agg(F.max("_mx").alias("_minute_mx"))
    days = (minutes.groupBy("_day").agg(F.max("_minute_mx").alias("_day_mx"))
            .select("_day", F.max("_day_mx").over(before(order="_day")).alias("_before_day")))
    minutes = minutes.join(days, "_day").select("_day", "_minute", F.greatest(
        "_before_day", F.max("_minute_mx").over(before("_day", order="_minute"))).alias("_before_minute"))
    prior = F.greatest(_ntz(before_last), _ntz(at_last))
    tie = F.col("_t") == _ntz(last_t) if last_t is not None else F.lit(False)
    per_t = checkpoint(per_t.withColumn("_within", F.max("_mx").over(before("_day", "_minute", order="_t")))
                       .join(minutes, ["_day", "_minute"])
                       .withColumn("_earlier", F.greatest("_within", "_before_minute"))
                       .withColumn("_prev", F.when(tie, _ntz(before_last))
                                   .otherwise(F.greatest(prior, F.col("_earlier"))))
                       .drop("_day", "_minute", "_within", "_before_minute"))
    slack = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    flagged = (batch.join(per_t.select(F.col("_t").alias(arrival), "_prev"), arrival)
               .withColumn("_late", F.col("_prev").isNotNull() & (F.col(event) < F.col("_prev") - slack)))
    tail = per_t.orderBy(F.col("_t").desc()).first()
    if tail is None:
        return flagged, state
    if last_t is not None and tail["_t"] == last_t:
        vals = [v for v in (at_last, tail["_mx"]) if v is not None]
        row = (before_last, last_t, max(vals) if vals else None)
    else:
        row = (tail["_prev"], tail["_t"], tail["_mx"])
    return flagged, batch.sparkSession.createDataFrame([row], LATE_STATE)


def stream_late_rows(stream: DataFrame, out_dir: str, arrival: str = "ingested_at",
                     event: str = "_ts", lateness: timedelta = timedelta(hours=1),
                     keep=("_id", "_version", "_ts", "ingested_at")) -> DataFrame:
    """Quarantine rows arriving more than ``lateness`` behind the newest event
    time already seen; return the quarantine table."""
    spark = stream.sparkSession
    state_path, quarantine = f"{out_dir}/state", f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        state = _version_before(spark, state_path, batch_id, LATE_STATE)
        flagged, new_state = _late_flags(batch, state, arrival, event, lateness)
        _write_version(flagged.where("_late").select(*keep), quarantine, batch_id)
        _write_version(new_state, state_path, batch_id)

    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    got = read_if_exists(spark, quarantine)
    if got is None:
        return spark.createDataFrame([], stream.select(*keep).schema)
    return got.drop("batch_id")


def stream_window_counts(stream: DataFrame, out_dir: str, arrival: str = "ingested_at",
                         event: str = "_ts", group: str = "doc_type",
                         lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Rows per hour of event time and ``group``, late rows left out.

    The counts are a table versioned by micro-batch: each batch adds its
    counts to the previous version.
    """
    spark = stream.sparkSession
    state_path, counts_path = f"{out_dir}/state", f"{out_dir}/counts"
    schema = f"window_start timestamp_ntz, {group} string, n_rows long"

    def sink(batch: DataFrame, batch_id: int) -> None:
        state = _version_before(spark, state_path, batch_id, LATE_STATE)
        flagged, new_state = _late_flags(batch, state, arrival, event, lateness)
        fresh = (flagged.where(~F.col("_late"))
                 .groupBy(hour_start(event).alias("window_start"),
                          F.col(group))
                 .agg(F.count(F.lit(1)).alias("n_rows")))
        before = _version_before(spark, counts_path, batch_id, schema)
        merged = (before.unionByName(fresh).groupBy("window_start", group)
                  .agg(F.sum("n_rows").cast("long").alias("n_rows")))
        _write_version(merged, counts_path, batch_id)
        _write_version(new_state, state_path, batch_id)

    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return _latest(spark, counts_path, schema)
