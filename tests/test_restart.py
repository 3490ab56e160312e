"""Exports and streaming jobs resume after a stop without losing or repeating rows."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from keyranges import jobs
from keyranges.operators.assign import assign_ranges
from keyranges.plans.export import export_pieces, stored_or_new_plan
from keyranges.plans import snapshot
from keyranges.plans.snapshot import current_snapshot, upsert_latest
from keyranges.sources.tables import SCHEMAS, read_table
from keyranges.streaming import replay, running

from compare import spark_rows


def folder_rows(spark, path, piece):
    df = spark.read.parquet(path)
    return spark_rows(df.select(piece, "_id", "_version", "body"))


def test_export_resumes_after_stop(spark, sf0001):
    docs = read_table(spark, sf0001, "collection_docs")
    ranges = [(0, "", "4"), (1, "4", "8"), (2, "8", "b"), (3, "b", None)]
    tagged = assign_ranges(docs, "_id", ranges)
    whole, stopped = tempfile.mkdtemp(), tempfile.mkdtemp()
    full = export_pieces(tagged, "range_id", [0, 1, 2, 3], whole)
    # A run that finished pieces 0 and 1, then died after writing piece 2
    # twice over (its folder is complete but never marked done).
    export_pieces(tagged.where("range_id IN (0, 1)"), "range_id", [0, 1], stopped)
    twice = tagged.where("range_id = 2").unionByName(tagged.where("range_id = 2"))
    twice.write.mode("append").partitionBy("range_id").parquet(f"{stopped}/data")
    resumed = export_pieces(tagged, "range_id", [0, 1, 2, 3], stopped)
    assert spark_rows(resumed) == spark_rows(full)
    assert folder_rows(spark, f"{stopped}/data", "range_id") == folder_rows(spark, f"{whole}/data", "range_id")
    again = export_pieces(tagged, "range_id", [0, 1, 2, 3], stopped)
    assert spark_rows(again) == spark_rows(full)
    assert sum(r["rows_written"] for r in full.collect()) == docs.count()


def test_export_plan_left_unfinished_is_made_anew(spark):
    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/plan/_temporary/0")
    made = []

    def make_plan():
        made.append(1)
        return spark.createDataFrame([(0, "", None, 5)], "range_id int, lo string, hi string, n_rows long")

    first = spark_rows(stored_or_new_plan(make_plan, folder))
    assert spark_rows(stored_or_new_plan(make_plan, folder)) == first
    assert len(made) == 1


def test_replay_stopped_between_or_within_slices(spark, sf0001):
    docs = read_table(spark, sf0001, "collection_docs")
    folder = tempfile.mkdtemp()
    files = replay.replay_as_files(docs, "ingested_at", folder, 3, rows_per_file=100)
    # As a stop leaves them: one slice's files without the mark of its end.
    os.remove(f"{files}/slice-00001/_SUCCESS")
    os.remove(glob.glob(f"{files}/slice-00001/part-*")[0])
    replay.replay_as_files(docs, "ingested_at", folder, 3, rows_per_file=100)
    assert spark_rows(spark.read.parquet(f"{files}/*")) == spark_rows(docs)
    last = None
    for path in sorted(glob.glob(f"{files}/slice-*")):
        assert len(glob.glob(f"{path}/part-*")) == len(glob.glob(f"{files}/slice-00000/part-*")) > 1
        least, most = spark.read.parquet(path).agg(F.min("ingested_at"), F.max("ingested_at")).first()
        assert last is None or last < least
        last = most


def test_snapshot_passes_over_an_unfinished_merge(spark):
    folder = tempfile.mkdtemp()
    schema = "_id string, _version long"
    upsert_latest(spark.createDataFrame([(str(i), 1) for i in range(200)], schema), folder)
    update = spark.createDataFrame([("7", 2), ("new", 1)], schema)
    want = spark_rows(upsert_latest(update, folder))
    assert len(want) == 201 and ("7", 2) in [tuple(r) for r in want]
    # Only the buckets of the two changed keys were written again.
    assert len(glob.glob(f"{folder}/snapshot_version=2/key_bucket=*")) <= 2
    os.remove(f"{folder}/snapshot_version=2/_SUCCESS")
    assert current_snapshot(spark, folder).where("_version = 2").isEmpty()
    assert spark_rows(upsert_latest(update, folder)) == want
    assert spark_rows(upsert_latest(update, folder)) == want
    assert not os.path.exists(f"{folder}/snapshot_version=4")


def test_numbered_export_rerun_changes_nothing(spark, sf0001):
    first = spark_rows(jobs.numbered_export(spark, sf0001))
    assert spark_rows(jobs.numbered_export(spark, sf0001)) == first


def _split_replay(spark, df, folder):
    """Replay the first half of the arrivals now and return the rest."""
    cut = df.approxQuantile("ingested_at_s", [0.5], 0.0)[0]
    early = df.where(F.col("ingested_at_s") <= cut).drop("ingested_at_s")
    late = df.where(F.col("ingested_at_s") > cut).drop("ingested_at_s")
    files = replay.replay_as_files(early, "ingested_at", f"{folder}/early", 3)
    return files, late


def _with_seconds(df):
    return df.withColumn("ingested_at_s", F.unix_micros(F.col("ingested_at").cast("timestamp")).cast("double"))


def _drop_last_commit(checkpoint):
    """Forget the last micro-batch's commit, as a crash right before it would,
    so the restart replays that batch."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_stream_counts_resume(spark, sf0001):
    docs = read_table(spark, sf0001, "collection_docs")
    folder = tempfile.mkdtemp()
    files, late = _split_replay(spark, _with_seconds(docs), folder)
    schema = SCHEMAS["collection_docs"]
    out = f"{folder}/job"
    ranges = jobs.COARSE_ID_RANGES
    running.stream_range_counts(replay.read_replay(spark, files, schema), "_id", ranges, out)
    late.coalesce(1).sortWithinPartitions("ingested_at").write.parquet(f"{files}/late")
    _drop_last_commit(f"{out}/checkpoint")
    got = running.stream_range_counts(replay.read_replay(spark, files, schema), "_id", ranges, out)
    want = jobs.range_counts(spark, sf0001)
    assert spark_rows(got) == spark_rows(want)


def test_stream_late_rows_resume(spark, sf0001):
    docs = read_table(spark, sf0001, "collection_docs")
    folder = tempfile.mkdtemp()
    files, late = _split_replay(spark, _with_seconds(docs), folder)
    schema = SCHEMAS["collection_docs"]
    out = f"{folder}/job"
    running.stream_late_rows(replay.read_replay(spark, files, schema), out)
    running.stream_window_counts(replay.read_replay(spark, files, schema), f"{out}-w")
    late.coalesce(1).sortWithinPartitions("ingested_at").write.parquet(f"{files}/late")
    _drop_last_commit(f"{out}/checkpoint")
    _drop_last_commit(f"{out}-w/checkpoint")
    got = running.stream_late_rows(replay.read_replay(spark, files, schema), out)
    got_w = running.stream_window_counts(replay.read_replay(spark, files, schema), f"{out}-w")
    want = jobs.stream_late_rows(spark, sf0001)
    want_w = jobs.stream_window_counts(spark, sf0001)
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(got_w) == spark_rows(want_w)


def test_stream_crossings_and_snapshot_resume(spark, sf0001):
    docs = read_table(spark, sf0001, "collection_docs")
    folder = tempfile.mkdtemp()
    files, late = _split_replay(spark, _with_seconds(docs), folder)
    schema = SCHEMAS["collection_docs"]
    ranges = jobs.TENANT_RANGES
    running.stream_budget_crossings(replay.read_replay(spark, files, schema), "pk", ranges, 20,
                                    "ingested_at", f"{folder}/c")
    running.stream_latest_snapshot(replay.read_replay(spark, files, schema), f"{folder}/s")
    late.coalesce(1).sortWithinPartitions("ingested_at").write.parquet(f"{files}/late")
    _drop_last_commit(f"{folder}/s/checkpoint")
    got = running.stream_budget_crossings(replay.read_replay(spark, files, schema), "pk", ranges, 20,
                                          "ingested_at", f"{folder}/c")
    snap = running.stream_latest_snapshot(replay.read_replay(spark, files, schema), f"{folder}/s")
    alerts = spark.read.parquet(f"{folder}/c/progress").where("alert")
    assert alerts.count() == alerts.select("range_id").distinct().count()
    rows = docs.select("pk", "ingested_at").collect()
    for r in got.collect():
        times = sorted(x["ingested_at"] for x in rows
                       if x["pk"] is not None and x["pk"] >= r["lo"] and (r["hi"] is None or x["pk"] < r["hi"]))
        assert r["n_rows"] == len(times)
        crossed = next((t for t in times if sum(1 for u in times if u <= t) > 20), None)
        assert r["crossed_at"] == crossed
    assert spark_rows(snap) == spark_rows(jobs.latest_document_snapshot(spark, sf0001))


def test_snapshot_is_divided_by_its_size(spark):
    folder = tempfile.mkdtemp()
    rows = lambda low, high: spark.range(low, high).selectExpr("cast(id as string) as _id", "1L as _version")
    upsert_latest(rows(0, 5000), folder, rows_per_bucket=50)
    begun = glob.glob(f"{folder}/snapshot_version=1/key_bucket=*")
    upsert_latest(rows(5000, 5003), folder, rows_per_bucket=50)
    assert len(begun) == 128 and len(glob.glob(f"{folder}/snapshot_version=2/key_bucket=*")) <= 3
    # The table outgrows its buckets and is divided anew at the next merge.
    upsert_latest(rows(5003, 30000), folder, rows_per_bucket=50)
    merged = upsert_latest(rows(29999, 30001), folder, rows_per_bucket=50)
    assert len(glob.glob(f"{folder}/snapshot_version=4/key_bucket=*")) > 500
    assert merged.count() == merged.select("_id").distinct().count() == 30001


def test_merge_writes_only_newer_rows(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "MOST_PARTS", 3)
    monkeypatch.setattr(snapshot, "MANY_ROWS", 50)
    folder, newest = tempfile.mkdtemp(), {}
    schema = "_id string, _version long, body string"
    steps = [[(i, 5) for i in range(3000)],
             [(i, 6) for i in range(0, 600, 2)] + [(i, 4) for i in range(1, 600, 2)] + [(i, 1) for i in range(3000, 3300)],
             [(7, v) for v in range(200)] + [(i, 7) for i in range(500)],
             [(i, 8) for i in range(400)] + [(i, 5) for i in range(3000)]]
    for step, rows in enumerate(steps, 1):
        changed = {i for i, v in rows if v > newest.get(i, -1)}
        for i, v in rows:
            newest[i] = max(v, newest.get(i, -1))
        # The text tells a stored row from an incoming one of the same version.
        batch = spark.createDataFrame([(str(i), v, f"{step}" if i in changed else "unwanted") for i, v in rows], schema)
        merged = upsert_latest(batch, folder)
        assert {(r._id, r._version) for r in merged.collect()} == {(str(i), v) for i, v in newest.items()}
        assert merged.count() == len(newest) and merged.where("body = 'unwanted'").isEmpty()
        # Buckets of three parts are written whole by the fourth merge.
        written = spark.read.parquet(f"{folder}/snapshot_version={step}").count()
        assert written == (len(newest) if step == 4 else len(changed))


def test_export_writes_few_files_a_piece(spark):
    folder = tempfile.mkdtemp()
    rows = spark.range(0, 20000, 1, 16).selectExpr("id", "cast(id % 5 as int) as piece")
    written = export_pieces(rows, "piece", [0, 1, 2, 3, 4], folder)
    assert {tuple(r) for r in written.collect()} == {(p, 4000) for p in range(5)}
    assert all(len(glob.glob(f"{folder}/data/piece={p}/part-*")) == 1 for p in range(5))


def test_tenant_totals_resume(spark, sf0001):
    """A batch stopped after its merge, before its commit, changes the totals only once."""
    docs = read_table(spark, sf0001, "collection_docs")
    folder = tempfile.mkdtemp()
    files, late = _split_replay(spark, _with_seconds(docs), folder)
    schema = SCHEMAS["collection_docs"]
    totals = lambda: running.stream_group_totals(replay.read_replay(spark, files, schema), "pk", "amount", f"{folder}/t")
    first = spark_rows(totals())
    _drop_last_commit(f"{folder}/t/checkpoint")
    assert spark_rows(totals()) == first
    late.coalesce(1).write.parquet(f"{files}/late")
    _drop_last_commit(f"{folder}/t/checkpoint")
    assert spark_rows(totals()) == spark_rows(jobs.stream_tenant_totals(spark, sf0001))
