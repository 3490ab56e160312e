"""Physical plans: filters reach the scan, discovery reads only the key, and
the per-row work stays in the JVM."""

import contextlib
import io

from pyspark.sql import functions as F

from keyranges import jobs
from keyranges.operators import prefix_tree as pt
from keyranges.operators.assign import range_table
from keyranges.operators.documents import latest_versions
from keyranges.operators.interval_totals import count_by_range
from keyranges.operators.discover import balanced_ranges
from keyranges.sources.tables import read_table


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def no_python(text: str) -> bool:
    return not any(node in text for node in PYTHON_NODES)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_key_range_filter_is_pushed_down(spark, sf001):
    text = plan_text(jobs.key_range_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(_id), GreaterThanOrEqual(_id,5), LessThan(_id,a)]" in text


def test_numbered_filter_is_pushed_down(spark, sf001):
    text = plan_text(jobs.numbered_key_filter(spark, sf001))
    assert "In(storeId, [1,2,3,4,5])" in text


def test_order_filter_is_pushed_down(spark, sf001):
    assert "EqualTo(doc_type,order)" in plan_text(jobs.filtered_scan(spark, sf001))


def test_range_counting_reads_only_the_key(spark, sf001):
    docs = read_table(spark, sf001, "collection_docs")
    text = plan_text(count_by_range(docs, "_id", range_table(spark, jobs.COARSE_ID_RANGES)))
    assert "ReadSchema: struct<_id:string>" in text
    assert no_python(text) and "BroadcastNestedLoopJoin" not in text


def test_prefix_counting_pass_is_jvm_only(spark, sf001):
    docs = read_table(spark, sf001, "collection_docs")
    src = docs.select(F.lit("").alias("_gid"), F.substring("_id", 1, 64).alias("_k"),
                      F.lit(1).cast("long").alias("_w"))
    cands = spark.createDataFrame([("", p) for p in ["", "6", "69", "a"]], "_gid string, prefix string")
    text = plan_text(pt._deepest_candidate(src, cands, 4, 2, True))
    assert "ReadSchema: struct<_id:string>" in text
    assert no_python(text) and "Exchange" not in text


def test_weighted_plans_read_the_weighed_column_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def weighed(text):
        rows_read.add(1)
        return len(text)

    df = spark.range(500).selectExpr("lpad(id, 4, '0') k", "repeat('x', cast(id % 7 as int)) body")
    plan = balanced_ranges(df, "k", weight=weighed("body")).collect()
    assert sum(r.n_weight for r in plan) == sum(i % 7 for i in range(500))
    assert rows_read.value == 500
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_layout_partition_index_is_the_range(spark, sf001):
    got = jobs.partition_by_ranges(spark, sf001)
    bad = got.where(F.coalesce(F.col("range_id"), F.lit(4)) != F.col("part_index")).count()
    assert bad == 0
    assert got.rdd.getNumPartitions() == 5


def test_audits_and_layouts_avoid_nested_loop_joins(spark, sf001):
    for job in (jobs.audit_ranges, jobs.range_counts, jobs.partition_by_ranges, jobs.assign_ranges,
                jobs.stored_plan_audit, jobs.plan_overlap_rows):
        text = plan_text(job(spark, sf001))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, job.__name__


def test_join_on_newest_versions_moves_rows_once(spark):
    rows = spark.range(1000).selectExpr("cast(id % 300 as string) as _id", "id as _version", "'text' as body")
    held = spark.range(300).selectExpr("cast(id as string) as _id", "id as held")
    joined = latest_versions(rows).join(held.hint("merge"), "_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert {(r._id, r._version, r.held) for r in joined.collect()} == {
        (str(i), i + (900 if i < 100 else 600), i) for i in range(300)}
