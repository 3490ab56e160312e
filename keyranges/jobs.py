"""Ready-to-run jobs over a folder of exported tables.

Each job takes a session and the folder holding the exports
(``collection_docs``, ``store_docs``, ``range_plans``, ``read_options`` as
Parquet) and returns a DataFrame. Ranges and settings the jobs use are stated
at the top of each job; the operators they call are in
:mod:`keyranges.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyranges.operators import audit, counts, discover, documents, filters, layout, profile
from keyranges.operators.assign import assign_ranges as _assign, range_table
from keyranges.operators import approx, history, optimal
from keyranges.plans import compound, configs, export, snapshot, stored, string_plan
from keyranges.plans.intervals import PlanIntervals, interval_counts
from keyranges.session import checkpoint, job_dir, work_dir
from keyranges.sources.sinks import write_new_version, write_table
from keyranges.sources import tables as scan
from keyranges.sources.tables import read_table
from keyranges.streaming import replay, running

#: Ranges used by the range-tagging jobs: non-overlapping, with gaps.
SPARSE_ID_RANGES = [(0, "0", "4"), (1, "4", "8"), (2, "a", "c"), (3, "c", "f")]
#: A contiguous four-range plan over _id: digits 0-1, 2-4, 5 up to 'a', and the rest.
COARSE_ID_RANGES = [(0, "", "2"), (1, "2", "5"), (2, "5", "a"), (3, "a", None)]
#: A tenant plan that isolates the largest tenant.
TENANT_RANGES = [(0, "", "tenant-0007"), (1, "tenant-0007", "tenant-0008"), (2, "tenant-0008", None)]
#: A contiguous tenant plan used to lay collection_docs out by pk.
TENANT_LAYOUT_RANGES = [(0, "", "tenant-0005"), (1, "tenant-0005", "tenant-0008"),
                        (2, "tenant-0008", "tenant-1"), (3, "tenant-1", None)]
#: Gapped _id ranges to stitch.
GAPPED_ID_RANGES = [("1", "2"), ("3", "4"), ("7", "8")]
#: Overlapping _id ranges with planned counts, to audit.
PLANNED_ID_RANGES = [(0, "0", "8", 10000), (1, "4", "c", 5000), (2, "x", None, 0)]
#: Lower bounds of sixteen contiguous single-character _id ranges.
HEX_LOWER_BOUNDS = ["", "1", "2", "3", "4", "5", "6", "7", "8", "9", "a", "b", "c", "d", "e", "f"]
#: Match filter of the filtered jobs: exact document type.
ORDER_FILTER = "doc_type = 'order'"
#: When the bulk copy that later arrivals are merged into was made.
BULK_COPY_TIME = "2026-04-01 00:00:00"
#: The demo's number domain.
STORES_LOW, STORES_HIGH = 1, 5


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collection_docs")


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_docs")


def range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tighten fixed _id ranges to the least and greatest key inside each."""
    return counts.range_bounds(_docs(spark, data_dir), "_id", range_table(spark, SPARSE_ID_RANGES))


def common_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest prefix shared by every store_docs _id."""
    return counts.common_prefix_of(_stores(spark, data_dir), "_id")


def range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of collection_docs in each range of a coarse _id plan, zeros kept."""
    return counts.range_counts(_docs(spark, data_dir), "_id", range_table(spark, COARSE_ID_RANGES))


def oversize_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant ranges above the default budget, hot single keys flagged."""
    return counts.oversize_ranges(_docs(spark, data_dir), "pk", range_table(spark, TENANT_RANGES))


def numbered_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per store number 1 to 5 by exact decimal text, zeros kept."""
    return counts.numbered_key_counts(_stores(spark, data_dir), "storeId", STORES_LOW, STORES_HIGH)


def prefix_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One level of _id splitting below the common prefix."""
    return discover.prefix_split(_docs(spark, data_dir), "_id")


def adaptive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """_id ranges split only where dense, each within 500 rows or one key."""
    return discover.adaptive_ranges(_docs(spark, data_dir), "_id", target_rows=500)


def stitch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the gaps of a gapped _id plan, open its ends and recount."""
    return discover.stitch_ranges(_docs(spark, data_dir), "_id", range_table(spark, GAPPED_ID_RANGES))


def merge_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount sixteen single-character _id ranges and pack them to the budget."""
    bounds = HEX_LOWER_BOUNDS
    plan = range_table(spark, [(lo, bounds[i + 1] if i + 1 < len(bounds) else None)
                               for i, lo in enumerate(bounds)])
    return discover.merge_ranges(_docs(spark, data_dir), "_id", plan)


def balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced contiguous ranges of the tenant key with default settings."""
    return discover.balanced_ranges(_docs(spark, data_dir), "pk")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """_id values on several rows: exact repeats versus exported versions."""
    return documents.duplicate_documents(_docs(spark, data_dir))


def filtered_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced _id ranges of the orders only, as a filtered read plans them."""
    return discover.balanced_ranges(_orders(spark, data_dir), "_id")


def store_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced string ranges over store numbers kept as unpadded text."""
    return discover.balanced_ranges(_stores(spark, data_dir), "storeId")


def byte_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """_id ranges balancing body bytes rather than rows."""
    from keyranges.functions.keys import utf8_bytes
    plan = discover.balanced_ranges(_docs(spark, data_dir), "_id", weight=utf8_bytes("body"))
    return plan.withColumnRenamed("n_weight", "n_bytes")


def filtered_numbered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store counts of rows with stock on hand (qty > 0), zeros kept."""
    stores = _stores(spark, data_dir).where(F.col("qty") > 0)
    return counts.numbered_key_counts(stores, "storeId", STORES_LOW, STORES_HIGH)


def key_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant keys that differ only in case, padding or Unicode form."""
    return profile.key_variant_groups(_docs(spark, data_dir), "pk")


def budget_search_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least row budget giving at most twenty balanced _id ranges."""
    return discover.budget_search_ranges(_docs(spark, data_dir), "_id", max_ranges=20)


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """_id prefixes holding more rows than the default budget."""
    return discover.heavy_prefixes(_docs(spark, data_dir), "_id")


def key_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of _id and pk that break planning or compare unexpectedly."""
    return profile.key_quality_check(_docs(spark, data_dir), ["_id", "pk"])


def range_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, body bytes and time span of each range of the coarse _id plan."""
    return audit.range_size_report(_docs(spark, data_dir), "_id", range_table(spark, COARSE_ID_RANGES))


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coarse _id plan in key order with counts and the total, printed."""
    report = audit.range_report(_docs(spark, data_dir), "_id", range_table(spark, COARSE_ID_RANGES))
    audit.print_range_report(report)
    return report


def audit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount overlapping planned _id ranges and compare with the plan."""
    plan = spark.createDataFrame(PLANNED_ID_RANGES,
                                 "range_id int, lo string, hi string, planned_rows bigint")
    return audit.audit_ranges(_docs(spark, data_dir), "_id", plan)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the candidate partition keys of collection_docs."""
    return profile.key_profile(_docs(spark, data_dir), ["_id", "pk", "storeId", "doc_type"])


def common_prefix_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest _id prefix shared within each tenant."""
    return counts.common_prefix_of(_docs(spark, data_dir), "_id", by=["pk"])


def balanced_ranges_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced _id ranges planned separately within each tenant."""
    return discover.balanced_ranges(_docs(spark, data_dir), "_id", by=["pk"])


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants whose rows alone exceed the default budget."""
    return profile.hot_keys(_docs(spark, data_dir), "pk")


def numbered_domain_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-number domain a numbered read would need."""
    return profile.numbered_domain_bounds(_stores(spark, data_dir), "storeId")


def numbered_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store numbers 1 to 400 packed into groups within the row budget."""
    per_number = counts.numbered_key_counts(_stores(spark, data_dir), "storeId", 1, 400)
    return profile.numbered_bucket_packing(per_number)


def prefix_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct _id keys per two-character head."""
    return profile.prefix_histogram(_docs(spark, data_dir), "_id", depth=2)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs read with its declared schema and the order filter in the scan."""
    return scan.filtered_scan(spark, scan.table_path(data_dir, "collection_docs"), "parquet",
                              ORDER_FILTER, scan.SCHEMAS["collection_docs"])


def filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs read with the order filter applied in the scan."""
    return _orders(spark, data_dir)


def partition_by_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs with one partition per tenant range plus one spare."""
    laid = layout.partition_by_ranges(_docs(spark, data_dir), "pk", TENANT_LAYOUT_RANGES)
    return layout.with_partition_index(laid).select("_id", "_version", "pk", "range_id", "part_index")


def partition_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs rows of stores 1 to 20, one partition per store."""
    laid = layout.partition_by_number(_docs(spark, data_dir), "storeId", 1, 20)
    return layout.with_partition_index(laid).select("_id", "_version", "storeId", "bucket", "part_index")


def key_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs rows with '5' <= _id < 'a'."""
    return filters.key_range_filter(_docs(spark, data_dir), "_id", "5", "a")


def key_equals_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs rows of tenant 'tenant-0007' exactly."""
    return filters.key_equals_filter(_docs(spark, data_dir), "pk", "tenant-0007")


def numbered_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_docs rows of stores 1 to 5 with their bucket."""
    return filters.numbered_key_filter(_stores(spark, data_dir), "storeId", STORES_LOW, STORES_HIGH)


def assign_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection_docs row tagged with its sparse _id range, or null."""
    return _assign(_docs(spark, data_dir), "_id", SPARSE_ID_RANGES).select("_id", "_version", "range_id")


def matched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order documents."""
    return counts.matched_count(_orders(spark, data_dir))


def row_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tasks and row budget of collection_docs with default settings."""
    return counts.row_budget(_docs(spark, data_dir))


def key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest _id in code point order."""
    return counts.key_bounds(_docs(spark, data_dir), "_id")


def numbered_partitioned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_docs read as one partition per store number 1 to 5."""
    laid = layout.partition_by_number(_stores(spark, data_dir), "storeId", STORES_LOW, STORES_HIGH)
    return layout.with_partition_index(laid).select("_id", "storeId", "bucket", "part_index")


def numbered_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo: read stores 1 to 5 as one piece per number and count the rows."""
    laid = layout.partition_by_number(_stores(spark, data_dir), "storeId", STORES_LOW, STORES_HIGH)
    return counts.matched_count(laid)


# Stored plans and read configurations ---------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> dict:
    return {"collection_docs": _docs(spark, data_dir), "store_docs": _stores(spark, data_dir)}


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "range_plans")


def _plan_intervals(spark: SparkSession, ranges: DataFrame) -> PlanIntervals:
    return PlanIntervals(spark, ranges)


def range_skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each stored plan spreads its collection's rows today."""
    ranges = stored.plan_ranges(_plans(spark, data_dir))
    iv = _plan_intervals(spark, ranges)
    counts = interval_counts(iv.tag(_tables(spark, data_dir)))
    return stored.skew_summary(iv, counts, ranges)


def plan_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every stored plan, read from the plan table alone."""
    return stored.structure_check(_plans(spark, data_dir))


def plan_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows no range of their plan would read, written to a quarantine table."""
    iv = _plan_intervals(spark, stored.plan_ranges(_plans(spark, data_dir)))
    gaps = stored.gap_rows(iv, iv.tag(_tables(spark, data_dir)))
    return write_table(gaps, job_dir(spark, "plan_gap_rows") + "/quarantine")


def plan_overlap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that two or more ranges of their plan would read."""
    iv = _plan_intervals(spark, stored.plan_ranges(_plans(spark, data_dir)))
    return stored.overlap_rows(iv, iv.tag(_tables(spark, data_dir)))


def rows_since_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored range that arrived before and after the plan was made."""
    ranges = stored.plan_ranges(_plans(spark, data_dir))
    iv = _plan_intervals(spark, ranges)
    return stored.rows_since_plan(iv, iv.tag(_tables(spark, data_dir), extra=("ingested_at",)), ranges)


def plan_drift_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each stored plan's ranges grew, week by week of arrival."""
    ranges = stored.plan_ranges(_plans(spark, data_dir))
    iv = _plan_intervals(spark, ranges)
    return stored.weekly_growth(iv, iv.tag(_tables(spark, data_dir), extra=("ingested_at",)), ranges)


def stored_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount every stored plan against today's data; the audit is written
    as a table and the stored plans are left as they are."""
    ranges = stored.plan_ranges(_plans(spark, data_dir), with_planned=True)
    iv = _plan_intervals(spark, ranges)
    counts = interval_counts(iv.tag(_tables(spark, data_dir)))
    result = stored.audit(iv, counts, ranges).select(
        "plan_id", F.col("range_id").cast("int"), "lo", "hi", "planned_rows", "actual_rows", "ok")
    return write_table(result, job_dir(spark, "stored_plan_audit") + "/audit")


def _id_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = _plans(spark, data_dir)
    return plans.where((F.col("collection") == "collection_docs") & (F.col("key_field") == "_id"))


def _stitched_counts(spark: SparkSession, data_dir: str):
    """Non-overlapping _id plans of collection_docs, stitched and recounted."""
    stitched = checkpoint(stored.non_overlapping_stitched(stored.plan_ranges(_id_plans(spark, data_dir))))
    docs = _docs(spark, data_dir)
    iv = _plan_intervals(spark, stitched)
    tagged = iv.tag({"collection_docs": docs})
    counted = stored.range_row_counts(iv, interval_counts(tagged), stitched)
    total = docs.count()
    return iv, tagged, counted, max(1, total // 20)


def stored_plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-overlapping stored _id plan stitched, recounted and packed to
    the default budget, written as a new version of the plan table."""
    from keyranges.operators import prefix_tree as pt
    _, _, counted, budget = _stitched_counts(spark, data_dir)
    pieces = counted.select(F.col("plan_id").cast("string").alias("_gid"), "lo",
                            F.col("n_rows").alias("rows"), F.col("n_rows").alias("weight"))
    targets = pieces.select("_gid").distinct().withColumn("target", F.lit(budget).cast("long"))
    packed = pt.pack_pieces(pieces, targets).select(
        F.col("_gid").cast("long").alias("plan_id"), "range_id", "lo", "hi", "n_rows")
    _, written = write_new_version(packed, job_dir(spark, "stored_plan_refresh") + "/plans")
    return written


def plan_repair_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored _id plans repaired locally: ranges within the budget are kept,
    oversize ones re-split on their own rows; written as a new version."""
    iv, tagged, counted, budget = _stitched_counts(spark, data_dir)
    counted = checkpoint(counted)
    keep = counted.where(F.col("n_rows") <= budget).select("plan_id", "lo", "hi", "n_rows")
    big = counted.where(F.col("n_rows") > budget).select("plan_id", "range_id", "lo", "hi")
    # Rows of each oversize range: the data joins the small table of the
    # intervals those ranges cover.
    big_cover = iv.cover.join(big.select("plan_id", "range_id"), ["plan_id", "range_id"])
    rows = (tagged.join(F.broadcast(big_cover), ["collection", "key_field", "elem"])
            .select("plan_id", F.col("range_id").alias("old_range"), F.col("key_value").alias("_id")))
    split = discover.balanced_ranges(rows, "_id", target_rows=budget, by=["plan_id", "old_range"])
    # The pieces of an oversize range start at its own lower bound and end at
    # its own upper bound, so the plan stays contiguous and keeps every bound.
    pieces = (split.join(big.select("plan_id", F.col("range_id").alias("old_range"),
                                    F.col("lo").alias("_lo"), F.col("hi").alias("_hi")),
                         ["plan_id", "old_range"])
              .select("plan_id",
                      F.when(F.col("range_id") == 0, F.col("_lo")).otherwise(F.col("lo")).alias("lo"),
                      F.when(F.col("hi").isNull(), F.col("_hi")).otherwise(F.col("hi")).alias("hi"),
                      "n_rows"))
    out = keep.unionByName(pieces)
    w = Window.partitionBy("plan_id").orderBy("lo")
    out = out.withColumn("range_id", (F.row_number().over(w) - 1).cast("int")).select(
        "plan_id", "range_id", "lo", "hi", "n_rows")
    _, written = write_new_version(out, job_dir(spark, "plan_repair_split") + "/plans")
    return written


def plan_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows moving between each stored _id plan's ranges and a fresh plan.

    The data reduces to rows per (interval of the stored plans, fresh range);
    the stored ranges covering each interval come from the small cover table.
    """
    docs = _docs(spark, data_dir)
    fresh = checkpoint(discover.balanced_ranges(docs, "_id"))
    ranges = stored.plan_ranges(_id_plans(spark, data_dir))
    iv = _plan_intervals(spark, ranges)
    tagged = _assign(docs, "_id", fresh.select("range_id", "lo", "hi")).select(
        "_id", F.col("range_id").alias("new_range_id"))
    counts = interval_counts(iv.tag({"collection_docs": tagged}, extra=("new_range_id",)), "new_range_id")
    cover = iv.elem_domain().join(iv.cover.select("plan_id", "elem", "range_id"), ["plan_id", "elem"], "left")
    return (counts.join(F.broadcast(cover), ["collection", "key_field", "elem"])
            .groupBy("plan_id", F.coalesce("range_id", F.lit(-1)).cast("int").alias("old_range_id"),
                     F.col("new_range_id").cast("int"))
            .agg(F.sum("n").cast("long").alias("n_rows")))


def read_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read configuration typed, validated and explained."""
    return configs.validate_configs(read_table(spark, data_dir, "read_options"))


def _string_key(df: DataFrame, name: str) -> bool:
    return any(f.name == name and f.dataType.simpleString() == "string" for f in df.schema.fields)


def _usable_configs(spark: SparkSession, data_dir: str, tables: dict, kind: str, out: str) -> dict[str, list]:
    """The valid configurations of a kind by the collection they read.

    The others are written under ``out`` with the reason why they are left out."""
    usable, skipped = {}, []
    for c in configs.validate_configs(read_table(spark, data_dir, "read_options")).collect():
        data = tables.get(c["collection"])
        if not c["valid"]:
            skipped.append((c["config_id"], c["reason"]))
        elif c["kind"] == kind and (data is None or not _string_key(data, c["partition_key"])):
            skipped.append((c["config_id"], f"{c['partition_key']!r} is not a string column of {c['collection']}"))
        elif c["kind"] == kind:
            usable.setdefault(c["collection"], []).append(c)
    write_table(spark.createDataFrame(skipped, "config_id bigint, reason string"), out + "/skipped")
    return usable


def _config_plans(tables: dict, usable: dict[str, list]) -> DataFrame | None:
    """Balanced ranges for each configuration, by the collection it reads; None without any.

    One scan per collection: each row is tagged with the key of every configuration
    reading that collection."""
    parts = []
    for coll, cfgs in sorted(usable.items()):
        keys = [F.struct(F.lit(c["config_id"]).cast("long").alias("config_id"), F.col(c["partition_key"]).alias("_key"),
                         F.lit(c["rows_per_second"] // c["batch_size"]).cast("long").alias("_tasks")) for c in cfgs]
        if keys:
            parts.append(tables[coll].select(F.inline(F.array(*keys))))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return discover.balanced_ranges(rows, "_key", by=["config_id"], tasks="_tasks")


def config_driven_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced key ranges for every valid string-range configuration, each
    with its own key and settings. The plans are written as a table, and the
    configurations left out are written beside them with the reason."""
    tables = _tables(spark, data_dir)
    out = job_dir(spark, "config_driven_plans")
    plans = _config_plans(tables, _usable_configs(spark, data_dir, tables, "string", out))
    if plans is None:
        return spark.createDataFrame([], "config_id bigint, range_id int, lo string, hi string, n_rows bigint")
    return write_table(plans, out + "/plans")


def ready_read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plan for every valid string-range configuration: the stored plan that
    fits today's data best, or else a new one, which is written as a table.
    The stored plans are left as they are."""
    tables = _tables(spark, data_dir)
    out = job_dir(spark, "ready_read_plans")
    usable = _usable_configs(spark, data_dir, tables, "string", out)
    budgets = []
    for coll, cfgs in usable.items():
        keys = sorted({c["partition_key"] for c in cfgs})
        n = dict(zip(keys, tables[coll].agg(*[F.count(k) for k in keys]).first()))
        budgets += [(c["config_id"], coll, c["partition_key"],
                     max(1, n[c["partition_key"]] // (c["rows_per_second"] // c["batch_size"]))) for c in cfgs]
    budgets = spark.createDataFrame(budgets, "config_id bigint, collection string, key_field string, budget bigint")
    plans = _plans(spark, data_dir)
    contiguous = stored.structure_check(plans).where("contiguous").select("plan_id")
    ranges = checkpoint(stored.plan_ranges(plans).join(contiguous, "plan_id", "left_semi"))
    sizes = checkpoint(stored.range_sizes(_plan_intervals(spark, ranges), tables, ranges))
    fitting = checkpoint(stored.best_fitting(sizes, budgets))
    found = {r["config_id"] for r in fitting.select("config_id").collect()}
    columns = ["config_id", "plan_id", "range_id", "lo", "hi", "n_rows"]
    ready = fitting.join(sizes, "plan_id").select(*columns)
    new = _config_plans(tables, {coll: [c for c in cfgs if c["config_id"] not in found] for coll, cfgs in usable.items()})
    if new is None:
        return ready
    new = write_table(new, out + "/plans")
    return ready.unionByName(new.withColumn("plan_id", F.lit(None).cast("long")).select(*columns))


def config_numbered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-number row counts for every valid numbered-key configuration, from
    one scan of each collection. The configurations left out are written with
    the reason."""
    tables = _tables(spark, data_dir)
    usable = _usable_configs(spark, data_dir, tables, "number", job_dir(spark, "config_numbered_counts"))
    out = spark.createDataFrame([], "config_id bigint, bucket int, key_value int, n_rows bigint")
    for coll, cfgs in sorted(usable.items()):
        domains = spark.createDataFrame(
            [(c["config_id"], c["partition_key"], c["lowest"], c["highest"]) for c in cfgs],
            "config_id bigint, partition_key string, lowest int, highest int")
        keys = sorted({c["partition_key"] for c in cfgs})
        out = out.unionByName(counts.counts_of_domains(tables[coll], domains, keys))
    return out


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's current documents and amounts beside its articles and stock value."""
    return counts.store_overview(documents.latest_versions(_docs(spark, data_dir)),
                                 _stores(spark, data_dir).dropDuplicates(["_id"]))


def catch_up_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived after a bulk copy of April 1 and adds or renews documents;
    the copy is written as a table and brought up to date."""
    return snapshot.catch_up(_docs(spark, data_dir), BULK_COPY_TIME, work_dir(spark, "catch_up_copy") + "/copy")


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state a document ever had, with the time from and until which it
    held, written as a table."""
    return write_table(history.document_history(_docs(spark, data_dir)), job_dir(spark, "document_history") + "/history")


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's documents and amounts at every month end, as known then
    and as known now that late rows have arrived."""
    return history.month_end_totals(_docs(spark, data_dir))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs without exact repeated rows, written as a clean table."""
    cleaned = documents.drop_repeated_rows(_docs(spark, data_dir))
    return write_table(cleaned, job_dir(spark, "drop_repeated_rows") + "/clean")


def numbered_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_docs rows a read of stores 1 to 5 leaves out, quarantined with a reason."""
    rejects = profile.numbered_key_rejects(_stores(spark, data_dir), "storeId", STORES_LOW, STORES_HIGH,
                                           keep=["_id", "storeId"])
    return write_table(rejects, job_dir(spark, "numbered_key_rejects") + "/quarantine")


# Planning, exports, snapshots and estimates -----------------------------------

def _run_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A stable folder for a job over one input folder (state survives restarts)."""
    import hashlib
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_dir(spark, name)}/{tag}"


def string_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan balanced _id ranges with default throughput settings, store the
    plan, audit it against the data and print it."""
    return string_plan.plan_string_ranges(_docs(spark, data_dir), "_id",
                                          work_dir(spark, "string_range_plan") + "/plan")


def compound_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan balanced ranges of tenant and document key together, so that the
    documents of a large tenant are read in several pieces."""
    return compound.compound_ranges(_docs(spark, data_dir), "pk", "_id",
                                    work_dir(spark, "compound_key_ranges") + "/plan").select(
        "range_id", "lo_pk", F.col("lo__id").alias("lo_id"), "hi_pk", F.col("hi__id").alias("hi_id"), "n_rows")


def range_partitioned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """collection_docs laid out with one partition per balanced _id range."""
    docs = _docs(spark, data_dir)
    plan = discover.balanced_ranges(docs, "_id")
    laid = layout.partition_by_ranges(docs, "_id", plan)
    return layout.with_partition_index(laid).select("_id", "_version", "range_id", "part_index")


def range_export_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export collection_docs into one folder per balanced _id range; a rerun
    resumes where a stopped run left off."""
    docs = _docs(spark, data_dir)
    out = _run_dir(spark, "range_export_restartable", data_dir)
    plan = export.stored_or_new_plan(lambda: discover.balanced_ranges(docs, "_id"), out)
    ids = [r[0] for r in plan.select("range_id").collect()]
    tagged = _assign(docs, "_id", plan.select("range_id", "lo", "hi"))
    written = export.export_pieces(tagged, "range_id", ids, out)
    return (plan.select("range_id", "lo", "hi").join(written, "range_id")
            .select(F.col("range_id").cast("int"), "lo", "hi", "rows_written"))


def export_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the balanced _id export of collection_docs against its stored
    plan and the source table; the export is made first if there is none."""
    range_export_restartable(spark, data_dir)
    out = _run_dir(spark, "range_export_restartable", data_dir)
    plan = spark.read.parquet(f"{out}/plan")
    return export.manifest_check(_docs(spark, data_dir), "_id", plan, out)


def numbered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export store_docs rows of stores 1 to 5 into one folder per number,
    resumable after a stop."""
    out = _run_dir(spark, "numbered_export", data_dir)
    tagged = filters.numbered_key_filter(_stores(spark, data_dir), "storeId", STORES_LOW, STORES_HIGH)
    ids = list(range(STORES_HIGH - STORES_LOW + 1))
    written = export.export_pieces(tagged, "bucket", ids, out)
    return written.select("bucket", (F.col("bucket") + STORES_LOW).cast("int").alias("key_value"),
                          "rows_written")


def latest_document_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest version of each document into a snapshot table."""
    out = _run_dir(spark, "latest_document_snapshot", data_dir)
    return snapshot.upsert_latest(_docs(spark, data_dir), out)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct _id and pk values (HyperLogLog++)."""
    return approx.approx_distinct(_docs(spark, data_dir), {"est_ids": "_id", "est_tenants": "pk"})


def approx_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nineteen _id cut keys splitting the rows into twenty near-equal parts."""
    return approx.approx_quantile_keys(_docs(spark, data_dir), "_id", parts=20)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants holding at least five percent of the rows, found from a sample."""
    return approx.approx_heavy_keys(_docs(spark, data_dir), "pk", share=0.05)


def sampled_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous _id ranges cut at sampled keys, counted exactly."""
    return approx.sampled_balanced_ranges(_docs(spark, data_dir), "_id")


def fixed_count_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly twenty contiguous _id ranges with the smallest largest range."""
    return optimal.fixed_count_ranges(_docs(spark, data_dir), "_id", k=20)


# Streaming jobs over a replay of the export in arrival order ------------------

#: Budget of the crossing watch over the tenant plan.
CROSSING_BUDGET = 500
#: Slices (micro-batches) a replayed export is cut into.
REPLAY_BATCHES = 4


def _replayed(spark: SparkSession, data_dir: str, table: str, name: str):
    """A stream of ``table`` in ``ingested_at`` order and the job's folder.

    The folder is that of the table's present files, so a changed table is
    replayed from the start."""
    from keyranges.sources.tables import SCHEMAS
    rows = read_table(spark, data_dir, table)
    source = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = source.agg(F.hex(F.bit_xor(F.xxhash64(*source.columns)))).first()[0]
    out = f"{_run_dir(spark, name, data_dir)}/{state}"
    files = replay.replay_as_files(rows, "ingested_at", f"{out}/replay", REPLAY_BATCHES)
    return replay.read_replay(spark, files, SCHEMAS[table]), out


def stream_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-range counts of arriving documents for the coarse _id plan."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_range_counts")
    return running.stream_range_counts(stream, "_id", COARSE_ID_RANGES, out)


def stream_numbered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-store counts of arriving store_docs rows, stores 1 to 5."""
    stream, out = _replayed(spark, data_dir, "store_docs", "stream_numbered_counts")
    return running.stream_numbered_counts(stream, "storeId", STORES_LOW, STORES_HIGH, out)


def stream_budget_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each tenant range first grows past 500 arrived rows."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_budget_crossings")
    return running.stream_budget_crossings(stream, "pk", TENANT_RANGES, CROSSING_BUDGET,
                                           "ingested_at", out)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving document versions upserted into a newest-version snapshot."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_latest_snapshot")
    return running.stream_latest_snapshot(stream, out)


def stream_balanced_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of arriving documents in balanced _id ranges, divided anew as they grow."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_balanced_copy")
    return running.stream_balanced_copy(stream, out)


def stream_tenant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's number of documents and total amount, kept right while
    versions arrive."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_tenant_totals")
    return running.stream_group_totals(stream, "pk", "amount", out)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving documents more than an hour behind the newest modification seen."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_late_rows")
    return running.stream_late_rows(stream, out)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts by document type of arriving documents, late ones left out."""
    stream, out = _replayed(spark, data_dir, "collection_docs", "stream_window_counts")
    return running.stream_window_counts(stream, out)
