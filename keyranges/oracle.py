"""Reference SQL stating what jobs return, for checking them with DuckDB.

Each statement lives in ``keyranges/sql`` as a file named for what it
computes. The tables are expected as views under their export names
(``collection_docs``, ``store_docs``, ``range_plans``, ``read_options``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Job name -> SQL file computing the same result.
ORACLE_FILES = {
    "store_overview": "store_documents_and_stock.sql",
    "catch_up_copy": "arrivals_after_bulk_copy.sql",
    "document_history": "document_version_periods.sql",
    "month_end_restatement": "tenant_month_ends.sql",
    "range_bounds": "sparse_id_range_bounds.sql",
    "common_prefix": "store_id_common_prefix.sql",
    "range_counts": "coarse_id_range_counts.sql",
    "oversize_ranges": "oversize_tenant_ranges.sql",
    "prefix_split": "id_heads_below_common_prefix.sql",
    "adaptive_ranges": "dense_id_leaves.sql",
    "merge_ranges": "merged_hex_id_ranges.sql",
    "duplicate_documents": "repeated_document_ids.sql",
    "drop_repeated_rows": "distinct_collection_rows.sql",
    "latest_document_snapshot": "newest_document_versions.sql",
    "byte_balanced_ranges": "body_byte_balanced_id_ranges.sql",
    "filtered_numbered_counts": "stocked_store_number_counts.sql",
    "heavy_prefixes": "heavy_id_prefixes.sql",
    "key_profile": "key_column_profile.sql",
    "prefix_histogram": "id_two_character_histogram.sql",
    "hot_keys": "hot_tenants.sql",
    "numbered_domain_bounds": "store_number_domain.sql",
    "numbered_key_rejects": "store_number_rejects.sql",
    "numbered_bucket_packing": "store_number_groups.sql",
    "filtered_scan": "order_documents.sql",
    "key_range_filter": "id_range_5_to_a.sql",
    "key_equals_filter": "tenant_0007_documents.sql",
    "numbered_key_filter": "store_1_to_5_rows.sql",
    "assign_ranges": "sparse_id_range_tags.sql",
    "matched_count": "order_count.sql",
    "row_budget": "default_row_budget.sql",
    "key_bounds": "id_bounds.sql",
    "range_size_report": "coarse_id_range_sizes.sql",
    "range_report": "coarse_id_range_report.sql",
    "audit_ranges": "planned_id_range_audit.sql",
    "common_prefix_by_tenant": "tenant_id_common_prefixes.sql",
    "balanced_ranges_by_tenant": "balanced_id_ranges_by_tenant.sql",
    "plan_structure_check": "stored_plan_shape.sql",
    "range_skew_summary": "stored_plan_skew.sql",
    "rows_since_plan": "stored_plan_arrivals.sql",
    "stored_plan_audit": "stored_plan_recount.sql",
    "export_manifest_check": "balanced_id_export_manifest.sql",
    "numbered_store_count": "store_1_to_5_count.sql",
    "partition_by_ranges": "tenant_partition_layout.sql",
    "partition_by_number": "store_number_partition_layout.sql",
    "numbered_partitioned_read": "store_1_to_5_partition_layout.sql",
    "numbered_export": "store_1_to_5_export_counts.sql",
    "stream_range_counts": "coarse_id_range_counts.sql",
    "stream_latest_snapshot": "newest_document_versions.sql",
    "stream_tenant_totals": "tenant_current_totals.sql",
    "stream_late_rows": "late_arrivals.sql",
    "stream_window_counts": "hourly_type_counts_on_time.sql",
    "stream_budget_crossings": "tenant_budget_crossings.sql",
}

ORACLE_SQL = {name: (SQL_DIR / file).read_text() for name, file in ORACLE_FILES.items()}

#: Tables the statements read.
TABLES = ("collection_docs", "store_docs", "range_plans", "read_options")


def duckdb_connection(data_dir: str):
    """A DuckDB connection with the exported tables of ``data_dir`` as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con
