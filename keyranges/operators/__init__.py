"""The DataFrame operators, by name.

Scans and layout: ``filtered_scan``, ``partition_by_ranges``,
``partition_by_number``. Filters: ``key_range_filter``, ``key_equals_filter``,
``numbered_key_filter``. Assignment: ``assign_ranges``. Aggregations:
``matched_count``, ``row_budget``, ``key_bounds``, ``range_bounds``,
``common_prefix``, ``range_counts``, ``oversize_ranges``,
``numbered_key_counts``. Range discovery: ``prefix_split``,
``adaptive_ranges``, ``stitch_ranges``, ``merge_ranges``, ``balanced_ranges``.
Reports: ``range_report``, ``audit_ranges``.
"""

from keyranges.operators.assign import assign_ranges
from keyranges.operators.audit import audit_ranges, range_report, range_size_report
from keyranges.operators.counts import common_prefix_of as common_prefix
from keyranges.operators.counts import (key_bounds, matched_count, numbered_key_counts,
                                        oversize_ranges, range_bounds, range_counts, row_budget)
from keyranges.operators.discover import (adaptive_ranges, balanced_ranges, budget_search_ranges,
                                          heavy_prefixes, merge_ranges, prefix_split, stitch_ranges)
from keyranges.operators.filters import key_equals_filter, key_range_filter, numbered_key_filter
from keyranges.operators.layout import partition_by_number, partition_by_ranges
from keyranges.sources.tables import filtered_scan

__all__ = [
    "filtered_scan", "partition_by_ranges", "partition_by_number",
    "key_range_filter", "key_equals_filter", "numbered_key_filter",
    "assign_ranges",
    "matched_count", "row_budget", "key_bounds", "range_bounds", "common_prefix", "range_counts",
    "oversize_ranges", "numbered_key_counts",
    "prefix_split", "adaptive_ranges", "stitch_ranges", "merge_ranges", "balanced_ranges",
    "budget_search_ranges", "heavy_prefixes",
    "range_report", "audit_ranges", "range_size_report",
]
