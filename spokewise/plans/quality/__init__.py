"""Data profiling and missing-value analysis of the raw tables."""

from spokewise.plans.quality.missing_values import (
    missing_bind_shadow,
    missing_case_summary,
    missing_case_table,
    missing_gaps_report,
    missing_patterns,
    missing_runs,
    missing_scan_count,
    missing_scatter_frame,
    missing_shadow_matrix,
    missing_sorted_columns,
    missing_spans,
    missing_totals,
    missing_values_audit,
    missing_variable_table,
)
from spokewise.plans.quality.profiles import (
    accidents_column_info,
    accidents_describe,
    raw_tables_profile,
    trips_column_info,
)

__all__ = [
    "accidents_column_info",
    "accidents_describe",
    "missing_bind_shadow",
    "missing_case_summary",
    "missing_case_table",
    "missing_gaps_report",
    "missing_patterns",
    "missing_runs",
    "missing_scan_count",
    "missing_scatter_frame",
    "missing_shadow_matrix",
    "missing_sorted_columns",
    "missing_spans",
    "missing_totals",
    "missing_values_audit",
    "missing_variable_table",
    "raw_tables_profile",
    "trips_column_info",
]
