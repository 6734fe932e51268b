"""Staging jobs that extract and prepare source data."""

from almoner.jobs.staging.extraction import (
    extract_history,
    extract_incremental,
    extract_paged,
    latest_per_key,
    source_scan,
)
from almoner.jobs.staging.preparation import (
    clean_records,
    filter_geo_scope,
    flag_anomalies,
    homologate_values,
    map_types,
    normalize_index,
)

__all__ = [
    "clean_records",
    "extract_history",
    "extract_incremental",
    "extract_paged",
    "filter_geo_scope",
    "flag_anomalies",
    "homologate_values",
    "latest_per_key",
    "map_types",
    "normalize_index",
    "source_scan",
]
