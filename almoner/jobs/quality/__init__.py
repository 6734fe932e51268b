"""Data quality and lineage checks for the source and the mart."""

from almoner.jobs.quality.lineage import (
    batch_lineage,
    lookback_coverage,
    mart_scan,
    rows_missed_by_cursor,
    stamp_batch,
)
from almoner.jobs.quality.mart_checks import (
    amount_outliers,
    check_mart_consistency,
    reconcile_source_and_mart,
    reconciliation_totals,
)
from almoner.jobs.quality.source_checks import (
    approx_frequent_values,
    double_entered_grants,
    find_orphans,
    profile_source,
    validate_contract,
)

__all__ = [
    "amount_outliers",
    "approx_frequent_values",
    "batch_lineage",
    "check_mart_consistency",
    "double_entered_grants",
    "find_orphans",
    "lookback_coverage",
    "mart_scan",
    "profile_source",
    "reconcile_source_and_mart",
    "reconciliation_totals",
    "rows_missed_by_cursor",
    "stamp_batch",
    "validate_contract",
]
