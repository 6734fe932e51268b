"""Curation jobs that suggest fixes and release corrected records."""

from almoner.jobs.curation.cycle import curated_load_cycle
from almoner.jobs.curation.release import (
    load_released_records,
    reprocess_curated_records,
)
from almoner.jobs.curation.worklists import (
    curation_backlog,
    suggest_code_mappings,
    suggest_locality_by_name,
    suggest_locality_by_position,
    unmapped_codes,
)

__all__ = [
    "curated_load_cycle",
    "curation_backlog",
    "load_released_records",
    "reprocess_curated_records",
    "suggest_code_mappings",
    "suggest_locality_by_name",
    "suggest_locality_by_position",
    "unmapped_codes",
]
