"""Mart load jobs: full batches, individual stages and recovery drills."""

from almoner.jobs.loads.deletions import detect_source_deletes
from almoner.jobs.loads.drills import (
    publish_atomic,
    restart_after_stop,
    retry_after_failure,
)
from almoner.jobs.loads.stages import (
    audit_run,
    bulk_load,
    extract_stage,
    load_stage,
    route_curation,
    transform_stage,
)
from almoner.jobs.loads.visits import visit_fact_load

__all__ = [
    "audit_run",
    "bulk_load",
    "detect_source_deletes",
    "extract_stage",
    "load_stage",
    "publish_atomic",
    "restart_after_stop",
    "retry_after_failure",
    "route_curation",
    "transform_stage",
    "visit_fact_load",
]
