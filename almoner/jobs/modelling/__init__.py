"""Jobs that build and maintain dimension and fact tables."""

from almoner.jobs.modelling.conforming import (
    assign_surrogate_keys,
    build_date_dimension,
    conform_dimension,
    conform_fact,
    resolve_surrogate_keys,
)
from almoner.jobs.modelling.history import beneficiary_history, facts_as_of_grant
from almoner.jobs.modelling.repairs import (
    repair_duplicate_members,
    restate_moved_beneficiaries,
)
from almoner.jobs.modelling.upserts import (
    refresh_monthly_summary,
    upsert_dimension,
    upsert_fact,
)

__all__ = [
    "assign_surrogate_keys",
    "beneficiary_history",
    "build_date_dimension",
    "conform_dimension",
    "conform_fact",
    "facts_as_of_grant",
    "refresh_monthly_summary",
    "repair_duplicate_members",
    "resolve_surrogate_keys",
    "restate_moved_beneficiaries",
    "upsert_dimension",
    "upsert_fact",
]
