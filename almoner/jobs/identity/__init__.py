"""Entity resolution for beneficiary registrations and town roll entries."""

from almoner.jobs.identity.duplicates import (
    linked_registrations,
    resolve_merged_beneficiaries,
)
from almoner.jobs.identity.linkage import link_town_rolls

__all__ = [
    "link_town_rolls",
    "linked_registrations",
    "resolve_merged_beneficiaries",
]
