"""Analytical reports on the aid that was granted."""

from almoner.jobs.reports.coverage import (
    assistance_spells,
    rolling_coverage,
    targeting_by_decile,
    unserved_vulnerable_people,
)
from almoner.jobs.reports.estimates import (
    approx_amount_quantiles,
    approx_people_reached,
)
from almoner.jobs.reports.ledger import correction_ledger
from almoner.jobs.reports.outcomes import aid_between_visits
from almoner.jobs.reports.spending import (
    aid_by_locality_year,
    monthly_spending_trend,
    recipient_profile_cube,
    star_aggregate,
    top_recipients,
)

__all__ = [
    "aid_between_visits",
    "aid_by_locality_year",
    "approx_amount_quantiles",
    "approx_people_reached",
    "assistance_spells",
    "correction_ledger",
    "monthly_spending_trend",
    "recipient_profile_cube",
    "rolling_coverage",
    "star_aggregate",
    "targeting_by_decile",
    "top_recipients",
    "unserved_vulnerable_people",
]
