"""Machine learning jobs for imputation, clustering, forecasting and anomaly detection."""

from almoner.jobs.learning.aid_types import classify_aid_type
from almoner.jobs.learning.demand import forecast_monthly_demand
from almoner.jobs.learning.households import impute_vulnerability, segment_households
from almoner.jobs.learning.unusual import score_unusual_records

__all__ = [
    "classify_aid_type",
    "forecast_monthly_demand",
    "impute_vulnerability",
    "score_unusual_records",
    "segment_households",
]
