"""The data mart's ETL pipeline: extract, transform and load stages and their orchestration."""

from almoner.plans.policy import Policy
from almoner.plans.retry import Backoff

__all__ = ["Backoff", "Policy"]
