"""Business rule configuration for the mart."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column

from almoner.functions.numbers import min_max_scale
from almoner.functions.text import matches_name


@dataclass(frozen=True)
class Policy:
    """The province the mart covers and the bounds used to normalize vulnerability scores.

    The bounds are fixed rather than derived from the data, so that a person's index does not
    depend on the other records in the batch.
    """

    province: str = "Salta"
    lowest_score: Decimal | int = 0
    highest_score: Decimal | int = 200

    def in_scope(self) -> Column:
        """Return whether ``province`` matches the configured province, or null if it is unknown."""
        return matches_name("province", self.province)

    def vulnerability(self) -> Column:
        """Min-max scale ``raw_score`` to an index from 0.00 to 1.00."""
        return min_max_scale("raw_score", self.lowest_score, self.highest_score)


DEFAULT_POLICY = Policy()
