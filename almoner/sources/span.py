"""A range filter on one column, which stores push down to read less data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

Bound = datetime | int | None
MIN_LONG = -(2**63)


@dataclass(frozen=True)
class Span:
    """A filter for ``after < column <= until`` that also matches nulls if `nulls` is set.

    A bound of None means unbounded. Consecutive spans share a bound, so rows equal to it all fall
    in the same span.
    """

    column: str
    after: Bound = None
    until: Bound = None
    nulls: bool = False

    @classmethod
    def between(cls, column: str, first: int, last: int) -> Span:
        """Create a span over an integer column from `first` to `last`, inclusive."""
        return cls(column, first - 1 if first > MIN_LONG else None, last)

    def spark_sql(self) -> str:
        return self._condition(
            self.column, lambda timestamp: f"TIMESTAMP_NTZ '{timestamp}'"
        )

    def days_sql(self, date_column: str) -> str:
        """Build a partition pruning predicate on `date_column`, the date of the span's column."""
        bounds = ((">=", self.after), ("<=", self.until))
        predicates = [
            f"{date_column} {op} DATE '{bound.date()}'" for op, bound in bounds if bound
        ]
        return f"({' AND '.join(predicates) or 'true'} OR {date_column} IS NULL)"

    def jdbc_sql(self, quoted_column: str) -> str:
        return self._condition(quoted_column, lambda timestamp: f"{{ts '{timestamp}'}}")

    def _condition(
        self, column: str, format_timestamp: Callable[[datetime], str]
    ) -> str:
        predicates = [
            f"{column} {op} {format_timestamp(bound) if isinstance(bound, datetime) else int(bound)}"
            for op, bound in ((">", self.after), ("<=", self.until))
            if bound is not None
        ]
        in_range = " AND ".join(predicates) or f"{column} IS NOT NULL"
        return f"({in_range} OR {column} IS NULL)" if self.nulls else f"({in_range})"
