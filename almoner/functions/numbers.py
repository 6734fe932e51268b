"""Exact arithmetic on monetary amounts and scores."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_sum(amount: str) -> Column:
    """Sum a monetary SQL expression as ``decimal(38,4)``, returning 0 if all values are null."""
    return F.expr(
        f"coalesce(sum(CAST({amount} AS DECIMAL(38,4))), CAST(0 AS DECIMAL(38,4)))"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def min_max_scale(score: str, low: Decimal | int, high: Decimal | int) -> Column:
    """Rescale a score from [low, high] to [0.00, 1.00], clamped and rounded half up.

    Returns null for null or NaN, and 0.00 for equal bounds. Scores are cast to four decimal places
    and divided as integers, so a quotient such as 29/200 is rounded once, from its exact value.
    """
    if high < low:
        raise ValueError(
            f"the scale's upper bound {high} lies below its lower bound {low}"
        )
    span = int((high - low) * 10_000)
    offset = f"CAST(CAST({score} AS DECIMAL(16,4)) * 10000 AS BIGINT) - ({int(low * 10_000)}L)"
    hundredths = f"(200 * ({offset}) + {span}L) div {2 * span or 1}L"
    scaled = f"""CASE WHEN {score} IS NULL OR isnan({score}) THEN NULL
                     WHEN {score} <= {low} OR {span} = 0 THEN 0
                     WHEN {score} >= {high} THEN 1
                     ELSE CAST({hundredths} AS DECIMAL(3,0)) * 0.01 END"""
    return F.expr(f"CAST({scaled} AS DECIMAL(3,2))")
