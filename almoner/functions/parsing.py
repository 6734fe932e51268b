"""Strict string parsers that return null unless a value matches the expected format exactly.

A plain cast would accept padding, signs and exponents, and would round off extra decimal places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_PATTERN = r"[0-9]{1,15}(?:\.[0-9]{1,4})?"


def _if_matches(text: Column | str, pattern: str) -> Column:
    value = F.col(text) if isinstance(text, str) else text
    return F.when(F.rlike(value, F.lit(rf"\A{pattern}\z")), value)


def parse_money(text: Column | str) -> Column:
    """Parse a possibly negative amount as ``decimal(19,4)``, with no floating-point conversion."""
    return _if_matches(text, f"-?{_AMOUNT_PATTERN}").try_cast("decimal(19,4)")


def parse_amount(text: Column | str) -> Column:
    """Parse an unsigned grant amount as ``decimal(19,4)``."""
    return _if_matches(text, _AMOUNT_PATTERN).try_cast("decimal(19,4)")


def parse_count(text: Column | str) -> Column:
    """Parse an unsigned integer of up to nine digits."""
    return _if_matches(text, "[0-9]{1,9}").try_cast("int")


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date in year 1 or later."""
    iso_date = F.regexp_replace(
        text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
    )
    return _if_matches(iso_date, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast("date")
