"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_expr: str) -> Column:
    """Return the date dimension key as a ``yyyymmdd`` integer."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def month_number(date_expr: str) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return F.expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def month_start(month_expr: str) -> Column:
    """Return the first day of the month with the given `month_number`."""
    return F.expr(
        f"make_date(CAST(floor({month_expr} / 12) AS INT), pmod({month_expr}, 12) + 1, 1)"
    )
