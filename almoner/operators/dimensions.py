"""Builders for the date dimension and for conformed dimensions from overlapping sources."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.dates import date_key


def conform_members(
    sources: Mapping[str, DataFrame], key: str, changed_at: str
) -> DataFrame:
    """Merge same-schema sources into one row per non-null `key`, with ``<source>_rows`` counts.

    Keeps the entire latest record by `changed_at`, nulls last. Ties are broken by source priority
    (first listed is highest), then by the greatest values of the other columns, in column order.
    """
    columns = next(iter(sources.values())).columns
    attributes_sql = ", ".join(
        name for name in columns if name not in (key, changed_at)
    )
    candidates_df = reduce(
        DataFrame.unionByName,
        (
            df.selectExpr("*", f"'{source}' AS origin", f"{-rank} AS _trust")
            for rank, (source, df) in enumerate(sources.items())
        ),
    )
    count_exprs = {
        f"{source}_rows": f"count_if(origin = '{source}')" for source in sources
    }
    return (
        candidates_df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr(
                f"max(struct({changed_at}, _trust, origin, {attributes_sql})) AS winner"
            ),
            *(
                F.expr(f"{count_expr} AS {name}")
                for name, count_expr in count_exprs.items()
            ),
        )
        .selectExpr(key, "winner.*", *count_exprs)
        .drop("_trust")
    )


def build_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Build a date dimension with one row per day from the minimum to the maximum `date_column`."""
    date_range_sql = (
        f"sequence(unix_date(min({date_column})), unix_date(max({date_column})))"
    )
    return (
        df.selectExpr(f"explode({date_range_sql}) AS day_no")
        .selectExpr("date_from_unix_date(day_no) AS calendar_date")
        .withColumn("date_sk", date_key("calendar_date"))
        .selectExpr(
            "date_sk",
            "calendar_date",
            "year(calendar_date) AS calendar_year",
            "quarter(calendar_date) AS calendar_quarter",
            "month(calendar_date) AS calendar_month",
            "day(calendar_date) AS day_of_month",
            "weekday(calendar_date) + 1 AS iso_weekday",
        )
    )
