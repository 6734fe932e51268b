"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single task merges all partition summaries, so their number must not grow with the table.
MAX_SUMMARIES = 10_000


def profile(df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and top-value counts and max string length per column.

    Each column is its own grouping set, so all columns share one scan and one shuffle, in which a
    task emits each value once and in its original data type.
    """
    columns = df.columns
    index_cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN {i}" for i, name in enumerate(columns)
    )
    is_null = " AND ".join(f"{name} IS NULL" for name in columns)
    lengths = [f"length({name})" for name, dtype in df.dtypes if dtype == "string"]
    stats_df = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(F.expr(f"CASE {index_cases} END AS _place"), F.expr("count(*) AS _rows"))
        .groupBy("_place")
        .agg(
            F.expr("sum(_rows) AS row_count"),
            F.expr(f"sum(if({is_null}, _rows, 0)) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr(f"max(if({is_null}, 0, _rows)) AS top_count"),
            F.expr(
                f"max(coalesce({', '.join([*lengths, 'CAST(NULL AS INT)'])})) AS max_length"
            ),
        )
    )
    columns_df = df.sparkSession.tvf.posexplode(F.lit(columns)).toDF(
        "_place", "column_name"
    )
    count_cols = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        columns_df.join(stats_df, "_place", "left").fillna(0, count_cols).drop("_place")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values in at least `min_support` of the rows, as strings with row counts.

    The first pass builds a Misra-Gries summary of about ``2 / min_support`` candidates per column,
    with no false negatives. The second pass counts only those, so the long tail is never shuffled.
    """
    strings_df = df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in columns)
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    unpivot_sql = f"stack({len(columns)}, {stack_args}) AS (column_name, value_text)"
    candidates_df = (
        strings_df.coalesce(MAX_SUMMARIES)
        .freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .selectExpr(unpivot_sql)
        .withColumn("value_text", F.explode("value_text"))
    )
    total_rows = df.selectExpr("count(*)").scalar()
    return (
        strings_df.selectExpr(unpivot_sql)
        .join(F.broadcast(candidates_df), ["column_name", "value_text"], "semi")
        .groupBy("column_name", "value_text")
        .agg(F.expr("count(*) AS row_count"))
        .where(F.col("row_count") >= total_rows * min_support)
    )
