"""Column cleaning, type conversion and standardization for source tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import clean_text, match_key
from almoner.operators.joins import lookup
from almoner.operators.rules import get_failed_rules
from almoner.operators.skew import HotKeys

UNKNOWN = "UNKNOWN"


def clean_columns(
    df: DataFrame, columns: Sequence[str], null_markers: Sequence[str] = ()
) -> DataFrame:
    """Trim and collapse whitespace in `columns`, and convert blanks and `null_markers` to null."""
    return df.withColumns(
        {column: clean_text(column, null_markers) for column in columns}
    )


def convert_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each column with its parsed value, listing columns that failed in ``cast_errors``.

    Unparseable values become null and never fail the job. Existing nulls are not errors.
    """
    parsed_df = df.withColumns(
        {f"_parsed_{name}": parse(name) for name, parse in parsers.items()}
    )
    cast_rules = {
        name: f"{name} IS NULL OR _parsed_{name} IS NOT NULL" for name in parsers
    }
    return parsed_df.withColumn("cast_errors", get_failed_rules(cast_rules)).selectExpr(
        *(
            f"_parsed_{name} AS {name}" if name in parsers else name
            for name in df.columns
        ),
        "cast_errors",
    )


def standardize_values(
    df: DataFrame,
    column: str,
    crosswalk_df: DataFrame,
    output_column: str,
    *,
    spread_by: str,
    unmapped: str | None = UNKNOWN,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Set `output_column` to the crosswalk's ``standard`` value for the column's `match_key`.

    The join key is ``variant``, which must be unique in the crosswalk.
    """
    mapping_df = crosswalk_df.selectExpr("variant AS _variant", "standard AS _standard")
    keyed_df = df.withColumn("_variant", match_key(column))
    return (
        lookup(keyed_df, mapping_df, "_variant", spread_by=spread_by, hot=hot)
        .withColumn(output_column, F.coalesce("_standard", F.lit(unmapped)))
        .drop("_variant", "_standard")
    )


def add_batch_id(df: DataFrame, batch_id: str) -> DataFrame:
    """Add a ``batch_id`` column identifying the batch that produced the rows."""
    return df.withColumn("batch_id", F.lit(batch_id))
