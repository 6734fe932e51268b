"""Column expressions and DataFrame helpers shared by the text operators. None use Python UDFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class. These characters delimit words.
SPACE = r"\x20\x09-\x0D"
FOLDS = 5


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{SPACE}]")


def is_held_out() -> Column:
    """Flag rows excluded from training: one fifth of all ids, plus rows with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse the result for every reference in `func`.

    Otherwise, an expression referenced inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    selected = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in selected]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    Uses a generator expression so that downstream filters don't re-evaluate the struct.
    """
    expanded = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(expanded).columns), expanded)


def row_key(*content_cols: str) -> Column:
    """Build a compact, non-null ``row_key`` that distinguishes rows with duplicate or null ids."""
    content_hash = F.xxhash64(*content_cols, *map(F.isnull, content_cols))
    return F.concat_ws(":", F.hex(content_hash), F.col("doc_id").cast("string")).alias(
        "row_key"
    )


def select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return the document whose `key` matches each ``row_key`` in `selected_keys`.

    Each document is repeated ``copies`` times. Operators work on narrow projections, so the full
    texts are shuffled only once, here.
    """
    metadata = F.struct(*columns_except(docs, ["text"])).cast("string")
    packed = docs.select(
        key, F.xxhash64(metadata).alias("tie_break"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie_break"))
    copy_counts = selected_keys.groupBy("row_key").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    return (
        packed.withColumn("place", row_number)
        .where("place = 1")
        .join(copy_counts.where("copies > 0"), "row_key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
