"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.expected_sql import expected_sql
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Syllables for four synthetic languages, three of which use the Latin script.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "po", "ki"],
    "bb": ["sch", "ür", "ett", "zw", "ög", "ech", "berg"],
    "cc": ["qué", "ción", "ras", "dañ", "vez", "já", "yos"],
    "ru": ["да", "ни", "ко", "жу", "ры", "ст", "ёв"],
}
# Names that collide with the operators' output or intermediate columns, in a different case or type.
CLASHING_COLUMNS = (
    "row row_key copies place tie_break score Spans lines repeated others shard slot kept "
    "n_words token_ids size fingerprint hash content label stratum col a.b"
).split()


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    base_rows = [
        (n, generate_text(lang, 70, n), lang, "web")
        for n, lang in enumerate(["bb", "aa"] * 10)
    ]
    return [
        *base_rows,
        base_rows[3],
        base_rows[3],
        (4, generate_text("aa", 60, 99), "aa", "books"),
        (None, generate_text("bb", 60, 98), "bb", "books"),
        (None, None, None, None),
        (30, None, "aa", "web"),
        (31, "", "aa", ""),
        (32, " \t\n\r\n", None, "web"),
        (33, "12 + 30 = 42", "bb", None),
        (34, "😀\x00 e\u0301\u2028\ufeff", "aa", "books"),
        (-(2**63), base_rows[5][1], None, None),
        (
            2**63 - 1,
            "\n".join(generate_text("aa", 40, 100 + n) for n in range(4000)),
            "aa",
            "books",
        ),
    ]


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(name)).alias(name) for name in CLASHING_COLUMNS),
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def run_reference_sql(name: str, table: pa.Table) -> dict[int, dict]:
    """Run an `almoner.llm` reference query in DuckDB with `table` registered as `documents`."""
    connection = duckdb.connect()
    connection.register("documents", table)
    result = connection.sql(expected_sql("almoner.llm", name))
    return {row[0]: dict(zip(result.columns, row)) for row in result.fetchall()}
