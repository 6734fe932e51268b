"""Five-stage pipeline that converts raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last return document rows unmodified, including any extra columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.llm import queries
from almoner.llm.exact_dedup import drop_exact_duplicates
from almoner.llm.language import filter_by_language_score
from almoner.llm.mixing import cycled_weights, mix_sources
from almoner.llm.simhash import drop_near_duplicates
from almoner.scratch import materialize_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or aren't mostly in one known language.

    The detector is trained on the ``lang`` labels, but scores each document on its text alone.
    """
    return filter_by_language_score(docs, queries.train_language_detector(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice by source weight. Null is treated as its own source."""
    return mix_sources(
        docs, cycled_weights(docs, queries.SOURCE_WEIGHTS), **queries.MIX_PARAMS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode and decode every row, including duplicates. Null text produces no tokens."""
    return queries.token_digests(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("mix_sources", mix),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. Each reads its input from Parquet in the shared folder."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
