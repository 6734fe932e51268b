"""Queries that run the text operators on a directory of tables with production settings.

Each query takes a Spark session and the directory, and reports on every row of ``documents``. Texts
and token lists are reported as digests; the underlying operators return them in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.bpe import BytePairTokenizer, round_trip
from almoner.llm.columns import is_held_out, text_or_empty
from almoner.llm.exact_dedup import exact_duplicate_groups
from almoner.llm.language import LanguageModel, fit_language_model, identify_languages
from almoner.llm.line_dedup import remove_repeated_runs
from almoner.llm.mixing import cycled_weights, plan_mix
from almoner.llm.quality import clean_and_assess_quality
from almoner.llm.sharding import assign_shards, shard_of
from almoner.llm.simhash import near_duplicate_groups
from almoner.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = {"volume": 1.5, "max_copies": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
NUM_SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_HEADER_BYTES = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_language_detector(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.where(~is_held_out()))


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text."""
    return round_trip(
        docs.select("doc_id", "text"), BytePairTokenizer.from_file()
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least 3 lines or 50 words, keeping the first occurrence."""
    return remove_repeated_runs(read_table(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir)
    return plan_mix(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir), **SIMHASH_PARAMS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The 20% holdout is excluded from training."""
    docs = read_table(spark, data_dir)
    return identify_languages(docs, train_language_detector(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the copy to keep."""
    return exact_duplicate_groups(read_table(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    doc_sizes = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(doc_sizes, "doc_id", NUM_SHARDS)
    return sharded.withColumn("grown_shard", shard_of("doc_id", NUM_SHARDS + 1))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts, and whether it is kept."""
    return clean_and_assess_quality(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "sha2(cleaned_text, 256) AS cleaned_sha256",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 20% holdout is excluded from training."""
    docs = read_table(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    language_model = fit_language_model(
        docs.where(~is_held_out()), rows_per_language=None
    )
    toxicity_model = fit_toxicity_model(docs, train_labels, language_model)
    return score_toxicity(docs, toxicity_model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "lang_pred"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, and digests of its token ids and decoded text."""
    return token_digests(read_table(spark, data_dir)).drop("token_ids")
