"""Aid type classification for records whose label the crosswalk can't map."""

import json
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.parsing import parse_amount
from almoner.functions.text import match_key
from almoner.operators.cleaning import standardize_values
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_latest_records
from almoner.plans.registry import read_code_mapping
from almoner.scratch import materialize_with_metrics
from almoner.sources import open_store
from almoner.tables import AID_RECORDS

# Feature hashing keeps the model size fixed, however large the vocabulary of the notes grows.
TERM_BUCKETS = 2**13
AMOUNT_BANDS_PER_DOUBLING = 2


def classify_aid_type(
    spark: SparkSession, source: str, trained_until: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict each record's aid type from its note, channel and amount, using naive Bayes.

    Trains on the mapped records that arrived before `trained_until` and returns predictions for all
    other records. Returned rows with a ``known_type`` serve as a holdout set for evaluation.
    """
    store = open_store(spark, source)
    raw_records = store.read(
        AID_RECORDS.only("aid_label", "channel", "amount", "arrived_at", "note")
    )
    records = standardize_values(
        get_latest_records(raw_records, "aid_id"),
        "aid_label",
        read_code_mapping(store, "aid_type"),
        "known_type",
        spread_by="aid_id",
        unmapped=None,
        hot=HotKeys(raw_records, match_key("aid_label")),
    )
    is_training_row = (
        f"known_type IS NOT NULL AND to_date(arrived_at) < DATE '{trained_until}'"
    )
    records = records.select(
        "aid_id",
        "known_type",
        _extract_terms(),
        F.expr(is_training_row).alias("teaches"),
    )
    records, metrics = materialize_with_metrics(
        records, types="to_json(array_sort(collect_set(if(teaches, known_type, NULL))))"
    )
    aid_types = json.loads(metrics["types"])
    if not aid_types:
        return records.selectExpr(
            "aid_id",
            "known_type",
            "string(NULL) AS predicted_type",
            "double(NULL) AS confidence",
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS
    )
    records = hashing_tf.transform(records)
    label = F.array_position(F.lit(aid_types), F.col("known_type")) - 1
    model = NaiveBayes(smoothing=0.02).fit(
        records.where("teaches").withColumn("label", label)
    )
    return model.transform(records.where("NOT teaches")).select(
        "aid_id",
        "known_type",
        F.get(F.lit(aid_types), F.col("prediction").cast("int")).alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _extract_terms() -> Column:
    """Tokenise the full note, and append one term each for the channel and the amount band."""
    amount_band = F.floor(F.log2(parse_amount("amount")) * AMOUNT_BANDS_PER_DOUBLING)
    categorical_terms = F.array(
        F.concat_ws(":", F.lit("channel"), match_key("channel"), F.lit("")),
        F.concat_ws(":", F.lit("amount"), amount_band, F.lit("")),
    )
    note_terms = F.split(F.lower("note"), r"\P{L}+")
    return F.concat(F.coalesce(note_terms, F.array()), categorical_terms).alias("terms")
