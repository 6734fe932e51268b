"""Worklists and suggested fixes for curators correcting the source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.geo import is_valid_coordinate
from almoner.functions.numbers import decimal_sum
from almoner.functions.text import NULL_MARKERS, match_key
from almoner.operators.joins import lookup, orphans
from almoner.operators.nearest import nearest_site, nearest_spelling
from almoner.operators.ordering import rank_descending
from almoner.operators.versions import get_latest_records
from almoner.plans.extract import extract
from almoner.plans.registry import (
    CODED_COLUMNS,
    Registry,
    read_code_mapping,
    read_current_beneficiaries,
)
from almoner.plans.transform import route_records
from almoner.scratch import materialize
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, CODE_MAP, LOCALITIES


def curation_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Rank broken references by the total amount of the records they block.

    ``ref_id`` identifies what to fix: the locality if it is unknown, otherwise the beneficiary.
    """
    store = open_store(spark, source)
    unresolved = route_records(extract(store), Registry(store)).where(
        "in_scope IS NULL"
    )
    ref_id = F.expr(
        "if(outcome = 'orphan_locality', locality_id, beneficiary_id) AS ref_id"
    )
    backlog = unresolved.groupBy(F.expr("outcome AS reason"), ref_id).agg(
        F.expr("count(*) AS records"),
        decimal_sum("exact_amount").alias("held_amount"),
        F.expr("min(arrived_at) AS waiting_since"),
    )
    return rank_descending(backlog, "held_amount", "priority", tie_break="ref_id")


def unmapped_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the aid type and channel values missing from the crosswalk, with their frequencies."""
    store = open_store(spark, source)
    records = get_latest_records(
        store.read(AID_RECORDS.only("aid_label", "channel", "arrived_at")), "aid_id"
    )
    stack_args = ", ".join(
        f"'{code_set}', {column}" for code_set, column in CODED_COLUMNS.items()
    )
    unpivot_expr = f"stack({len(CODED_COLUMNS)}, {stack_args}) AS (code_set, typed)"
    # Pre-aggregate by raw value so that each is normalised once, not once per record.
    raw_counts = (
        records.selectExpr(unpivot_expr, "arrived_at")
        .groupBy("code_set", "typed")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(arrived_at) AS first_seen"),
            F.expr("max(arrived_at) AS last_seen"),
        )
    )
    key_counts = raw_counts.groupBy(
        "code_set", match_key("typed").alias("match_key")
    ).agg(
        F.expr("sum(records) AS records"),
        F.expr("count(*) AS spellings"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )
    mapped_keys = store.read(CODE_MAP).selectExpr("code_set", "variant AS match_key")
    return key_counts.where("match_key <> ''").join(
        mapped_keys, ["code_set", "match_key"], "anti"
    )


def suggest_code_mappings(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Suggest crosswalk rows by fuzzy matching unmapped codes against known variants.

    ``candidates`` counts the variants tied for the smallest edit distance. If their mappings
    conflict, ``standard`` is left null for manual review. Null markers get no suggestion.
    """
    is_null_marker = F.lower("match_key").isin(*NULL_MARKERS)
    unmapped = materialize(unmapped_codes(spark, source).where(~is_null_marker))
    store, suggestions = open_store(spark, source), []
    for code_set in CODED_COLUMNS:
        codes = unmapped.where(f"code_set = '{code_set}'")
        variants = read_code_mapping(store, code_set).withColumnRenamed(
            "variant", "match_key"
        )
        matches = nearest_spelling(codes, variants, "match_key", "standard", max_edits)
        suggestions.append(codes.join(matches, "match_key"))
    return reduce(DataFrame.unionByName, suggestions).selectExpr(
        "code_set",
        "match_key AS variant",
        "if(unanimous, standard, NULL) AS standard",
        "distance",
        "candidates",
        "records",
    )


def suggest_locality_by_name(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match addresses to locality names for beneficiaries without a known locality.

    A ``candidates`` count above one means that the name alone is ambiguous.
    """
    store = open_store(spark, source)
    localities = store.read(LOCALITIES.only("locality")).withColumn(
        "name", match_key("locality")
    )
    beneficiaries = read_current_beneficiaries(store, "locality_id", "address.place")
    unresolved = orphans(
        beneficiaries, localities, "locality_id", spread_by="beneficiary_id"
    )
    unresolved = materialize(
        unresolved.select("beneficiary_id", match_key("place").alias("name"))
    )
    matches = nearest_spelling(unresolved, localities, "name", "locality_id", max_edits)
    return lookup(unresolved, matches, "name", spread_by="beneficiary_id").selectExpr(
        "beneficiary_id",
        "locality_id AS suggested_id",
        "distance",
        "coalesce(candidates, 0) AS candidates",
    )


def suggest_locality_by_position(
    spark: SparkSession, source: str, radius_km: float = 25.0
) -> DataFrame:
    """Find each geocoded beneficiary's nearest locality and compare it with the recorded one."""
    store = open_store(spark, source)
    has_valid_coords = is_valid_coordinate("lat", "lon")
    beneficiaries = read_current_beneficiaries(
        store, "locality_id", "address.lat", "address.lon"
    )
    localities = store.read(LOCALITIES.only("lat", "lon")).toDF(
        "suggested_id", "lat", "lon"
    )
    nearest = nearest_site(
        beneficiaries.where(has_valid_coords),
        localities.where(has_valid_coords),
        "suggested_id",
        radius_km,
    )
    return nearest.selectExpr(
        "beneficiary_id",
        "locality_id",
        "suggested_id",
        "distance_km",
        "(locality_id = suggested_id) IS TRUE AS agrees",
    )
