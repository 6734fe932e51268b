"""Detection of duplicate and linked registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.text import document_key
from almoner.operators.graph import (
    connected_components,
    follow_pointers,
    build_shared_token_edges,
)
from almoner.operators.joins import lookup
from almoner.plans.registry import read_current_beneficiaries
from almoner.scratch import materialize
from almoner.sources import open_store


def resolve_merged_beneficiaries(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each registration to the surviving record at the end of its merge chain.

    The outcome is ``dangling`` if the chain ends at an unknown id, and ``cycle`` if it loops.
    """
    beneficiaries = read_current_beneficiaries(open_store(spark, source), "merged_into")
    return follow_pointers(beneficiaries, "beneficiary_id", "merged_into").selectExpr(
        "beneficiary_id", "outcome", "root AS survivor_id", "CAST(hops AS INT) AS hops"
    )


def linked_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Group registrations linked by a shared document or payout account, directly or transitively.

    Small groups are duplicates or families; large ones may be fraud rings.
    """
    beneficiaries = read_current_beneficiaries(
        open_store(spark, source), "document_no", "accounts"
    )
    beneficiaries = materialize(
        beneficiaries.select(
            "beneficiary_id", document_key("document_no").alias("document"), "accounts"
        )
    )
    # The prefixes keep a document from matching an account with the same digits.
    documents = beneficiaries.where("document IS NOT NULL")
    documents = documents.selectExpr("beneficiary_id", "concat('d', document) AS token")
    accounts = beneficiaries.selectExpr(
        "beneficiary_id", "explode(accounts) AS account"
    )
    accounts = accounts.where("account <> ''").selectExpr(
        "beneficiary_id", "concat('a', account)"
    )
    edges = build_shared_token_edges(
        documents.union(accounts), "beneficiary_id", "token"
    )

    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    linked = lookup(components, groups, "component", spread_by="node")
    return beneficiaries.join(
        linked, F.expr("beneficiary_id = node"), "left"
    ).selectExpr(
        "beneficiary_id",
        "coalesce(group_id, beneficiary_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
