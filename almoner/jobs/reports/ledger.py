"""A ledger of source revisions that lets finance audit each correction."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.ordering import with_previous
from almoner.plans.extract import extract
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import Registry
from almoner.plans.transform import ACCEPTED_FILTER, route_records
from almoner.sources import open_store

_POSITION = f"if({ACCEPTED_FILTER}, struct(beneficiary_id, granted_on, exact_amount AS amount), NULL)"


def correction_ledger(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return signed postings for revisions that change the accepted beneficiary, date or amount.

    Each change posts a ``reversal`` of the previous revision and an ``entry`` for the new one, in
    each case only if that revision is accepted. A record's postings therefore sum to its current
    amount, or to 0. Revisions are ordered by number because source timestamps are unreliable.
    """
    store = open_store(spark, source)
    extracted_df = extract(store)
    revisions_df = route_records(
        extracted_df, Registry(store, policy), per=["revision"]
    ).selectExpr(
        "aid_id", "revision", "arrived_at AS posted_at", f"{_POSITION} AS stands_for"
    )
    unpivot_expr = "stack(2, 'reversal', previous.stands_for, 'entry', stands_for) AS (posting, posted)"
    return (
        with_previous(
            revisions_df, ["aid_id"], ["revision", "stands_for"], probe=extracted_df
        )
        .where("NOT stands_for <=> previous.stands_for")
        .selectExpr("aid_id", "revision", "posted_at", unpivot_expr)
        .where("posted IS NOT NULL")
        .selectExpr(
            "aid_id",
            "revision",
            "posting",
            "posted_at",
            "posted.beneficiary_id",
            "posted.granted_on",
            "if(posting = 'reversal', -posted.amount, posted.amount) AS amount",
        )
    )
