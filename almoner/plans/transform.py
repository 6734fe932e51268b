"""The transform stage: assign each record an outcome and prepare the result for the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import match_key
from almoner.operators.cleaning import UNKNOWN, standardize_values
from almoner.operators.joins import lookup
from almoner.operators.rules import get_first_failed_rule
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_first_per_key
from almoner.plans.extract import EXTRACTED_RECORDS
from almoner.plans.registry import PERSON_ATTRIBUTES, PLACE_ATTRIBUTES, Registry
from almoner.schema import Table
from almoner.scratch import materialize
from almoner.sizes import fits_broadcast
from almoner.tables import CURATION, INDEX, PEOPLE, TEXT

# A record's outcome is the first rule it fails, or "accepted". Referential checks run before the
# province check: an orphan has no province, and must go to curation rather than be filtered out.
LOCATION_RULES = {
    "orphan_beneficiary": "is_listed",
    "missing_locality": "locality_id IS NOT NULL",
    "orphan_locality": "in_scope IS NOT NULL",
    "out_of_scope": "in_scope",
}
ROUTING_RULES = {**LOCATION_RULES, "invalid_amount": "exact_amount IS NOT NULL"}
ACCEPTED_FILTER = "outcome = 'accepted'"
OUT_OF_SCOPE_FILTER = "outcome = 'out_of_scope'"
CURATION_FILTER = "outcome NOT IN ('accepted', 'out_of_scope')"

TRANSFORMED_RECORDS = Table(
    "transformed records",
    {
        **EXTRACTED_RECORDS.types,
        **{name: PEOPLE.types[name] for name in PERSON_ATTRIBUTES},
        "vulnerability": INDEX,
        "aid_type": TEXT,
        "outcome": TEXT,
    },
    key=("aid_id",),
)
# Raw values needed only for curation. They are set to null in all other records.
_CURATION_COLUMNS = ("aid_label", "channel", "amount", "arrived_at")


def build_control_total_exprs(predicate: str = "true") -> dict[str, str]:
    """Build SQL aggregates for records matching `predicate`: counts per route and accepted amount."""
    accepted_amount = f"if({predicate} AND {ACCEPTED_FILTER}, CAST(exact_amount AS DECIMAL(38,4)), NULL)"
    return {
        "accepted": f"count_if({predicate} AND {ACCEPTED_FILTER})",
        "curated": f"count_if({predicate} AND {CURATION_FILTER})",
        "out_of_scope": f"count_if({predicate} AND {OUT_OF_SCOPE_FILTER})",
        "accepted_amount": f"coalesce(sum({accepted_amount}), 0)",
    }


def get_current_records(extracted_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each record's latest revision in each `per` group, nulling amounts with a minus sign."""
    unsigned_amount = F.expr("if(startswith(amount, '-'), NULL, exact_amount)")
    records_df = extracted_df.withColumn("exact_amount", unsigned_amount)
    return get_first_per_key(records_df, ["aid_id", *per], "revision DESC")


def route_records(
    extracted_df: DataFrame,
    registry: Registry,
    person_columns: Sequence[str] = (),
    per: Sequence[str] = (),
    by_id: bool = False,
) -> DataFrame:
    """Add an ``outcome`` to each row of `get_current_records`, without dropping or duplicating any.

    Also adds the beneficiary's locality and `person_columns`, and the locality's names.
    With `by_id`, full records are shuffled only once and stay partitioned by ``aid_id`` for
    downstream joins: only their key columns are shuffled for the join with a large registry.
    """
    hot_keys = HotKeys(extracted_df, "beneficiary_id")
    key_columns = ["aid_id", *per]
    records_df = get_current_records(extracted_df, per)
    if (
        by_id
        and not fits_broadcast(registry.people)
        and _has_no_null_keys(extracted_df, key_columns)
    ):
        extra_columns = [
            name for name in ("revision", "beneficiary_id") if name not in key_columns
        ]
        enriched_df = enrich_with_location(
            extracted_df.select(*key_columns, *extra_columns),
            registry,
            person_columns,
            "aid_id, revision",
            hot_keys,
        )
        records_df = records_df.join(
            get_first_per_key(enriched_df, key_columns, "revision DESC").drop(
                *extra_columns
            ),
            key_columns,
            "left",
        )
    else:
        records_df = enrich_with_location(
            records_df, registry, person_columns, "aid_id", hot_keys
        )
    outcome = get_first_failed_rule(ROUTING_RULES, otherwise="accepted")
    return records_df.withColumn("outcome", outcome).drop("is_listed")


def _has_no_null_keys(df: DataFrame, key_columns: Sequence[str]) -> bool:
    """Return whether all keys are non-null, so that joining back on them matches every row."""
    return not df.where(" OR ".join(f"{name} IS NULL" for name in key_columns)).count()


def enrich_with_location(
    df: DataFrame,
    registry: Registry,
    person_columns: Sequence[str],
    spread_by: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the columns needed by `LOCATION_RULES`, plus the beneficiary's `person_columns`."""
    people_df = registry.people.selectExpr(
        "beneficiary_id", "locality_id", *person_columns, "true is_listed"
    )
    df = lookup(df, people_df, "beneficiary_id", spread_by=spread_by, hot=hot_keys)
    hot_localities = HotKeys(people_df, "locality_id")
    return lookup(
        df, registry.localities, "locality_id", spread_by=spread_by, hot=hot_localities
    )


def transform(
    extracted_df: DataFrame,
    registry: Registry,
    per: Sequence[str] = (),
    by_id: bool = True,
) -> DataFrame:
    """Route the records and add the columns the loader needs to build facts and dimensions."""
    EXTRACTED_RECORDS.check(extracted_df.schema)
    person_columns = "full_name", "sex", "birth_date", "vulnerability"
    routed_df = route_records(extracted_df, registry, person_columns, per, by_id)
    standardized_df = _with_aid_type(routed_df, extracted_df, registry)
    TRANSFORMED_RECORDS.check(standardized_df.schema)
    select_exprs = (
        (
            f"if({CURATION_FILTER}, {name}, NULL) AS {name}"
            if name in _CURATION_COLUMNS
            else name
        )
        for name in TRANSFORMED_RECORDS.columns
    )
    return standardized_df.selectExpr(*select_exprs, *per)


def _with_aid_type(
    records_df: DataFrame, extracted_df: DataFrame, registry: Registry
) -> DataFrame:
    """Add the standardized ``aid_type``. Large batches standardize each distinct label only once."""
    aid_types = registry.aid_types
    if fits_broadcast(extracted_df):
        hot_keys = HotKeys(extracted_df, match_key("aid_label"))
        return standardize_values(
            records_df,
            "aid_label",
            aid_types,
            "aid_type",
            spread_by="aid_id",
            hot=hot_keys,
        )
    labels_df = extracted_df.select("aid_label").distinct()
    hot_keys = HotKeys(extracted_df, "aid_label")
    mapping_df = materialize(
        standardize_values(
            labels_df, "aid_label", aid_types, "aid_type", spread_by="aid_label"
        )
    )
    standardized_df = lookup(
        records_df, mapping_df, "aid_label", spread_by="aid_id", hot=hot_keys
    )
    return standardized_df.fillna({"aid_type": UNKNOWN})


def build_facts(records_df: DataFrame) -> DataFrame:
    """Build facts with natural keys from accepted transformed records. Requires ``batch_id``."""
    return records_df.where(ACCEPTED_FILTER).selectExpr(
        "aid_id",
        "revision",
        "beneficiary_id",
        "locality_id",
        "granted_on",
        "aid_type",
        "exact_amount AS amount",
        "vulnerability",
        "batch_id",
    )


def build_person_members(records_df: DataFrame) -> DataFrame:
    """Build one person dimension member for each beneficiary with an accepted record."""
    people_df = records_df.where(ACCEPTED_FILTER).selectExpr(
        "beneficiary_id", *PERSON_ATTRIBUTES, "batch_id"
    )
    return get_first_per_key(people_df, ["beneficiary_id"], "batch_id")


def build_place_members(records_df: DataFrame, registry: Registry) -> DataFrame:
    """Build one place dimension member for each locality with an accepted record."""
    locality_ids_df = records_df.where(ACCEPTED_FILTER).select("locality_id").distinct()
    places_df = registry.localities.selectExpr("locality_id", *PLACE_ATTRIBUTES)
    return places_df.join(locality_ids_df, "locality_id", "semi")


def build_curation_records(records_df: DataFrame) -> DataFrame:
    """Return orphaned and invalid records with their raw values, using the outcome as the reason."""
    return CURATION.conform(
        records_df.where(CURATION_FILTER).withColumnRenamed("outcome", "reason")
    )
