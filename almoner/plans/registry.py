"""Reference data for validating assistance records: people, localities and code mappings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import clean_text, match_key
from almoner.operators.cleaning import standardize_values
from almoner.operators.joins import lookup
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_latest_records
from almoner.plans.extract import Extent
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.scratch import materialize
from almoner.sizes import fits_broadcast
from almoner.sources import Store
from almoner.tables import APPLIED_FIXES, BENEFICIARIES, CODE_MAP, LOCALITIES

PERSON_ATTRIBUTES = ("full_name", "sex", "birth_date", "locality_id")
PLACE_ATTRIBUTES = ("locality", "department")
REGISTRATIONS = BENEFICIARIES.only(*PERSON_ATTRIBUTES, "raw_score")
LOCALITY_LOOKUP = LOCALITIES.only(*PLACE_ATTRIBUTES, "province")
# Maps each code set to the record column that holds its raw value.
CODED_COLUMNS = {"aid_type": "aid_label", "channel": "channel"}


def read_current_beneficiaries(source: Store, *columns: str) -> DataFrame:
    """Read the latest revision of each beneficiary, with the given columns or nested fields."""
    table = BENEFICIARIES.only(*(column.partition(".")[0] for column in columns))
    return get_latest_records(
        source.read(table).selectExpr(*table.key, *columns), "beneficiary_id"
    )


def get_current_people(registrations_df: DataFrame, policy: Policy) -> DataFrame:
    """Return the latest revision of each beneficiary, with a cleaned name and ``vulnerability``."""
    derived_cols = {
        "full_name": clean_text("full_name"),
        "vulnerability": policy.vulnerability(),
    }
    return (
        get_latest_records(registrations_df, "beneficiary_id")
        .withColumns(derived_cols)
        .drop("raw_score")
    )


def read_code_mapping(source: Store, code_set: str) -> DataFrame:
    """Read the mapping from ``variant`` spellings to ``standard`` values for one code set."""
    return source.read(CODE_MAP).where(F.col("code_set") == code_set).drop("code_set")


def with_standard_codes(
    records_df: DataFrame, source: Store, raw_df: DataFrame
) -> DataFrame:
    """Standardize aid type and channel, sampling hot keys from the upstream `raw_df`."""
    for code_set, raw_col in CODED_COLUMNS.items():
        mapping_df = read_code_mapping(source, code_set)
        hot_keys = HotKeys(raw_df, match_key(raw_col))
        records_df = standardize_values(
            records_df, raw_col, mapping_df, code_set, spread_by="aid_id", hot=hot_keys
        )
    return records_df


def read_applied_fixes(mart: Store) -> DataFrame | None:
    """Read the curator fixes applied to the mart, or return None if the table does not exist."""
    return mart.read(APPLIED_FIXES) if mart.has(APPLIED_FIXES) else None


class Registry:
    """Lazily loaded source lookup tables, prepared for record routing.

    If `batch` is given, people that it does not reference may be omitted.
    If a beneficiary's locality is null, unmatched or has no province, the locality from `fixes` is
    used instead. The source therefore takes precedence again as soon as it is corrected.
    """

    def __init__(
        self,
        source: Store,
        policy: Policy = DEFAULT_POLICY,
        batch: Extent | None = None,
        fixes: DataFrame | None = None,
    ):
        self._source = source
        self._policy = policy
        self._batch = batch
        self._fixes = fixes

    @cached_property
    def people(self) -> DataFrame:
        """One row per beneficiary. ``is_fixed`` marks localities overridden by a curator fix."""
        if self._batch:
            batch_keys_df = self._batch.batch.select("beneficiary_id")
            registrations_df = self._source.read_for(REGISTRATIONS, batch_keys_df)
            if not fits_broadcast(registrations_df):
                registrations_df = self._batch.narrow(
                    registrations_df, "beneficiary_id"
                )
        else:
            registrations_df = self._source.read(REGISTRATIONS)
        people_df = get_current_people(registrations_df, self._policy)
        if self._fixes is None:
            return people_df.withColumn("is_fixed", F.lit(False))
        scope_df = self.localities.select("locality_id", "in_scope")
        fixes_df = self._fixes.selectExpr(
            "beneficiary_id", "fix_id", "locality_id AS chosen_id"
        )
        return (
            lookup(people_df, scope_df, "locality_id", spread_by="beneficiary_id")
            .join(fixes_df, "beneficiary_id", "left")
            .withColumn("is_fixed", F.expr("in_scope IS NULL AND fix_id IS NOT NULL"))
            .withColumn("locality_id", F.expr("if(is_fixed, chosen_id, locality_id)"))
            .select(*people_df.columns, "is_fixed")
        )

    @cached_property
    def localities(self) -> DataFrame:
        """One row per locality. ``in_scope`` is null where its province is unknown."""
        localities_df = self._source.read(LOCALITY_LOOKUP)
        return localities_df.withColumn("in_scope", self._policy.in_scope()).drop(
            "province"
        )

    @cached_property
    def aid_types(self) -> DataFrame:
        return read_code_mapping(self._source, "aid_type")

    def pinned(self) -> Registry:
        """Return a snapshot with `people` materialized, for reuse across a series of batches."""
        snapshot = Registry(self._source, self._policy)
        snapshot.people = materialize(self.people)
        snapshot.localities, snapshot.aid_types = self.localities, self.aid_types
        return snapshot
