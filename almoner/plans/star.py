"""Star schema operations: upserting dimensions, writing facts, and joining facts to dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.dates import date_key
from almoner.operators.dimensions import build_calendar
from almoner.operators.joins import lookup
from almoner.operators.keys import UNKNOWN_MEMBER
from almoner.operators.merge import Changes, match_members
from almoner.operators.skew import HotKeys
from almoner.plans.registry import PERSON_ATTRIBUTES, PLACE_ATTRIBUTES
from almoner.schema import Table
from almoner.scratch import materialize, materialize_with_metrics
from almoner.sources import Span, Store, Transaction
from almoner.tables import DATED_FACTS, DATES, FACTS, PEOPLE, PLACES


@dataclass(frozen=True)
class UpsertResult:
    """The incoming rows of an upsert, with counts of inserted and matched keys."""

    rows: DataFrame
    inserted: int
    matched: int


@dataclass(frozen=True)
class UnknownMember:
    """The dimension member with a null natural key, referenced by facts that match no other."""

    key: int
    is_stored: bool


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: members are updated in place and surrogate keys never change."""

    table: Table
    natural_key: str
    attributes: tuple[str, ...]
    version: str | None = None

    @property
    def surrogate_key(self) -> str:
        return self.table.key[0]

    def unknown_member(self, mart: Store) -> UnknownMember:
        """Return the unknown member. Its key is -1, or min(key) - 1 if a legacy member uses -1."""
        key = self.surrogate_key
        stored_key, is_default_key_used, min_key = (
            mart.read(self.table.only(self.natural_key))
            .selectExpr(
                f"min({key}) FILTER (WHERE {self.natural_key} IS NULL)",
                f"bool_or({key} = {UNKNOWN_MEMBER})",
                f"min({key})",
            )
            .first()
        )
        if stored_key is not None:
            return UnknownMember(stored_key, is_stored=True)
        return UnknownMember(
            min_key - 1 if is_default_key_used else UNKNOWN_MEMBER, is_stored=False
        )

    def upsert(
        self,
        mart: Store,
        transaction: Transaction,
        incoming_df: DataFrame,
        key_floor: int = 0,
        *,
        overwrite: bool = True,
        unknown: UnknownMember | None = None,
    ) -> UpsertResult:
        """Stage inserts, updates if `overwrite` is set, and the `unknown` member if not yet stored.

        The result contains every incoming member with its surrogate key and ``action``.
        """
        target_table = self.table.only(self.natural_key, *self.attributes)
        if mart.fetches_rows and mart.has(target_table):
            key_floor = max(
                key_floor, mart.greatest(target_table, Span(self.surrogate_key)) or 0
            )
        matched_df = match_members(
            mart.read_for(target_table, incoming_df.select(self.natural_key)),
            incoming_df,
            self.natural_key,
            self.surrogate_key,
            self.attributes,
            version=self.version,
            key_floor=key_floor,
        )
        members_df, metrics = materialize_with_metrics(
            (
                matched_df
                if overwrite
                else matched_df.replace("updated", "unchanged", "action")
            ),
            members="count(*)",
            inserted="count_if(action = 'inserted')",
            updated="count_if(action = 'updated')",
        )
        staged_df = members_df.where("action <> 'unchanged'")
        if needs_unknown := unknown and not unknown.is_stored:
            staged_df = _with_unknown_member(
                staged_df, f"{unknown.key}L AS {self.surrogate_key}"
            )
        if metrics["inserted"] or metrics["updated"] or needs_unknown:
            outdated_df = (
                members_df.where("action = 'updated'") if metrics["updated"] else None
            )
            transaction.write(self.table, staged_df, outdated_df)
        return UpsertResult(
            members_df, metrics["inserted"], metrics["members"] - metrics["inserted"]
        )

    def describe(
        self,
        mart: Store,
        df: DataFrame,
        *columns: str,
        how: str = "left",
        spread_by: str = "aid_id",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Add the given dimension columns to `df` by joining on the surrogate key."""
        members_df = mart.read(self.table.only(*columns))
        return lookup(
            df, members_df, self.surrogate_key, how, spread_by=spread_by, hot=hot
        )


PERSON_DIMENSION = Dimension(PEOPLE, "beneficiary_id", PERSON_ATTRIBUTES)
PLACE_DIMENSION = Dimension(PLACES, "locality_id", PLACE_ATTRIBUTES)

# Fact columns after surrogate keys are resolved to natural keys.
NATURAL_FACT_COLUMNS = (
    "aid_id",
    "revision",
    "beneficiary_id",
    "locality_id",
    "granted_on",
    "aid_type",
    "amount",
    "vulnerability",
)


def with_surrogate_keys(
    facts_df: DataFrame,
    upsert_results: Sequence[UpsertResult],
    spread_by: str,
    probe: DataFrame,
) -> DataFrame:
    """Add the upserted person and place surrogate keys, detecting hot keys in `probe`."""
    for dimension, result in zip((PERSON_DIMENSION, PLACE_DIMENSION), upsert_results):
        join_key = dimension.natural_key
        keys_df = result.rows.selectExpr(join_key, dimension.surrogate_key)
        facts_df = lookup(
            facts_df,
            keys_df,
            join_key,
            spread_by=spread_by,
            hot=HotKeys(probe, join_key),
        )
    return facts_df


def write_facts(mart: Store, transaction: Transaction, changes: Changes) -> None:
    """Stage fact changes. If the date dimension exists, extend it and add date keys to the facts."""
    if not mart.has(DATES):
        transaction.write(FACTS, *changes)
        return
    facts_df = materialize(_with_date_key(changes.rows))
    stored_dates_df = mart.read(DATES)
    dates_df = build_calendar(
        facts_df.select("granted_on").union(stored_dates_df.select("calendar_date")),
        "granted_on",
    )
    transaction.write(DATES, dates_df.join(stored_dates_df, "date_sk", "anti"))
    transaction.write(DATED_FACTS, facts_df, changes.outdated)


def enforce_referential_integrity(
    mart: Store,
    transaction: Transaction,
    changes: Changes | None,
    unknown_members: Sequence[UnknownMember],
) -> None:
    """Stage all facts, including `changes`, so that each foreign key matches exactly one member.

    Null or orphaned person and place keys are mapped to `unknown_members`. This is a one-time
    rewrite of the fact table: afterwards, `write_facts` maintains referential integrity.
    """
    stored_df = facts_df = mart.read(FACTS)
    if changes and changes.outdated is not None:
        facts_df = facts_df.join(changes.outdated.select("aid_id"), "aid_id", "anti")
    for dimension, member in zip((PERSON_DIMENSION, PLACE_DIMENSION), unknown_members):
        key = dimension.surrogate_key
        natural_key = dimension.natural_key
        facts_df = dimension.describe(
            mart, facts_df, natural_key, hot=HotKeys(stored_df, key)
        )
        facts_df = facts_df.withColumn(
            key, F.expr(f"if({natural_key} IS NULL, {member.key}L, {key})")
        )
    facts_df = _with_date_key(facts_df)
    facts_df = materialize(
        facts_df.union(_with_date_key(changes.rows)) if changes else facts_df
    )
    dates_df = _with_unknown_member(
        build_calendar(facts_df, "granted_on"), f"{UNKNOWN_MEMBER} AS date_sk"
    )
    transaction.overwrite(DATES, dates_df)
    transaction.overwrite(DATED_FACTS, facts_df)


def _with_date_key(facts_df: DataFrame) -> DataFrame:
    date_sk = F.coalesce(date_key("granted_on"), F.lit(UNKNOWN_MEMBER))
    return DATED_FACTS.conform(facts_df.withColumn("date_sk", date_sk))


def _with_unknown_member(members_df: DataFrame, key_expr: str) -> DataFrame:
    unknown_df = members_df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        key_expr
    )
    return members_df.unionByName(unknown_df, allowMissingColumns=True)


def read_facts_with_natural_keys(mart: Store) -> DataFrame:
    """Read all facts with ``beneficiary_id`` and ``locality_id``, which are null for orphaned keys."""
    facts_df = mart.read(FACTS)
    with_person_df = PERSON_DIMENSION.describe(mart, facts_df, "beneficiary_id")
    return PLACE_DIMENSION.describe(
        mart, with_person_df, "locality_id", hot=HotKeys(facts_df, "place_sk")
    )


def aggregate_facts_by_member(
    mart: Store,
    facts_df: DataFrame,
    *,
    by: Sequence[str] = (),
    person: Sequence[str] = (),
    place: Sequence[str] = (),
    measures: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Pre-aggregate facts per dimension member, then join the requested dimension columns.

    Groups by the SQL expressions in `by` and by the surrogate key of each requested dimension.
    Returns ``grants``, ``amount`` and any additional `measures`. Aggregating before the join
    reduces skew: a member with a third of the facts shrinks to a few rows. With ``how="inner"``,
    facts with orphaned keys are dropped.
    """
    keys = [
        key for key, columns in (("person_sk", person), ("place_sk", place)) if columns
    ]
    agg_exprs = ("count(*) AS grants", "sum(amount) AS amount", *measures)
    agg_df = facts_df.groupBy(*keys, *map(F.expr, by)).agg(*map(F.expr, agg_exprs))
    if place:
        # The join can still be skewed, since a large place has one row per person.
        hot_keys = HotKeys(facts_df, "place_sk")
        agg_df = PLACE_DIMENSION.describe(
            mart, agg_df, *place, how=how, spread_by=keys[0], hot=hot_keys
        )
    if person:
        agg_df = agg_df.join(mart.read(PEOPLE.only(*person)), "person_sk", how)
    return agg_df
