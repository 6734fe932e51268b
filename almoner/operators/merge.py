"""Change detection for idempotent upserts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from almoner.operators.keys import fill_missing_keys, max_surrogate_key
from almoner.operators.versions import get_first_per_key
from almoner.scratch import materialize_with_metrics
from almoner.sizes import fits_broadcast


class Changes(NamedTuple):
    """The rows to insert into a table, and the keys of the rows to delete, if any."""

    rows: DataFrame
    outdated: DataFrame | None


def compute_changes(
    target_df: DataFrame,
    incoming_df: DataFrame,
    scope_df: DataFrame,
    key: str,
    force_condition: str = "false",
) -> Changes | None:
    """Return the changes that sync `target_df` to `incoming_df` for the keys in `scope_df`.

    A target row that differs only in ``batch_id`` is left unchanged, unless its row in `scope_df`
    satisfies the SQL predicate `force_condition`. Returns None if there are no changes.
    """
    values_sql = (
        f"struct({', '.join(name for name in target_df.columns if name != 'batch_id')})"
    )
    changed_df, metrics = materialize_with_metrics(
        scope_df.selectExpr(key, f"{force_condition} AS forced")
        .join(
            incoming_df.selectExpr(key, f"{values_sql} AS new", "batch_id"), key, "left"
        )
        .join(target_df.selectExpr(key, f"{values_sql} AS old"), key, "left")
        .where("NOT new <=> old OR (forced AND new IS NOT NULL)")
        .selectExpr(key, "new", "batch_id", "old IS NOT NULL AS is_stored"),
        changes="count(*)",
        outdated="count_if(is_stored)",
    )
    if not metrics["changes"]:
        return None
    outdated_df = changed_df.where("is_stored") if metrics["outdated"] else None
    return Changes(
        changed_df.where("new IS NOT NULL").select("new.*", "batch_id"), outdated_df
    )


def match_members(
    dimension_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    *,
    version: str | None = None,
    key_floor: int = 0,
) -> DataFrame:
    """Add a surrogate key and an ``action`` to the incoming members (one per natural key).

    An existing member keeps its key (the smallest, if duplicated) and is ``updated`` if an
    attribute differs, else ``unchanged``. If `version` names an attribute, only a higher version
    updates. A new member is ``inserted`` with a key greater than all existing keys and `key_floor`.
    """
    values_sql = f"struct({', '.join(attributes)})"
    existing_df = dimension_df.selectExpr(natural_key, surrogate_key, *attributes)
    incoming_keys_df = incoming_df.select(natural_key)
    if fits_broadcast(incoming_keys_df) and not fits_broadcast(existing_df):
        existing_df = existing_df.join(incoming_keys_df, natural_key, "semi")
    existing_df = get_first_per_key(existing_df, [natural_key], surrogate_key)
    existing_df = existing_df.selectExpr(
        natural_key, surrogate_key, f"{values_sql} AS _stored"
    )

    update_condition = (
        f"{version} > _stored.{version}" if version else f"NOT {values_sql} <=> _stored"
    )
    action_sql = f"""CASE WHEN {surrogate_key} IS NULL THEN 'inserted'
                      WHEN {update_condition} THEN 'updated' ELSE 'unchanged' END"""
    matched_df = incoming_df.join(existing_df, natural_key, "left").selectExpr(
        *incoming_df.columns, surrogate_key, f"{action_sql} AS action"
    )
    max_key = max_surrogate_key(dimension_df, surrogate_key, key_floor)
    return fill_missing_keys(matched_df, natural_key, surrogate_key, max_key)


def detect_fact_changes(
    facts_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version: str,
    valid_condition: str,
) -> DataFrame:
    """Return incoming rows (one per key) that change a fact, with ``action`` and the ``old`` fact.

    A row is stale and ignored if the existing fact has a higher version. Otherwise, a row that
    satisfies the SQL predicate `valid_condition` is ``inserted``, or ``updated`` if a value
    differs. For any other row, the existing fact is ``removed``.
    """
    compared_columns = (
        name for name in incoming_df.columns if name != key and name in facts_df.columns
    )
    unchanged_condition = " AND ".join(
        f"{name} <=> old.{name}" for name in compared_columns
    )
    action_sql = f"""CASE WHEN old.{version} > {version} THEN NULL
                      WHEN ({valid_condition}) IS NOT TRUE THEN if(old IS NULL, NULL, 'removed')
                      WHEN old IS NULL THEN 'inserted'
                      WHEN NOT ({unchanged_condition}) THEN 'updated' END"""
    old_values_sql = (
        f"struct({', '.join(name for name in facts_df.columns if name != key)}) AS old"
    )
    return (
        incoming_df.join(facts_df.selectExpr(key, old_values_sql), key, "left")
        .selectExpr("*", f"{action_sql} AS action")
        .where("action IS NOT NULL")
    )
