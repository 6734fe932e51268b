"""Buffer records that arrive before their beneficiary is registered.

Outcomes depend on the timestamps in the rows, never on delivery order.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from almoner.concurrency import run_concurrently
from almoner.operators.joins import lookup
from almoner.operators.skew import HotKeys
from almoner.operators.versions import get_first_per_key
from almoner.plans.audit import AuditRecord, audited
from almoner.plans.extract import RECORDS
from almoner.schema import Table
from almoner.scratch import materialize_with_metrics
from almoner.sources import Store
from almoner.streaming.feeds import MicroBatch, Sink, select_declared_columns
from almoner.tables import BENEFICIARIES, LONG, TEXT, TIMESTAMP

GRACE_PERIOD = timedelta(days=14)

REGISTRATION_TIMES = Table(
    "registration_times",
    {"beneficiary_id": LONG, "registered_at": TIMESTAMP},
    key=("beneficiary_id",),
    optional=True,
)
WAITING_RECORDS = Table(
    "waiting_records",
    {**RECORDS.types, "deadline": TIMESTAMP},
    RECORDS.key,
    optional=True,
)
RELEASED_LATE_RECORDS = replace(
    WAITING_RECORDS,
    name="released_late",
    types={**RECORDS.types, "registered_at": TIMESTAMP},
)
EXPIRED_RECORDS = replace(
    WAITING_RECORDS, name="curation_expired", types={**RECORDS.types, "reason": TEXT}
)

_EXPIRED_SELECT_EXPRS = ("*", "'not_registered_in_time' AS reason")


def hold_for_parents(
    records: DataFrame,
    registry_changes: DataFrame,
    sink: Sink,
    patience: timedelta = GRACE_PERIOD,
    registry_complete_until: Callable[[], datetime | None] = lambda: None,
) -> StreamingQuery:
    """Route records that precede their beneficiary's first revision to one of three tables.

    Records go to `RELEASED_LATE_RECORDS` if that revision follows within the grace period
    `patience`, `EXPIRED_RECORDS` if it follows later, and `WAITING_RECORDS` until it is seen.

    Each micro-batch calls `registry_complete_until` for a watermark up to which this stream has
    already received all registrations, and expires records with a deadline at or before it.
    If there is no watermark, call `expire_waiting` to expire them.
    """
    registered_at_expr = "if(revision = 1, updated_at, NULL) AS registered_at"
    registrations_df = select_declared_columns(
        registry_changes, BENEFICIARIES.only("updated_at")
    )
    deadline_expr = (
        f"arrived_at + INTERVAL {patience.total_seconds():f} SECONDS AS deadline"
    )
    with_deadline_df = select_declared_columns(records, RECORDS).selectExpr(
        "*", deadline_expr
    )
    stream_df = with_deadline_df.unionByName(
        registrations_df.selectExpr("*", registered_at_expr), allowMissingColumns=True
    )

    def process_batch(batch: MicroBatch) -> None:
        _route_micro_batch(batch, sink.mart, registry_complete_until())

    return sink.start(stream_df, "stream late parents", process_batch)


def _route_micro_batch(
    batch: MicroBatch, mart: Store, watermark: datetime | None
) -> None:
    """Classify the records of the batch's beneficiaries and write only the state changes."""
    is_overdue = f"deadline <= TIMESTAMP_NTZ '{watermark}'" if watermark else "false"
    beneficiary_ids_df = batch.rows.select("beneficiary_id")
    stored_parents_df, waiting_df = (
        batch.extent.narrow(mart.read_for(table, beneficiary_ids_df), "beneficiary_id")
        for table in (REGISTRATION_TIMES, WAITING_RECORDS)
    )
    if watermark:
        waiting_df = waiting_df.unionByName(
            mart.read(WAITING_RECORDS).where(is_overdue)
        )
    incoming_parents_df = REGISTRATION_TIMES.conform(
        batch.rows.where("registered_at IS NOT NULL")
    ).distinct()
    incoming_records_df = WAITING_RECORDS.conform(
        batch.rows.dropna(subset=["aid_id", "beneficiary_id"])
    )
    candidates_df = incoming_records_df.selectExpr("*", "false AS waited").unionByName(
        waiting_df.selectExpr("*", "true AS waited")
    )
    joined_df = lookup(
        get_first_per_key(candidates_df, WAITING_RECORDS.key, "waited DESC"),
        incoming_parents_df.unionByName(stored_parents_df).distinct(),
        "beneficiary_id",
        spread_by="aid_id",
        hot=HotKeys(incoming_records_df, "beneficiary_id"),
    )
    state_expr = f"""CASE WHEN registered_at <= arrived_at THEN if(waited, 'passed', NULL)
                     WHEN registered_at <= deadline THEN 'released'
                     WHEN registered_at IS NOT NULL OR {is_overdue} THEN 'expired'
                     WHEN NOT waited THEN 'waiting' END"""
    changed_df, counts = materialize_with_metrics(
        joined_df.selectExpr(*_EXPIRED_SELECT_EXPRS, f"{state_expr} AS state").where(
            "state IS NOT NULL"
        ),
        done_waiting="count_if(waited)",
        **{
            state: f"count_if(state = '{state}')"
            for state in ("released", "expired", "waiting")
        },
    )

    write = batch.transaction.write
    new_parents_df = incoming_parents_df.join(
        stored_parents_df, "beneficiary_id", "anti"
    )
    writes = [partial(write, REGISTRATION_TIMES, new_parents_df)]
    if counts["waiting"] or counts["done_waiting"]:
        resolved_df = changed_df.where("waited") if counts["done_waiting"] else None
        writes.append(
            partial(
                write,
                WAITING_RECORDS,
                changed_df.where("state = 'waiting'"),
                resolved_df,
            )
        )
    for state, table in (
        ("released", RELEASED_LATE_RECORDS),
        ("expired", EXPIRED_RECORDS),
    ):
        if counts[state]:
            # Skip redelivered records whose outcome has already been written.
            existing_keys_df = batch.extent.stored_in(mart, table.only())
            inserts_df = changed_df.where(f"state = '{state}'").join(
                existing_keys_df, list(table.key), "anti"
            )
            writes.append(partial(write, table, inserts_df))
    run_concurrently(changed_df.sparkSession, *writes)


def expire_waiting(
    mart: Store, registry_complete_until: datetime | None = None
) -> None:
    """Move waiting records that have missed their registration deadline to curation.

    All registrations up to `registry_complete_until` must have been delivered. None means the
    input has ended, so every waiting record expires.
    """
    mart.refresh()
    with audited(mart, AuditRecord("expire waiting")) as transaction:
        overdue_df = mart.read(WAITING_RECORDS)
        if registry_complete_until:
            overdue_df = overdue_df.where(
                f"deadline <= TIMESTAMP_NTZ '{registry_complete_until}'"
            )
        run_concurrently(
            mart.spark,
            lambda: transaction.write(
                EXPIRED_RECORDS,
                overdue_df.selectExpr(*_EXPIRED_SELECT_EXPRS),
                overdue_df,
            ),
            lambda: transaction.remove(WAITING_RECORDS, overdue_df),
        )


def held_outcomes(mart: Store) -> DataFrame:
    """Return every buffered record that is now ``released`` or ``expired``."""
    columns = (*RECORDS.key, "beneficiary_id", "arrived_at")
    released_df = mart.read(RELEASED_LATE_RECORDS).selectExpr(
        *columns, "registered_at", "'released' AS outcome"
    )
    return released_df.union(
        mart.read(EXPIRED_RECORDS).selectExpr(*columns, "NULL", "'expired'")
    )
