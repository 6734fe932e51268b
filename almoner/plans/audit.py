"""The audit log: one row per attempt, also used to recover the load state for the next batch."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources import Store, Transaction
from almoner.tables import AUDIT, FACTS, RUN_LOG

logger = logging.getLogger(__name__)

SUCCESS_FILTER = "status = 'SUCCESS'"
REPLAY_JOB = "replay"
# Exclude replays, which may load a window past the cursor while earlier data is still unread.
_CURSOR_EXPR = (
    f"max(cursor_hi) FILTER (WHERE {SUCCESS_FILTER} AND NOT job <=> '{REPLAY_JOB}')"
)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the log."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_batch_id() -> str:
    return str(uuid.uuid4())


@dataclass
class AuditRecord:
    """The audit row for one attempt, populated as the attempt runs."""

    job: str
    batch_id: str = field(default_factory=new_batch_id)
    attempt: int = 1
    wait_seconds: float = 0.0
    status: str = "RUNNING"
    started_at: datetime = field(default_factory=now)
    ended_at: datetime | None = None
    message: str | None = None
    cursor_lo: datetime | None = None
    cursor_hi: datetime | None = None
    extracted: int | None = None
    superseded: int | None = None
    accepted: int | None = None
    curated: int | None = None
    out_of_scope: int | None = None
    accepted_amount: Decimal | None = None
    facts_after: int | None = None
    person_sk_floor: int | None = None
    place_sk_floor: int | None = None

    def note(self, **metrics: int | Decimal) -> None:
        vars(self).update(metrics)


@dataclass(frozen=True)
class LoadState:
    """The state of the mart before a batch, and the status of that batch's previous attempts.

    New dimension members get surrogate keys above the floors. The floors are the highest keys in
    the legacy facts, so an orphaned foreign key never resolves to an unrelated new member.
    """

    cursor: datetime | None = None
    facts: int = 0
    person_sk_floor: int = 0
    place_sk_floor: int = 0
    attempts: int = 0
    succeeded: bool = False


def read_runs(mart: Store) -> DataFrame:
    """Read all logged attempts, including those in the legacy run log."""
    return mart.read(AUDIT).unionByName(mart.read(RUN_LOG), allowMissingColumns=True)


def read_successful_batches(mart: Store) -> DataFrame:
    return read_runs(mart).where(SUCCESS_FILTER).select("batch_id").distinct()


def read_cursor(mart: Store) -> datetime | None:
    """Return the high-water mark of loaded source data, or None before the first load."""
    return read_runs(mart).selectExpr(_CURSOR_EXPR).first()[0]


def read_load_state(mart: Store, batch_id: str | None = None) -> LoadState:
    """Read the load state from the log, scanning the fact table only if the log is incomplete."""
    state = {}
    if mart.has(AUDIT) or mart.has(RUN_LOG):
        runs_df = read_runs(mart).withColumn("is_own", F.col("batch_id") == batch_id)
        summary = runs_df.selectExpr(
            f"{_CURSOR_EXPR} AS cursor",
            f"max_by(facts_after, ended_at) FILTER (WHERE {SUCCESS_FILTER} AND job IS NOT NULL) facts",
            "max(person_sk_floor) AS person_sk_floor",
            "max(place_sk_floor) AS place_sk_floor",
            "max(attempt) FILTER (WHERE is_own) AS attempts",
            f"bool_or(is_own AND {SUCCESS_FILTER}) AS succeeded",
        ).first()
        state = {
            name: value for name, value in summary.asDict().items() if value is not None
        }
    if not {"facts", "person_sk_floor"} <= state.keys() and mart.has(FACTS):
        facts_df = mart.read(FACTS.only("person_sk", "place_sk"))
        stats_df = facts_df.selectExpr(
            "count(*) AS facts",
            "greatest(max(person_sk), 0) AS person_sk_floor",
            "greatest(max(place_sk), 0) AS place_sk_floor",
        )
        state |= stats_df.first().asDict()
    return LoadState(**state)


@contextmanager
def audited(mart: Store, run: AuditRecord) -> Iterator[Transaction]:
    """Yield a transaction that commits with its audit row. Failures are logged separately."""

    def log_unless_committed(transaction: Transaction) -> None:
        # The commit may have succeeded even though its acknowledgement was lost.
        if read_load_state(mart, run.batch_id).attempts < run.attempt:
            transaction.log(AUDIT, asdict(run))

    try:
        with mart.transaction() as transaction:
            yield transaction
            run.status, run.ended_at = "SUCCESS", now()
            transaction.log(AUDIT, asdict(run))
    except Exception as error:
        run.status, run.ended_at, run.message = "FAILED", now(), describe(error)
        run.facts_after = None
        log_failure(mart, log_unless_committed)
        raise
    logger.info("published %s", run)


def describe(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def log_failure(mart: Store, write_log: Callable[[Transaction], None]) -> None:
    """Log a failure with `write_log` on a best-effort basis, without masking the original error."""
    try:
        mart.refresh()
        with mart.transaction() as transaction:
            write_log(transaction)
    except Exception:
        logger.exception("could not log a failed attempt")
