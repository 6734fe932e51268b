"""Batch-level retries for transient failures. Spark itself retries individual tasks."""

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from time import sleep
from typing import TypeVar

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark import SparkContext

from almoner.errors import SchemaError, TransientError

logger = logging.getLogger(__name__)
Result = TypeVar("Result")

TRANSIENT_ERRORS = (TransientError, ConnectionError, TimeoutError)
# Retryable SQLSTATE codes: connection failures, transaction rollbacks other than constraint
# violations, timeouts, PostgreSQL restarts and lock waits, and Oracle deadlocks.
TRANSIENT_SQL_STATE_PATTERN = re.compile(
    "08...|40(?!002)...|HYT0[01]|55P03|57P0[123]|61000"
)
# Fallback for errors with no SQLSTATE: matches lost connections or nodes, timeouts and deadlocks.
TRANSIENT_MESSAGE_PATTERN = re.compile(
    "SQL(Transient|Recoverable|Timeout|TransactionRollback)"
    "|(Connect|Socket|SocketTimeout|FetchFailed)Exception|ExecutorLostFailure"
    "|(?i:deadlock|connection (reset|refused))"
)
_SQL_STATE_PATTERN = re.compile(r"(?i:sql ?state)\W{1,3}([0-9A-Z]{5})\b")
_MAX_CAUSES = 100


def is_transient_error(error: Exception) -> bool:
    """Return whether the error is retryable. Schema errors and bugs are not.

    If the cause chain contains a database error, its SQLSTATE takes precedence over the message.
    """
    if isinstance(error, SchemaError):
        return False
    causes = list(_iter_causes(error))
    if any(isinstance(cause, TRANSIENT_ERRORS) for cause in causes):
        return True
    if sql_states := [state for state in map(_get_sql_state, causes) if state]:
        return any(map(TRANSIENT_SQL_STATE_PATTERN.fullmatch, sql_states))
    messages = "\n".join(map(str, causes))
    state_matches = map(
        TRANSIENT_SQL_STATE_PATTERN.fullmatch, _SQL_STATE_PATTERN.findall(messages)
    )
    return any(state_matches) or bool(TRANSIENT_MESSAGE_PATTERN.search(messages))


def _iter_causes(error: Exception) -> Iterator[BaseException | JavaObject]:
    """Yield the error and its chained causes, in both Python and the JVM."""
    stack = [error]
    for _ in range(_MAX_CAUSES):
        if not stack:
            return
        yield (cause := stack.pop())
        if isinstance(cause, JavaObject):
            nested = [
                cause.getCause(),
                cause.getNextException() if _is_jdbc_error(cause) else None,
            ]
        else:
            # Py4J and PySpark store the JVM exception in different attributes.
            nested = [
                getattr(cause, name, None) for name in ("java_exception", "_origin")
            ]
            nested.append(
                cause.__cause__ if cause.__suppress_context__ else cause.__context__
            )
        stack += [exc for exc in nested if exc is not None]


def _get_sql_state(cause: BaseException | JavaObject) -> str | None:
    if isinstance(cause, JavaObject):
        return cause.getSQLState() if _is_jdbc_error(cause) else None
    return getattr(cause, "sqlstate", None)


def _is_jdbc_error(cause: JavaObject) -> bool:
    return is_instance_of(SparkContext._gateway, cause, "java.sql.SQLException")


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff: up to `attempts` tries, with waits capped at `longest_wait` seconds."""

    attempts: int = 4
    first_wait: float = 5.0
    factor: float = 2.0
    longest_wait: float = 600.0

    def retry(self, action: Callable[[float], Result]) -> Result:
        """Call `action`, retrying transient errors until the attempts are exhausted.

        `action` receives the number of seconds waited before the current attempt.
        """
        delay = 0.0
        for attempt in count(1):
            try:
                return action(delay)
            except Exception as error:
                if attempt >= self.attempts or not is_transient_error(error):
                    raise
                delay = min(
                    self.first_wait * self.factor ** (attempt - 1), self.longest_wait
                )
                logger.warning(
                    "attempt %d failed; retrying in %.2f s: %s", attempt, delay, error
                )
                sleep(delay)
