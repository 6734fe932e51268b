import pytest

from almoner.errors import SchemaError, TransientError
from almoner.plans.retry import Backoff, is_transient_error


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr("almoner.plans.retry.sleep", delays.append)
    return delays


def make_failing_action(error: Exception):
    def action(wait_seconds: float):
        raise error

    return action


def test_backoff_grows_to_max_delay_and_raises_after_max_attempts(pauses):
    backoff = Backoff(attempts=5, first_wait=1, factor=3, longest_wait=10)
    with pytest.raises(TransientError):
        backoff.retry(make_failing_action(TransientError()))
    assert pauses == [1, 3, 9, 10]


def test_permanent_error_is_not_retried(pauses):
    with pytest.raises(SchemaError):
        Backoff().retry(make_failing_action(SchemaError("column amount is missing")))
    assert pauses == []


def test_jvm_errors_are_classified_by_cause():
    assert is_transient_error(
        RuntimeError("Job aborted. Caused by: java.net.ConnectException: refused")
    )
    assert not is_transient_error(
        RuntimeError("java.sql.SQLSyntaxErrorException: no such column")
    )


@pytest.mark.parametrize(
    "state, retried",
    [
        ("40001", True),
        ("40P01", True),
        ("08S01", True),
        ("40002", False),
        ("42X05", False),
    ],
)
def test_wrapped_database_errors_are_classified_by_sqlstate(spark, state, retried):
    java = spark.sparkContext._jvm.java
    message = "transacción cancelada" if retried else "no table named deadlock"
    wrapped_error = java.lang.RuntimeException(
        "job aborted", java.sql.SQLException(message, state)
    )
    with pytest.raises(Exception) as jvm_exc_info:
        java.util.concurrent.CompletableFuture.failedFuture(wrapped_error).join()
    with pytest.raises(RuntimeError) as python_exc_info:
        raise RuntimeError("the load failed") from jvm_exc_info.value
    assert (
        is_transient_error(jvm_exc_info.value)
        == is_transient_error(python_exc_info.value)
        == retried
    )


def test_errors_without_jvm_cause_are_classified_by_message():
    assert is_transient_error(
        RuntimeError("org.postgresql.util.PSQLException: ERROR: deadlock detected")
    )
    assert is_transient_error(
        RuntimeError("could not serialize access (SQLState: 40001)")
    )
    assert not is_transient_error(RuntimeError("division by zero. SQLSTATE: 22012"))
