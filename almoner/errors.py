"""Exception types that callers may want to handle separately."""


class SchemaError(ValueError):
    """A table or declared column is missing, or a column has the wrong type."""


class TransientError(RuntimeError):
    """A possibly temporary failure that is worth retrying."""


class ConcurrentWriteError(TransientError):
    """Another writer committed to the mart while this batch was being prepared."""


class ReconciliationError(RuntimeError):
    """The mart failed reconciliation against the source."""
