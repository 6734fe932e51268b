"""Reading and writing tables in Parquet folders and relational databases."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from almoner.sources.database import DatabaseStore
from almoner.sources.folder import FolderStore
from almoner.sources.span import Span
from almoner.sources.store import Store, Throttle, Transaction

__all__ = [
    "DatabaseStore",
    "FolderStore",
    "Span",
    "Store",
    "Throttle",
    "Transaction",
    "open_store",
]


def open_store(
    spark: SparkSession,
    location: str,
    throttle: Throttle | None = None,
    options: Mapping[str, str] | None = None,
) -> Store:
    """Open a source or mart at a folder path, or at a ``jdbc:`` URL with Spark JDBC `options`."""
    if str(location).startswith("jdbc:"):
        return DatabaseStore(spark, location, throttle, options)
    if options:
        raise ValueError(f"JDBC options were given for the folder {location}")
    return FolderStore(spark, str(location), throttle)
