"""Helpers for the target stores that jobs write to."""

from pyspark.sql import SparkSession

from almoner.scratch import create_temporary_folder
from almoner.sources import FolderStore, Store, open_store
from almoner.tables import MART_TABLES


def target_location(spark: SparkSession, target: str | None) -> str:
    """Return `target` if set, otherwise the URI of a new temporary folder."""
    return target or create_temporary_folder(spark, "mart").uri


def open_target(spark: SparkSession, target: str | None) -> Store:
    return open_store(spark, target_location(spark, target))


def copy_mart(spark: SparkSession, mart: str, target: str | None) -> Store:
    """Create an independently writable copy of the mart. This is zero-copy between folders."""
    mart_store = open_store(spark, mart)
    target_store = open_target(spark, target)
    tables = [table for table in MART_TABLES if mart_store.has(table)]
    if any(target_store.has(table) for table in MART_TABLES):
        raise FileExistsError("the target already holds a mart")
    if isinstance(mart_store, FolderStore) and isinstance(target_store, FolderStore):
        target_store.share(mart_store, tables)
    else:
        with target_store.transaction() as transaction:
            for table in tables:
                transaction.write(table, mart_store.read(table))
    return target_store
