"""A plain JDBC connection for a load's control statements. Bulk data goes through Spark."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Connection:
    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeUpdate(sql)

    def integers(self, query: str) -> list[tuple[int, ...]]:
        """Fetch a small result set as tuples of integers. Nulls are returned as 0."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(
                    tuple(result_set.getLong(index) for index in column_indexes)
                )
            return rows

    def has_table(self, name: str) -> bool:
        """Check the catalog, so that a failing query is never mistaken for a missing table."""
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        namespace = self._connection.getCatalog(), self._connection.getSchema()
        with closing(metadata.getTables(*namespace, stored_name, None)) as tables:
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == name.lower():
                    return True
        return False

    def quote_mark(self) -> str:
        return self._connection.getMetaData().getIdentifierQuoteString().strip()


@contextmanager
def connect(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> Iterator[Connection]:
    """Open a database transaction that commits on success and rolls back on error.

    The connection is created the same way as in Spark's JDBC reader, so the same options apply.
    """
    jvm = spark.sparkContext._jvm
    scala_options = jvm.PythonUtils.toScalaMap(
        {**options, "url": url, "dbtable": "unused"}
    )
    jdbc_options = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )(scala_options)
    dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    with closing(dialect.createConnectionFactory(jdbc_options).apply(-1)) as connection:
        connection.setAutoCommit(False)
        try:
            yield Connection(connection)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()
