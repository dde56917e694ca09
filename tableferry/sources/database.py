"""JDBC database access. Spark transfers the data; SQL statements use a direct connection."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import ConfigurationError
from tableferry.model import TableName
from tableferry.sources.dialects import get_dialect, quote_table_name, quote

FETCH_SIZE = 10_000

_MAX_ATTEMPTS = 3

_log = logging.getLogger(__name__)


class Database:
    """A JDBC database. Options such as ``user`` and ``sslmode`` are passed through unchanged."""

    def __init__(self, spark: SparkSession, url: str, **options: str):
        self.spark = spark
        self.url = url
        self.options = options
        self.dialect = get_dialect(url)
        self._schema_lock = threading.Lock()
        jvm_timezone = spark._jvm.java.util.TimeZone.getDefault()
        if jvm_timezone.getRawOffset() or jvm_timezone.observesDaylightTime():
            _log.warning(
                "JDBC may shift timestamps, as the JVM runs in %s, not UTC",
                jvm_timezone.getID(),
            )

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database in Spark's JVM. Requires a local session."""
        if not spark.sparkContext._jsc.isLocal():
            raise ConfigurationError(
                "a database inside Spark's JVM cannot be reached by other executors"
            )
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        # Avoid lock escalation: parallel inserts can never escalate row locks to a table lock,
        # and Derby's repeated attempts take quadratic time.
        cls(spark, f"{url};create=true").execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY("
            "'derby.locks.escalationThreshold', '1000000000')"
        )
        return cls(spark, url)

    def read(self, **options: object) -> DataFrame:
        """Read over JDBC, mapping timestamps without a time zone to ``TIMESTAMP_NTZ``."""
        return self.spark.read.load(
            format="jdbc", url=self.url, **self._read_options(options)
        )

    def read_table(self, table: TableName, **options: object) -> DataFrame:
        return self.read(dbtable=quote_table_name(table), **options)

    def read_parts(
        self, table: TableName, predicates: list[str], **options: object
    ) -> DataFrame:
        """Read a table with one partition per SQL predicate. Each row must match exactly one."""
        read_options = self._read_options(options)
        return self.spark.read.jdbc(
            self.url,
            quote_table_name(table),
            predicates=predicates,
            properties=read_options,
        )

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        with self._schema_lock, self.transaction() as txn:
            if not txn.has_schema(schema):
                txn.execute(f"CREATE SCHEMA {quote(schema)}")

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction, retrying after a rollback such as a deadlock."""
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with self.transaction() as txn:
                    for statement in statements:
                        txn.execute(statement)
                return
            except Py4JJavaError as error:
                if not attempts_left or not self._was_rolled_back(error):
                    raise

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or rolls back if the block raises."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _was_rolled_back(self, error: Py4JJavaError) -> bool:
        """Check for SQLSTATE class 40 (transaction rollback), which is safe to retry."""
        cause = error.java_exception
        gateway = self.spark.sparkContext._gateway
        is_sql_exception = is_instance_of(gateway, cause, "java.sql.SQLException")
        return is_sql_exception and (cause.getSQLState() or "").startswith("40")

    def _read_options(self, options: dict[str, object]) -> dict[str, str]:
        merged_options = {
            "fetchsize": FETCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.options,
            **options,
        }
        return {name: str(value) for name, value in merged_options.items()}

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        if driver_class := self.options.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


class Transaction:
    """Runs statements and scalar queries on one open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._statement() as statement:
            statement.execute(sql)
            return max(statement.getLargeUpdateCount(), 0)

    def value(self, sql: str) -> str | None:
        """Return the first column of a query's first row as a string, or None if it has no rows."""
        with self._statement() as statement:
            result_set = statement.executeQuery(sql)
            return result_set.getString(1) if result_set.next() else None

    def has_schema(self, schema: str) -> bool:
        result_set = self._connection.getMetaData().getSchemas(None, schema)
        return _has_exact_match(result_set, TABLE_SCHEM=schema)

    def has_table(self, table: TableName) -> bool:
        result_set = self._connection.getMetaData().getTables(
            None, table.schema, table.name, None
        )
        return _has_exact_match(
            result_set, TABLE_SCHEM=table.schema, TABLE_NAME=table.name
        )

    @contextmanager
    def _statement(self):
        statement = self._connection.createStatement()
        try:
            yield statement
        finally:
            statement.close()


def _has_exact_match(result_set, **expected: str) -> bool:
    """Check JDBC metadata results for an exact match, since lookups treat ``_`` as a wildcard."""
    try:
        while result_set.next():
            if all(
                result_set.getString(column) == name
                for column, name in expected.items()
            ):
                return True
        return False
    finally:
        result_set.close()
