"""Read and write relational database tables over JDBC.

Spark's JDBC writer commits once per task, so a task retried after executor loss can insert
duplicate rows. Rows are therefore written to a temporary table first, validated by row count, and
applied to the target table in a single database transaction.
"""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from ledgerline import runtime

log = logging.getLogger(__name__)

JDBC_CONFIG_PREFIX = "spark.ledgerline.jdbc"

_MAX_LOAD_ATTEMPTS = 3
_DECIMAL_TYPES = ("DECIMAL", "NUMERIC")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class TableName(NamedTuple):
    """A schema-qualified table name. Both parts are case-sensitive."""

    schema: str
    table: str

    def __str__(self) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(self.table)}"


@dataclass(frozen=True)
class Database:
    """A JDBC client limited to ``connections`` parallel tasks. The driver jar must be on the classpath.

    Pass credentials in ``properties``. Credentials and the URL are never printed or logged.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a client for ``url`` or ``spark.ledgerline.jdbc.url``, falling back to an embedded database."""
        url = url or spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url", None)
        if url is None:
            return cls.embedded(spark)
        credentials = {
            name: spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-process Derby database for trial runs. Requires a local Spark session."""
        if not runtime.is_local(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {JDBC_CONFIG_PREFIX}.url"
            )
        db_path = runtime.scratch_folder(spark, "database").removeprefix("file:")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{db_path}.log"
        )
        return cls(spark, f"jdbc:derby:{db_path}", {"create": "true"})

    def read(self, table: TableName, split_by: str | None = None) -> DataFrame:
        """Read a full table, optionally range-partitioned on the integer column ``split_by``."""
        reader = self._reader(str(table))
        if split_by is not None:
            column = _quote_identifier(split_by)
            lower_bound, upper_bound = self._first_row(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
            if lower_bound != upper_bound:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load()

    def exists(self, table: TableName) -> bool:
        """Return whether the table exists."""
        with self._transaction() as connection:
            return bool(self._columns(connection, table))

    def greatest(self, table: TableName, column: str, group_by: str) -> DataFrame:
        """Return the maximum ``column`` per ``group_by`` value, pushing the aggregation down to the database."""
        group_col = _quote_identifier(group_by)
        value_col = _quote_identifier(column)
        return self._reader(
            f"(SELECT {group_col}, MAX({value_col}) AS {value_col} FROM {table} GROUP BY {group_col}) g"
        ).load()

    def replace(
        self, table: TableName, df: DataFrame, hash_columns: Collection[str] = ()
    ) -> int:
        """Replace a table's rows and columns, creating the database schema if needed. Return the row count.

        ``hash_columns`` names hex-encoded SHA-256 columns, which are stored as a comparable type and indexed.
        """
        temp_table, row_count = self._load(table, df, hash_columns)
        with self._transaction() as connection:
            for name in hash_columns:
                _create_index(connection, temp_table, name)
            if self._columns(connection, table):
                _execute(connection, f"DROP TABLE {table}")
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            _execute(
                connection,
                rename_sql.format(temp_table, _quote_identifier(table.table)),
            )
        log.info("replaced %s with %d rows", table, row_count)
        return row_count

    def append(
        self, table: TableName, df: DataFrame, hash_columns: Collection[str] = ()
    ) -> int:
        """Append by column name, creating the table or adding columns as needed. Return the appended row count."""
        with self._transaction() as connection:
            target_columns = self._columns(connection, table)
        if not target_columns:
            return self.replace(table, df, hash_columns)
        temp_table, row_count = self._load(table, df, hash_columns)
        with self._transaction() as connection:
            source_columns = self._columns(connection, temp_table)
            for name, datatype in source_columns.items():
                if name not in target_columns:
                    _execute(
                        connection,
                        f"ALTER TABLE {table} ADD COLUMN {_quote_identifier(name)} {datatype}",
                    )
            column_list = ", ".join(map(_quote_identifier, source_columns))
            _execute(
                connection,
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {temp_table}",
            )
            _execute(connection, f"DROP TABLE {temp_table}")
        log.info("appended %d rows to %s", row_count, table)
        return row_count

    def update(self, table: TableName, updates: DataFrame, hash_key: str) -> int:
        """Update rows matched on ``hash_key``, which must be unique in ``updates``. Return the updated row count."""
        temp_table, _ = self._load(table, updates, [hash_key])
        key = _quote_identifier(hash_key)
        assignments = ", ".join(
            f"{name} = (SELECT c.{name} FROM {temp_table} c WHERE c.{key} = t.{key})"
            for name in map(_quote_identifier, updates.drop(hash_key).columns)
        )
        with self._transaction() as connection:
            _create_index(connection, temp_table, hash_key, "UNIQUE")
            match_condition = f"t.{key} IN (SELECT {key} FROM {temp_table})"
            row_count = _execute(
                connection,
                f"UPDATE {table} t SET {assignments} WHERE {match_condition}",
            )
            _execute(connection, f"DROP TABLE {temp_table}")
        log.info("updated %d rows of %s", row_count, table)
        return row_count

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url,
            dbtable=table,
            fetchsize=10_000,
            preferTimestampNTZ=True,
            # Disable predicate pushdown for Derby: it stores text as CLOB, which it cannot compare.
            pushDownPredicate=not self._is_derby,
            **self.properties,
        )

    def _load(
        self, table: TableName, df: DataFrame, hash_columns: Collection[str]
    ) -> tuple[TableName, int]:
        """Write ``df`` to the temporary table, retrying if the row counts do not match."""
        with self._transaction() as connection:
            schemas = connection.getMetaData().getSchemas(None, table.schema)
            if table.schema not in (
                row.getString("TABLE_SCHEM") for row in _iter_result_set(schemas)
            ):
                _execute(connection, f"CREATE SCHEMA {_quote_identifier(table.schema)}")
        temp_table = table._replace(table=f"{table.table}__loading")
        expected_count = df.count()
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        if hash_columns:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"{name} CHAR(64)" for name in hash_columns),
            )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, str(temp_table), "overwrite", dict(self.properties))
            if self._first_row(f"SELECT COUNT(*) FROM {temp_table}") == [
                expected_count
            ]:
                return temp_table, expected_count
        raise RuntimeError(
            f"{temp_table} did not get exactly {expected_count} rows in {_MAX_LOAD_ATTEMPTS} tries"
        )

    def _first_row(self, query: str) -> list[Any]:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    @staticmethod
    def _columns(connection: Any, table: TableName) -> dict[str, str]:
        """Map a table's column names to their SQL types. Return an empty dict if the table does not exist."""
        columns = {}
        for row in _iter_result_set(
            connection.getMetaData().getColumns(None, *table, "%")
        ):
            # JDBC treats the names as LIKE patterns, where an underscore is a wildcard, so check for an exact match.
            if (row.getString("TABLE_SCHEM"), row.getString("TABLE_NAME")) == table:
                datatype = row.getString("TYPE_NAME")
                if datatype.upper() in _DECIMAL_TYPES:
                    datatype += (
                        f"({row.getInt('COLUMN_SIZE')}, {row.getInt('DECIMAL_DIGITS')})"
                    )
                columns[row.getString("COLUMN_NAME")] = datatype
        return columns

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a transactional connection for in-database statements. Not intended for bulk reads."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _execute(connection: Any, statement: str) -> int:
    return connection.createStatement().executeUpdate(statement)


def _create_index(
    connection: Any, table: TableName, column: str, index_type: str = ""
) -> None:
    index_name = _quote_identifier(f"{column}_{uuid.uuid4().hex}")
    _execute(
        connection,
        f"CREATE {index_type} INDEX {index_name} ON {table} ({_quote_identifier(column)})",
    )


def _iter_result_set(result_set: Any) -> Iterator[Any]:
    while result_set.next():
        yield result_set
