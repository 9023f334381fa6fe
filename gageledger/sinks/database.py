"""Relational databases over JDBC: PostgreSQL 15 or later, or embedded Derby as a local fallback.

Executors write to staging tables in parallel. One set-based transaction then moves the rows into
the target tables, so failed or retried tasks never leave partial or duplicate data there.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from gageledger.runtime import is_local_mode, materialize
from gageledger.schemas import (
    CALIBRATIONS,
    GAGES,
    MEASUREMENTS,
    FOREIGN_KEYS,
    READINGS,
    SHEET_STATUS,
    SUMMARY,
    SUMMARY_COLUMNS,
    TEXT,
    TEXT_LIMITS,
    TIMESTAMP,
    TIMESTAMPS,
    Table,
)

JDBC_SETTINGS_PREFIX = "spark.gageledger.jdbc"

_MAX_WRITE_ATTEMPTS = 3
# SQLSTATE codes for PostgreSQL and Derby, respectively.
_MISSING_TABLE_SQLSTATES = ("42P01", "42X05")
# Derby measures length in UTF-16 code units, so use its widest VARCHAR and let the jobs enforce the limits.
_DERBY_TEXT = "VARCHAR(32672)"


class DatabaseUnreachable(ConnectionError):
    """The connection failed or a required table is missing. Nothing has been written."""


def _quote_identifiers(names: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)


class Transaction:
    """Executes SQL statements on a single open connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, *statements: str) -> None:
        for statement in statements:
            with closing(self._connection.createStatement()) as cursor:
                cursor.execute(statement)

    def numbers(self, query: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers, with nulls as 0."""
        with closing(self._connection.createStatement()) as cursor:
            result = cursor.executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, options and maximum number of concurrent Spark connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def check(self) -> None:
        """Raise DatabaseUnreachable if a connection cannot be established."""
        self._connect().close()

    def has(self, table: Table) -> bool:
        try:
            self.numbers(f"SELECT COUNT(*) FROM {table.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _MISSING_TABLE_SQLSTATES:
                return False
            raise
        return True

    def require(self, *tables: Table) -> None:
        """Raise DatabaseUnreachable if the connection fails or any of the tables is missing."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise DatabaseUnreachable(
                f"The database has no table {', '.join(missing)}. Publish a store to it first."
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success and rolls back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                if not connection.isClosed():
                    connection.rollback()
                raise

    def execute(self, *statements: str) -> None:
        """Run statements in a single transaction."""
        with self.transaction() as transaction:
            transaction.execute(*statements)

    def numbers(self, query: str) -> list[int]:
        with self.transaction() as transaction:
            return transaction.numbers(query)

    def query(self, query: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._read_options
        )

    def read(self, table: Table) -> DataFrame:
        """Read a full table in parallel, partitioned by id range."""
        min_id, max_id = self.numbers(f'SELECT MIN("id"), MAX("id") FROM {table.name}')
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            "id",
            min_id,
            max_id + 1,
            self.connections,
            properties=self._read_options,
        )
        return df.select(*table.columns)

    @contextmanager
    def staged(
        self, df: DataFrame, key: str, index_column: str | None = None
    ) -> Iterator[str]:
        """Write `df` to a new staging table, yield its name and drop it on exit.

        Rows must be unique on `key`. `index_column` gets a unique index for joins with other staging tables.
        """
        staging_table = f"staged_{uuid4().hex}"
        column_defs = ", ".join(
            f'"{c.name}" {self._staging_type(c, key)}' for c in df.schema
        )
        self.execute(f"CREATE TABLE {staging_table} ({column_defs})")
        try:
            self._send_once(df, staging_table, key)
            if index_column:
                self.execute(
                    f'CREATE UNIQUE INDEX {staging_table}_index ON {staging_table} ("{index_column}")'
                )
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def create_statements(self, table: Table, staging_table: str) -> list[str]:
        """Build statements that create and load a table. Keys are added last, as they build faster in bulk.

        The identity column starts after the highest staged id.
        """
        (max_id,) = self.numbers(f'SELECT MAX("id") FROM {staging_table}')
        column_defs = [
            f'"id" BIGINT NOT NULL GENERATED BY DEFAULT AS IDENTITY (START WITH {max(max_id, 0) + 1})'
        ]
        column_defs += (
            self._column_definition(table, column)
            for column in table.schema
            if column.name != "id"
        )
        constraints = ['PRIMARY KEY ("id")']
        if unique_columns := list(table.unique):
            if self._is_derby:
                # Derby ignores trailing spaces in comparisons, so add the length to keep such keys distinct.
                (text_column,) = (
                    name
                    for name in unique_columns
                    if table.schema[name].dataType == TEXT
                )
                column_defs.append(
                    f'"key_length" INT GENERATED ALWAYS AS (LENGTH("{text_column}"))'
                )
                unique_columns.append("key_length")
            constraints.append(f"UNIQUE ({_quote_identifiers(unique_columns)})")
        if table.name in FOREIGN_KEYS:
            column, parent = FOREIGN_KEYS[table.name]
            constraints.append(
                f'FOREIGN KEY ("{column}") REFERENCES {parent.name} ("id") ON DELETE CASCADE'
            )
        return [
            f"CREATE TABLE {table.name} ({', '.join(column_defs)})",
            self.insert_statement(table, staging_table, table.columns),
            *(
                f"ALTER TABLE {table.name} ADD {constraint}"
                for constraint in constraints
            ),
        ]

    def insert_statement(
        self, table: Table, staging_table: str, columns: Sequence[str]
    ) -> str:
        return f"INSERT INTO {table.name} ({_quote_identifiers(columns)}) SELECT {_quote_identifiers(columns)} FROM {staging_table}"

    def upsert_statements(
        self,
        table: Table,
        staging_table: str,
        key: str,
        columns: Sequence[str],
        keep: Sequence[str] = (),
    ) -> list[str]:
        """Build statements that upsert `columns` from a staging table by `key`. Columns in `keep` are insert-only."""
        condition = self._same_key(table, key)
        update_columns = [name for name in columns if name not in (key, *keep)]
        # Derby's MERGE needs the casts, and cannot insert into a table with an identity column.
        set_clause = ", ".join(
            f'"{name}" = CAST(s."{name}" AS {self._column_type(table.schema[name])})'
            for name in update_columns
        )
        return [
            f"MERGE INTO {table.name} t USING {staging_table} s ON {condition} WHEN MATCHED THEN UPDATE SET {set_clause}",
            f"INSERT INTO {table.name} ({_quote_identifiers(columns)}) SELECT {_quote_identifiers(columns, 's.')} "
            f'FROM {staging_table} s LEFT JOIN {table.name} t ON {condition} WHERE t."id" IS NULL',
        ]

    def history_statements(
        self, gages: str, calibrations: str, measurements: str, id_offset: int
    ) -> list[str]:
        """Build statements that upsert staged gages and append their calibrations and measurements.

        Staged calibration ids start at 1 and are shifted by `id_offset`, so the measurements'
        foreign keys can be computed without a join.
        """
        calibration_columns, measurement_columns = (
            table.columns[2:] for table in (CALIBRATIONS, MEASUREMENTS)
        )
        return [
            *self.upsert_statements(
                GAGES, gages, "serial_number", GAGES.columns[1:], keep=["created_at"]
            ),
            f'INSERT INTO {CALIBRATIONS.name} ("id", "gage_id", {_quote_identifiers(calibration_columns)}) '
            f'SELECT c."id" + {id_offset}, t."id", {_quote_identifiers(calibration_columns, "c.")} FROM {calibrations} c '
            f'JOIN {gages} s ON s."id" = c."gage_id" JOIN {GAGES.name} t ON {self._same_key(GAGES, "serial_number")}',
            f'INSERT INTO {MEASUREMENTS.name} ("calibration_id", {_quote_identifiers(measurement_columns)}) '
            f'SELECT "calibration_id" + {id_offset}, {_quote_identifiers(measurement_columns)} FROM {measurements}',
        ]

    def used_ids_query(self, table: Table) -> str:
        """Build a query for a table's maximum id and the last value issued by its identity sequence."""
        last_id_expr = f"nextval(pg_get_serial_sequence('{table.name}', 'id')) - 1"
        if self._is_derby:
            last_id_expr = f"SYSCS_UTIL.SYSCS_PEEK_AT_IDENTITY(CURRENT SCHEMA, '{table.name.upper()}') - 1"
        return f'SELECT MAX("id"), {last_id_expr} FROM {table.name}'

    def next_id_statement(self, table: Table, next_id: int) -> str:
        """Build a statement that advances a table's identity sequence past explicitly inserted ids."""
        if self._is_derby:
            return f'ALTER TABLE {table.name} ALTER COLUMN "id" RESTART WITH {next_id}'
        return f"SELECT setval(pg_get_serial_sequence('{table.name}', 'id'), {next_id}, false)"

    def _same_key(self, table: Table, key: str) -> str:
        condition = f't."{key}" = s."{key}"'
        ignores_trailing_spaces = self._is_derby and table.schema[key].dataType == TEXT
        return (
            f'{condition} AND LENGTH(t."{key}") = LENGTH(s."{key}")'
            if ignores_trailing_spaces
            else condition
        )

    def _send_once(self, df: DataFrame, staging_table: str, key: str) -> None:
        """Write rows to a staging table so that each appears exactly once.

        A task lost just after its commit is retried and writes duplicates. Rows with duplicate
        keys are deleted and rewritten.
        """
        pending_df, expected_count = df, df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer = pending_df.repartition(self.connections, key).write
            writer.jdbc(
                self.url,
                staging_table,
                "append",
                {**self.options, "batchsize": "10000"},
            )
            if self.numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                expected_count
            ]:
                return
            duplicate_keys_query = f'SELECT "{key}" FROM {staging_table} GROUP BY "{key}" HAVING COUNT(*) > 1'
            self.execute(
                f'DELETE FROM {staging_table} WHERE "{key}" IN ({duplicate_keys_query})'
            )
            pending_df = materialize(
                df.join(
                    self.query(f'SELECT "{key}" FROM {staging_table}'), key, "left_anti"
                )
            )
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows. Is speculative execution on?"
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _read_options(self) -> dict[str, str]:
        return {**self.options, "preferTimestampNTZ": "true", "fetchsize": "10000"}

    def _column_definition(self, table: Table, column: StructField) -> str:
        definition = f'"{column.name}" {self._column_type(column)}'
        if column.name in table.required:
            return f"{definition} NOT NULL"
        if column.name == "status":
            return f"{definition} DEFAULT '{SHEET_STATUS}'"
        # Derby cannot MERGE into a table with this default. The jobs never rely on it.
        if column.name in TIMESTAMPS and not self._is_derby:
            return f"{definition} DEFAULT CURRENT_TIMESTAMP"
        return definition

    def _column_type(self, column: StructField) -> str:
        if column.dataType != TEXT:
            return (
                "TIMESTAMP"
                if column.dataType == TIMESTAMP
                else column.dataType.simpleString().upper()
            )
        if column.name not in TEXT_LIMITS:
            return "CLOB" if self._is_derby else "TEXT"
        return _DERBY_TEXT if self._is_derby else f"VARCHAR({TEXT_LIMITS[column.name]})"

    def _staging_type(self, column: StructField, key: str) -> str:
        # On Derby, Spark binds null strings as CLOBs, which only a CLOB column accepts.
        needs_clob = self._is_derby and column.dataType == TEXT and column.name != key
        return "CLOB" if needs_clob else self._column_type(column)

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        try:
            return jvm.java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            reason = error.java_exception.getMessage().replace(
                self.url, "the configured URL"
            )
            raise DatabaseUnreachable(
                f"Cannot connect to the database: {reason}"
            ) from None


def summary_view_statement() -> str:
    """Build the statement that creates the calibration summary view over the published tables."""
    pivot_columns = ", ".join(
        f"""MAX(CASE WHEN "checkpoint" = '{checkpoint}' AND "reading_number" = {number} THEN "value" END) "{name}\""""
        for name, (checkpoint, number) in READINGS.items()
    )
    return f"""
        CREATE VIEW {SUMMARY.name} AS SELECT {_quote_identifiers(SUMMARY_COLUMNS)}
        FROM {CALIBRATIONS.name} c
        JOIN {GAGES.name} g ON g."id" = c."gage_id"
        LEFT JOIN (SELECT "calibration_id", {pivot_columns} FROM {MEASUREMENTS.name} GROUP BY "calibration_id") r
            ON r."calibration_id" = c."id"
        ORDER BY "date_calibrated" DESC
    """


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database named by `spark.gageledger.jdbc.url`, with `.user`, `.password` and `.connections`."""
    url, user, password, connections = (
        spark.conf.get(f"{JDBC_SETTINGS_PREFIX}.{name}", None)
        for name in ("url", "user", "password", "connections")
    )
    if not url:
        return None
    options = {
        name: value
        for name, value in {"user": user, "password": password}.items()
        if value
    }
    return Database(spark, url, options, int(connections or Database.connections))


@contextmanager
def database_or_stand_in(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an empty embedded one that is dropped on exit.

    An embedded database is visible only to its own process, so a cluster needs a configured one.
    """
    if database := get_configured_database(spark):
        yield database
        return
    if not is_local_mode(spark):
        raise DatabaseUnreachable(
            f"Set {JDBC_SETTINGS_PREFIX}.url: executors cannot share an embedded database."
        )
    url = f"jdbc:derby:memory:gageledger-{uuid4().hex}"
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    Database(spark, f"{url};create=true").check()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising a connection error.
        with suppress(DatabaseUnreachable):
            Database(spark, f"{url};drop=true").check()
