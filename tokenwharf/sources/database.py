"""JDBC implementation of the target table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tokenwharf.functions.days import Days
from tokenwharf.functions.limits import (
    INTEGER_COLUMNS,
    MAX_CHARS,
    get_length_limited_columns,
)
from tokenwharf.schemas import TARGET_SCHEMA
from tokenwharf.sources.storage import Location, is_local_mode, generate_unique_name
from tokenwharf.sources.target import validate_identifier

SETTINGS_PREFIX = "spark.tokenwharf.jdbc."

_FILL_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcDialect:
    """Database-specific JDBC driver class and SQL types for the target columns."""

    jdbc_class: str
    limited_text: str
    text: str
    bytes: str


# Keyed by JDBC URL scheme. Derby measures length in UTF-16 code units (up to two per character), and
# only accepts Spark's null strings in CLOB columns.
DIALECTS = {
    "postgresql": JdbcDialect(
        "org.postgresql.Driver", f"VARCHAR({MAX_CHARS})", "VARCHAR", "BYTEA"
    ),
    "derby": JdbcDialect(
        "org.apache.derby.jdbc.EmbeddedDriver", f"CLOB({2 * MAX_CHARS})", "CLOB", "BLOB"
    ),
}


@dataclass(frozen=True)
class ConnectionConfig:
    """JDBC URL, credentials and the maximum number of tasks that may connect concurrently."""

    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    parallelism: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> ConnectionConfig | None:
        """Read `spark.tokenwharf.jdbc.url`, `.user`, `.password` and `.parallelism`. Return None if no URL is set."""
        settings = {
            key: spark.conf.get(SETTINGS_PREFIX + key, None)
            for key in ("url", "user", "password")
        }
        url = settings.pop("url")
        credentials = {
            key: value for key, value in settings.items() if value is not None
        }
        parallelism = int(
            spark.conf.get(SETTINGS_PREFIX + "parallelism", str(cls.parallelism))
        )
        return cls(url, credentials, parallelism) if url else None

    @classmethod
    def embedded(cls, location: Location) -> ConnectionConfig:
        """Create an embedded Derby database at `location` for test loads. Only the driver process can open it."""
        if not is_local_mode(location.spark) or not location.uri.startswith("file:"):
            raise RuntimeError(
                f"executors cannot reach an embedded database: set {SETTINGS_PREFIX}url"
            )
        db_dir = location.create().uri.removeprefix("file:")
        location.spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        connection = cls(f"jdbc:derby:{db_dir}/data;create=true")
        # A large write may escalate to a table lock, so other tasks must wait instead of timing out.
        disable_timeout_sql = "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
        connection.transact(location.spark, disable_timeout_sql)
        return connection

    @property
    def dialect(self) -> JdbcDialect:
        scheme = self.url.removeprefix("jdbc:").partition(":")[0]
        if scheme not in DIALECTS:
            raise ValueError(f"the JDBC URL must name one of {sorted(DIALECTS)}")
        return DIALECTS[scheme]

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC source."""
        return {
            "url": self.url,
            "driver": self.dialect.jdbc_class,
            "numPartitions": str(self.parallelism),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.credentials,
        }

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self.open(spark) as conn:
            for statement in statements:
                conn.createStatement().execute(statement)
            conn.commit()

    @contextmanager
    def open(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a JDBC connection, rolling back any uncommitted changes on exit."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.credentials.items():
            properties.setProperty(key, value)
        # Use the context class loader, which includes JARs added with --jars.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        conn = (
            loader.loadClass(self.dialect.jdbc_class)
            .newInstance()
            .connect(self.url, properties)
        )
        try:
            conn.setAutoCommit(False)
            yield conn
        finally:
            conn.rollback()
            conn.close()


class DatabaseTarget:
    """The target table `<schema>.<table>`. Executors read and write the rows; the driver only issues SQL."""

    def __init__(
        self, spark: SparkSession, connection: ConnectionConfig, schema: str, table: str
    ):
        self.spark = spark
        self.connection = connection
        self.schema = validate_identifier(schema)
        self.table = validate_identifier(table)
        self.name = f"{schema}.{table}"

    def create(self) -> None:
        """Create the schema and table if they do not exist.

        The table has no primary key. An index on the timestamp lets loads avoid a full table scan.
        """
        with self.connection.open(self.spark) as conn:
            schemas = _collect_names(conn.getMetaData().getSchemas(), "TABLE_SCHEM")
        if self.schema.lower() not in schemas:
            self._transaction(f"CREATE SCHEMA {self.schema}")
        if self.table.lower() not in self.tables():
            self._transaction(
                self._create_table(self.name), _build_create_index_sql(self.name)
            )

    def tables(self) -> set[str]:
        """Return the lowercase names of the tables in the schema."""
        with self.connection.open(self.spark) as conn:
            metadata = conn.getMetaData()
            schema = (
                self.schema.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.schema.lower()
            )
            return _collect_names(
                metadata.getTables(None, schema, None, None), "TABLE_NAME"
            )

    def fill(self, df: DataFrame, expected_count: int) -> None:
        """Load `df` directly into the empty table. This is not atomic, so readers may see a partial load."""
        if self._count(self.name):
            raise ValueError(f"{self.name} already holds rows")
        self._fill(self.name, df, expected_count)

    def replace_timestamps(self, df: DataFrame, expected_count: int) -> None:
        """Delete the rows whose timestamp appears in `df` and insert all of `df`, in a single transaction."""
        with self._buffer(df, expected_count) as temp_table:
            match_subquery = f"SELECT 1 FROM {temp_table} batch WHERE batch.block_timestamp = stored.block_timestamp"
            self._replace(f"EXISTS ({match_subquery})", temp_table)

    def replace_days(self, df: DataFrame, counts: Mapping[date | None, int]) -> None:
        """Overwrite each day in `counts` from `df`, one transaction per day. A None key selects null timestamps."""
        with self._buffer(df, sum(counts.values())) as temp_table:
            for day in sorted(counts, key=str):
                self._replace(
                    _build_date_predicate(day),
                    f"{temp_table} WHERE {_build_date_predicate(day)}",
                )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the given days (default: all) in parallel, partitioned by block number range."""
        predicate = (
            "1 = 1"
            if days is None
            else " OR ".join(map(_build_date_predicate, days)) or "1 = 0"
        )
        subquery = f"(SELECT * FROM {self.name} WHERE {predicate}) wanted"
        min_block, max_block = self._fetch_row(
            f"SELECT MIN(block_number), MAX(block_number) FROM {subquery}"
        )
        partitioning = {
            "partitionColumn": "block_number",
            "lowerBound": min_block or 0,
            "upperBound": max_block or 0,
        }
        reader = self.spark.read.format("jdbc").options(
            dbtable=subquery, **partitioning, **self.connection.options
        )
        return reader.load().toDF(*TARGET_SCHEMA.names)

    def _replace(self, condition: str, source: str) -> None:
        self._transaction(
            f"DELETE FROM {self.name} stored WHERE {condition}",
            f"INSERT INTO {self.name} SELECT * FROM {source}",
        )

    @contextmanager
    def _buffer(self, df: DataFrame, expected_count: int) -> Iterator[str]:
        """Stage `df` in a temporary table, uniquely named to avoid conflicts with tables orphaned by killed loads."""
        temp_table = f"{self.schema}.{generate_unique_name('load')}"
        self._transaction(self._create_table(temp_table))
        try:
            self._fill(temp_table, df, expected_count)
            # Without an index, the database may scan the entire temporary table for every target row.
            self._transaction(_build_create_index_sql(temp_table))
            yield temp_table
        finally:
            self._transaction(f"DROP TABLE {temp_table}")

    def _fill(self, empty_table: str, df: DataFrame, expected_count: int) -> None:
        """Write `df` to an empty table, truncating and retrying on a row count mismatch.

        A task that is lost just after committing is rerun and writes duplicate rows.
        """
        writer = df.select(TARGET_SCHEMA.names).write.format("jdbc").mode("append")
        for _ in range(_FILL_ATTEMPTS):
            writer.options(dbtable=empty_table, **self.connection.options).save()
            if (actual_count := self._count(empty_table)) == expected_count:
                return
            log.warning(
                "%s is emptied again, since it got %d rows instead of %d",
                empty_table,
                actual_count,
                expected_count,
            )
            self._transaction(f"TRUNCATE TABLE {empty_table}")
        raise RuntimeError(
            f"a load of {self.name} kept writing {actual_count} rows instead of {expected_count}"
        )

    def _count(self, table: str) -> int:
        return self._fetch_row(f"SELECT COUNT(*) FROM {table}")[0]

    def _create_table(self, name: str) -> str:
        dialect = self.connection.dialect
        types = {
            **dict.fromkeys(
                get_length_limited_columns(TARGET_SCHEMA.names), dialect.limited_text
            ),
            **dict.fromkeys(INTEGER_COLUMNS, "INTEGER"),
            "transaction_hash": dialect.bytes,
            "block_timestamp": "TIMESTAMP",
            "block_hash": dialect.text,
        }
        return f"CREATE TABLE {name} ({', '.join(f'{column} {types[column]}' for column in TARGET_SCHEMA.names)})"

    def _fetch_row(self, query: str) -> list:
        with self.connection.open(self.spark) as conn:
            result_set = conn.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def _transaction(self, *statements: str) -> None:
        self.connection.transact(self.spark, *statements)


def _build_date_predicate(day: date | None) -> str:
    if day is None:
        return "block_timestamp IS NULL"
    start, end = [
        f"CAST('{day.isoformat()} {time}' AS TIMESTAMP)"
        for time in ("00:00:00", "23:59:59.999999")
    ]
    return f"block_timestamp BETWEEN {start} AND {end}"


def _build_create_index_sql(table: str) -> str:
    return (
        f"CREATE INDEX {generate_unique_name('by_time')} ON {table} (block_timestamp)"
    )


def _collect_names(result_set: JavaObject, column: str) -> set[str]:
    names = set()
    while result_set.next():
        names.add(result_set.getString(column).lower())
    return names
