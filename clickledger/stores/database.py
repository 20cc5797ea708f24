"""JDBC access to a relational database: PostgreSQL, or embedded Derby for local development."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from clickledger.files import Location
from clickledger.session import is_single_process

# SQLSTATE codes: PostgreSQL first, then Derby.
_NO_SUCH_TABLE_SQLSTATES = frozenset({"42P01", "3F000", "42X05", "42Y07"})
_ALREADY_EXISTS_SQLSTATES = frozenset({"42P07", "X0Y32"})

_JDBC_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


def can_embed(spark: SparkSession, db_dir: str) -> bool:
    """Return whether all tasks could access a driver-embedded database in ``db_dir``."""
    return is_single_process(spark) and urlparse(db_dir).scheme in ("", "file")


@dataclass(frozen=True)
class Database:
    """A JDBC database. Bulk I/O runs on executors; only short statements run on the driver.

    ``properties`` holds the credentials and any Spark JDBC data source options.
    ``connections`` is the maximum number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> "Database":
        """Return a Derby database in a local directory. It runs in-process and opens no port."""
        if not can_embed(spark, db_dir):
            raise ValueError(
                "An embedded database needs a local session and a local folder"
            )
        Location(spark, db_dir).make_folder()
        path = urlparse(db_dir).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{path}/log"
        )
        return cls(spark, f"jdbc:derby:{path}/database;create=true")

    @property
    def holds_non_finite_numbers(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def append(self, table: str, df: DataFrame, **options: str) -> None:
        """Append rows, creating the table if it does not exist."""
        options = {"numPartitions": str(self.connections), **self.properties, **options}
        df.write.jdbc(self.url, table, "append", options)

    def read(self, table: str, **options: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, properties={**self.properties, **options}
        )

    def execute(self, sql: str, *parameters: str | int) -> None:
        with self._statement(sql, parameters) as statement:
            statement.execute()

    def scalar(self, sql: str, *parameters: str | int) -> str | None:
        """Return the first column of the first result row as a string, or None if there is none."""
        with self._statement(sql, parameters) as statement:
            result_set = statement.executeQuery()
            return result_set.getString(1) if result_set.next() else None

    def has_table(self, table: str) -> bool:
        return self._attempt(
            f"SELECT 1 FROM {table} WHERE 1 = 0", _NO_SUCH_TABLE_SQLSTATES
        )

    def ensure_index(self, table: str, column: str) -> None:
        index = f"{table.rpartition('.')[2]}_by_{column}"
        self._attempt(
            f'CREATE INDEX {index} ON {table} ("{column}")', _ALREADY_EXISTS_SQLSTATES
        )

    def _attempt(self, sql: str, ignored_sqlstates: frozenset[str]) -> bool:
        """Run a statement and return whether it succeeded. Only ignored SQLSTATEs are caught."""
        try:
            self.execute(sql)
        except Py4JJavaError as error:
            cause = error.java_exception
            if "getSQLState" in dir(cause) and cause.getSQLState() in ignored_sqlstates:
                return False
            raise
        return True

    @contextmanager
    def _statement(
        self, sql: str, parameters: tuple[str | int, ...]
    ) -> Iterator[JavaObject]:
        with closing(self._connect()) as connection:
            with closing(connection.prepareStatement(sql)) as statement:
                for position, value in enumerate(parameters, start=1):
                    statement.setObject(position, value)
                yield statement

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Java's DriverManager cannot see JARs added with --jars or --packages.
            getattr(jvm, _JDBC_REGISTRY).register(self.properties["driver"])
        properties = getattr(jvm, "java.util.Properties")()
        properties.putAll(dict(self.properties))
        return getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
