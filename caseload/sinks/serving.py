"""JDBC sink for the SQL database that serves tables to reporting tools.

Executors only write to staging tables. The target table is updated in a single transaction after
the staged row count has been verified, so a failure at any point leaves it unchanged.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from caseload.functions.rates import is_finite

URL_SETTING = "spark.caseload.serving.url"
USER_ENV_VAR = "CASELOAD_SERVING_USER"
PASSWORD_ENV_VAR = "CASELOAD_SERVING_PASSWORD"

_NULL_KEYS = "null_keys"
_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"


class IncompletePublicationError(RuntimeError):
    """The staging table's row count does not match the number of rows sent."""


@dataclass(frozen=True)
class ServingDatabase:
    """A JDBC client for a serving database, with its connection and load settings.

    `properties` holds the credentials and any other JDBC options. A table whose columns have not
    changed keeps its indexes and grants; with `truncate`, target tables are never dropped and
    mismatched column names raise an error. Most databases reject NaN and infinity, so these are
    written as null unless `keep_non_finite` is set. String keys hold up to `key_length` characters.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    truncate: bool = False
    keep_non_finite: bool = False
    key_length: int = 4_000
    attempts: int = 2

    @classmethod
    def configured(cls, spark: SparkSession) -> "ServingDatabase | None":
        """Return the database in the Spark config, if any, using environment credentials."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        credentials = {
            "user": os.getenv(USER_ENV_VAR),
            "password": os.getenv(PASSWORD_ENV_VAR),
        }
        return cls(
            spark, url, {name: value for name, value in credentials.items() if value}
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "ServingDatabase":
        """Create an in-memory Derby database. It runs in-process, so it requires local mode."""
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        url = f"jdbc:derby:memory:serving_{uuid.uuid4().hex};create=true"
        return cls(spark, url, key_length=32_672)

    @classmethod
    def default(cls, spark: SparkSession) -> "ServingDatabase":
        """Return the configured database, falling back to an embedded one."""
        return cls.configured(spark) or cls.embedded(spark)

    def publish(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows. The table name may be schema-qualified."""
        self.publish_together({table: df})

    def publish_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the rows of all the given tables in a single transaction."""
        with ExitStack() as stack:
            statements = []
            for table, df in tables.items():
                staging_table = stack.enter_context(self._staged(df, table))
                statements += self._emptying(table, df, staging_table)
                statements.append(self._copying(staging_table, table, df.columns))
            self._transact(statements)

    def upsert(self, changes: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert `changes` into `table` by `keys` in a single transaction.

        Key matching is null-safe, and strings match exactly if the database's collation does.
        Rows with other keys are left unchanged. `changes` is read more than once.
        """
        string_keys = [
            name for name, dtype in changes.select(*keys).dtypes if dtype == "string"
        ]
        # Some databases cannot compare or index the default column type for strings.
        column_types = (
            ", ".join(f"`{name}` VARCHAR({self.key_length})" for name in string_keys)
            or None
        )
        # Group rows by a bitmask of their null keys. This allows plain equality predicates, which
        # can use an index, and avoids Spark binding a null to an overridden column type.
        null_mask = sum(
            isnull(key).cast("int") * (1 << bit) for bit, key in enumerate(keys)
        )
        staging_df = changes.withColumn(_NULL_KEYS, null_mask).fillna(
            dict.fromkeys(string_keys, "")
        )
        with self._staged(staging_df, table, column_types) as staging_table:
            is_new = not self.exists(table)
            index_name = f"{staging_table.rpartition('.')[2]}_keys"
            index_sql = (
                f"CREATE INDEX {index_name} ON {staging_table} ({self._listed(keys)})"
            )
            statements = [
                self._creating(table, changes, column_types) if is_new else index_sql
            ]
            for (mask,) in staging_df.select(_NULL_KEYS).distinct().collect():
                is_null_by_key = {
                    key: bool(mask >> bit & 1) for bit, key in enumerate(keys)
                }
                source = (
                    f"{staging_table} s WHERE s.{self._quoted(_NULL_KEYS)} = {mask}"
                )
                if not is_new:
                    statements.append(
                        self._deleting(table, source, is_null_by_key, string_keys)
                    )
                insert_columns = [
                    name for name in changes.columns if not is_null_by_key.get(name)
                ]
                statements.append(self._copying(source, table, insert_columns))
            self._transact(statements)

    def exists(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            return self._jdbc("JdbcUtils").tableExists(connection, self._options(table))

    def count(self, table: str) -> int:
        """Return the row count, computed in the database."""
        return int(
            self._read(f"(SELECT COUNT(*) AS served FROM {table}) counted").first()[0]
        )

    def bounds(self, table: str, column: str) -> tuple:
        """Return a column's minimum and maximum, computed in the database."""
        name = self._quoted(column)
        subquery = (
            f"(SELECT MIN({name}) AS low, MAX({name}) AS high FROM {table}) extremes"
        )
        return tuple(self._read(subquery).first())

    def read(
        self, table: str, partition_col: str, bounds: tuple | None = None
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer or date column.

        `bounds` only determines the partition stride and does not filter rows.
        """
        lower_bound, upper_bound = bounds or self.bounds(table, partition_col)
        if lower_bound is None:
            return self._read(table)
        return self._read(
            table,
            partitionColumn=partition_col,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(self.connections),
        )

    def read_by_remainder(self, table: str, partition_col: str) -> DataFrame:
        """Read a table in parallel, partitioned on an integer column modulo `connections`.

        Use instead of `read` when values are skewed toward one range but their low digits vary.
        """
        name = self._quoted(partition_col)
        num_buckets = self.connections
        # No modulo function is portable across all databases.
        remainder = f"ABS({name} - {name} / {num_buckets} * {num_buckets})"
        cases = " ".join(f"WHEN {remainder} = {i} THEN {i}" for i in range(num_buckets))
        return self._read(
            table, [f"CASE {cases} ELSE 0 END = {i}" for i in range(num_buckets)]
        )

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> Iterator[str]:
        """Write `df` to a staging table for `table`, yield its name, and drop it on exit.

        Each task writes in one transaction, but a task that commits just before its executor is
        lost is rerun and duplicates its rows. A row count check detects this and retries the write.
        """
        if not self.keep_non_finite:
            float_cols = [
                name for name, dtype in df.dtypes if dtype in ("double", "float")
            ]
            df = df.withColumns(
                {name: when(is_finite(name), df[name]) for name in float_cols}
            )
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        expected = df.count()
        try:
            for _ in range(self.attempts):
                self._overwrite(df, staging_table, column_types)
                if (actual := self.count(staging_table)) == expected:
                    break
            else:
                raise IncompletePublicationError(
                    f"{table} got {actual} rows instead of {expected}"
                )
            yield staging_table
        finally:
            if self.exists(staging_table):
                self._transact([f"DROP TABLE {staging_table}"])

    def _emptying(self, table: str, df: DataFrame, staging_table: str) -> list[str]:
        """Build the SQL statements that leave `table` empty with a schema compatible with `df`."""
        if not self.exists(table):
            return [self._creating(table, df)]
        target_df = self._read(table)
        if self.truncate and set(target_df.columns) != set(df.columns):
            raise ValueError(
                f"{table} has the columns {target_df.columns}, not {df.columns}"
            )
        if self.truncate or target_df.dtypes == self._read(staging_table).dtypes:
            return [f"DELETE FROM {table}"]
        return [f"DROP TABLE {table}", self._creating(table, df)]

    def _creating(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> str:
        schema = df._jdf.schema().asNullable()
        overrides = self.spark._jvm.scala.Option.apply(column_types)
        columns = self._jdbc("JdbcUtils").schemaString(
            self._dialect(), schema, False, overrides
        )
        return f"CREATE TABLE {table} ({columns})"

    def _copying(self, source: str, table: str, columns: Sequence[str]) -> str:
        column_list = self._listed(columns)
        return f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {source}"

    def _deleting(
        self,
        table: str,
        source: str,
        is_null_by_key: Mapping[str, bool],
        string_keys: Sequence[str],
    ) -> str:
        length_fn = "DATALENGTH" if self.url.startswith("jdbc:sqlserver") else "LENGTH"
        null_checks, join_conditions = [], []
        for key, is_null in is_null_by_key.items():
            target_col, source_col = (
                f"{qualifier}.{self._quoted(key)}" for qualifier in (table, "s")
            )
            if is_null:
                null_checks.append(f"{target_col} IS NULL")
            elif key in string_keys:
                # SQL equality ignores trailing spaces, so compare the lengths too.
                join_conditions.append(
                    f"{source_col} = {target_col} AND {length_fn}({source_col}) = {length_fn}({target_col})"
                )
            else:
                join_conditions.append(f"{source_col} = {target_col}")
        exists_clause = (
            f"EXISTS (SELECT 1 FROM {' AND '.join([source, *join_conditions])})"
        )
        return (
            f"DELETE FROM {table} WHERE {' AND '.join([*null_checks, exists_clause])}"
        )

    def _overwrite(self, df: DataFrame, table: str, column_types: str | None) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode="overwrite", properties=dict(self.properties))

    def _read(
        self, table: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        defaults = {"fetchsize": str(self.batch_size), "preferTimestampNTZ": "true"}
        properties = {**defaults, **self.properties, **options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _transact(self, statements: Iterable[str]) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        """Open a JDBC connection with the same connection factory and options that Spark uses."""
        return self._dialect().createConnectionFactory(self._options("none")).apply(-1)

    def _options(self, table: str):
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        return self._jdbc("JdbcOptionsInWrite")(self.url, table, properties)

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _jdbc(self, name: str):
        return getattr(self.spark._jvm, f"{_JDBC_PACKAGE}.{name}")

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _listed(self, columns: Iterable[str]) -> str:
        return ", ".join(map(self._quoted, columns))
