"""Distributed JDBC reads and writes of relational database tables."""

from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from epimart.errors import JobError, MissingInputError
from epimart.sources.files import HadoopFolder
from epimart.sources.scratch import is_local, materialized, new_scratch_path

URL_SETTING = "spark.epimart.database.url"
USER_SETTING = "spark.epimart.database.user"
PASSWORD_SETTING = "spark.epimart.database.password"
CONNECTIONS_SETTING = "spark.epimart.database.connections"

_STAGING_SUFFIX = "_incoming"
_MAX_RELOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed by at most `connections` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create a `Database` from the Spark session configuration."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise MissingInputError(
                f"set {URL_SETTING} to a JDBC address that executors can reach"
            )
        conf_keys = {"user": USER_SETTING, "password": PASSWORD_SETTING}
        credentials = {
            key: spark.conf.get(conf_key, None) for key, conf_key in conf_keys.items()
        }
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        return cls(
            spark,
            url,
            {key: value for key, value in credentials.items() if value},
            connections,
        )

    @classmethod
    def trial(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to a new embedded one in local mode.

        Embedded Derby ships with Spark and opens no port. It is visible only to this process, so
        `URL_SETTING` is required on a cluster.
        """
        if spark.conf.get(URL_SETTING, None) or not is_local(spark):
            return cls.from_settings(spark)
        folder = HadoopFolder(spark, new_scratch_path(spark, "database"))
        folder.make(".")
        derby_home = folder.path.removeprefix("file:")
        java_system = spark.sparkContext._jvm.System
        java_system.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_home}/derby.log"
        )
        # Derby serializes writes to a table, so multiple connections are slower than one.
        return cls(spark, f"jdbc:derby:{derby_home}/db;create=true", connections=1)

    def deliver(
        self, table: str, df: DataFrame, date_column: str, column_types: str
    ) -> None:
        """Load `df` into the staging table `<table>_incoming`, for `switch` to publish.

        Missing tables are created, with `column_types` overriding Spark's default types. Each
        task commits independently, so a task retried after its commit writes duplicate rows. The
        row count is therefore verified and the staging table is reloaded on a mismatch.
        """
        staging_table = table + _STAGING_SUFFIX
        properties = dict(self.login)
        options = {
            "truncate": "true",
            "createTableColumnTypes": column_types,
            "numPartitions": self.connections,
            "batchsize": _JDBC_BATCH_SIZE,
        }
        with materialized(df) as df:
            df.limit(0).write.options(**options).jdbc(
                self.url, table, "ignore", properties
            )
            expected_count = df.count()
            for _ in range(_MAX_RELOAD_ATTEMPTS):
                df.write.options(**options).jdbc(
                    self.url, staging_table, "overwrite", properties
                )
                if (
                    actual_count := self._extent(staging_table, date_column).row_count
                ) == expected_count:
                    return
        raise JobError(
            f"{staging_table} holds {actual_count} rows instead of {expected_count}"
        )

    def switch(self, columns_by_table: Mapping[str, Iterable[str]]) -> None:
        """Replace each table's rows with those of its staging table, in a single transaction.

        Table definitions are preserved, and any failure rolls back all tables.
        """
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.login))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            execute = connection.createStatement().execute
            try:
                for table, columns in columns_by_table.items():
                    column_list = ", ".join(f'"{name}"' for name in columns)
                    execute(f"DELETE FROM {table}")
                    execute(
                        f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {table}{_STAGING_SUFFIX}"
                    )
                connection.commit()
            finally:
                connection.rollback()

    def read(self, table: str, date_column: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on `date_column`."""
        stats = self._extent(table, date_column)
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        if stats.first_day:
            reader = reader.options(
                partitionColumn=date_column,
                lowerBound=stats.first_day.isoformat(),
                upperBound=stats.last_day.isoformat(),
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, table, properties=dict(self.login))

    def _extent(self, table: str, date_column: str) -> Row:
        query = f'(SELECT COUNT(*) AS n, MIN("{date_column}") AS a, MAX("{date_column}") AS z FROM {table}) extent'
        stats_df = self.spark.read.jdbc(self.url, query, properties=dict(self.login))
        return stats_df.toDF("row_count", "first_day", "last_day").first()
