"""Read live database servers over JDBC into the fleet table schemas.

Server, database and table names go through the driver, since Spark plans one JDBC read per table.
Rows are fetched by executors, with large tables split into ranges that are read in parallel. These
reads do not share a transaction, so export from a replica or snapshot that is not being written to.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise
from logging import getLogger

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructType

from fleetwarden.functions.times import timestamp_literal
from fleetwarden.operators.backups.databases import classify_databases, user_databases
from fleetwarden.sources.fleet import SCHEMAS, Fleet
from fleetwarden.sources.folders import escape_glob
from fleetwarden.sources.scratch import materialize, scratch_folder
from fleetwarden.sources.store import empty_dataframe
from fleetwarden.tasks import run_concurrently

ROWS_PER_TASK = 1_000_000
MAX_CONNECTIONS_PER_TABLE = 16

TABLE_SCHEMAS = "server string, db_name string, table_name string, schema string"
# Rows are serialized as JSON. These options preserve microsecond precision and null fields.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

_READ_ERRORS = (Py4JJavaError, PySparkException)
_log = getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """The metadata queries and identifier quote character of a SQL dialect.

    The `tables` query returns the database, the table and its first primary key column, if any.
    """

    databases: str
    tables: str
    routines: str
    quote: str

    def quoted(self, *identifiers: str) -> str:
        """Quote and escape identifiers into a qualified name that is safe to use in SQL."""
        quote = self.quote
        return ".".join(
            quote + name.replace(quote, quote * 2) + quote for name in identifiers
        )


MYSQL = Dialect(
    databases="SELECT schema_name FROM information_schema.schemata",
    tables="""
        SELECT t.table_schema, t.table_name, k.column_name
        FROM information_schema.tables t
        LEFT JOIN information_schema.key_column_usage k
            ON k.table_schema = t.table_schema AND k.table_name = t.table_name
            AND k.constraint_name = 'PRIMARY' AND k.ordinal_position = 1
        WHERE t.table_type = 'BASE TABLE'
    """,
    routines="""
        SELECT r.routine_schema, r.routine_name,
               CONCAT_WS(' ', 'CREATE', r.routine_type, CONCAT('`', r.routine_name, '`'), '(',
                   (SELECT GROUP_CONCAT(
                               CONCAT_WS(' ',
                                   IF(p.routine_type = 'PROCEDURE', p.parameter_mode, NULL),
                                   CONCAT('`', p.parameter_name, '`'), p.dtd_identifier)
                               ORDER BY p.ordinal_position)
                    FROM information_schema.parameters p
                    WHERE p.specific_schema = r.routine_schema AND p.specific_name = r.specific_name
                      AND p.routine_type = r.routine_type AND p.ordinal_position > 0),
                   ')', CONCAT('RETURNS ', r.dtd_identifier), r.routine_definition) AS statement
        FROM information_schema.routines r
    """,
    quote="`",
)


@dataclass(frozen=True)
class LiveServer:
    """A database server. `options` are passed to Spark's JDBC reader and include credentials."""

    name: str
    platform: str
    options: Mapping[str, str] = field(repr=False)
    dialect: Dialect = MYSQL

    def read(self, spark: SparkSession, **options: str | int) -> DataFrame:
        """Read from this server over JDBC with extra options, such as `query` or `dbtable`."""
        return spark.read.format("jdbc").options(**{**self.options, **options}).load()

    def read_table(
        self,
        spark: SparkSession,
        db_name: str,
        table_name: str,
        key: str | None = None,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Read a table with its source column types, range-partitioned on `key`.

        If `key` is not an integral or decimal column, fall back to the first column that is.
        A table with no such column is read as a single partition.
        """
        table = self.dialect.quoted(db_name, table_name)
        table_df = self.read(spark, dbtable=table)
        # Unsigned 64-bit keys, which are common in WordPress, are read as decimals.
        numeric_columns = [
            f.name
            for f in table_df.schema
            if isinstance(f.dataType, IntegralType | DecimalType)
        ]
        if not numeric_columns:
            return table_df
        column = self.dialect.quoted(
            key if key in numeric_columns else numeric_columns[0]
        )
        query = f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n FROM {table}"
        low, high, n_rows = self.read(spark, query=query).first()
        if low is None or n_rows <= rows_per_task:
            return table_df
        n_partitions = min(n_rows // rows_per_task + 1, MAX_CONNECTIONS_PER_TABLE)
        bounds = [
            int(low) + int(high - low) * i // n_partitions
            for i in range(1, n_partitions)
        ]
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            f"{column} >= {bounds[-1]}",
        ]
        predicates += [
            f"{column} >= {lo} AND {column} < {hi}" for lo, hi in pairwise(bounds)
        ]
        url = self.options["url"]
        properties = dict(self.options)
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


@dataclass(frozen=True)
class DatabaseSource:
    """The input DataFrames of a database export.

    Table structure comes from the Spark `schemas` the rows were serialized from, or from declared
    `columns`. If neither is provided, columns are inferred from the rows.
    """

    servers: DataFrame
    catalog: DataFrame
    rows: DataFrame
    schemas: DataFrame | None = None
    routines: DataFrame | None = None
    columns: DataFrame | None = None

    @classmethod
    def of(cls, fleet: Fleet) -> "DatabaseSource":
        """Create a source from the database extracts stored in a fleet's data directory."""
        tables = fleet["fleet_servers"], fleet["db_catalog"], fleet["db_rows"]
        return cls(
            *tables, routines=fleet.get("db_routines"), columns=fleet.get("db_columns")
        )


class _Staging:
    """A staging table that writes each added DataFrame to its own scratch folder."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._folders = []

    def add(self, rows: DataFrame) -> None:
        folder = scratch_folder(self._spark, "fetched")
        rows.to(self._schema).write.parquet(folder)
        self._folders.append(escape_glob(folder))

    def read(self) -> DataFrame:
        if not self._folders:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*self._folders)


class _FetchSession:
    """A single extraction run that stages data and metadata from a list of servers."""

    def __init__(self, spark: SparkSession, read_at: datetime):
        self.spark, self.read_at = spark, read_at
        self.catalog = _Staging(spark, SCHEMAS["db_catalog"])
        self.rows = _Staging(spark, SCHEMAS["db_rows"])
        self.routines = _Staging(spark, SCHEMAS["db_routines"])
        self.schemas = _Staging(spark, TABLE_SCHEMAS)

    def server(self, server: LiveServer) -> None:
        def run_sql(query: str, *columns: str) -> DataFrame:
            df = server.read(self.spark, query=query).toDF(*columns)
            return df.withColumn("server", F.lit(server.name))

        try:
            catalog = materialize(
                run_sql(server.dialect.databases, "db_name"), "listing"
            )
            user_dbs = user_databases(
                classify_databases(catalog, _servers_to_df(self.spark, [server]))
            )
            tables = run_sql(server.dialect.tables, "db_name", "table_name", "key")
            user_tables = tables.join(
                user_dbs, ["server", "db_name"], "left_semi"
            ).collect()
            if server.platform == "windows":
                self.routines.add(
                    run_sql(server.dialect.routines, "db_name", "name", "definition")
                )
        except _READ_ERRORS:
            _log.exception("Cannot list the databases of %s", server.name)
            return
        self.catalog.add(catalog)
        keys_by_database = defaultdict(dict)
        for table in user_tables:
            keys_by_database[table.db_name][table.table_name] = table.key
        schemas = []
        for db_name, keys in keys_by_database.items():
            schemas += self._database(server, db_name, keys)
        self.schemas.add(self.spark.createDataFrame(schemas, TABLE_SCHEMAS).coalesce(1))

    def _database(
        self, server: LiveServer, db_name: str, keys: dict[str, str]
    ) -> list[tuple]:
        """Stage a database and return its table schemas. On failure, stage one null-payload row."""

        def to_db_rows(table_name: str, df: DataFrame, payload: Column) -> DataFrame:
            return df.select(
                F.lit(server.name).alias("server"),
                F.lit(db_name).alias("db_name"),
                F.lit(table_name).alias("table_name"),
                F.monotonically_increasing_id().alias("row_id"),
                timestamp_literal(self.read_at).alias("written_at"),
                payload.alias("payload"),
            )

        try:
            tables = {
                n: server.read_table(self.spark, db_name, n, key)
                for n, key in keys.items()
            }
            json_payload = F.to_json(F.struct("*"), JSON_OPTIONS)
            serialized_dfs = [
                to_db_rows(name, df, json_payload) for name, df in tables.items()
            ]
            self.rows.add(reduce(DataFrame.union, serialized_dfs))
        except _READ_ERRORS:
            _log.exception("Cannot read %s on %s", db_name, server.name)
            self.rows.add(
                to_db_rows(min(keys), self.spark.range(1), F.lit(None).cast("string"))
            )
            return []
        return [
            (server.name, db_name, n, t.schema.toNullable().toDDL())
            for n, t in tables.items()
        ]


def _servers_to_df(spark: SparkSession, servers: Sequence[LiveServer]) -> DataFrame:
    rows = [(server.name, server.platform) for server in servers]
    return spark.createDataFrame(rows, "server string, platform string")


def fetch_databases(
    spark: SparkSession,
    servers: Sequence[LiveServer],
    read_at: datetime,
    max_workers: int = 8,
) -> DatabaseSource:
    """Fetch user databases from live servers, up to `max_workers` servers concurrently.

    A server that cannot be listed produces no catalog rows, and an unreadable database produces one
    row with a null payload. Backup jobs detect failures this way; neither case aborts the fetch.
    """
    session = _FetchSession(spark, read_at)
    run_concurrently(
        spark, *[partial(session.server, s) for s in servers], at_once=max_workers
    )
    staged = (session.catalog, session.rows, session.schemas, session.routines)
    return DatabaseSource(
        _servers_to_df(spark, servers), *[table.read() for table in staged]
    )


def fetch_panel_tables(
    spark: SparkSession,
    servers: Sequence[LiveServer],
    db_name: str,
    max_workers: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Fetch `domains` and `hosting` from each server's panel database, raising on any failure."""
    staged = {
        name: _Staging(spark, SCHEMAS[f"panel_{name}"])
        for name in ("domains", "hosting")
    }

    def stage_tables(server: LiveServer) -> None:
        for name, staging in staged.items():
            df = server.read_table(spark, db_name, name)
            staging.add(df.withColumn("server", F.lit(server.name)))

    run_concurrently(
        spark, *[partial(stage_tables, s) for s in servers], at_once=max_workers
    )
    return staged["domains"].read(), staged["hosting"].read()
