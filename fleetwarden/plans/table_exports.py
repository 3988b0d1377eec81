"""Database exports that include table schemas and, for Windows servers, stored routines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.operators.backups import schemas
from fleetwarden.operators.backups.columnar import unshred
from fleetwarden.operators.backups.databases import (
    DATABASE_KEY,
    classify_databases,
    user_databases,
)
from fleetwarden.operators.backups.exports import ROW_KEY, TABLE_KEY
from fleetwarden.operators.keyed import lookup_join, join_totals
from fleetwarden.plans.exports import ExportStore, matches_names
from fleetwarden.sources.fleet import SCHEMAS
from fleetwarden.sources.jdbc import JSON_OPTIONS, TABLE_SCHEMAS, DatabaseSource
from fleetwarden.sources.scratch import materialize
from fleetwarden.sources.store import Table, empty_dataframe

_COUNT_COLUMNS = ["n_rows", "n_values", "n_misfits"]
_LISTING_SCHEMA = (
    f"{TABLE_SCHEMAS}, columns {schemas.COLUMNS_SCHEMA}, declared string, n_rows bigint, n_values bigint, "
    "n_misfits bigint, run bigint"
)
_MISFITS_SCHEMA = (
    "server string, db_name string, table_name string, row_id bigint, column_name string, "
    "value string, run bigint"
)
_ROUTINES_SCHEMA = f"{SCHEMAS['db_routines']}, run bigint"


def _within(rows: DataFrame, databases: DataFrame, spread_by: str) -> DataFrame:
    database_keys = databases.select(*DATABASE_KEY)
    return lookup_join(
        rows, database_keys, DATABASE_KEY, "left_semi", spread_by=[spread_by]
    )


def _aggregate_per_table(rows: DataFrame, agg_expr: Column, alias: str) -> DataFrame:
    return rows.groupBy(*TABLE_KEY).agg(agg_expr.alias(alias))


def _errors_per_database(rows: DataFrame, description: str, name_col: str) -> DataFrame:
    error = F.concat(
        F.count("*"), F.lit(f" {description}, starting in "), F.min(name_col)
    )
    return rows.groupBy(*DATABASE_KEY).agg(error.alias("error"))


class TableExportStore(ExportStore):
    """An export store that can restore individual tables with their columns and data types."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = Table(
            spark, f"{folder}/tables", _LISTING_SCHEMA, partition_by="run"
        )
        self.misfits = Table(
            spark,
            f"{folder}/misfits",
            _MISFITS_SCHEMA,
            partition_by="run",
            sort_by=ROW_KEY,
        )
        self.routines = Table(
            spark, f"{folder}/routines", _ROUTINES_SCHEMA, partition_by="run"
        )

    def export_tables(self, source: DatabaseSource, run: int) -> DataFrame:
        """Write and publish a run with its schemas and routines; return each database's outcome.

        A database also fails if a row is not a JSON object or a Windows routine is unreadable.
        """
        partition, run_col = str(run), F.lit(run)
        databases = user_databases(classify_databases(source.catalog, source.servers))
        databases = materialize(databases, "user-databases")
        all_routines = source.routines or empty_dataframe(
            databases.sparkSession, SCHEMAS["db_routines"]
        )
        routines = _within(
            all_routines, databases.filter("platform = 'windows'"), "name"
        ).distinct()

        def find_errors(written: DataFrame) -> DataFrame:
            malformed = _errors_per_database(
                written.filter("names IS NULL"), "malformed row(s)", "table_name"
            )
            unreadable = routines.filter("definition IS NULL")
            return malformed.union(
                _errors_per_database(unreadable, "unreadable routine(s)", "name")
            )

        outcomes = self.write_run(databases, source.rows, run, find_errors)
        if not self.tables.has(partition):
            table_metadata = self._describe(source, outcomes, run)
            self.tables.write_once(partition, table_metadata.withColumn("run", run_col))
        if source.routines is not None:
            exported_routines = _within(routines, outcomes.filter("ok"), "name")
            self.routines.write_once(
                partition, exported_routines.withColumn("run", run_col)
            )
        self.publish(run)
        return outcomes

    def _describe(
        self, source: DatabaseSource, outcomes: DataFrame, run: int
    ) -> DataFrame:
        """Quarantine values that fail schema validation; return table schemas and export counts."""
        rows = self.rows.read([str(run)])
        row_counts = _aggregate_per_table(rows, F.count("*"), "n_rows")
        if source.schemas is not None:
            source_schemas = _within(
                source.schemas, outcomes.filter("ok"), "table_name"
            )
            return source_schemas.withColumn("declared", F.col("schema")).join(
                row_counts, TABLE_KEY, "left"
            )

        shapes = materialize(schemas.count_value_shapes(rows), "value-shapes")
        column_defs = source.columns or schemas.infer_columns(shapes)
        validated = schemas.validate_shapes(
            _within(shapes, outcomes.filter("ok"), "table_name"), column_defs
        )
        validated = materialize(validated, "judged-shapes")
        invalid_values = schemas.misfits(rows, validated)
        self.misfits.write_once(str(run), invalid_values.withColumn("run", F.lit(run)))
        table_keys = (
            source.rows.select(*TABLE_KEY)
            .union(column_defs.select(*TABLE_KEY))
            .distinct()
        )
        return join_totals(
            _within(table_keys, outcomes, "table_name"),
            schemas.collect_table_schemas(column_defs),
            row_counts,
            _aggregate_per_table(validated.filter("fits"), F.sum("count"), "n_values"),
            _aggregate_per_table(
                self.misfits.read([str(run)]), F.count("*"), "n_misfits"
            ),
        )

    def contents(self, run: int) -> DataFrame:
        """Return one row per table in a run, with its columns, export counts and any `error`.

        A database with no tables gets one row with a null table name. Counts are 0 for failed
        databases. `n_routines` is null if the source provided no routine metadata.
        """
        partitions = [str(run)]
        routine_counts = (
            self.routines.read(partitions)
            .groupBy(*DATABASE_KEY)
            .agg(F.count("*").alias("n_routines"))
        )
        outcomes = self.outcomes.read(partitions).select(*DATABASE_KEY, "ok", "error")
        database_stats = outcomes.join(routine_counts, DATABASE_KEY, "left")
        tables = self.tables.read(partitions)
        without_tables = database_stats.join(
            tables.select(*DATABASE_KEY).distinct(), DATABASE_KEY, "left_anti"
        )
        count_cols = _COUNT_COLUMNS + ["n_routines"] * self.routines.has(str(run))
        return (
            lookup_join(tables, database_stats, DATABASE_KEY, spread_by=["table_name"])
            .unionByName(without_tables, allowMissingColumns=True)
            .withColumns(
                {
                    c: F.coalesce(F.when(F.col("ok"), F.col(c)), F.lit(0))
                    for c in count_cols
                }
            )
            .fillna({"declared": ""})
            .select(
                *TABLE_KEY, "ok", "declared", *_COUNT_COLUMNS, "n_routines", "error"
            )
        )

    def restore_table(self, server: str, db_name: str, table_name: str) -> DataFrame:
        """Restore a published table with typed columns, or as raw payloads if it has no schema."""
        run = self.published_run(server, db_name)
        table_filter = matches_names(server, db_name, table_name)
        metadata = self.tables.read([str(run)]).filter(table_filter).first()
        rows = self.rows.read([str(run)]).filter(table_filter)
        if metadata is None:
            raise LookupError(
                f"The export of {db_name!r} on {server!r} has no {table_name!r}"
            )
        if metadata.columns:
            return schemas.to_typed_rows(rows, metadata.columns)
        if metadata.schema is None:
            return unshred(rows).select("row_id", "written_at", "payload")
        parsed = F.from_json("payload", metadata.schema, JSON_OPTIONS)
        return unshred(rows).select(parsed.alias("row")).select("row.*")

    def restore_misfits(self, server: str, db_name: str) -> DataFrame:
        """Return a published export's quarantined values, which are null in its restored tables."""
        invalid_values = self.misfits.read([str(self.published_run(server, db_name))])
        return invalid_values.filter(matches_names(server, db_name)).drop(
            *DATABASE_KEY, "run"
        )
