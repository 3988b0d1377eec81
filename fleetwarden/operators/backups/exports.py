"""Row filtering, metrics and validation for database exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.text import fingerprint
from fleetwarden.operators.backups.databases import DATABASE_KEY
from fleetwarden.operators.bloom import bloom_cascade_predicate
from fleetwarden.operators.keyed import MANY_SALTS, fits_broadcast, lookup_join
from fleetwarden.sources.scratch import materialize

TABLE_KEY = [*DATABASE_KEY, "table_name"]
ROW_KEY = [*TABLE_KEY, "row_id"]
MEASURES = ["n_tables", "n_rows", "payload_bytes"]


def check_readable(databases: DataFrame, rows: DataFrame) -> DataFrame:
    """Check that each database is exportable. Any unreadable row (null payload) fails the database."""
    unreadable = (
        rows.filter(F.col("payload").isNull())
        .groupBy(*DATABASE_KEY)
        .agg(
            F.count("*").alias("n_unreadable"), F.min("table_name").alias("table_name")
        )
    )
    error = F.concat(
        "n_unreadable", F.lit(" unreadable row(s), starting in table "), "table_name"
    )
    return databases.join(unreadable, DATABASE_KEY, "left").select(
        *DATABASE_KEY, F.col("n_unreadable").isNull().alias("ok"), error.alias("error")
    )


def with_export_errors(check_results: DataFrame, export_errors: DataFrame) -> DataFrame:
    """Mark databases with an `error` in `export_errors` as failed, preserving existing errors."""
    first_errors = export_errors.groupBy(*DATABASE_KEY).agg(
        F.min("error").alias("fault")
    )
    error = F.coalesce("error", "fault")
    joined = check_results.join(first_errors, DATABASE_KEY, "left")
    return joined.select(
        *DATABASE_KEY, error.isNull().alias("ok"), error.alias("error")
    )


def expected_outcomes(databases: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each database's expected export status and row count without running the export."""
    counts = rows.groupBy(*DATABASE_KEY).agg(
        F.count("*").alias("n"), F.count("payload").alias("n_read")
    )
    ok = F.col("n").eqNullSafe(F.col("n_read"))
    n_rows = F.coalesce(F.when(ok, F.col("n")), F.lit(0))
    joined = databases.join(counts, DATABASE_KEY, "left")
    return joined.select(*DATABASE_KEY, ok.alias("ok"), n_rows.alias("n_rows"))


def filter_by_databases(rows: DataFrame, databases: DataFrame) -> DataFrame:
    """Return the rows that match `databases` on all its columns, avoiding a shuffle if possible.

    Preserving the partitioning keeps each database in as few files as its input. If `databases` is
    too large to broadcast, an exact Bloom filter cascade excludes the unlisted databases that have
    rows. Only beyond roughly a hundred million of those does this fall back to a salted shuffle
    join, which spreads a large database across many tasks.
    """
    join_keys = databases.columns
    salt_columns = ["table_name", "row_id"]
    if not fits_broadcast(databases):
        excluded = (
            rows.select(*join_keys).distinct().join(databases, join_keys, "left_anti")
        )
        is_excluded = bloom_cascade_predicate(
            materialize(excluded, "unwanted-databases"), databases
        )
        if is_excluded is not None:
            return rows.filter(~is_excluded)
    return lookup_join(
        rows,
        databases,
        join_keys,
        "left_semi",
        spread_by=salt_columns,
        salts=MANY_SALTS,
    )


def export_outcomes(check_results: DataFrame, exported: DataFrame) -> DataFrame:
    """Add each database's exported `n_tables`, `n_rows` and `payload_bytes`; 0 if failed or empty."""
    metrics = exported.groupBy(*DATABASE_KEY).agg(
        F.count_distinct("table_name").alias("n_tables"),
        F.count("*").alias("n_rows"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    joined = check_results.join(metrics, DATABASE_KEY, "left").fillna(0, MEASURES)
    metric_columns = [
        F.when(F.col("ok"), F.col(name)).otherwise(0).alias(name) for name in MEASURES
    ]
    return joined.select(*DATABASE_KEY, "ok", *metric_columns, "error")


def email_address_counts(values: DataFrame) -> DataFrame:
    """Count the rows with an email address in JSON `value`, and the distinct addresses, per table."""
    parsed = values.withColumn("address", F.get_json_object("value", "$"))
    return (
        parsed.filter(F.col("address").contains("@"))
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("address").alias("n_addresses"),
        )
    )


def compare_restore(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Return each table's restored row count, checksum and number of rows differing from the source.

    Rows are joined on `ROW_KEY`, with each payload replaced by its SHA-256 hash before the join.
    """

    def hash_rows(rows: DataFrame, alias: str) -> DataFrame:
        content = F.struct("written_at", fingerprint("payload").alias("hash"))
        return rows.select(*ROW_KEY, content.alias(alias))

    def hash_prefix_to_long(digest: Column) -> Column:
        return F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("bigint")

    return (
        hash_rows(source, "source")
        .join(hash_rows(restored, "restored"), ROW_KEY, "full")
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("restored").alias("n_rows"),
            F.coalesce(
                F.sum(hash_prefix_to_long(F.col("restored.hash"))), F.lit(0)
            ).alias("checksum"),
            F.count_if(~F.col("source").eqNullSafe(F.col("restored"))).alias(
                "n_different"
            ),
        )
    )
