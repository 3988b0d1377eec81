"""Read and write one text file per server, laid out as `<folder>/host=<server>/<any name>.txt`.

Server names that are not valid folder names are hashed.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.paths import safe_folder_name
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.operators.ordered import ChunkedOrder
from fleetwarden.sources.folders import escape_glob
from fleetwarden.sources.scratch import materialize

LISTING_TITLE = "Database"
LINES_PER_PART = 100_000

# Spark's default open cost adds 4 MiB per file, so only a few small listings would fit in a task.
_OPEN_COST_BYTES = 128 << 10
_LISTING_TASKS_PER_CORE = 4
_MAX_POSITION = (1 << 63) - 1


def write_server_files(
    lines: DataFrame,
    folder: str,
    order_by: Sequence[str],
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each server's lines to a single file, sorted by `order_by` and then by `line`.

    Chunks of a large file are sorted and concatenated in parallel, so its writer only appends them.
    """
    line_order = ChunkedOrder(["server"], [*order_by, "line"], chunk="part")
    sorted_rows = F.sort_array(F.collect_list(F.struct(*line_order.order)))
    # Use a fixed writer count: the cost is per file, so coalescing small partitions would not help.
    n_writers = lines.sparkSession.sparkContext.defaultParallelism
    (
        line_order.cut(lines, lines_per_part)
        .groupBy(safe_folder_name("server").alias("host"), "part")
        .agg(F.array_join(sorted_rows["line"], "\n").alias("text"))
        .repartition(n_writers, "host")
        .sortWithinPartitions("host", "part")
        .select("host", "text")
        .write.partitionBy("host")
        .text(folder)
    )


def read_server_files(folder: str, servers: DataFrame) -> DataFrame:
    """Read the lines of the given servers' files. Sort by `block`, `position` for file order.

    Large files are split into blocks that are read in parallel.
    """
    df = servers.sparkSession.read.schema("line string, host string").text(
        escape_glob(folder)
    )
    lines = df.select(
        "host",
        "line",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )
    hosts = servers.select("server", safe_folder_name("server").alias("host"))
    server_lines = lookup_join(
        lines, hosts, ["host"], spread_by=["block"], salts=MANY_SALTS
    )
    return server_lines.drop("host")


@contextmanager
def _pack_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily pack small files and folders into fewer tasks, respecting explicit settings.

    The maximum partition size is unchanged, so large files are still split into blocks.
    """
    n_listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    conf_defaults = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_listing_tasks,
    }
    unset_keys = [key for key in conf_defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, conf_defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_database_listings(folder: str, servers: DataFrame) -> DataFrame:
    """Build the catalog from listing files, each with a header and then one database per line.

    If a listing is missing or does not start with the header (e.g. it holds an error message), its
    server gets one row with `listed` false and an `error`. A server with an empty listing gets one
    row with `listed` true. `db_name` is null in both cases.

    Opening many small files dominates the cost, so they are read once and eagerly materialized.
    """
    # The header can only be in a file's first block. A numeric position avoids a sort aggregate.
    position = F.when(F.col("block") == 0, F.col("position")).otherwise(_MAX_POSITION)
    with _pack_small_files(servers.sparkSession):
        lines = (
            read_server_files(folder, servers)
            .groupBy("server", "line")
            .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        )
        lines = materialize(lines, "listed-lines")
    listings = lines.groupBy("server").agg(
        (F.min_by("line", "first") == LISTING_TITLE).alias("has_title"),
        F.min("first").alias("top"),
        F.max(F.when(F.col("line") != "", F.col("last"))).alias("bottom"),
    )
    listings = materialize(listings, "listings")
    databases = (
        lookup_join(lines, listings, ["server"], spread_by=["line"], salts=MANY_SALTS)
        .filter("has_title AND line != '' AND last > top")
        .selectExpr("server", "line as db_name", "true as listed")
    )
    has_title = F.col("has_title")
    error = F.when(has_title.isNull(), "the server delivered no listing").when(
        ~has_title, f"the listing does not start with '{LISTING_TITLE}'"
    )
    empty_or_failed_listings = (
        servers.join(listings, "server", "left")
        .filter(~(has_title & (F.col("bottom") > F.col("top"))).eqNullSafe(True))
        .select("server", error.isNull().alias("listed"), error.alias("error"))
    )
    return databases.unionByName(empty_or_failed_listings, allowMissingColumns=True)
