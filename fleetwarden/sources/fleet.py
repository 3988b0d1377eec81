"""The input tables of a fleet and their declared schemas."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.text import contains_any
from fleetwarden.sources.folders import Folder, escape_glob
from fleetwarden.sources.store import BATCH, PARTITION, Commits, Table

# Default reference time for computing ages and gaps.
DEFAULT_AS_OF = datetime(2026, 4, 20, tzinfo=UTC)

SCHEMAS = {
    "fleet_servers": "server string, platform string, vhosts_root string, dump_dir string",
    "threat_list": "rule_id bigint, kind string, pattern string",
    "file_entries": (
        "server string, path string, kind string, size_bytes bigint, mtime timestamp, "
        "content string"
    ),
    "file_reviews": (
        "review_id bigint, server string, path string, reviewed_at timestamp, malicious boolean"
    ),
    "scan_targets": (
        "request_id bigint, scan_id string, target string, extra_paths array<string>, server string"
    ),
    "http_captures": (
        "capture_id bigint, scan_id string, target string, method string, url string, "
        "fetched_at timestamp, ok boolean, raw_headers string, body string"
    ),
    "panel_domains": "server string, id bigint, name string",
    "panel_hosting": "server string, dom_id bigint, asp_dot_net string",
    "watchlist": "server string, domain string, recipient string, sender string",
    "setting_polls": "seq bigint, server string, domain string, ts timestamp, raw_value string",
    "db_catalog": "server string, db_name string",
    "db_rows": (
        "server string, db_name string, table_name string, row_id bigint, written_at timestamp, "
        "payload string"
    ),
    "db_columns": (
        "server string, db_name string, table_name string, column_name string, position bigint, "
        "data_type string"
    ),
    "db_routines": "server string, db_name string, name string, definition string",
}
# Partition column of each table that has a load job.
LOADED_TABLE_PARTITIONS = {
    "file_entries": None,
    "http_captures": "scan_id",
    "db_catalog": None,
}
# Captures are incremental, whereas each inventory or catalog load is a full snapshot.
_INCREMENTAL_TABLES = {"http_captures"}


@dataclass(frozen=True)
class Fleet:
    """A data directory that stores each table as a plain `<name>.parquet` file or folder.

    Load jobs may also write tables here, which are visible to both batch and streaming reads.
    Loaded captures are unioned with the plain ones. Other tables must be either plain or loaded.
    """

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        loaded_table = self._loaded_if_any(name)
        if loaded_table and not self._has_plain(name):
            return loaded_table.read()
        path = f"{escape_glob(str(self.data_dir))}/{name}.parquet"
        plain_df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return plain_df.unionByName(loaded_table.read()) if loaded_table else plain_df

    def inventory(self) -> DataFrame:
        """Read `file_entries`, including the `error` column if the inventory job loaded it."""
        name = "file_entries"
        return (
            self.loaded(name, "error string").read()
            if self._loaded_if_any(name)
            else self[name]
        )

    def get(self, name: str) -> DataFrame | None:
        """Read an optional plain Parquet table, or return None if it does not exist."""
        return self[name] if self._has_plain(name) else None

    def loaded(self, name: str, *extra_columns: str) -> Table:
        """Return a load job's target table, with any job-specific columns added to its schema."""
        if name not in _INCREMENTAL_TABLES and self._has_plain(name):
            raise ValueError(
                f"{self.data_dir} has {name}.parquet, so it takes no loaded {name}"
            )
        path = f"{self.data_dir}/{name}"
        schema = ", ".join([SCHEMAS[name], *extra_columns])
        return Table(
            self.spark, path, schema, partition_by=LOADED_TABLE_PARTITIONS[name]
        )

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the table's files, oldest first. By default, a micro-batch reads all new files.

        Either limit caps the micro-batch size, with a minimum of one file. For a loaded table, the
        stream includes the writes that are current at call time and all subsequent ones.
        """
        # By default, Spark skips files that are a week older than the latest file it has read.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        globs = [f"{name}.parquet"]
        if name in LOADED_TABLE_PARTITIONS:
            globs.append(
                name
                + f"/{PARTITION}=*" * bool(LOADED_TABLE_PARTITIONS[name])
                + f"/{BATCH}=*"
            )
        # The file stream source accepts a single file only if its path is a glob pattern.
        df = reader.parquet(f"{escape_glob(str(self.data_dir))}/{{{','.join(globs)}}}")
        loaded_table = self._loaded_if_any(name)
        excluded = loaded_table.unread_batches() if loaded_table else []
        return (
            df.filter(~contains_any(F.col("_metadata.file_path"), excluded))
            if excluded
            else df
        )

    def _has_plain(self, name: str) -> bool:
        return Folder(self.spark, self.data_dir).has(f"{name}.parquet")

    def _loaded_if_any(self, name: str) -> Table | None:
        path = f"{self.data_dir}/{name}"
        is_loaded = name in LOADED_TABLE_PARTITIONS and Commits(self.spark, path).last()
        return self.loaded(name) if is_loaded else None
