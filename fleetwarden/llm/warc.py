"""Write pages to WARC archives on shared storage and read them back.

Each task streams its own files through PyArrow, so the folder may be a shared mount, HDFS, S3 or
GCS. Every task attempt uses new file names and only files listed in the manifest are committed, so
orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.llm.batches import BATCH_BYTES, Columns, map_batches, iter_rows
from fleetwarden.llm.warc_records import iter_gzip_members, read_record, write_record
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.sources.folders import Folder, escape_glob
from fleetwarden.sources.scratch import materialize

# Roll over to a new archive at this size, which is conventional for WARC files.
ARCHIVE_BYTES = 1 << 30

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_CAPTURES_SCHEMA = (
    "file string, offset long, length long, page_id long, url string, captured_at string, "
    "record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_BUFFER_BYTES = 1 << 20


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def plan_records(
    pages: DataFrame, as_of: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Return the `page_id`, `url`, `captured_at`, `refers_to` and `payload` to write per page."""
    has_fetched_at = dict(pages.dtypes).get("fetched_at") == "timestamp"
    capture_ts = F.coalesce(
        *["fetched_at"] * has_fetched_at, F.lit(as_of.astimezone(UTC))
    )
    utc_ts = F.timestamp_add(
        "SECOND", F.unix_seconds(capture_ts), F.lit("1970").cast("timestamp_ntz")
    )
    records = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        F.concat(F.translate(utc_ts.cast("string"), " ", "T"), F.lit("Z")).alias(
            "captured_at"
        ),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate by SHA-256, because SHA-1 collisions can be crafted.
    records = records.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = records.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    id_ranges = by_content.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    duplicates = materialize(
        id_ranges.filter("first < last").drop("last"), "shared-payloads"
    )
    joined = lookup_join(
        records, duplicates, ["content"], "left", spread_by=["page_id"]
    )
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first")).alias(
        "refers_to"
    )
    return joined.select("page_id", "url", "captured_at", refers_to, "payload")


def write_archives(
    pages: DataFrame,
    folder: str,
    as_of: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to `.warc.gz` files in a new folder and return their manifest.

    The payload is the UTF-8 encoded `html`, or empty if that is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` gets a response
    record, and the others get revisit records that refer to it and omit the payload. A page with a
    null id always gets a response. The record timestamp is `fetched_at` when available, otherwise
    `as_of`. Spaces and control characters in URLs are percent-encoded.
    """
    folder = Folder(pages.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (write_record(*row, compression_level) for row in iter_rows(batches))
        for first_record in records:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            fs, path = _locate(folder)
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", None, _BUFFER_BYTES
            ) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    n_records, n_bytes = n_records + 1, n_bytes + len(record)
                    if n_bytes >= archive_bytes:
                        break
            yield [[f"{folder}/{filename}"], [n_records], [n_bytes]]

    records = plan_records(pages, as_of, min_revisit_bytes)
    map_batches(records, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `write_archives` manifest: each `file` with its `n_records` and `n_bytes`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{escape_glob(str(folder))}/manifest"
    )


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit in each `file`. Records must be individually gzipped.

    Each row has the record's `file`, `offset` and compressed `length`, plus the `Capture` fields.
    A response's size and digest are computed from its payload, which is included if `payloads` is
    true. A corrupt or truncated archive raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (file,) in iter_rows(batches):
            fs, path = _locate(file)
            rows, n_bytes = [], 0
            with fs.open_input_stream(path, None, _BUFFER_BYTES) as archive:
                for offset, length, record in iter_gzip_members(archive):
                    if capture := read_record(record):
                        payload = capture.payload if payloads else None
                        rows.append((file, offset, length, *capture[:-1], payload))
                        n_bytes += len(record)
                    if n_bytes >= BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, n_bytes = [], 0
            if rows:
                yield list(zip(*rows))

    files = manifest.select("file").dropna()
    captures = map_batches(
        files.repartitionByRange(max(files.count(), 1), "file"),
        read_partition,
        _CAPTURES_SCHEMA,
    )
    captures = captures.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )
    return captures if payloads else captures.drop("payload")
