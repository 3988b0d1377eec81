"""Corpus table schemas and readers, and derived columns shared across operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.sources.folders import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Public vocabulary file names, and the end-of-document token id used in training data.
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def table_path(data_dir: str, name: str) -> str:
    """Return the path to `<name>.parquet`, with the corpus directory glob-escaped for Spark."""
    return f"{escape_glob(str(data_dir))}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a public vocabulary file. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(fold: int = 2, n_folds: int = 4) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated.

    Keys sort by `doc_id`, nulls first. Rows share a key only if both their id and text match.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))
