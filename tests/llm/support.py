"""Helpers for building small test corpora. All prose is generated from random syllables."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwarden.llm.tables import SCHEMAS
from tests.support import collect_sorted_rows

SYLLABLES = {
    "en": "th er ing an ly wh ed ou st ight ow ea".split(),
    "de": "sch ein ung ü keit ch ge zu ä tz ber pf".split(),
    "ru": "ст ов на ый про ли ще ка мы жи ть го".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "doc row node host id lot spans starts n_lines score kept piece offset part a.b".split()
CONFLICTING_COLUMN_NAMES += (
    "_salt _rank variant rare_words run code item block vector".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "1 2 3 !",
    "\n\n\n\n\n",
    "\0",
    "é\u00a0😀\u2028x",
    "y" * 3000,
]


def prose(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate words of one to four syllables. Short words repeat far more often than long ones."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(2).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` rows."""
    return table(spark, "doc_id long, text string", rows)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from `(page_id, url, html)` rows."""
    return table(spark, SCHEMAS["pages"], rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_agrees_with_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` matches DuckDB's non-empty result on the columns `sql` returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert (
            collect_sorted_rows(actual_df, *expected.columns)
            == sort_rows(expected.fetchall())
            != []
        )
