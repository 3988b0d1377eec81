"""Lossless shredding of JSON payloads into Parquet columns.

Each payload is split into its raw top-level values and a `layout` template of the surrounding text.
The n-th value of every row is stored in the n-th slot column, so tables with different schemas can
share a file. Rows of a table usually share a layout, which Parquet stores once. Unlike VARIANT, this
round-trips byte for byte, preserving member order, whitespace, duplicate names and number formats.
"""

import json
import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Number of slot columns. Additional values overflow into the `more` array column.
N_SLOTS = 32
_SLOT_COLUMNS = [f"v{number}" for number in range(N_SLOTS)]
# A payload that is not a JSON object has null `names` and is stored unchanged in `whole`.
_ENVELOPE_SCHEMA = "names array<string>, layout string, whole binary"
SHREDDED_SCHEMA = (
    f"{_ENVELOPE_SCHEMA}, {' string, '.join(_SLOT_COLUMNS)} string, more array<string>"
)

# Marks a value's position in a layout. NUL is safe because it cannot occur in valid JSON.
_VALUE_PLACEHOLDER = "\0"
_MEMBER_NAME_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_PREFIX_PATTERN = re.compile(rf"\s*[{{,]\s*{_MEMBER_NAME_PATTERN}\s*:\s*")


def _parse_member_names(layout: str) -> list[bytes]:
    names = map(json.loads, re.findall(_MEMBER_NAME_PATTERN, layout))
    return [name.encode(errors="backslashreplace") for name in names]


def _split_payloads(payloads: Iterable[bytes | None]) -> Iterator[tuple]:
    """Yield a `(names, layout, whole, values)` tuple for each payload."""
    # Numbers are skipped, not converted. `int` rejects NaN and Infinity, which are invalid JSON.
    decoder = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=int)
    parse_names_cached = lru_cache(1024)(_parse_member_names)
    for payload in payloads:
        try:
            is_object = type(decoder.decode(text := (payload or b"").decode())) is dict
        except (ValueError, RecursionError):
            is_object = False
        if not is_object:
            yield None, None, payload, []
            continue
        prefixes, values, end = [], [], 0
        while prefix_match := _VALUE_PREFIX_PATTERN.match(text, end):
            _, end = decoder.raw_decode(text, prefix_match.end())
            prefixes.append(prefix_match[0])
            values.append(text[prefix_match.end() : end])
        layout = _VALUE_PLACEHOLDER.join([*prefixes, text[end:]])
        yield parse_names_cached(layout), layout, None, values


def shred(rows: DataFrame) -> DataFrame:
    """Replace the `payload` column with the `SHREDDED_SCHEMA` columns, without a shuffle."""
    passthrough = rows.drop("payload")
    string_list = pa.list_(pa.string())
    split_schema = StructType.fromDDL(f"{_ENVELOPE_SCHEMA}, all_values array<string>")
    schema = StructType([*passthrough.schema, *split_schema])
    arrow_types = [string_list, pa.string(), pa.binary(), string_list]

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *passthrough_arrays, payloads in (
            batch.columns for batch in batches if len(batch)
        ):
            split_arrays = map(
                pa.array, zip(*_split_payloads(payloads.to_pylist())), arrow_types
            )
            yield pa.record_batch([*passthrough_arrays, *split_arrays], schema.names)

    values = F.col("all_values")
    slots = {name: F.get(values, index) for index, name in enumerate(_SLOT_COLUMNS)}
    return (
        rows.select(*passthrough.columns, F.col("payload").cast("binary"))
        .mapInArrow(split_batches, schema)
        .withColumns(slots | {"more": F.slice(values, N_SLOTS + 1, F.size(values))})
        .drop("all_values")
    )


def _all_values() -> Column:
    return F.slice(F.concat(F.array(*_SLOT_COLUMNS), "more"), 1, F.array_size("names"))


def unshred(rows: DataFrame) -> DataFrame:
    """Replace the shredded columns with the reconstructed `payload` column."""
    fragments = F.zip_with(
        F.split("layout", _VALUE_PLACEHOLDER),
        _all_values(),
        lambda a, b: F.concat_ws("", a, b),
    )
    payload = F.coalesce(F.col("whole").cast("string"), F.array_join(fragments, ""))
    reconstructed = rows.withColumn("whole", payload).withColumnRenamed(
        "whole", "payload"
    )
    return reconstructed.drop("names", "layout", *_SLOT_COLUMNS, "more")


def with_payload_bytes(rows: DataFrame) -> DataFrame:
    """Add `payload_bytes`, the size of each original payload, without reconstructing it."""
    parts = F.concat_ws("", "layout", *_SLOT_COLUMNS, "more")
    size = F.coalesce(
        F.octet_length("whole"), F.octet_length(parts) - F.array_size("names")
    )
    return rows.withColumn("payload_bytes", size)


def _member_index(name: Column) -> Column:
    """Return the zero-based index of the last member with this name; out of bounds if absent."""
    return (F.array_size("names") - F.array_position(F.reverse("names"), name)).cast(
        "int"
    )


def explode_members(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode to one row per `column_name` and non-null JSON `value`; duplicate names use the last."""
    members = F.arrays_zip(
        F.col("names").alias("column_name"), _all_values().alias("value")
    )
    exploded = rows.select(
        *passthrough_columns, "names", F.posexplode(members).alias("place", "member")
    )
    is_last = F.col("place") == _member_index(F.col("member.column_name"))
    return exploded.filter(is_last & (F.col("member.value") != "null")).select(
        *passthrough_columns, "member.*"
    )


def member_columns(rows: DataFrame, names: Collection[str]) -> dict[str, Column]:
    """Map each member name to an expression for its JSON text that reads only the slots it uses.

    Runs one scan of the `names` column to find which slots hold each member.
    """
    positions = (
        rows.select("names")
        .distinct()
        .select(F.posexplode("names").alias("place", "name"))
    )
    slots = F.collect_set(F.least("place", F.lit(N_SLOTS)))
    slots_by_name = dict(
        positions.filter(F.col("name").isin(*names))
        .groupBy("name")
        .agg(slots)
        .collect()
    )

    def extract_value(name: str) -> Column:
        position = _member_index(F.lit(name))
        candidates = [F.lit(None).cast("string")]
        for slot in slots_by_name.get(name, ()):
            if slot < N_SLOTS:
                candidates.append(F.when(position == slot, F.col(_SLOT_COLUMNS[slot])))
            else:
                candidates.append(F.get("more", position - N_SLOTS))
        return F.coalesce(*candidates)

    return {name: extract_value(name) for name in names}
