"""Schema inference, validation and lossless type conversion for the JSON rows of hosted tables.

A column's type is `text`, `boolean`, `bigint`, `decimal(p,s)` or `json`. Declared types can be wrong
or too narrow, so a value is converted only if its type represents it exactly. Type mismatches
(`misfits`) are quarantined unchanged. Numbers are validated by their digits and are never rounded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetwarden.functions.text import translate_terms
from fleetwarden.operators.backups.columnar import member_columns, explode_members
from fleetwarden.operators.backups.exports import ROW_KEY, TABLE_KEY
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import lookup_join

COLUMNS_SCHEMA = "array<struct<name: string, data_type: string>>"

_COLUMN_KEY = [*TABLE_KEY, "column_name"]
_SHAPE_COLUMNS = ["kind", "digits", "scale"]
_DECIMAL_TYPE_PATTERN = r"\Adecimal\( *([0-9]{1,4}) *, *([0-9]{1,4}) *\)"
_MAX_DECIMAL_PRECISION = 38
# The first character identifies the kind of any non-numeric JSON value.
_KIND_BY_FIRST_CHAR = {
    '"': "text",
    "t": "boolean",
    "f": "boolean",
    "{": "json",
    "[": "json",
    "n": "null",
}


def _parse_number(value: Column) -> tuple[Column, Column, Column]:
    """Parse a JSON number into its sign, significant digits and decimal point position."""
    mantissa, exponent = (
        F.split_part(F.lower(value), F.lit("e"), F.lit(n)) for n in (1, 2)
    )
    unpadded = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("-0"))
    n_decimals = F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
    point_pos = (
        F.length(unpadded)
        - n_decimals
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    sign = F.when(value.startswith("-"), "-").otherwise("")
    return (
        sign,
        F.rtrim(unpadded, F.lit("0")),
        F.when(unpadded != "", point_pos).otherwise(0),
    )


def _normalize_number(value: Column) -> Column:
    """Rewrite a number in E notation without redundant zeros, so it can be cast to decimal."""
    sign, digits, point_pos = _parse_number(value)
    exponent = (point_pos - F.length(digits)).try_cast("int")
    return F.concat(sign, F.lit("0"), digits, F.lit("E"), exponent)


def _infer_shape(value: Column) -> dict[str, Column]:
    """Infer a JSON value's shape: its `kind` and, for numbers, the integer `digits` and `scale`."""
    kind, (sign, digits, point_pos) = translate_terms(
        F.left(value, F.lit(1)), _KIND_BY_FIRST_CHAR
    ), _parse_number(value)
    is_integer = point_pos.between(F.length(digits), 19)
    integer_text = F.when(
        is_integer,
        F.concat(sign, F.lit("0"), F.rpad(digits, point_pos.cast("int"), "0")),
    )
    numeric_kind = F.when(
        integer_text.try_cast("bigint").isNotNull(), "bigint"
    ).otherwise("number")
    digit_counts = point_pos, F.length(digits) - point_pos
    digits_and_scale = [
        F.when(kind.isNull(), F.greatest(n, F.lit(0))) for n in digit_counts
    ]
    return dict(
        zip(_SHAPE_COLUMNS, [F.coalesce(kind, numeric_kind), *digits_and_scale])
    )


def _fits_type(
    data_type: Column, kind: Column, digits: Column, scale: Column
) -> Column:
    """Check whether `data_type` can represent values of this shape without loss."""
    type_precision, type_scale = (
        F.regexp_extract(data_type, _DECIMAL_TYPE_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    fits_decimal = (scale <= type_scale) & (digits <= type_precision - type_scale)
    return ((kind == data_type) | (data_type == "json") | fits_decimal).eqNullSafe(True)


def _members_with_shapes(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    return explode_members(rows, *passthrough_columns).withColumns(
        _infer_shape(F.col("value"))
    )


def count_value_shapes(rows: DataFrame) -> DataFrame:
    """Count the values in shredded rows by column and shape, without shuffling the values."""
    return (
        _members_with_shapes(rows, *TABLE_KEY)
        .groupBy(*_COLUMN_KEY, *_SHAPE_COLUMNS)
        .count()
    )


def infer_columns(shapes: DataFrame) -> DataFrame:
    """Infer a type for each member with non-null values: their common type, or else `json`."""
    kinds = F.array_join(F.collect_set("kind"), " ")
    data_type = F.when(kinds.isin("text", "boolean", "bigint"), kinds).otherwise("json")
    return shapes.groupBy(*_COLUMN_KEY).agg(
        F.lit(0).alias("position"), data_type.alias("data_type")
    )


def validate_shapes(shapes: DataFrame, declared_columns: DataFrame) -> DataFrame:
    """Flag whether each `count_value_shapes` row `fits` its declared type; false if undeclared."""
    declared_types = declared_columns.select(*_COLUMN_KEY, "data_type").distinct()
    is_valid = _fits_type(*map(F.col, ["data_type", *_SHAPE_COLUMNS]))
    return shapes.join(declared_types, _COLUMN_KEY, "left").select(
        *shapes.columns, is_valid.alias("fits")
    )


def misfits(rows: DataFrame, validated_shapes: DataFrame) -> DataFrame:
    """Return raw invalid values with their row key and column name. Bloom filters limit the shuffle."""
    join_keys = [*_COLUMN_KEY, *_SHAPE_COLUMNS]
    invalid_shapes = validated_shapes.filter("NOT fits").fillna(0).select(*join_keys)
    candidates = _members_with_shapes(
        rows.filter(bloom_predicate(invalid_shapes, TABLE_KEY)), *ROW_KEY
    ).fillna(0, _SHAPE_COLUMNS[1:])
    candidates = candidates.filter(bloom_predicate(invalid_shapes, join_keys))
    invalid_values = lookup_join(
        candidates, invalid_shapes, join_keys, "left_semi", spread_by=["row_id"]
    )
    return invalid_values.select(*ROW_KEY, "column_name", "value")


def collect_table_schemas(declared_columns: DataFrame) -> DataFrame:
    """Return each table's schema as an ordered `columns` array and a `declared` DDL-style string."""
    name = F.col("column_name").alias("name")
    column_ddl = F.concat_ws(" ", "column_name", "data_type").alias("text")
    column_struct = F.struct(
        "position", column_ddl, F.struct(name, "data_type").alias("column")
    )
    sorted_columns = F.sort_array(F.collect_set(column_struct))
    return declared_columns.groupBy(*TABLE_KEY).agg(
        sorted_columns["column"].alias("columns"),
        F.array_join(sorted_columns["text"], ", ").alias("declared"),
    )


def _convert_value(value: Column, data_type: str) -> Column:
    decimal_match = re.fullmatch(_DECIMAL_TYPE_PATTERN, data_type)
    if data_type == "bigint":
        return _normalize_number(value).cast("decimal(19, 0)").cast("bigint")
    if (
        decimal_match
        and int(decimal_match[2]) <= int(decimal_match[1]) <= _MAX_DECIMAL_PRECISION
    ):
        return _normalize_number(value).cast(data_type)
    if data_type == "text":
        return F.get_json_object(value, "$")
    return value == "true" if data_type == "boolean" else value


def to_typed_rows(rows: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Convert one table's shredded rows to `row_id`, `written_at` and its typed `columns`.

    Type mismatches become null. `json` values and decimals that exceed Spark's maximum precision
    are returned as their original text. The result supports column pruning.
    """
    values = member_columns(rows, [name for name, _ in columns])

    def build_typed_column(name: str, data_type: str) -> Column:
        def convert(value: Column) -> Column:
            is_convertible = _fits_type(F.lit(data_type), **_infer_shape(value)) & (
                value != "null"
            )
            return F.when(is_convertible, _convert_value(value, data_type))

        # Bind the value to a lambda variable so the lookup is evaluated only once.
        return F.get(F.transform(F.array(values[name]), convert), 0).alias(name)

    return rows.select(
        "row_id", "written_at", *[build_typed_column(*column) for column in columns]
    )
