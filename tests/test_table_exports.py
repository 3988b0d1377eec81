"""Columnar and typed exports: lossless round trips, and counts checked against Python's JSON parser."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from fleetwarden.operators.backups.columnar import N_SLOTS
from fleetwarden.operators.backups.databases import dump_files
from fleetwarden.plans.backup import run_table_backup
from fleetwarden.plans.exports import ExportStore
from fleetwarden.plans.table_exports import TableExportStore
from fleetwarden.queries.backups import live_database_export
from fleetwarden.queries.statements import statement
from fleetwarden.sources.jdbc import TABLE_SCHEMAS, DatabaseSource
from tests.support import (
    LINUX_SERVER,
    NOW,
    WINDOWS_SERVER,
    file_row,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tests.test_backups import make_catalog_df, db_rows

WIDE_PAYLOAD = json.dumps({f"c{n}": n for n in range(N_SLOTS + 5)} | {"a": "last"})
EDGE_CASE_PAYLOADS = [
    ' {\t"b" :1.50 ,\r\n"a": 1E3 } ',
    '{"a": {"a": ["}", {"b": "\\","}]}, "b": "\\u00e9\\/é😀"}',
    '{"a": 1, "\\u0061": -0, "": null, "\\u0000": 0, "\\ud800": 0}',
    *[
        "{}",
        "",
        "[1]",
        '{"a": NaN}',
        '{"a": 1} x',
        '{"a": "\0"}',
        "[" * 100_000,
        WIDE_PAYLOAD,
    ],
]


@pytest.fixture
def servers(spark):
    return make_df(spark, "fleet_servers", [LINUX_SERVER, WINDOWS_SERVER])


def get_scanned_value_columns(spark, df):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\b(v\d+|more|whole|layout):", plan.split("ReadSchema")[1])


def test_restores_exact_payload_bytes_and_json_field_at_any_position(spark, tmp_path):
    rows_df = db_rows(spark, shop=EDGE_CASE_PAYLOADS)
    store = ExportStore(spark, tmp_path)
    # Synthetic row with an invalid UTF-8 payload.
    invalid_utf8_df = rows_df.limit(1).selectExpr(
        *rows_df.columns[:3], "99", "written_at", "string(x'7bff7d')"
    )
    store.export(
        make_catalog_df(spark, "shop", on=["web"]),
        rows_df.union(invalid_utf8_df),
        run=1,
    )
    restored_df = store.restore("web", "shop").selectExpr(
        "row_id", "binary(payload) bytes"
    )
    assert collect_sorted_rows(restored_df) == [
        *enumerate(map(str.encode, EDGE_CASE_PAYLOADS)),
        (99, b"{\xff}"),
    ]
    values = collect_sorted_rows(store.restore_column("web", "shop", "t", "a").dropna())
    assert values == [
        (0, "1E3"),
        (1, '{"a": ["}", {"b": "\\","}]}'),
        (2, "-0"),
        (10, '"last"'),
    ]


def test_single_column_restore_prunes_other_columns(spark, servers, tmp_path):
    rows_df = db_rows(spark, shop=['{"id": 1, "body": "long", "paid": true}'] * 2)
    store = TableExportStore(spark, tmp_path)
    store.export_tables(
        DatabaseSource(servers, make_catalog_df(spark, "shop"), rows_df), run=1
    )
    json_df = store.restore_column("web", "shop", "t", "paid")
    typed_df = store.restore_table("web", "shop", "t").select("paid")
    assert (
        get_scanned_value_columns(spark, json_df)
        == get_scanned_value_columns(spark, typed_df)
        == ["v2"]
    )
    assert (
        collect_sorted_rows(json_df) == [(0, "true"), (1, "true")]
        and collect_sorted_rows(typed_df) == [(True,)] * 2
    )


def test_restores_tables_with_inferred_schema_when_none_is_declared(
    spark, servers, tmp_path
):
    rows_df = db_rows(
        spark, typed=['{"n": 1, "a b": "é"}', '{"n": 2, "tags": ["x"]}'], text=["a,b"]
    )
    source = DatabaseSource(
        servers, make_catalog_df(spark, "typed", "text", "empty", on=["web"]), rows_df
    )
    store = TableExportStore(spark, tmp_path)
    store.export_tables(source, run=1)
    assert set(collect_sorted_rows(store.contents(run=1), "n_routines")) == {(None,)}
    assert collect_sorted_rows(
        store.contents(run=1), "db_name", "table_name", "n_rows", "error"
    ) == [
        ("empty", None, 0, None),
        ("text", "t", 0, "1 malformed row(s), starting in t"),
        ("typed", "t", 2, None),
    ]
    typed_df = store.restore_table("web", "typed", "t")
    assert typed_df.dtypes[2:] == [
        ("a b", "string"),
        ("n", "bigint"),
        ("tags", "string"),
    ]
    assert collect_sorted_rows(typed_df) == [
        (0, NOW, "é", 1, None),
        (1, NOW, None, 2, '["x"]'),
    ]
    with pytest.raises(LookupError):
        store.restore("web", "text")


def test_restores_tables_with_declared_spark_schema(spark, servers, tmp_path):
    rows_df = db_rows(spark, shop=['{"day":"2026-04-20"}'], damaged=[None])
    table_keys = [
        ("web", "shop", "t"),
        ("web", "shop", "empty"),
        ("web", "damaged", "t"),
    ]
    schemas_df = spark.createDataFrame(
        [(*key, "day date") for key in table_keys], TABLE_SCHEMAS
    )
    catalog_df = make_catalog_df(spark, "shop", "damaged", on=["web"])
    routines_df = make_df(spark, "db_routines", [])
    store = TableExportStore(spark, tmp_path)
    store.export_tables(
        DatabaseSource(servers, catalog_df, rows_df, schemas_df, routines_df), run=1
    )
    assert collect_sorted_rows(
        store.contents(1), "db_name", "table_name", "n_rows", "n_routines", "ok"
    ) == [
        ("damaged", None, 0, 0, False),
        ("shop", "empty", 0, 0, True),
        ("shop", "t", 1, 0, True),
    ]
    assert collect_sorted_rows(store.restore_table("web", "shop", "t")) == [
        (NOW.date(),)
    ]


def test_typed_export_is_lossless_and_reports_totals_and_orphaned_dumps(
    spark, servers, tmp_path, like_a_cluster
):
    valid_cases = {
        '{"n": 9007199254740993, "a.`b": 999.5, "j": {"x": [1e999]}, "t": "\\u00e9\\n"}': (
            ("é\n", 9007199254740993, Decimal("999.50"), '{"x": [1e999]}')
        ),
        '{"n": 1, "n": null, "other": null}': (None, None, None, None),
        '{"n": 1e3, "a.`b": 12500E-4, "t": ""}': ("", 1000, Decimal("1.25"), None),
        '{"n": -9223372036854775808.00, "a.`b": -0e99999999999}': (
            None,
            -(2**63),
            0,
            None,
        ),
        '{"n": 0, "a.`b": -0.05, "t": "null"}': ("null", 0, Decimal("-0.05"), None),
    }
    invalid_values = [
        ("n", "9223372036854775808"),
        ("n", "1.5"),
        ("n", '"7"'),
        ("n", "1e99999999999"),
    ]
    invalid_values += [
        ("a.`b", "1000"),
        ("a.`b", "0.125"),
        ("a.`b", "1." + "0" * 50 + "1"),
    ]
    invalid_values += [("t", "1"), ("t", "[]"), ("other", "true")]
    payloads = [f'{{"{name}": {value}}}' for name, value in invalid_values] + list(
        valid_cases
    )
    column_types = {"t": "text", "n": "bigint", "a.`b": "decimal(5,2)", "j": "json"}
    columns = [
        ("win", "shop", "t", name, n, column_types[name])
        for n, name in enumerate(column_types, 1)
    ]
    columns += [
        columns[0],
        *(("win", db, "empty", "on", 1, "boolean") for db in ("shop", "bad")),
    ]
    routines = [(server, "shop", "f", "RETURN 1") for server in ("win", "win", "web")]
    routines += [(server, "bad", "g", None) for server in ("win", "web")]
    source = DatabaseSource(
        servers,
        make_catalog_df(spark, "shop", "bad"),
        make_df(
            spark,
            "db_rows",
            [("win", "shop", "t", n, NOW, p) for n, p in enumerate(payloads)],
        ),
        routines=make_df(spark, "db_routines", routines),
        columns=make_df(spark, "db_columns", columns),
    )
    dumps_df = dump_files(
        make_df(spark, "file_entries", [file_row("/dumps/gone.sql")]), servers
    )
    tables = run_table_backup(source, tmp_path, 1, dumps_df)
    store = tables.exports
    declared_schema = "t text, n bigint, a.`b decimal(5,2), j json"
    assert collect_sorted_rows(store.contents(1).drop("error")) == [
        ("web", "bad", None, True, "", 0, 0, 0, 0),
        ("web", "shop", None, True, "", 0, 0, 0, 0),
        ("win", "bad", "empty", False, "on boolean", 0, 0, 0, 0),
        ("win", "shop", "empty", True, "on boolean", 0, 0, 0, 1),
        ("win", "shop", "t", True, declared_schema, 15, 12, 10, 1),
    ]
    restored_rows = [
        row[2:] for row in collect_sorted_rows(store.restore_table("win", "shop", "t"))
    ]
    assert restored_rows == [(None,) * 4] * len(invalid_values) + list(
        valid_cases.values()
    )
    assert [
        row[2:] for row in collect_sorted_rows(store.restore_misfits("win", "shop"))
    ] == invalid_values
    assert store.restore_table("win", "shop", "empty").dtypes[2] == ("on", "boolean")
    assert ("web", 2, 2, 0, 0, 1, "OK") in collect_sorted_rows(tables.totals.read())


def fits_data_type(value, data_type):
    if data_type in (None, "json", "text", "boolean"):
        return data_type == "json" or type(value) is {"text": str, "boolean": bool}.get(
            data_type
        )
    if type(value) is not Fraction:
        return False
    if data_type == "bigint":
        return value.denominator == 1 and -(2**63) <= value < 2**63
    precision, scale = map(int, re.findall(r"\d+", data_type))
    return (value * 10**scale).denominator == 1 and abs(value) < 10 ** (
        precision - scale
    )


def test_sample_fleet_counts_match_exact_arithmetic(spark, sample_dir):
    def read_rows(table_name, *columns):
        table = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*table.to_pydict().values()))

    key_columns = "server", "db_name", "table_name"
    column_types = {
        row[:4]: row[4]
        for row in read_rows("db_columns", *key_columns, "column_name", "data_type")
    }
    platforms = dict(read_rows("fleet_servers", "server", "platform"))
    routines = read_rows("db_routines", "server", "db_name", "definition")
    failed_dbs = {
        row[:2]
        for row in routines
        if row[2] is None and platforms.get(row[0]) == "windows"
    }
    counts = defaultdict(Counter, {column[:3]: Counter() for column in column_types})
    for *key, payload in read_rows("db_rows", *key_columns, "payload"):
        values = json.loads(payload or "{}", parse_int=Fraction, parse_float=Fraction)
        type_matches = [
            fits_data_type(v, column_types.get((*key, name)))
            for name, v in values.items()
            if v is not None
        ]
        counts[*key].update(["rows", *type_matches])
        failed_dbs |= {tuple(key[:2])} if payload is None else set()
    user_db_rows = run_sql(statement("user_databases"), sample_dir).to_pylist()
    user_dbs = {(row["server"], row["db_name"]) for row in user_db_rows}
    expected = [
        (*key, ok, *(table_counts[kind] * ok for kind in ("rows", True, False)))
        for key, table_counts in sorted(counts.items())
        if key[:2] in user_dbs
        for ok in [key[:2] not in failed_dbs]
    ]
    exported_df = live_database_export(spark, sample_dir).dropna(subset="table_name")
    assert (
        collect_sorted_rows(
            exported_df, *key_columns, "ok", "n_rows", "n_values", "n_misfits"
        )
        == expected
    )
    assert any(row[-1] for row in expected) and not all(row[3] for row in expected)
