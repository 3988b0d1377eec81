"""Tests for live JDBC exports, using Spark's embedded in-memory Derby so no server is needed."""

import uuid
from decimal import Decimal

import pytest

from fleetwarden.plans.table_exports import TableExportStore
from fleetwarden.sources.jdbc import (
    Dialect,
    LiveServer,
    fetch_databases,
    fetch_panel_tables,
)
from tests.support import NOW, collect_sorted_rows

# Derby schemas simulate databases, and a view that divides by zero simulates a corrupt table.
DERBY_DIALECT = Dialect(
    databases="SELECT schemaname FROM sys.sysschemas WHERE schemaname = LOWER(schemaname)",
    tables=(
        "SELECT schemaname, tablename, 'id' AS first_key "
        "FROM sys.systables JOIN sys.sysschemas USING (schemaid)"
    ),
    routines=(
        "SELECT schemaname, alias, CAST(javaclassname AS VARCHAR(99)) AS body "
        "FROM sys.sysaliases JOIN sys.sysschemas USING (schemaid)"
    ),
    quote='"',
)
SETUP_STATEMENTS = [
    '''CREATE TABLE "shop"."big ""orders"""
       ("id" INT, "total" DECIMAL(6, 2), "note" VARCHAR(9), "at" TIMESTAMP, "raw" BLOB)''',
    '''INSERT INTO "shop"."big ""orders""" VALUES
       (1, 9.95, 'größe', '2026-04-01 10:00:00.000001', CAST(X'00ff' AS BLOB)),
       (50, NULL, '"', NULL, NULL), (NULL, 0, '', NULL, NULL)''',
    'CREATE TABLE "shop"."empty" ("flag" BOOLEAN)',
    """CREATE FUNCTION "shop"."size"(n INT) RETURNS INT
       LANGUAGE JAVA PARAMETER STYLE JAVA EXTERNAL NAME 'java.lang.Math.abs'""",
    'CREATE VIEW "damaged"."t" AS SELECT 1 / "total" AS "x" FROM "shop"."big ""orders"""',
    'CREATE TABLE "mysql"."user" ("name" VARCHAR(9))',
]
ORDERS_TABLE = 'big "orders"'


@pytest.fixture
def server_with(spark, tmp_path):
    def create_server(name, platform, statements):
        jvm = spark._jvm
        jvm.java.lang.System.setProperty(
            "derby.stream.error.file", str(tmp_path / "derby.log")
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        connection = jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()
        return LiveServer(name, platform, {"url": url}, DERBY_DIALECT)

    return create_server


def test_export_and_restore_preserve_column_types(spark, server_with, tmp_path):
    windows = server_with("win", "windows", SETUP_STATEMENTS)
    linux = server_with("web", "linux", SETUP_STATEMENTS[2:4])
    unreachable = LiveServer(
        "down", "linux", {"url": "jdbc:derby:memory:missing"}, DERBY_DIALECT
    )
    source = fetch_databases(spark, [windows, linux, unreachable], NOW)
    store = TableExportStore(spark, tmp_path / "exports")
    store.export_tables(source, run=1)
    exported_df = store.contents(run=1)

    assert collect_sorted_rows(
        exported_df, "server", "db_name", "table_name", "n_rows", "n_routines", "ok"
    ) == [
        ("web", "shop", "empty", 0, 0, True),
        ("win", "damaged", None, 0, 0, False),
        ("win", "shop", ORDERS_TABLE, 3, 1, True),
        ("win", "shop", "empty", 0, 1, True),
    ]
    assert source.catalog.filter("server = 'down'").isEmpty()
    live_df = windows.read_table(spark, "shop", ORDERS_TABLE)
    restored_df = store.restore_table("win", "shop", ORDERS_TABLE)
    assert restored_df.dtypes == live_df.dtypes
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(live_df)
    assert store.restore_table("web", "shop", "empty").dtypes == [("flag", "boolean")]


@pytest.mark.parametrize("key", [None, "total", "note"])
def test_range_partitioned_read_returns_all_rows(spark, server_with, key):
    server = server_with("web", "linux", SETUP_STATEMENTS[:2])
    orders_df = server.read_table(spark, "shop", ORDERS_TABLE, key, rows_per_task=1)
    assert orders_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(orders_df, "id", "total") == [
        (None, 0),
        (1, Decimal("9.95")),
        (50, None),
    ]


def test_panel_tables_include_server_name(spark, server_with):
    panel_statements = [
        'CREATE TABLE "panel"."domains" ("id" INT, "name" VARCHAR(20), "other" INT)',
        'CREATE TABLE "panel"."hosting" ("dom_id" INT, "asp_dot_net" VARCHAR(5))',
        """INSERT INTO "panel"."domains" VALUES (1, 'a.example', 0)""",
        """INSERT INTO "panel"."hosting" VALUES (1, 'true')""",
    ]
    servers = [
        server_with(name, "windows", panel_statements) for name in ("one", "two")
    ]
    domains_df, hosting_df = fetch_panel_tables(spark, servers, "panel")
    assert collect_sorted_rows(domains_df) == [
        ("one", 1, "a.example"),
        ("two", 1, "a.example"),
    ]
    assert collect_sorted_rows(hosting_df) == [("one", 1, "true"), ("two", 1, "true")]
