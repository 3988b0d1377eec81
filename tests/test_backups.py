"""Database backup and site backup retention tests with hand-computed expected results."""

from datetime import timedelta

import pytest

from fleetwarden.functions.times import HOUR
from fleetwarden.operators.backups.databases import (
    classify_databases,
    dump_files,
    orphan_dumps,
    user_databases,
)
from fleetwarden.operators.backups.exports import compare_restore
from fleetwarden.operators.backups.retention import RetentionPolicy, expired_backups
from fleetwarden.plans.backup import load_catalog, run_backup
from fleetwarden.plans.exports import ExportStore
from fleetwarden.plans.retention import RetentionTables, run_retention
from tests.support import (
    LINUX_SERVER,
    NOW,
    ROOT,
    WINDOWS_SERVER,
    Stopped,
    file_row,
    directory_row,
    make_df,
    measuring,
    collect_sorted_rows,
    settings,
    stopping_before_commit_of,
)

UNLISTED_SERVER = ("down", *LINUX_SERVER[1:])
BACKUPS_DIR = f"{ROOT}/a.example/wordpress-backups"


@pytest.fixture
def servers(spark):
    return make_df(
        spark, "fleet_servers", [LINUX_SERVER, WINDOWS_SERVER, UNLISTED_SERVER]
    )


def make_catalog_df(spark, *db_names, on=("web", "win")):
    return make_df(
        spark,
        "db_catalog",
        [(server, db_name) for server in on for db_name in db_names],
    )


def db_rows(spark, **payloads_by_db):
    rows = [
        ("web", db_name, "t", row_id, NOW, payload)
        for db_name, payloads in payloads_by_db.items()
        for row_id, payload in enumerate(payloads)
    ]
    return make_df(spark, "db_rows", rows)


def get_db_names(df, server):
    return {
        db_name
        for row_server, db_name in collect_sorted_rows(df, "server", "db_name")
        if row_server == server
    }


def test_system_schemas_are_excluded_per_platform(spark, servers):
    catalog = make_catalog_df(
        spark, "shop", "mysql", "mysql2", "SYS", "Database1", "my_phpmyadmin", ""
    )
    databases = user_databases(classify_databases(catalog, servers))
    assert get_db_names(databases, "web") == {"shop", "mysql2", "SYS"}
    assert get_db_names(databases, "win") == {
        "shop",
        "mysql2",
        "Database1",
        "my_phpmyadmin",
    }


def test_orphan_detection_is_platform_specific_and_requires_listing(spark, servers):
    files = [
        file_row(f"{dump_dir}/{name}.sql", server=server)
        for server, _, _, dump_dir in (LINUX_SERVER, WINDOWS_SERVER, UNLISTED_SERVER)
        for name in ("shop", "Shop", "old", "mysql", "db_list")
    ]
    databases = classify_databases(make_catalog_df(spark, "shop", "mysql"), servers)
    orphans = orphan_dumps(
        dump_files(make_df(spark, "file_entries", files), servers), databases
    )
    assert get_db_names(orphans, "web") == {"Shop", "old", "mysql", "db_list"}
    assert get_db_names(orphans, "win") == {"old"}
    assert get_db_names(orphans, "down") == set()


def test_failed_export_does_not_block_other_databases(spark, servers, tmp_path):
    tables = run_backup(
        make_catalog_df(spark, "good", "bad", "empty", "sys", on=["web"]),
        servers,
        db_rows(spark, good=['"é"\t\n'], bad=["1", None], sys=["1"], unlisted=["1"]),
        make_df(spark, "file_entries", [file_row("/dumps/gone.sql")]),
        tmp_path,
        run=1,
    )
    assert ("web", 3, 2, 1, 1, 1, "FAILED") in collect_sorted_rows(tables.totals.read())
    assert tables.servers_in_trouble() == 3
    assert collect_sorted_rows(tables.skipped.read()) == [("web", "sys")]
    assert collect_sorted_rows(tables.exports.rows.read(), "db_name") == [("good",)]
    assert collect_sorted_rows(tables.exports.restore("web", "good"), "payload") == [
        ('"é"\t\n',)
    ]
    assert all(
        row.ok == (not row.error) for row in tables.exports.outcomes.read().collect()
    )
    with pytest.raises(LookupError):
        tables.exports.restore("web", "bad")


def test_published_exports_survive_failed_and_interrupted_runs(spark, tmp_path):
    store = ExportStore(spark, tmp_path)
    databases = make_catalog_df(spark, "a", "b", "c", on=["web"])
    store.export(databases, db_rows(spark, a=["a1"], b=["b1"], c=["c1"]), run=1)
    second_run_df = db_rows(spark, a=["a2", "a3"], b=["b2", None])
    for table in ("rows", "outcomes", "published"):
        with stopping_before_commit_of(table), pytest.raises(Stopped):
            store.export(databases, second_run_df, run=2)
        assert collect_sorted_rows(store.restore_all(), "payload") == [
            ("a1",),
            ("b1",),
            ("c1",),
        ]
    for _ in range(2):
        store.export(databases, second_run_df, run=2)
        assert collect_sorted_rows(store.restore_all(), "payload") == [
            ("a2",),
            ("a3",),
            ("b1",),
        ]
    assert collect_sorted_rows(
        store.restorable(databases), "db_name", "run", "n_rows"
    ) == [
        ("a", 2, 2),
        ("b", 1, 1),
        ("c", 2, 0),
    ]

    def get_unpublished_runs():
        return [
            path.split("part=")[1].split("/")[0] for path in store.unpublished_folders()
        ]

    assert "1" not in get_unpublished_runs()
    store.export(databases, db_rows(spark, b=["b3"]), run=3)
    assert set(get_unpublished_runs()) == {"1", "2"}


def test_compare_restore_detects_changed_missing_and_extra_rows(spark):
    source = db_rows(
        spark, changed=["1", "2"], lost=["1", "2"], extra=["1"], same=["1"]
    )
    restored = db_rows(
        spark, changed=["1", "x"], lost=["1"], extra=["1", "2"], same=["1"]
    )
    differences = collect_sorted_rows(
        compare_restore(source, restored), "db_name", "n_different"
    )
    assert dict(differences) == {"changed": 1, "lost": 1, "extra": 1, "same": 0}


def test_listing_starting_with_error_yields_no_orphan_dumps(spark, servers, tmp_path):
    # The error messages are synthetic test data.
    for server, text in {
        "web": "ERROR 2002: cannot connect\n",
        "win": "Warning\nDatabase\n",
    }.items():
        (tmp_path / f"in/host={server}").mkdir(parents=True)
        (tmp_path / f"in/host={server}/list.txt").write_text(text)
    catalog = load_catalog(f"{tmp_path}/in", servers, f"{tmp_path}/out").read()
    assert collect_sorted_rows(catalog, "db_name", "listed") == [(None, False)] * 3
    dumps = [file_row("/dumps/shop.sql"), file_row("C:/dumps/shop.sql", server="win")]
    dumps = dump_files(make_df(spark, "file_entries", dumps), servers)
    assert orphan_dumps(dumps, classify_databases(catalog, servers)).isEmpty()


def test_load_catalog_distinguishes_missing_from_empty_listing(servers, tmp_path):
    listings = {"web": "Database\r\nshop\r\n\r\nDatabase\r\n", "win": "Database\n"}
    for server, text in listings.items():
        (tmp_path / f"in/host={server}").mkdir(parents=True)
        (tmp_path / f"in/host={server}/list.txt").write_text(text)
    catalog = load_catalog(f"{tmp_path}/in", servers, f"{tmp_path}/out").read()
    assert collect_sorted_rows(catalog) == [
        ("down", None, False, "the server delivered no listing"),
        ("web", "Database", True, None),
        ("web", "shop", True, None),
        ("win", None, True, None),
    ]


def write_listings(listings_dir, listings):
    for server, text in listings.items():
        (listings_dir / f"host={server}").mkdir(parents=True)
        (listings_dir / f"host={server}/list.txt").write_text(text)


def test_each_listing_is_read_once(spark, servers, tmp_path):
    write_listings(tmp_path / "in", {"web": "Database\n" + "shop\n" * 1000})
    with measuring(spark) as metrics:
        load_catalog(f"{tmp_path}/in", servers, f"{tmp_path}/out")
    assert 1000 < metrics.rows_read < 1100


def test_small_listings_share_tasks_and_session_config_is_unchanged(spark, tmp_path):
    server_names = [f"web{i}" for i in range(200)]
    write_listings(tmp_path / "in", dict.fromkeys(server_names, "Database\nshop\n"))
    servers = make_df(
        spark, "fleet_servers", [(name, *LINUX_SERVER[1:]) for name in server_names]
    ).coalesce(1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}), measuring(
        spark
    ) as metrics:
        original_conf = spark.conf.getAll
        catalog = load_catalog(f"{tmp_path}/in", servers, f"{tmp_path}/out")
        assert spark.conf.getAll == original_conf
    assert collect_sorted_rows(catalog.read(), "server", "db_name") == sorted(
        (name, "shop") for name in server_names
    )
    assert metrics.tasks < 50 + 8 * spark.sparkContext.defaultParallelism


def test_only_first_line_is_header_when_listing_spans_multiple_splits(spark, tmp_path):
    db_lines = "shop\n\n" * 40
    listings = {
        "again": f"Database\n{db_lines}Database\n",
        "blank": "Database" + "\n" * 200,
        "far": "Database" + "\n" * 200 + "shop",
        "late": "shop\n" + "Database\n" * 40,
        "once": f"Database\n{db_lines}",
    }
    write_listings(tmp_path / "in", listings)
    server_rows = [(name, *LINUX_SERVER[1:]) for name in [*listings, "once", None]]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        catalog = load_catalog(
            f"{tmp_path}/in", make_df(spark, "fleet_servers", server_rows), tmp_path
        )
    assert collect_sorted_rows(catalog.read(), "server", "db_name", "listed") == [
        (None, None, False),
        ("again", "Database", True),
        ("again", "shop", True),
        ("blank", None, True),
        ("far", "shop", True),
        ("late", None, False),
        ("once", "shop", True),
    ]


def test_listing_edge_cases_and_duplicate_or_null_servers(
    spark, tmp_path, like_a_cluster
):
    listings = {
        "web": "Database\nshop\nShop\n shop\nshop\n",
        "blank": "Database\n\n\n",
        "late": "\nDatabase\nshop\n",
        "void": "",
        "stranger": "Database\nshop\n",
    }
    write_listings(tmp_path / "in", listings)
    server_names = ["web", "web", "blank", "blank", "late", "void", None]
    servers = make_df(
        spark, "fleet_servers", [(name, *LINUX_SERVER[1:]) for name in server_names]
    )
    catalog = load_catalog(f"{tmp_path}/in", servers, f"{tmp_path}/out").read()
    assert collect_sorted_rows(catalog, "server", "db_name", "listed") == [
        (None, None, False),
        ("blank", None, True),
        ("blank", None, True),
        ("late", None, False),
        ("void", None, False),
        ("web", " shop", True),
        ("web", "Shop", True),
        ("web", "shop", True),
    ]


@pytest.mark.parametrize("days", [0, 365])
def test_backup_expires_one_full_day_after_retention_period(spark, days):
    expiry_age = timedelta(days=days + 1)
    files = [
        file_row(f"{BACKUPS_DIR}/young", age=expiry_age - timedelta(microseconds=1)),
        file_row(f"{BACKUPS_DIR}/deep/old", age=expiry_age),
        file_row(f"{BACKUPS_DIR}/unknown", age=None),
        directory_row(f"{BACKUPS_DIR}/deep"),
        file_row(f"{ROOT}/a.example/httpdocs/wordpress-backups/old", age=expiry_age),
    ]
    expired = expired_backups(
        make_df(spark, "file_entries", files), RetentionPolicy(NOW, days)
    )
    assert collect_sorted_rows(expired, "path", "age_days") == [
        (f"{BACKUPS_DIR}/deep/old", days + 1)
    ]


@pytest.mark.parametrize("days", [-1, 1.5, "30", True, None])
def test_days_must_be_a_non_negative_integer(days):
    with pytest.raises(ValueError, match="non-negative integer"):
        RetentionPolicy(NOW, days)


def test_retention_updates_stored_inventory_unless_dry_run(spark, servers, tmp_path):
    expired_age = timedelta(days=400)
    entries = [
        file_row(f"{BACKUPS_DIR}/a", size=7, age=expired_age),
        file_row("/b", age=expired_age),
    ]
    inventory = RetentionTables(spark, tmp_path).inventory

    def run_cleanup(offset_hours, dry_run=False):
        files = make_df(spark, "file_entries", entries)
        policy = RetentionPolicy(NOW + offset_hours * HOUR)
        outcomes = run_retention(files, servers, tmp_path, policy, dry_run)
        return collect_sorted_rows(
            outcomes.filter("server = 'web'"), "n_expired", "freed_bytes"
        )

    assert run_cleanup(0, dry_run=True) == [(1, 7)]
    assert not inventory.exists()
    assert run_cleanup(0) == [(1, 7)]
    assert run_cleanup(1) == [(0, 0)]
    assert collect_sorted_rows(inventory.read(), "path") == [("/b",)]

    entries[0] = file_row(
        f"{BACKUPS_DIR}/in-the-next-inventory", size=9, age=expired_age
    )
    assert run_cleanup(2) == [(1, 9)]


def test_manifest_reflects_latest_inventory_for_same_as_of_time(
    spark, servers, tmp_path
):
    def run_cleanup(*entries):
        files = make_df(spark, "file_entries", entries)
        outcomes = run_retention(files, servers, tmp_path, RetentionPolicy(NOW)).filter(
            "server = 'web'"
        )
        return collect_sorted_rows(outcomes, "n_expired", "freed_bytes", "n_kept")

    def expired_backup_row(name, size):
        return file_row(f"{BACKUPS_DIR}/{name}", size=size, age=timedelta(days=400))

    tables = RetentionTables(spark, tmp_path)
    assert run_cleanup(expired_backup_row("a", 7)) == [(1, 7, 0)]
    assert run_cleanup(
        file_row(f"{BACKUPS_DIR}/a"),
        expired_backup_row("b", 100),
        expired_backup_row("c", 100),
    ) == [(2, 200, 1)]
    manifest = tables.manifests.read([tables.manifests.last_note()])
    assert collect_sorted_rows(manifest, "path") == [
        (f"{BACKUPS_DIR}/b",),
        (f"{BACKUPS_DIR}/c",),
    ]
    assert run_cleanup(expired_backup_row("a", 7)) == [(1, 7, 0)]
    inventory_version = tables.inventory.last_note()
    assert run_cleanup(expired_backup_row("a", 7), file_row("/unrelated")) == [
        (1, 7, 0)
    ]
    assert tables.inventory.last_note() == inventory_version
