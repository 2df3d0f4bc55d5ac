"""Tests for loading into a SQL database, using a SQLite file as the target."""

import sqlite3
from contextlib import closing, contextmanager
from dataclasses import replace

import pytest

from docmart.feeds import EXPORT_FEED, ITEM, ITEM_FEED
from docmart.plans.database_load import (
    DATABASE_REJECTION_REASON,
    load_into_database,
    sqlite_database,
)
from docmart.plans.gate import QUARANTINE
from docmart.schemas import catalog
from docmart.schemas.dialects import SQL_SERVER, SQLITE
from docmart.schemas.sql_scripts import build_sql_scripts
from docmart.schemas.to_layout import relational_models
from docmart.sources.tables import read_table
from tests.support import item_model
from tests.support.results import as_files, assert_same_rows
from tests.support.samples import export, requisition


def run(database, statement):
    with closing(database.connect()) as connection:
        return connection.execute(statement).fetchall()


def test_rejected_file_is_quarantined_and_rerun_loads_only_that_file(
    spark, store, tmp_path
):
    database = replace(sqlite_database(str(tmp_path / "mart.sqlite")), connections=1)
    files_df = as_files(
        spark, export(requisition("2", "M1", "BAD")), export(requisition("1", "M1"))
    )
    load_into_database(files_df.limit(0), EXPORT_FEED, database, store)
    run(
        database,
        """CREATE TRIGGER refuse BEFORE INSERT ON DSETREKVMATEDIAG
                     WHEN new.snomedkode = 'BAD' BEGIN SELECT raise(ABORT, 'refused'); END""",
    )

    load_into_database(files_df, EXPORT_FEED, database, store)
    assert run(database, "SELECT rekvnr FROM DSETREKV") == [("1",)]
    rejected_df = store.read(QUARANTINE).selectExpr(
        "file_id", "reason", "detail", "string(content)"
    )
    assert_same_rows(
        rejected_df,
        [(1, DATABASE_REJECTION_REASON, "refused", files_df.head().content)],
    )

    run(database, "DROP TRIGGER refuse")
    report_df = load_into_database(files_df, EXPORT_FEED, database, store)
    assert report_df.filter("table_name = 'DSETREKVMATEDIAG'").head()[1:] == (
        3,
        2,
        1,
        3,
    )
    assert (
        run(
            database,
            """
        SELECT r.rekvnr, m.matnr, d.snomedkode FROM DSETREKVMATEDIAG d
        JOIN DSETREKVMATE m ON m.row_id = d.parent_id JOIN DSETREKV r ON r.row_id = m.parent_id
        ORDER BY 1, 3""",
        )
        == [("1", 1, "M1"), ("2", 1, "BAD"), ("2", 1, "M1")]
    )


def test_loader_populates_tables_created_by_ddl_script(
    spark, sample_dir, store, tmp_path
):
    schemas_df = read_table(spark, sample_dir, "schema_files").filter("feed = 'item'")
    scripts = build_sql_scripts(
        relational_models(catalog.read_declarations(schemas_df)), SQLITE
    ).head()
    database = sqlite_database(str(tmp_path / "items.sqlite"))
    with closing(database.connect()) as connection:
        connection.executescript(scripts.create_script)

    load_into_database(
        read_table(spark, sample_dir, "item_files"), ITEM_FEED, database, store
    )

    assert (
        store.read(QUARANTINE)
        .filter(f"reason = '{DATABASE_REJECTION_REASON}'")
        .isEmpty()
    )
    expected = sorted(item[:1] for item in item_model.import_item_feed(sample_dir))
    assert sorted(run(database, "SELECT id FROM RootItem")) == expected


def test_files_are_written_under_lock_and_committed_individually(
    spark, store, tmp_path
):
    sqlite = sqlite_database(str(tmp_path / "mart.sqlite"))
    log_path = tmp_path / "steps.txt"

    def log_event(event):
        with log_path.open("a") as log_file:
            print(event.split()[0], file=log_file)

    def connect():
        connection = sqlite.connect()
        connection.set_trace_callback(log_event)
        return connection

    @contextmanager
    def fake_lock():
        log_event("enter")
        yield
        log_event("leave")

    database = replace(sqlite, connect=connect, connections=1, turn=fake_lock)
    files_df = as_files(spark, *(export(requisition(number, "M1")) for number in "123"))
    load_into_database(files_df, EXPORT_FEED, database, store)
    events = [
        event
        for event in log_path.read_text().split()
        if event in ("enter", "COMMIT", "leave")
    ]
    assert events == ["enter", "COMMIT", "COMMIT", "COMMIT", "leave"]
    assert run(sqlite, "SELECT rekvnr FROM DSETREKV ORDER BY 1") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_sqlite_write_lock_is_exclusive(tmp_path):
    database = sqlite_database(str(tmp_path / "mart.sqlite"))
    with closing(
        sqlite3.connect(tmp_path / "mart.sqlite-turn", timeout=0)
    ) as other_connection:
        with database.turn(), pytest.raises(sqlite3.OperationalError, match="locked"):
            other_connection.execute("BEGIN EXCLUSIVE")
        other_connection.execute("BEGIN EXCLUSIVE")


def test_statements_use_dialect_syntax():
    item_table = ITEM_FEED[ITEM]
    assert '"amount" decimal(18,6) NOT NULL, "quantity" bigint, "urgent" bit' in (
        " ".join(SQL_SERVER.create_statements(item_table)[0].split())
    )
    assert (
        SQL_SERVER.insert_statement(item_table).count("?")
        == len(item_table.columns) + 2
    )


def test_sqlite_rejects_unmounted_storage():
    with pytest.raises(ValueError):
        sqlite_database("hdfs://cluster/mart.sqlite")
