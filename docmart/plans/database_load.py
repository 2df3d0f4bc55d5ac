"""Load input files into the tables of an external SQL database.

Spark's JDBC writer commits per table and partition, so it cannot write a file atomically. Here
Spark parses, validates, computes keys and deduplicates, and each task then writes whole files over
a DB-API connection, one transaction per file. Rows are identified by their content keys, so tasks
need not wait for each other's ids, and task retries are idempotent.
"""

import sqlite3
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.layout import Layout
from docmart.operators.frames import create_literal_df, sum_by_name, union_all
from docmart.operators.merge import Duplicates, build_keyed_documents
from docmart.plans.gate import (
    quarantine_invalid_files,
    parse_files,
    build_rejection_change,
)
from docmart.schemas.dialects import SQLITE, Dialect
from docmart.scratch import materialize
from docmart.sources.store import Store

DATABASE_REJECTION_REASON = "refused_by_database"

# A file's distinct rows as INSERT parameters, sorted by table and key.
_INSERT_ROWS_SQL = """sort_array(filter(
    transform(records, (record, at) -> struct(record.table_no, concat(
        array(hex(row_keys[at]), hex(row_keys[try_element_at(record.ancestors, -1)])), record.texts
    ) AS cells)),
    (statement, at) -> offsets[at] = at
))"""
# DB-API errors caused by a file's data. Any other error is a database failure and fails the task.
_REJECTION_ERROR_NAMES = {"IntegrityError", "DataError"}
# Content keys are random, so nearly every row touches a different index page. A large WAL lets
# SQLite copy and flush each page once for many transactions.
_SQLITE_PRAGMAS = """
    PRAGMA foreign_keys = ON; PRAGMA synchronous = NORMAL;
    PRAGMA wal_autocheckpoint = 100000; PRAGMA cache_size = -32768
"""


@dataclass(frozen=True)
class Database:
    """Connection settings for a database, including the number of concurrent connections.

    ``connect`` is called on the executors and returns a DB-API connection without auto-commit.
    ``turn()`` returns a context manager, such as a lock, held while a task writes a batch of files.
    """

    connect: Callable[[], Any]
    dialect: Dialect
    connections: int = 8
    turn: Callable[[], AbstractContextManager] = nullcontext


def sqlite_database(location: str) -> Database:
    """Configure a SQLite database file for local testing. It allows one writer at a time."""
    url_parts = urlsplit(location)
    if url_parts.scheme not in ("", "file"):
        raise ValueError(f"SQLite cannot open {location}; pass a database of your own")
    Path(url_parts.path).parent.mkdir(parents=True, exist_ok=True)
    with closing(_connect_sqlite(url_parts.path)) as connection:
        connection.execute("PRAGMA journal_mode = WAL")
    write_lock = partial(_sqlite_turn, url_parts.path)
    return Database(
        partial(_connect_sqlite, url_parts.path), SQLITE, connections=2, turn=write_lock
    )


def load_into_database(
    files_df: DataFrame, layout: Layout, database: Database, quarantine_store: Store
) -> DataFrame:
    """Load the valid files and return per-table counts of records read and rows in the database.

    Missing tables are created. Records are deduplicated across files. A file that the database
    rejects is rolled back and quarantined without affecting the others. Rows already written by a
    failed task attempt count as skipped.
    """
    keyed_df = build_keyed_documents(
        parse_files(files_df, layout), layout, Duplicates.ACROSS_FILES
    )
    valid_df = quarantine_invalid_files(
        keyed_df.selectExpr(
            "* EXCEPT (records, row_keys, offsets, `unknown`)",
            "records.table_no AS table_nos",
            f"{_INSERT_ROWS_SQL} AS inserts",
        ),
        quarantine_store,
    )

    _create_tables(database, layout)
    statements = [database.dialect.insert_statement(table) for table in layout.tables]
    partitioned_df = valid_df.repartition(database.connections, "file_id")
    results_df = materialize(
        partitioned_df.select("file_id", "table_nos", "inserts").mapInArrow(
            partial(_send, database, statements),
            "file_id bigint, table_nos array<int>, inserted array<bigint>, detail string",
        )
    )
    rejections_df = results_df.filter("detail IS NOT NULL").withColumn(
        "reason", F.lit(DATABASE_REJECTION_REASON)
    )
    if not rejections_df.isEmpty():
        quarantine_store.commit(build_rejection_change(files_df, rejections_df))
    return _build_load_report(
        results_df.filter("detail IS NULL"), layout, _count_rows(database, layout)
    )


def _connect_sqlite(path: str) -> sqlite3.Connection:
    connection = sqlite3.connect(path, timeout=3600, isolation_level="IMMEDIATE")
    connection.executescript(_SQLITE_PRAGMAS)
    return connection


@contextmanager
def _sqlite_turn(path: str) -> Iterator[None]:
    """Hold an exclusive lock. SQLite never resets its WAL if tasks write during checkpoints."""
    with closing(sqlite3.connect(f"{path}-turn", timeout=3600)) as lock:
        lock.execute("BEGIN EXCLUSIVE")
        yield


def _send(
    database: Database, statements: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(database.connect()) as connection:
        for batch in batches:
            rows_per_file = _unpack_rows_per_file(batch["inserts"])
            with database.turn():
                results = [
                    _insert_file(connection, statements, rows) for rows in rows_per_file
                ]
            inserted_counts, error_details = zip(*results)
            yield (
                batch.drop_columns("inserts")
                .append_column(
                    "inserted", pa.array(inserted_counts, pa.list_(pa.int64()))
                )
                .append_column("detail", pa.array(error_details, pa.string()))
            )


def _unpack_rows_per_file(inserts: pa.ListArray) -> list[list[tuple]]:
    """Return each file's (table number, parameters) pairs.

    Converting whole columns is much faster than converting individual values.
    """
    table_nos, parameter_lists = inserts.flatten().flatten()
    parameters = _split_by_offsets(
        parameter_lists,
        parameter_lists.flatten().to_numpy(zero_copy_only=False).tolist(),
    )
    return _split_by_offsets(
        inserts, list(zip(table_nos.to_numpy().tolist(), parameters))
    )


def _split_by_offsets(list_array: pa.ListArray, values: list) -> list[list]:
    offsets = list_array.offsets.to_numpy()
    return [
        values[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
    ]


def _insert_file(connection: Any, statements: list[str], inserts: list[tuple]) -> tuple:
    """Insert a file in one transaction. Rows are sorted, parents first, for a fixed lock order."""
    cursor = connection.cursor()
    inserted_counts = [0] * len(statements)
    try:
        for table_no, rows in groupby(inserts, key=itemgetter(0)):
            cursor.executemany(
                statements[table_no], [parameters for _, parameters in rows]
            )
            inserted_counts[table_no] = cursor.rowcount
        connection.commit()
    except Exception as error:
        if _REJECTION_ERROR_NAMES.isdisjoint(
            error_type.__name__ for error_type in type(error).__mro__
        ):
            raise
        connection.rollback()
        return None, str(error)
    return inserted_counts, None


def _create_tables(database: Database, layout: Layout) -> None:
    with closing(database.connect()) as connection:
        cursor = connection.cursor()
        for table in layout.tables:
            for statement in database.dialect.create_statements(table):
                cursor.execute(statement)
        connection.commit()


def _count_rows(database: Database, layout: Layout) -> list[int]:
    count_subqueries = ", ".join(
        f'(SELECT count(*) FROM "{name}")' for name in layout.names
    )
    with closing(database.connect()) as connection:
        cursor = connection.cursor()
        cursor.execute(f"SELECT {count_subqueries}")
        return list(cursor.fetchone())


def _build_load_report(
    results_df: DataFrame, layout: Layout, rows_after: list[int]
) -> DataFrame:
    """Build the per-table load report.

    ``inserted`` and ``skipped`` are null if the database driver does not report row counts.
    """
    row_counts_df = create_literal_df(
        results_df.sparkSession,
        [
            {"table_no": table_no, "rows_after": row_count}
            for table_no, row_count in enumerate(rows_after)
        ],
        "table_no int, rows_after bigint",
    )
    inserted_counts_df = results_df.selectExpr(
        "posexplode(inserted) AS (table_no, counted)"
    )
    metrics_df = union_all(
        [
            results_df.selectExpr(
                "explode(table_nos) AS table_no", "1 AS records_read"
            ),
            inserted_counts_df.selectExpr("*", "counted < 0 AS uncounted"),
            row_counts_df,
        ]
    )
    table_metrics_df = metrics_df.withColumn(
        "table_name", F.get(F.lit(layout.names), "table_no")
    )
    return sum_by_name(
        table_metrics_df.drop("table_no"), "table_name", layout.names
    ).selectExpr(
        "table_name",
        "records_read",
        "if(uncounted = 0, counted, NULL) AS inserted",
        "records_read - inserted AS skipped",
        "rows_after",
    )
