"""Tests for the side-output tables that some queries write in addition to their result."""

import pytest

from docmart.feeds import ITEM_FEED, ITEM_FILLED, ITEM_LINE, ITEM_OPEN, ITEM_STATE
from docmart.operators.documents import parse_valid_documents
from docmart.plans.item_branches import write_branches
from docmart.queries import logs, sql
from docmart.sources.store import Store
from tests.support.results import as_files, assert_same_rows, run_sql, table_rows


@pytest.mark.parametrize(
    ("query", "source", "set_aside"),
    [
        (logs.audit_read_records, "audit_lines", "unreadable_audit_lines"),
        (logs.event_log_read, "log_lines", "unreadable_event_lines"),
    ],
)
def test_malformed_lines_are_quarantined_once(
    spark, odd_dir, store, query, source, set_aside
):
    query(spark, odd_dir, store.root)
    valid_ids = set(
        run_sql(odd_dir, sql.load_statements()[query.__name__])["line_id"].to_pylist()
    )
    lines = (
        r
        for r in table_rows(odd_dir, source)
        if r.get("log_name", "events") == "events"
    )
    expected = {
        (row["line_id"], row["line"])
        for row in lines
        if row["line_id"] not in valid_ids
    }
    assert expected
    assert_same_rows(Store(spark, store.root).read(set_aside), expected)


def test_choice_branches_are_written_to_separate_child_tables(spark, store):
    lines = "<Line><Snomedkode>M1</Snomedkode></Line><Line/>"
    states = ["<Open><Note>soon</Note></Open>", "", f"<Filled>{lines}</Filled><Open/>"]
    items = "".join(
        f"<Item><Code>AB</Code><State>{state}</State></Item>" for state in states
    )
    write_branches(
        parse_valid_documents(as_files(spark, f"<Root>{items}</Root>"), ITEM_FEED),
        store,
    )

    expected = {
        ITEM_STATE: [(1, 1, "Open"), (2, 2, None), (3, 3, "Filled")],
        ITEM_OPEN: [(1, 1, "Open", "soon", None), (2, 3, "Open", None, None)],
        ITEM_FILLED: [(1, 3, "Filled")],
        ITEM_LINE: [(1, 1, "M1"), (2, 1, "")],
    }
    for table_name, rows in expected.items():
        assert_same_rows(store.read(table_name).drop("file_id"), rows)
