"""Tests for the importer's stored rows, ID assignment and failure recovery."""

import csv
import json
import os
import time
from decimal import Decimal
from pathlib import Path

import pytest

from docmart.feeds import (
    DATASET,
    DIAGNOSIS,
    EXPORT_FEED,
    ITEM,
    ITEM_FEED,
    MATERIAL,
    REQUISITION,
)
from docmart.operators.merge import Duplicates
from docmart.plans import maintenance
from docmart.plans.audit_trail import AUDIT
from docmart.plans.gate import ARCHIVE, QUARANTINE
from docmart.plans.importer import Importer
from docmart.plans.statistics import EVENTS, STATISTICS, summarize_events
from docmart.reports.imported import summarize_files
from docmart.reports.operations import reconcile_files
from docmart.sources.audit_csv import AUDIT_COLUMNS
from docmart.sources.event_log import read_events
from docmart.sources.lines import read_audit_files, read_log_files
from docmart.sources.store import Store
from docmart.sources.tables import load_stored_mart
from tests.support.odd_tables import write_tables
from tests.support.results import as_files, assert_same_rows, rows_of
from tests.support.samples import export, requisition, stored_codes

EXPORT_WITH_DUPLICATES = export(
    requisition("7", "M1", "M1"), requisition("7", "M2", specimen=" +01")
)


def written_files(store, table):
    folders = (Path(folder.removeprefix("file:")) for folder in store.folders(table))
    return [path for folder in folders for path in folder.glob("part-*")]


@pytest.mark.parametrize(
    ("duplicates", "anchors", "requisitions", "codes"),
    [
        (Duplicates.KEEP, 2, 4, ["M1"] * 4 + ["M2"] * 2),
        (Duplicates.WITHIN_ANCHOR, 2, 2, ["M1", "M1", "M2", "M2"]),
        (Duplicates.ACROSS_FILES, 1, 1, ["M1", "M2"]),
    ],
)
def test_redelivery_respects_dedup_mode(
    spark, store, duplicates, anchors, requisitions, codes
):
    importer = Importer(store, EXPORT_FEED, duplicates)
    importer.import_files(as_files(spark, EXPORT_WITH_DUPLICATES))
    importer.import_files(as_files(spark, EXPORT_WITH_DUPLICATES))

    mart = importer.mart()
    assert (mart[DATASET].count(), mart[REQUISITION].count()) == (anchors, requisitions)
    assert stored_codes(mart) == [("7", code) for code in codes]
    ids = rows_of(mart.links(EXPORT_FEED.tables).select("row_id"))
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("distance", [1, 5_000, 2**62])
def test_row_ids_follow_file_order_regardless_of_file_id_gaps(spark, store, distance):
    files_df = as_files(
        spark, export(requisition("last", "M2")), first_id=distance
    ).union(as_files(spark, export(requisition("first", "M1")), first_id=-distance))
    importer = Importer(store, EXPORT_FEED)
    importer.import_files(files_df)
    requisitions_df = importer.mart()[REQUISITION].select("row_id", "rekvnr")
    assert_same_rows(requisitions_df, [(2, "first"), (6, "last")])
    assert stored_codes(importer.mart()) == [("first", "M1"), ("last", "M2")]


def test_missing_values_get_defaults_unless_disabled_in_layout(spark, store):
    for layout in (EXPORT_FEED, EXPORT_FEED.without_defaults()):
        Importer(store, layout).import_files(
            as_files(spark, export("<REKV><MATE/></REKV>"))
        )
    specimens_df = store.read(MATERIAL).select("inst", "matnr", "mattype")
    assert_same_rows(specimens_df, [(None, 0, ""), (None, None, None)])


def test_overwritten_values_are_counted(spark, store):
    teams = "".join(f"<TEAM>{team}</TEAM>" for team in ("1", "2", "2", " ", "3"))
    files_df = as_files(spark, export(f"<REKV>{teams}</REKV>"))
    outcomes_df = Importer(store, EXPORT_FEED).import_files(files_df)
    assert (
        outcomes_df.head().values_replaced,
        store.read(REQUISITION).head().team,
    ) == (2, "3")


def test_folder_import_routes_files_and_ingests_each_version_once(
    spark, store, tmp_path
):
    inbox = tmp_path / "in box"
    (inbox / "lab").mkdir(parents=True)
    latin1_xml = '<?xml version="1.0" encoding="ISO-8859-1"?>' + export(
        requisition("1", "Æ1")
    )
    (inbox / "lab" / "_latin.XML").write_bytes(latin1_xml.encode("latin-1"))
    (inbox / "cut.xml").write_text(export(requisition("2", "M2"))[:-3])
    (inbox / "empty.xml").touch()
    (inbox / "word.xml").write_text(
        export(requisition("3", "M3"), requisition("4", specimen="x"))
    )
    (inbox / "upload.xml.tmp").write_text(export(requisition("5", "M5")))
    importer = Importer(store, EXPORT_FEED)

    importer.import_folder(str(inbox), settle_seconds=0.1, recursive=True)
    importer.import_folder(str(inbox), recursive=True)

    assert store.version == 1
    assert stored_codes(importer.mart()) == [("1", "Æ1")]
    assert_same_rows(
        store.read(ARCHIVE).select("content"), [(latin1_xml.encode("latin-1"),)]
    )
    assert_same_rows(
        store.read(QUARANTINE).select("file_id", "file_name", "reason"),
        [
            (2, "cut.xml", "malformed"),
            (3, "empty.xml", "malformed"),
            (4, "word.xml", "bad_number"),
        ],
    )

    (inbox / "cut.xml").write_text(export(requisition("2", "M2")))
    importer.import_folder(str(inbox))

    summary = "DSET=1; DSETREKV=1; DSETREKVMATE=1; DSETREKVMATEDIAG=1"
    assert (5, "cut.xml", "imported", 4, summary) in rows_of(
        summarize_files(importer.outcomes())
    )
    [statistics_path] = written_files(store, STATISTICS)
    statistics = json.loads(statistics_path.read_text())
    assert [
        statistics[key] for key in ("success_files", "failed_files", "total_rows")
    ] == [2, 3, 8]
    assert statistics["per_table"][DIAGNOSIS] == 2
    events_df = read_events(read_log_files(spark, store.folders(EVENTS), "events"))
    assert summarize_events(events_df).collect() == store.read(STATISTICS).collect()
    assert len(os.listdir(inbox)) == 5


def test_import_is_atomic_and_resumes_after_failure_between_table_writes(spark, store):
    class FailingStore(Store):
        def write_table(self, name, write, change):
            if name == MATERIAL:
                raise OSError("the disk is gone")
            super().write_table(name, write, change)

    def create_importer(store_cls=Store):
        return Importer(store_cls(spark, store.root), EXPORT_FEED)

    files_df = as_files(
        spark, export(requisition("1", "M1")), export(requisition("2", "M2"))
    )
    create_importer().import_files(files_df.filter("file_id = 1"))
    with pytest.raises(OSError):
        create_importer(FailingStore).import_unfinished(files_df)
    assert stored_codes(create_importer().mart()) == [("1", "M1")]

    create_importer().import_unfinished(files_df)
    create_importer().import_unfinished(files_df)
    assert stored_codes(create_importer().mart()) == [("1", "M1"), ("2", "M2")]


def test_merge_attaches_new_children_to_rows_stored_in_another_dedup_mode(spark, store):
    Importer(store, EXPORT_FEED, Duplicates.KEEP).import_files(
        as_files(spark, EXPORT_WITH_DUPLICATES)
    )
    specimens = sorted(rows_of(store.read(MATERIAL)))

    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES)
    outcomes_df = importer.import_files(
        as_files(spark, export(requisition("7", "M2", "M3")), first_id=2)
    )

    assert outcomes_df.head().by_table == {DIAGNOSIS: 1}
    assert sorted(rows_of(store.read(MATERIAL))) == specimens
    inserted_row = store.read(DIAGNOSIS).filter("file_id = 2").head()
    assert (inserted_row.snomedkode, inserted_row.parent_id) == ("M3", specimens[0][0])


def test_new_rows_do_not_reuse_parent_ids_of_orphans(spark, store, tmp_path):
    write_tables(
        tmp_path, {"diagnoses": [{"diag_id": 1, "mate_id": 4, "snomedkode": "M0"}]}
    )
    maintenance.load_mart(store, load_stored_mart(spark, str(tmp_path)))
    Importer(store, EXPORT_FEED).import_files(as_files(spark, export(requisition("1"))))
    assert store.read(MATERIAL).head().row_id > 4


def test_keeps_first_valid_item_across_imports_and_attaches_later_children(
    spark, store
):
    def build_order_xml(amount, tag):
        item = f'<Item id="i1"><Code>AB</Code><Amount>{amount}</Amount><Tag>{tag}</Tag></Item>'
        return f"<Root>{item}</Root>"

    importer = Importer(store, ITEM_FEED)
    importer.import_files(
        as_files(spark, build_order_xml("-1", "rejected"), build_order_xml("1.23", "a"))
    )
    importer.import_files(
        as_files(
            spark, build_order_xml("9", "a"), build_order_xml("9", "b"), first_id=3
        )
    )

    [item] = store.read(ITEM).collect()
    assert (item.amount, item.file_id) == (Decimal("1.23"), 2)
    tags_df = store.read("RootItemTag").select("parent_id", "tag")
    assert_same_rows(tags_df, [(item.row_id, "a"), (item.row_id, "b")])


def test_audit_trail_records_each_decision_and_reconciles(spark, store):
    document = export(requisition("7", "M,\n1", "M,\n1"), "<NOTAT/>")
    Importer(store, EXPORT_FEED, audit=True).import_files(as_files(spark, document))

    records = [
        r for path in written_files(store, AUDIT) for r in csv.DictReader(path.open())
    ]
    by_kind = {(record["Event"], record["Element"]): record for record in records}
    assert len(records) == 7 and tuple(records[0]) == AUDIT_COLUMNS
    assert "cprnr='********34'" in by_kind["insert", "REKV"]["Params"]
    assert "0000001234" not in str(records)
    assert by_kind["skip", "DIAG"]["NewId"] == by_kind["insert", "DIAG"]["NewId"]
    assert "is stored" in by_kind["skip", "DIAG"]["Params"]
    assert by_kind["skip-no-table", "NOTAT"]["ParentTable"] == DATASET
    lines_df = read_audit_files(spark, store.folders(AUDIT))
    assert_same_rows(reconcile_files(lines_df), [("file1.xml", 4, 1, 1, 4, "balanced")])


def test_large_file_import_time_is_not_quadratic(spark, store):
    """With 120,000 records, any step that is repeated per record would take hours."""
    document = export(
        *(requisition(str(number // 2), "M1") for number in range(40_000))
    )
    importer = Importer(store, EXPORT_FEED, Duplicates.ACROSS_FILES, audit=True)
    start_time = time.monotonic()
    outcome = importer.import_files(as_files(spark, document)).head()
    assert (outcome.records_read, outcome.total_rows) == (120_001, 60_001)
    assert time.monotonic() - start_time < 300
