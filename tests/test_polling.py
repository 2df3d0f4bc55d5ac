"""Tests for polling a real folder against the ledger, and for the ledger's file formats."""

import json
from datetime import UTC, datetime

import pytest

from docmart.feeds import EXPORT_FEED
from docmart.operators import ledger
from docmart.plans import maintenance, polling
from docmart.plans.audit_trail import AUDIT
from docmart.plans.gate import ARCHIVE, QUARANTINE
from docmart.plans.importer import Importer
from docmart.plans.service import IngestionService, resolve_poll_interval
from docmart.plans.statistics import EVENTS, STATISTICS
from docmart.queries import ledger as jobs
from docmart.sources import ledger_files
from docmart.sources.files import Folder
from docmart.sources.store import Store
from tests.support.odd_tables import write_tables
from tests.support.results import assert_same_rows, rows_of
from tests.support.samples import export, requisition, stored_codes

NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)


@pytest.fixture
def share(tmp_path):
    (tmp_path / "share").mkdir()
    return tmp_path / "share"


def poll(importer, share):
    polling.poll_folder(importer, Folder(importer.store.spark, str(share)))


def statuses(store):
    return ledger_files.load_ledger(store).select("file_name", "status")


@pytest.mark.parametrize(
    ("asked", "used"), [(None, 300), (0, 30), (29, 30), (600, 600)]
)
def test_poll_interval_applies_default_and_minimum(asked, used):
    assert resolve_poll_interval(asked) == used


def test_failed_file_is_retried_only_when_modified(store, share, tmp_path):
    (tmp_path / "history.txt").write_text("\r\n OLD.xml \r\n")
    ledger_files.migrate_ledger(store, None, str(tmp_path / "history.txt"))
    (share / "old.xml").write_text(export(requisition("0", "M0")))
    (share / "good.xml").write_text(export(requisition("1", "M1")))
    (share / "bad.xml").write_text("<DSET>")
    importer = Importer(store, EXPORT_FEED)
    sleep_calls = []

    service = IngestionService(
        importer, share=Folder(store.spark, str(share)), poll_seconds=1
    )
    assert service.run(cycles=2, sleep=sleep_calls.append) == 0

    assert (sleep_calls, store.version) == ([30], 3)
    assert_same_rows(statuses(store), [("OLD.xml", 1), ("good.xml", 1), ("bad.xml", 2)])
    backfilled = ledger_files.load_ledger(store).filter("file_name = 'OLD.xml'").head()
    assert (
        backfilled.source_path == str(share / "old.xml") and backfilled.size_bytes > 0
    )

    (share / "bad.xml").write_text(export(requisition("2", "M2")))
    poll(importer, share)

    for increment_path in store.folders(ledger_files.LEDGER_CHANGES)[-2:]:
        changes_df = store.spark.read.json(increment_path).filter("NOT Removed")
        assert_same_rows(changes_df.select("FileName"), [("bad.xml",)])
    ledger_files.compact_ledger(store)
    assert ledger_files.LEDGER_CHANGES not in store
    assert_same_rows(statuses(store), [("OLD.xml", 1), ("good.xml", 1), ("bad.xml", 1)])
    assert stored_codes(importer.mart()) == [("1", "M1"), ("2", "M2")]
    totals_df = store.read(STATISTICS).select(
        "remote_files_copied", "success_files", "failed_files"
    )
    assert_same_rows(totals_df, [(3, 2, 1)])


def test_failed_poll_is_logged_and_retried(spark, store, tmp_path, caplog):
    def restore_share(seconds):
        (tmp_path / "away").mkdir()
        (tmp_path / "away" / "good.xml").write_text(export(requisition("1", "M1")))

    service = IngestionService(
        Importer(store, EXPORT_FEED), share=Folder(spark, f"{tmp_path}/away")
    )
    assert (
        service.run(cycles=2, sleep=restore_share)
        == caplog.text.count("cannot be reached")
        == 1
    )
    assert stored_codes(service.importer.mart()) == [("1", "M1")]


def test_file_names_are_not_truncated_and_poll_reimports_after_clear(store, share):
    valid_name, invalid_name = (
        "prøve å".ljust(236, letter) + ".xml" for letter in "gb"
    )
    (share / valid_name).write_text(export(requisition("1", "M1")))
    (share / invalid_name).touch()
    importer = Importer(store, EXPORT_FEED, audit=True)
    poll(importer, share)

    for table, name in ((ARCHIVE, valid_name), (QUARANTINE, invalid_name)):
        recorded_df = store.read(table).select("file_name", "source_path")
        assert_same_rows(recorded_df, [(name, str(share / name))])
    assert_same_rows(
        importer.outcomes().select("file_name"), [(valid_name,), (invalid_name,)]
    )
    assert_same_rows(
        store.read(EVENTS).select("file").dropna(), [(valid_name,), (invalid_name,)]
    )
    assert_same_rows(store.read(AUDIT).select("File").distinct(), [(valid_name,)])

    maintenance.clear(store, EXPORT_FEED, reset_ledger=True)
    poll(importer, share)
    assert stored_codes(importer.mart()) == [("1", "M1")]


def test_files_landed_before_interruption_are_imported_by_next_poll(
    spark, store, share
):
    class InterruptedImporter(Importer):
        def import_files(self, *args, **kwargs):
            raise KeyboardInterrupt

    (share / "good.xml").write_text(export(requisition("1", "M1")))
    with pytest.raises(KeyboardInterrupt):
        poll(InterruptedImporter(store, EXPORT_FEED), share)
    assert_same_rows(statuses(store), [("good.xml", ledger.COPIED)])

    restarted_importer = Importer(Store(spark, store.root), EXPORT_FEED)
    poll(restarted_importer, share)
    assert_same_rows(
        statuses(restarted_importer.store), [("good.xml", ledger.IMPORTED)]
    )
    assert stored_codes(restarted_importer.mart()) == [("1", "M1")]


def listing_entry(file_id, path, name):
    fields = {
        "size_bytes": 5,
        "modified_at": NOON,
        "content": export(requisition("1", "M1")),
    }
    return {"file_id": file_id, "source_path": path, "file_name": name, **fields}


def ledger_entry(entry_id, path, name, modified_at=NOON):
    fields = {"size_bytes": 5, "modified_at": modified_at, "status": ledger.IMPORTED}
    return {"entry_id": entry_id, "source_path": path, "file_name": name, **fields}


def test_poll_does_not_rescan_large_ledger_for_each_step(
    spark, store, tmp_path, cost_of
):
    history = [ledger_entry(i, f"/s/{i}.xml", f"{i}.xml") for i in range(1, 2001)]
    write_tables(
        tmp_path,
        {
            "ledger_entries": [ledger_entry(0, "", "old.xml"), *history],
            "export_files": [
                listing_entry(1, "/s/old.xml", "old.xml"),
                listing_entry(2, "/s/a.xml", "a.xml"),
            ],
        },
    )

    cost = cost_of(lambda: jobs.poll_share_and_import(spark, str(tmp_path), store.root))

    # Three scans: save the ledger, select the entries the poll needs, backfill name-only entries.
    assert cost.read // len(history) == 3
    ledger_df = ledger_files.load_ledger(Store(spark, store.root))
    assert ledger_df.filter("file_name = 'a.xml'").head().entry_id == 2001


@pytest.mark.parametrize(
    ("entries", "files", "actions", "saved"),
    [
        ([], [], [], []),
        ([], [(1, "/s/a.xml", "a.xml")], [(1, "imported")], [(1, "/s/a.xml", "a.xml")]),
        (
            [
                *[(1, "/S/A.xml", "a.xml")] * 2,
                *[(2, "/s/b.xml", None, None)] * 2,
                (3, None, "C.xml"),
                (3, "/gone/z.xml", "z.xml"),
                (9, "/gone/y.xml", "y.xml"),
            ],
            [(i, f"/s/{name}.xml", f"{name}.xml") for i, name in enumerate("abc")]
            + [(4, "/s/e.xml", None)],
            [(0, "known"), (1, "imported"), (2, "known")],
            [
                *[(1, "/S/A.xml", "a.xml")] * 2,
                (3, "/s/c.xml", "z.xml"),
                (9, "/gone/y.xml", "y.xml"),
                (10, "/s/b.xml", "b.xml"),
            ],
        ),
        (
            [(3, None, "c.xml")],
            [(1, None, "d.xml")],
            [(1, "imported")],
            [(4, None, "d.xml")],
        ),
    ],
)
def test_poll_handles_empty_null_and_duplicate_input(
    store, tmp_path, entries, files, actions, saved
):
    write_tables(
        tmp_path,
        {
            "ledger_entries": [ledger_entry(*entry) for entry in entries],
            "export_files": [listing_entry(*file) for file in files],
        },
    )
    result_df = jobs.poll_share_and_import(store.spark, str(tmp_path), store.root)
    assert_same_rows(result_df.select("file_id", "action"), actions)
    ledger_df = ledger_files.load_ledger(Store(store.spark, store.root))
    assert_same_rows(ledger_df.select("entry_id", "source_path", "file_name"), saved)


def test_migrates_json_and_text_ledger_formats(store, tmp_path):
    entry = {
        "SourcePath": "\\\\host\\b.xml",
        "FileName": "b.xml",
        "Length": 5,
        "LastWriteTimeUtc": "2024-01-22T07:58:21.8478337Z",
        "LocalPath": "D:\\in\\b.xml",
        "Status": ledger.FAILED,
        "UpdatedAtUtc": "2024-01-22T09:00:00+01:00",
    }
    entries_path = tmp_path / "ledger.json"
    names_path = tmp_path / "names.txt"
    entries_path.write_text(
        json.dumps([entry, entry | {"FileName": "a.xml", "Status": 1}], indent=2)
    )
    names_path.write_text("z.xml\n\ny.xml\n")

    ledger_files.migrate_ledger(store, str(entries_path), str(names_path))

    def read_ledger():
        return ledger_files.load_ledger(store).select(
            "entry_id", "file_name", "modified_at"
        )

    modified_at = datetime(2024, 1, 22, 7, 58, 21, 847833, UTC)
    unchanged_rows = [(2, "a.xml", modified_at), (3, "z.xml", None), (5, "y.xml", None)]
    assert_same_rows(read_ledger(), [(1, "b.xml", modified_at), *unchanged_rows])
    ledger_files.reset_failed_entries(store)
    assert_same_rows(read_ledger(), [(1, "b.xml", None), *unchanged_rows])


@pytest.mark.parametrize("job", [jobs.poll_share_by_name, jobs.ledger_seed_local_files])
def test_rerun_adds_no_file_names(spark, odd_dir, tmp_path, job):
    assert not job(spark, odd_dir, str(tmp_path)).isEmpty()
    assert job(spark, odd_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", [jobs.ledger_record_copies, jobs.ledger_apply_outcomes])
def test_ledger_updates_are_idempotent(spark, odd_dir, tmp_path, job):
    def run_and_load_ledger():
        job(spark, odd_dir, str(tmp_path))
        return ledger_files.load_ledger(Store(spark, str(tmp_path)))

    assert_same_rows(run_and_load_ledger(), rows_of(run_and_load_ledger()))
