"""Ingestion service tests on real folders: unusual names, partial writes, errors, ledger loss."""

import os
import threading

import pytest

from docmart.feeds import EXPORT_FEED
from docmart.plans import service as service_module
from docmart.plans.importer import OUTCOMES, Importer
from docmart.plans.service import IngestionService
from docmart.reports.service_log import summarize_share_actions
from docmart.sources.files import Folder
from docmart.sources.store import Store
from tests.support.results import assert_same_rows
from tests.support.samples import export, requisition, stored_codes


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def document(number):
    return export(requisition(number, f"M{number}"))


def test_watcher_records_every_file_outcome_across_restart(
    spark, store, inbox, monkeypatch
):
    (inbox / "old").mkdir()
    contents = {
        "_a.xml": document(1),
        ".a.xml": document(2),
        "empty.xml": "",
        "cut.XML": "<DSET",
    }
    contents[os.fsdecode("prøve.xml".encode("latin-1"))] = document(8)
    for name, text in (contents | {"notes.txt": "", "old/x.xml": document(9)}).items():
        (inbox / name).write_text(text)
    service = IngestionService(
        Importer(store, EXPORT_FEED), Folder(spark, str(inbox)), settle_seconds=0
    )
    assert service.run(1) == 0

    monkeypatch.setattr(service_module, "MAX_FOLDERS", 1)
    importer = Importer(Store(spark, store.root), EXPORT_FEED)
    restarted = IngestionService(importer, Folder(spark, str(inbox)), settle_seconds=0)
    assert (
        restarted.run(
            2, sleep=lambda seconds: (inbox / "cut.XML").write_text(document(3))
        )
        == 0
    )

    assert_same_rows(
        importer.outcomes().select("file_name", "status"),
        [(name, "imported") for name in ("_a.xml", ".a.xml", "cut.XML")]
        + [(name, "failed") for name in ("empty.xml", "cut.XML", r"pr\xf8ve.xml")],
    )
    assert stored_codes(importer.mart()) == [("1", "M1"), ("2", "M2"), ("3", "M3")]
    assert len(importer.store.folders(OUTCOMES)) == 1


def test_file_is_skipped_until_fully_written(spark, store, inbox):
    stop_event = threading.Event()

    def write_slowly():
        with (inbox / "slow.xml").open("a", buffering=1) as file:
            while not stop_event.wait(0.02):
                file.write("\n")
            file.write(f"{requisition(1, 'M1')}</DSET>")

    (inbox / "slow.xml").write_text("<DSET>")
    writer_thread = threading.Thread(target=write_slowly, daemon=True)
    writer_thread.start()
    service = IngestionService(
        Importer(store, EXPORT_FEED), Folder(spark, str(inbox)), settle_seconds=0.5
    )
    assert (
        service.run(2, sleep=lambda seconds: (stop_event.set(), writer_thread.join()))
        == 0
    )
    assert_same_rows(service.importer.outcomes().select("status"), [("imported",)])


def test_missing_ledger_is_seeded_and_failed_copy_is_retried(
    spark, store, inbox, tmp_path
):
    class FolderWithLockedFile(Folder):
        locked = "locked.xml"

        def read(self, files):
            content_expr = f"if(file_name = '{self.locked}', NULL, content) AS content"
            return super().read(files).selectExpr("* EXCEPT (content)", content_expr)

    names = ["done.xml", "new.xml", "bad.xml", "locked.xml", "sub/deep.xml"]
    (tmp_path / "share" / "sub").mkdir(parents=True)
    for number, name in enumerate(names):
        (tmp_path / "share" / name).write_text(
            "<" if name == "bad.xml" else document(number)
        )
    (tmp_path / "imported").mkdir()
    (tmp_path / "imported" / "DONE.xml").touch()
    importer = Importer(store, EXPORT_FEED)
    share = FolderWithLockedFile(spark, f"{tmp_path}/share")
    archives = {"imported": Folder(spark, f"{tmp_path}/imported")}
    service = IngestionService(
        importer,
        Folder(spark, str(inbox)),
        share,
        archives,
        watch_seconds=300,
        settle_seconds=0,
    )

    assert service.run(2, sleep=lambda seconds: setattr(share, "locked", "")) == 0

    paths = [
        (file_id, f"{tmp_path}/share/{name}") for file_id, name in enumerate(names)
    ]
    assert_same_rows(
        summarize_share_actions(
            spark.createDataFrame(paths, ["file_id", "source_path"]), store
        ),
        [
            (0, "adopted", 0, 1, 0),
            (1, "imported", 1, 1, 4),
            (2, "failed", 1, 2, 0),
            (3, "imported", 2, 1, 4),
            (4, "ignored", 0, None, 0),
        ],
    )
    assert stored_codes(importer.mart()) == [("1", "M1"), ("3", "M3")]
