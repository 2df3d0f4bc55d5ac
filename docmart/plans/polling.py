"""Poll a remote share: copy new and changed files, import them and record the outcomes.

A poll makes two commits. The first records the landed files as copied; the second imports them and
updates their ledger entries. If a poll is interrupted in between, the next one imports the pending
files. Each commit writes only the ledger entries that it changes.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.text import is_xml_name, matches
from docmart.operators import ledger
from docmart.operators.frames import create_literal_df, observe_metrics, union_all
from docmart.operators.picking import get_last_per_key
from docmart.plans.importer import Importer
from docmart.plans.statistics import build_event_changes
from docmart.scratch import Scratch
from docmart.sources.event_log import COPY
from docmart.sources.files import Folder
from docmart.sources.ledger_files import (
    build_ledger_increment,
    load_ledger,
    assign_ids_after,
)
from docmart.sources.store import Append, Change, Notes, Replace, Store

LANDED = "landed_files"
FAILED_COPIES = "failed_copies"

_OBSERVATION_COLUMNS = (
    "file_id",
    "source_path",
    "file_name",
    "size_bytes",
    "modified_at",
)
# Copies are named by poll id and file id, so any source name is supported and none collide.
_LANDED_NAME_PATTERN = r"polled-[0-9a-f]{32}-.*\.xml"

_log = logging.getLogger(__name__)

Fetch = Callable[[DataFrame], DataFrame]


class Share(Protocol):
    """A file source, usually a ``Folder``."""

    def list_files(self, scratch: Scratch) -> DataFrame:
        """List each file's ``source_path``, ``file_name``, ``size_bytes`` and ``modified_at``."""

    def read(self, files: DataFrame) -> DataFrame:
        """Return the given files with their ``content``, which is null for unreadable files."""


def poll_folder(importer: Importer, share: Share) -> None:
    """Poll a share once and import the copied files from the store's landing folder."""
    import_landed(importer)
    copy_new_and_changed_files(importer, share, _get_landing_folder(importer.store))
    import_landed(importer)


def ingest_observed_files(
    importer: Importer, observations: DataFrame, fetch: Fetch
) -> DataFrame:
    """Land and import the new and changed files in past ``observations``; return their outcomes.

    ``fetch`` adds ``content`` to the files to be copied. Files without content fail as unreadable.
    """
    import_landed(importer)
    _land_files(
        importer.store,
        observations,
        fetch,
        _get_landing_folder(importer.store),
        {},
        retry_failures=False,
    )
    return import_landed(importer)


def copy_new_and_changed_files(
    importer: Importer, share: Share, target: Folder
) -> None:
    """Copy the share's new and changed XML files to ``target`` and record them in the ledger.

    Unchanged files are listed but not opened, and a poll that finds nothing new makes no commit.
    Failed copies are logged but get no ledger entry, so the next poll retries them.
    """
    store = importer.store
    with Scratch(store.spark) as scratch:
        listing = share.list_files(scratch).filter(is_xml_name("file_name"))
        new_or_changed = scratch.save(
            ledger.drop_unchanged_files(listing, load_ledger(store))
        )
        if not new_or_changed.isEmpty():
            observations, notes = importer.number_files(new_or_changed)
            _land_files(
                store,
                scratch.save(observations),
                share.read,
                target,
                notes,
                retry_failures=True,
            )


def import_landed(importer: Importer) -> DataFrame:
    """Import the pending files in the store's landing folder and return their outcomes."""
    store = importer.store
    if not store.notes.get("files_waiting"):
        return importer.outcomes().limit(0)
    files = _get_landing_folder(store).read(store.read(LANDED), "local_path")
    return importer.import_files(
        files, {"files_waiting": False}, partial(mark_entries, store)
    )


def restore_source_metadata(store: Store, files: DataFrame) -> DataFrame:
    """Restore the original name and path of local files that were copied from the share."""
    remote = _load_copied_entries(store).selectExpr(
        "local_path", "struct(file_name, source_path) AS remote"
    )
    source_lookup = remote.groupBy("local_path").agg(F.max("remote").alias("remote"))
    restored = {
        name: F.coalesce(f"remote.{name}", name)
        for name in ("file_name", "source_path")
    }
    return (
        files.join(source_lookup, "local_path", "left")
        .withColumns(restored)
        .drop("remote")
    )


def mark_entries(store: Store, outcomes: DataFrame) -> dict[str, Change]:
    """Build the ledger change that marks these copied files as imported or failed."""
    status_updates = outcomes.selectExpr(
        "local_path",
        f"if(status = 'imported', {ledger.IMPORTED}, {ledger.FAILED}) AS status",
        "finished_at AS updated_at",
    )
    updated = (
        _load_copied_entries(store)
        .drop("status", "updated_at")
        .join(status_updates, "local_path")
    )
    return build_ledger_increment(store, updated)


def seed_ledger(store: Store, folders: Mapping[str, Share]) -> None:
    """Add entries for XML files in ``ledger.LOCAL_FOLDERS`` whose names are not in the ledger."""
    with Scratch(store.spark) as scratch:
        listings = union_all(
            folder.list_files(scratch).withColumn("place", F.lit(folder_name))
            for folder_name, folder in folders.items()
        )
        local_files = listings.filter(
            ~matches("file_name", _LANDED_NAME_PATTERN)
        ).selectExpr(
            "place",
            "file_name",
            "source_path AS full_path",
            "source_path AS listing_id",
        )
        entries = load_ledger(store)
        new_entries = scratch.save(
            ledger.build_local_file_entries(local_files, entries)
        )
        if not new_entries.isEmpty():
            store.commit(
                build_ledger_increment(store, assign_ids_after(new_entries, entries))
            )


def _get_landing_folder(store: Store) -> Folder:
    return Folder(store.spark, f"{store.root}/_landing")


def _load_copied_entries(store: Store) -> DataFrame:
    return load_ledger(store).filter(F.col("status") == ledger.COPIED)


def _land_files(
    store: Store,
    observations: DataFrame,
    fetch: Fetch,
    target: Folder,
    notes: Notes,
    retry_failures: bool,
) -> None:
    with Scratch(store.spark) as scratch:
        entries = load_ledger(store)
        relevant, last_entry = _get_ledger_subset(entries, observations, scratch)
        classified = ledger.classify_observations(
            observations.select(*_OBSERVATION_COLUMNS), relevant, scratch
        )
        landing_columns = {
            "local_path": _local_path(target),
            "updated_at": F.lit(datetime.now(UTC)),
        }
        new_or_changed, change_metrics = observe_metrics(
            classified.filter("verdict <> 'unchanged'"), count=F.count("*")
        )
        new_or_changed = scratch.save(new_or_changed.withColumns(landing_columns))
        if not change_metrics.get["count"]:
            return
        target.create()
        fetched = fetch(new_or_changed.filter(ledger.needs_copy()))
        should_retry = F.isnotnull("error") & F.lit(retry_failures)
        attempts, copy_metrics = observe_metrics(
            target.try_writing(fetched, "local_path", new_or_changed.columns),
            copied=F.count_if(~should_retry),
            failed=F.count_if(should_retry),
        )
        attempts = scratch.save(attempts)
        copies = attempts.filter(~should_retry)
        failures = attempts.filter(should_retry)
        copied_count = copy_metrics.get["copied"]
        failed_count = copy_metrics.get["failed"]

        backfilled = scratch.save(_backfill_legacy_entries(entries, new_or_changed))
        changes = build_ledger_increment(
            store, *_build_ledger_delta(relevant, last_entry, backfilled, copies)
        )
        if copied_count:
            changes |= build_event_changes(store, _build_copy_events(copies))
        if copied_count and target.location == _get_landing_folder(store).location:
            changes[LANDED] = Replace(
                copies.select(*_OBSERVATION_COLUMNS, "local_path")
            )
            notes = {**notes, "files_waiting": True}
        if failed_count:
            _log.warning(
                "%d files could not be copied; see the table %s",
                failed_count,
                FAILED_COPIES,
            )
            failure_log = failures.selectExpr(
                "updated_at AS ts", "source_path", "file_name", "error"
            )
            changes[FAILED_COPIES] = Append(failure_log)
        store.commit(changes, notes)


def _get_ledger_subset(
    entries: DataFrame, files: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger entries relevant to ``files``, and the ledger's highest entry id.

    The ledger is JSON and only grows, so it is parsed once here for the steps that use the results.
    """
    versions = entries.select(
        "entry_id", "source_path", "file_name", "size_bytes", "modified_at"
    )
    flagged, metrics = observe_metrics(
        ledger.flag_relevant_entries(versions, files), entry_id=F.max("entry_id")
    )
    relevant = scratch.save(flagged.filter("concerned").drop("concerned"))
    return relevant, create_literal_df(scratch.spark, [metrics.get], "entry_id bigint")


def _local_path(target: Folder) -> Column:
    prefix = f"{target.location}/polled-{uuid.uuid4().hex}-"
    return F.concat(F.lit(prefix), "file_id", F.lit(".xml"))


def _build_copy_events(copies: DataFrame) -> DataFrame:
    return copies.selectExpr(
        "updated_at AS ts",
        f"'{COPY}' AS event_type",
        "source_path",
        "local_path AS dest_path",
    )


def _backfill_legacy_entries(entries: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the legacy entries that match an observation, backfilled with its file metadata."""
    legacy_matches = classified.filter("verdict = 'legacy'").select(
        "entry_id", "source_path", "size_bytes", "modified_at", "updated_at"
    )
    return entries.drop(*legacy_matches.columns[1:]).join(legacy_matches, "entry_id")


def _build_ledger_delta(
    relevant: DataFrame, last_entry: DataFrame, backfilled: DataFrame, copies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries to upsert (backfilled and one per copied path) and those they replace."""
    latest = get_last_per_key(copies, ["path_key"], ["file_id"])
    changed = ledger.upsert_copied_entries(backfilled, latest)
    new_entries = assign_ids_after(changed.filter("entry_id IS NULL"), last_entry)
    upserts = changed.filter("entry_id IS NOT NULL").unionByName(new_entries)
    return upserts, ledger.filter_entries_by_path(
        union_all([relevant, backfilled]), latest
    )
