"""Jobs that poll the remote share and maintain the ledger of ingested files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.feeds import EXPORT_FEED
from docmart.operators import ledger
from docmart.plans import polling
from docmart.plans.importer import Importer
from docmart.reports.imported import classify_poll_actions
from docmart.reports.operations import find_delivery_gaps
from docmart.scratch import Scratch, materialize
from docmart.sources import ledger_files
from docmart.sources.event_log import FAILURE, SUCCESS, read_events
from docmart.sources.ledger_files import assign_missing_entry_ids, save_ledger
from docmart.sources.store import Store
from docmart.sources.tables import read_documents, read_table

# Landing directory of the importer that produced the input tables.
LOCAL_INBOX = "D:\\import\\in\\"


def poll_share_and_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare observed exports with the ledger, then land and import new or changed files.

    ``IngestionService`` runs the same poll periodically on a real directory.
    """
    importer = Importer(Store(spark, out_dir), EXPORT_FEED)
    if ledger_files.LEDGER not in importer.store:
        save_ledger(importer.store, _read_ledger_entries(spark, data_dir))
    contents = read_documents(spark, data_dir, "export_files").select(
        "file_id", "content"
    )
    observed_files = read_table(spark, data_dir, "export_files")
    outcomes = polling.ingest_observed_files(
        importer, observed_files, lambda files: contents.join(files, "file_id")
    )
    return classify_poll_actions(observed_files, outcomes)


def poll_share_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add remote files with new names to the history and return them with their copy order."""
    store = Store(spark, out_dir)
    if ledger_files.HISTORY not in store:
        lines = read_table(spark, data_dir, "log_lines").filter("log_name = 'history'")
        ledger_files.append_history(store, lines.selectExpr("line AS file_name"))
    new_files = ledger.find_new_file_names(
        _read_listings(spark, data_dir), ledger_files.load_history(store)
    )
    ledger_files.append_history(store, new_files)
    return new_files.select(
        "listing_id", "full_path", "file_name", "polled_at", "copy_order"
    )


def ledger_latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ledger entry for each source path."""
    return ledger.get_latest_entries(
        _read_ledger_entries(spark, data_dir).drop("file_name")
    )


def ledger_new_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each remote file as new, changed or already ingested."""
    files = ledger.get_latest_remote_listings(_read_listings(spark, data_dir))
    classified_files = ledger.classify_files(
        files, _read_ledger_entries(spark, data_dir), ["path_key"], Scratch(spark)
    )
    needs_copy = ledger.needs_copy().alias("must_copy")
    return classified_files.select(
        "listing_id", "full_path", "verdict", "entry_id", needs_copy
    )


def ledger_seed_local_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill entries for local files missing from the ledger and return the new entries."""
    store = Store(spark, out_dir)
    entries = _load_current_entries(store, data_dir)
    new_entries = materialize(
        ledger.build_local_file_entries(_read_listings(spark, data_dir), entries)
    )
    save_ledger(store, assign_missing_entry_ids(entries.unionByName(new_entries)))
    return new_entries.select(
        "file_name", "local_path", "source_path", "size_bytes", "status"
    )


def ledger_record_copies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str = LOCAL_INBOX,
) -> DataFrame:
    """Upsert a poll's copied files into the ledger, replacing all entries for their paths.

    New entries have no ID in the returned ledger; IDs are assigned only in the saved one.
    """
    store = Store(spark, out_dir)
    entries = _load_current_entries(store, data_dir)
    files = ledger.find_files_to_copy(
        ledger.get_latest_remote_listings(_read_listings(spark, data_dir)), entries
    )
    copied_files = files.withColumnsRenamed(
        {"full_path": "source_path", "polled_at": "updated_at"}
    )
    updated_entries = materialize(
        ledger.upsert_copied_entries(entries, _with_local_path(copied_files, inbox))
    )
    save_ledger(store, assign_missing_entry_ids(updated_entries))
    return updated_entries


def ledger_apply_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str = LOCAL_INBOX,
) -> DataFrame:
    """Mark entries as imported or failed from logged outcomes and return old and new statuses."""
    store = Store(spark, out_dir)
    entries = _load_current_entries(store, data_dir)
    outcomes = read_events(read_table(spark, data_dir, "log_lines"), SUCCESS, FAILURE)
    with_old_status = entries.withColumn("old_status", F.col("status"))
    updated_entries = materialize(
        ledger.apply_outcomes(with_old_status, _with_local_path(outcomes, inbox))
    )
    save_ledger(store, updated_entries)
    return updated_entries.select("entry_id", "old_status", "status", "updated_at")


def landing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign local names for a full copy of the share, avoiding collisions with pending files."""
    listings = _read_listings(spark, data_dir).drop("size_bytes", "modified_at")
    pending_files = ledger.filter_local_listings(listings).filter("place = 'in'")
    named_files = ledger.with_landing_names(
        ledger.get_latest_remote_listings(listings), pending_files
    )
    return named_files.select("listing_id", "file_name", "collides", "landing_name")


def missing_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a remote directory did not receive its daily file."""
    return find_delivery_gaps(_read_listings(spark, data_dir))


def _read_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_entries")


def _load_current_entries(store: Store, data_dir: str) -> DataFrame:
    """Load the ledger saved by a previous run, falling back to the input table."""
    has_saved_ledger = (
        ledger_files.LEDGER in store or ledger_files.LEDGER_CHANGES in store
    )
    return (
        ledger_files.load_ledger(store)
        if has_saved_ledger
        else _read_ledger_entries(store.spark, data_dir)
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "folder_listings")


def _with_local_path(files: DataFrame, folder: str) -> DataFrame:
    return files.withColumn("local_path", F.concat(F.lit(folder), "file_name"))
