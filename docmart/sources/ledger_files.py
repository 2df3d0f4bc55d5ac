"""Read and write the file ledger and the legacy file name history, as files and store tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.text import trim_to_null
from docmart.operators.frames import union_all
from docmart.operators.ledger import ENTRY_COLUMNS, FAILED, build_legacy_entries
from docmart.operators.ordered import add_row_numbers
from docmart.operators.picking import get_last_per_key
from docmart.sources.lines import read_lines, with_row_number
from docmart.sources.store import Append, Change, Notes, Replace, Store

LEDGER = "file_ledger"
LEDGER_CHANGES = "file_ledger_changes"
HISTORY = "name_history"

# Maps each ledger column to (JSON key, data type).
JSON_KEYS = {
    "entry_id": ("EntryId", "bigint"),
    "source_path": ("SourcePath", "string"),
    "file_name": ("FileName", "string"),
    "size_bytes": ("Length", "bigint"),
    "modified_at": ("LastWriteTimeUtc", "timestamp"),
    "local_path": ("LocalPath", "string"),
    "status": ("Status", "int"),
    "updated_at": ("UpdatedAtUtc", "timestamp"),
}
_JSON_SCHEMA = ", ".join(f"{key} {data_type}" for key, data_type in JSON_KEYS.values())
# Line breaks in a file name are escaped as Unicode control pictures to keep one name per line.
_LINE_BREAKS = "\r\n"
_LINE_BREAK_SYMBOLS = "\N{SYMBOL FOR CARRIAGE RETURN}\N{SYMBOL FOR LINE FEED}"


def read_entry_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read entries from JSON array files. If any id is missing, row numbers replace all ids."""
    reader = spark.read.schema(_JSON_SCHEMA).option("timeZone", "UTC")
    entries = reader.json(
        path, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    if not entries.filter("EntryId IS NULL").isEmpty():
        entries = with_row_number(entries, "EntryId")
    return _from_json_keys(entries)


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Read legacy entries from text files with one name per line, using line numbers as ids."""
    names = _parse_file_names(read_lines(spark, path))
    return build_legacy_entries(names.selectExpr("line_id AS entry_id", "file_name"))


def migrate_ledger(store: Store, json_path: str | None, names_path: str | None) -> None:
    """Rewrite the store's ledger with entries from JSON array files, name lists or both.

    Listed names are appended: line n gets the id ``names_after_id`` + n, and that offset is
    recorded in the commit notes.
    """
    entries = (
        read_entry_arrays(store.spark, json_path) if json_path else load_ledger(store)
    )
    last_id = _max_entry_id(entries)
    if names_path:
        names = read_name_list(store.spark, names_path)
        entries = entries.union(
            names.withColumn("entry_id", F.col("entry_id") + last_id)
        )
    save_ledger(store, entries, {"names_after_id": last_id})


def load_ledger(store: Store) -> DataFrame:
    """Load the current entries by applying all incremental changes to the ledger snapshot."""
    snapshot = store.read(LEDGER, _JSON_SCHEMA)
    if LEDGER_CHANGES not in store:
        return _from_json_keys(snapshot)
    changes = get_last_per_key(
        store.read(LEDGER_CHANGES), ["EntryId"], ["Version", "Removed"]
    )
    unchanged = snapshot.join(changes, "EntryId", "left_anti")
    return _from_json_keys(union_all([unchanged, changes.filter("NOT Removed")]))


def build_ledger_increment(
    store: Store, upserts: DataFrame, deletes: DataFrame | None = None
) -> dict[str, Change]:
    """Build the store change that appends ``upserts`` and ``deletes`` to the ledger change log."""
    rows = with_json_keys(upserts).withColumn("Removed", F.lit(False))
    if deletes is not None:
        rows = union_all(
            [rows, deletes.selectExpr("entry_id AS EntryId", "true AS Removed")]
        )
    return {
        LEDGER_CHANGES: Append(
            rows.withColumn("Version", F.lit(store.version + 1)), "json"
        )
    }


def save_ledger(store: Store, entries: DataFrame, notes: Notes | None = None) -> None:
    """Overwrite the ledger snapshot and clear its change log."""
    store.commit(
        {LEDGER: Replace(with_json_keys(entries), "json")},
        notes,
        forget=[LEDGER_CHANGES],
    )


def compact_ledger(store: Store, max_increments: int = 0) -> None:
    """Compact the ledger into a new snapshot if it has more than ``max_increments`` increments."""
    if len(store.folders(LEDGER_CHANGES)) > max_increments:
        save_ledger(store, load_ledger(store))


def reset_failed_entries(store: Store) -> None:
    """Clear ``modified_at`` for failed files so the next poll retries them even if unchanged."""
    modified_at = F.expr(f"if(status = {FAILED}, NULL, modified_at)")
    save_ledger(store, load_ledger(store).withColumn("modified_at", modified_at))


def assign_missing_entry_ids(entries: DataFrame) -> DataFrame:
    """Assign ids to entries that have none, continuing from the highest existing id."""
    new_entries = assign_ids_after(entries.filter("entry_id IS NULL"), entries)
    return union_all([entries.filter("entry_id IS NOT NULL"), new_entries])


def assign_ids_after(added: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign sequential ids to ``added``, starting after the highest id in ``existing``."""
    numbered = add_row_numbers(
        added, [], ["updated_at", "source_path", "file_name"], "entry_id"
    )
    return numbered.withColumn("entry_id", F.col("entry_id") + _max_entry_id(existing))


def with_json_keys(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *(f"{name} AS {JSON_KEYS[name][0]}" for name in ENTRY_COLUMNS)
    )


def load_history(store: Store) -> DataFrame:
    """Return a trimmed ``file_name`` for each non-blank line in the store's history."""
    return _parse_file_names(store.read(HISTORY, "value string").toDF("line")).select(
        "file_name"
    )


def append_history(store: Store, names: DataFrame) -> None:
    """Append the ``file_name`` values to the store's history, one per line."""
    store.commit({HISTORY: Append(as_name_lines(names), "text")})


def as_name_lines(names: DataFrame) -> DataFrame:
    return names.select(
        F.translate("file_name", _LINE_BREAKS, _LINE_BREAK_SYMBOLS).alias("value")
    )


def _max_entry_id(entries: DataFrame) -> int:
    return entries.agg(F.max("entry_id")).head()[0] or 0


def _parse_file_names(lines: DataFrame) -> DataFrame:
    name = trim_to_null(F.translate("line", _LINE_BREAK_SYMBOLS, _LINE_BREAKS))
    return lines.withColumn("file_name", name).filter("file_name IS NOT NULL")


def _from_json_keys(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *(f"{JSON_KEYS[name][0]} AS {name}" for name in ENTRY_COLUMNS)
    )
