"""Maintain one current version per laboratory and requisition number.

Each row stores the ``_PRECEDENCE`` columns that rank it. An upsert is then a max aggregation, so
the result does not depend on arrival order or batching. Each batch appends only its own latest
versions; readers merge them on read, and the table is compacted periodically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.feeds import EXPORT_FEED, REQUISITION
from docmart.functions.dates import parse_day
from docmart.functions.text import is_blank
from docmart.mart import Mart
from docmart.operators.documents import parse_valid_documents
from docmart.operators.picking import get_last_per_key
from docmart.operators.shred import shred, build_unpack_exprs
from docmart.sources.store import Append, Replace, Store

CURRENT_REQUISITIONS = "current_requisitions"
APPLIED_FILES = "applied_files"

_KEY = ["inst", "rekvnr"]
# The latest change wins. Ties prefer file records over stored rows, then the later record or row.
_PRECEDENCE = ["changed_on", "from_file", "origin_id", "place_in_file"]
# Store metadata key for the number of batches appended since the last compaction, and its limit.
_INCREMENTS = "current_increments"
_MAX_INCREMENTS = 16


def current_requisitions(store: Store) -> DataFrame:
    """Return the current version of each key, with its version count in ``versions``."""
    stored_df = store.read(CURRENT_REQUISITIONS)
    return (
        _get_latest_versions(stored_df) if store.notes.get(_INCREMENTS) else stored_df
    )


def initialize_current_versions(store: Store, mart: Mart) -> None:
    """Write the table of current versions from the stored requisitions."""
    versions = mart[REQUISITION].selectExpr(
        *EXPORT_FEED[REQUISITION].columns,
        "false AS from_file",
        "row_id AS origin_id",
        "0 AS place_in_file",
    )
    store.commit(
        {CURRENT_REQUISITIONS: Replace(_get_latest_versions(_as_candidates(versions)))},
        forget=[APPLIED_FILES],
    )


def upsert_files(store: Store, files_df: DataFrame) -> None:
    """Upsert the requisitions from the valid files. Each ``file_id`` is applied only once."""
    new_files_df = files_df.join(
        store.read(APPLIED_FILES, "file_id bigint"), "file_id", "left_anti"
    )
    records_df = shred(
        parse_valid_documents(new_files_df, EXPORT_FEED),
        EXPORT_FEED,
        [REQUISITION],
        lambda record: {"place_in_file": record.number, "texts": record.stored_texts},
    )
    versions = records_df.selectExpr(
        *build_unpack_exprs(EXPORT_FEED[REQUISITION]),
        "true AS from_file",
        "file_id AS origin_id",
        "place_in_file",
    )
    increment_count = store.notes.get(_INCREMENTS, 0) + 1
    new_rows_by_table = {
        CURRENT_REQUISITIONS: _get_latest_versions(_as_candidates(versions)),
        APPLIED_FILES: new_files_df.select("file_id"),
    }
    store.commit(
        {name: Append(df) for name, df in new_rows_by_table.items()},
        {_INCREMENTS: increment_count},
    )
    if increment_count > _MAX_INCREMENTS:
        compacted_tables = {
            CURRENT_REQUISITIONS: current_requisitions(store),
            APPLIED_FILES: store.read(APPLIED_FILES),
        }
        store.commit(
            {name: Replace(df) for name, df in compacted_tables.items()},
            {_INCREMENTS: 0},
        )


def _as_candidates(versions: DataFrame) -> DataFrame:
    keyed_df = versions.filter(~is_blank("inst") & ~is_blank("rekvnr"))
    dated_df = keyed_df.withColumn("changed_on", parse_day("senedato"))
    return dated_df.selectExpr("*", "1L AS versions", "NOT from_file AS was_stored")


def _get_latest_versions(candidates_df: DataFrame) -> DataFrame:
    renamed_df = candidates_df.withColumnsRenamed(
        {"versions": "_versions", "was_stored": "_was_stored"}
    )
    latest_df = get_last_per_key(
        renamed_df,
        _KEY,
        _PRECEDENCE,
        F.expr("sum(_versions) AS versions"),
        F.expr("bool_or(_was_stored) AS was_stored"),
    )
    return latest_df.drop("_versions", "_was_stored")
