"""Change detection and updates for the ledger of remote files that have already been copied.

A path can have several ledger entries; the one with the highest ``entry_id`` is current.
A *legacy* entry has a blank ``source_path`` and identifies a file by name only. Paths and names are
compared case-insensitively. A file is copied again only when its size or modification time changes,
regardless of status, so a failed file is not retried until it changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import format_utc
from docmart.functions.text import is_blank, is_xml_name, with_suffix
from docmart.operators.frames import union_all
from docmart.operators.lookups import join_lookup
from docmart.operators.ordered import add_previous_non_null, add_row_numbers
from docmart.operators.picking import get_first_per_key, get_last_per_key
from docmart.scratch import Scratch, materialize
from docmart.sources.event_log import SUCCESS

COPIED, IMPORTED, FAILED = 0, 1, 2
ENTRY_COLUMNS = (
    "entry_id",
    "source_path",
    "file_name",
    "size_bytes",
    "modified_at",
    "local_path",
    "status",
    "updated_at",
)
# The importer's local folders, in search order.
LOCAL_FOLDERS = ("in", "imported", "error")


def filter_remote_listings(listings_df: DataFrame) -> DataFrame:
    """Return listings of XML files on the remote share, adding ``path_key`` and ``name_key``."""
    remote_df = listings_df.filter("place = 'remote'").filter(is_xml_name("file_name"))
    return remote_df.selectExpr(
        "*", "lower(full_path) AS path_key", "lower(file_name) AS name_key"
    )


def filter_local_listings(listings_df: DataFrame) -> DataFrame:
    """Return listings of the importer's local folders, adding ``name_key``."""
    local_df = listings_df.filter(F.col("place").isin(*LOCAL_FOLDERS))
    return local_df.selectExpr("*", "lower(file_name) AS name_key")


def get_latest_remote_listings(listings_df: DataFrame) -> DataFrame:
    """Return the latest listing for each remote path."""
    return get_last_per_key(
        filter_remote_listings(listings_df), ["path_key"], ["polled_at", "listing_id"]
    )


def build_legacy_entries(names_df: DataFrame) -> DataFrame:
    """Build entries marking each ``file_name`` as imported, keeping ``entry_id`` and ``local_path``."""
    defaults = {
        "entry_id": "bigint(NULL)",
        "source_path": "''",
        "size_bytes": "0L",
        "modified_at": "timestamp(NULL)",
        "local_path": "''",
        "status": IMPORTED,
        "updated_at": "current_timestamp()",
    }
    default_exprs = [
        f"{sql} AS {name}"
        for name, sql in defaults.items()
        if name not in names_df.columns
    ]
    return names_df.selectExpr("*", *default_exprs).select(*ENTRY_COLUMNS)


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each ``path_key``, with the path's entry count in ``entries``."""
    non_legacy_df = entries_df.filter(~_is_legacy()).selectExpr(
        "lower(source_path) AS path_key", "* EXCEPT (source_path)"
    )
    return get_last_per_key(
        non_legacy_df, ["path_key"], ["entry_id"], F.expr("count(*) AS entries")
    )


def flag_relevant_entries(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add a ``concerned`` flag for entries that are legacy or match the path of a polled file."""
    paths_df = files_df.selectExpr(
        "lower(source_path) AS path_key", "true AS sighted"
    ).distinct()
    joined_df = join_lookup(
        entries_df.withColumn("path_key", F.lower("source_path")),
        paths_df,
        ["path_key"],
    )
    is_relevant = F.isnotnull("sighted") | _is_legacy()
    return joined_df.select(*entries_df.columns, is_relevant.alias("concerned"))


def classify_files(
    files_df: DataFrame,
    entries_df: DataFrame,
    order_by: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Add ``verdict`` and ``entry_id`` to ``files_df``, which must have one row per ``path_key``.

    Paths with a ledger entry are 'unchanged' or 'changed'. The other paths, sorted by ``order_by``,
    are each matched to the latest unused legacy entry with the same file name and classified as
    'legacy'. Unmatched paths are 'new'.
    """
    compared_df = scratch.save(_compare_with_ledger(files_df, entries_df))
    unmatched_df = add_row_numbers(
        compared_df.filter("entry_id IS NULL"), ["name_key"], order_by, "turn"
    )
    legacy_df = _get_legacy_names(entries_df).selectExpr("*", "~entry_id AS last_first")
    ranked_legacy_df = add_row_numbers(legacy_df, ["name_key"], ["last_first"], "turn")
    joined_df = unmatched_df.drop("entry_id").join(
        ranked_legacy_df, ["name_key", "turn"], "left"
    )
    return union_all(
        [
            compared_df.filter("entry_id IS NOT NULL").selectExpr(
                *files_df.columns,
                "if(unchanged, 'unchanged', 'changed') AS verdict",
                "entry_id",
            ),
            joined_df.selectExpr(
                *files_df.columns,
                "if(entry_id IS NULL, 'new', 'legacy') AS verdict",
                "entry_id",
            ),
        ]
    )


def classify_observations(
    observations_df: DataFrame, entries_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Classify XML files like ``classify_files``, allowing multiple observations per path.

    Observations are ordered by ``file_id``. The first observation of a path is compared with the
    ledger, and each later one with the previous observation.
    """
    keyed_df = observations_df.filter(is_xml_name("file_name")).selectExpr(
        "*", "lower(source_path) AS path_key", "lower(file_name) AS name_key"
    )
    version = F.struct("size_bytes", "modified_at")
    lagged_df = scratch.save(
        add_previous_non_null(keyed_df, ["path_key"], ["file_id"], version, "previous")
    )
    first_df = classify_files(
        lagged_df.filter("previous IS NULL"), entries_df, ["file_id"], scratch
    )
    subsequent_df = lagged_df.filter("previous IS NOT NULL").withColumn(
        "verdict",
        F.when(F.col("previous") == version, "unchanged").otherwise("changed"),
    )
    return union_all([first_df, subsequent_df]).drop("previous")


def drop_unchanged_files(files_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Drop files whose size and modification time match the latest ledger entry for their path."""
    compared_df = _compare_with_ledger(
        files_df.withColumn("path_key", F.lower("source_path")), entries_df
    )
    return compared_df.filter("NOT unchanged").select(files_df.columns)


def needs_copy() -> Column:
    return F.expr("verdict IN ('new', 'changed')")


def find_files_to_copy(files_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return changed files and files that match neither a ledger path nor a legacy file name.

    Unlike in ``classify_files``, one legacy entry matches every path with the same file name.
    """
    legacy_names_df = (
        _get_legacy_names(entries_df)
        .selectExpr("name_key", "true AS name_known")
        .distinct()
    )
    joined_df = join_lookup(
        _compare_with_ledger(files_df, entries_df), legacy_names_df, ["name_key"]
    )
    return joined_df.filter(
        "if(entry_id IS NULL, name_known IS NULL, NOT unchanged)"
    ).select(*files_df.columns)


def upsert_copied_entries(entries_df: DataFrame, copied_df: DataFrame) -> DataFrame:
    """Replace all entries for each copied path with a single new entry that has no id yet.

    ``copied_df`` has one row per path, with all entry columns except ``entry_id`` and ``status``.
    """
    retained_df = filter_entries_by_path(entries_df, copied_df, "left_anti")
    new_entries_df = copied_df.withColumn("status", F.lit(COPIED)).drop("entry_id")
    return union_all([retained_df, new_entries_df]).select(*ENTRY_COLUMNS)


def filter_entries_by_path(
    entries_df: DataFrame, files_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return entries whose path is in ``files_df``, or all other entries with 'left_anti'."""
    paths_df = files_df.selectExpr("lower(source_path) AS path_key")
    keyed_df = entries_df.withColumn(
        "path_key", F.when(~_is_legacy(), F.lower("source_path"))
    )
    return join_lookup(keyed_df, paths_df, ["path_key"], how).drop("path_key")


def update_entries(entries_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Update entries by ``entry_id``, overwriting only the columns present in ``updates_df``."""
    update_columns = [column for column in updates_df.columns if column != "entry_id"]
    joined_df = entries_df.join(
        updates_df.select("entry_id", F.struct(*update_columns).alias("amended")),
        "entry_id",
        "left",
    )
    update_exprs = {
        name: F.expr(f"if(amended IS NULL, {name}, amended.{name})")
        for name in update_columns
    }
    return joined_df.withColumns(update_exprs).drop("amended")


def apply_outcomes(entries_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Mark entries as imported or failed based on the latest outcome for their ``local_path``.

    Only the latest entry for a path is updated, and events older than that entry are ignored.
    """
    events_df = outcomes_df.selectExpr(
        "lower(local_path) AS local_key", "ts", "line_id", "event_type"
    )
    targets_df = entries_df.selectExpr(
        "lower(local_path) AS local_key", "entry_id", "updated_at"
    )
    updates_df = (
        get_last_per_key(targets_df, ["local_key"], ["entry_id"])
        .join(
            get_last_per_key(events_df, ["local_key"], ["ts", "line_id"]), "local_key"
        )
        .filter("ts >= updated_at")
        .selectExpr(
            "entry_id",
            f"if(event_type = '{SUCCESS}', {IMPORTED}, {FAILED}) AS status",
            "ts AS updated_at",
        )
    )
    return update_entries(entries_df, updates_df)


def build_local_file_entries(
    listings_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Build legacy entries for local XML files whose names are missing from the ledger."""
    local_df = filter_local_listings(listings_df).filter(is_xml_name("file_name"))
    folder_rank = F.array_position(F.lit(list(LOCAL_FOLDERS)), F.col("place")).alias(
        "place_no"
    )
    ranked_df = local_df.select(
        "name_key", folder_rank, "listing_id", "file_name", "full_path"
    )
    deduplicated_df = get_first_per_key(
        ranked_df, ["name_key"], ["place_no", "listing_id"]
    )
    known_names_df = entries_df.selectExpr("lower(file_name) AS name_key").distinct()
    missing_df = deduplicated_df.join(known_names_df, "name_key", "left_anti")
    return build_legacy_entries(
        missing_df.selectExpr("file_name", "full_path AS local_path")
    )


def find_new_file_names(listings_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the first remote listing of each file name not found in the history or local folders.

    ``copy_order`` numbers the results by poll time, then by path.
    """
    order_by = ["polled_at", "path_key", "listing_id"]
    remote_df = filter_remote_listings(listings_df).select(
        "name_key", *order_by, "full_path", "file_name"
    )
    known_names_df = history_df.selectExpr("lower(file_name) AS name_key")
    known_names_df = known_names_df.union(
        filter_local_listings(listings_df).select("name_key")
    ).distinct()
    new_df = get_first_per_key(remote_df, ["name_key"], order_by).join(
        known_names_df, "name_key", "left_anti"
    )
    return add_row_numbers(materialize(new_df), [], order_by, "copy_order")


def with_landing_names(files_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Add ``collides`` and a ``landing_name`` that avoids overwriting files in ``pending_df``.

    The first path with an unused file name keeps it. All others are suffixed with their poll time.
    """
    candidates_df = union_all(
        [
            files_df.selectExpr("name_key", "path_key", "false AS is_waiting"),
            pending_df.selectExpr("name_key", "true AS is_waiting"),
        ]
    )
    name_owners_df = candidates_df.groupBy("name_key").agg(
        F.expr("if(bool_or(is_waiting), NULL, min(path_key)) AS owner")
    )
    suffixed_name = with_suffix(
        "file_name", format_utc("polled_at", "'_'yyyyMMdd'_'HHmmss")
    )
    return (
        join_lookup(files_df, name_owners_df, ["name_key"])
        .withColumn("collides", F.expr("owner IS DISTINCT FROM path_key"))
        .withColumn(
            "landing_name",
            F.coalesce(F.when(F.col("collides"), suffixed_name), "file_name"),
        )
        .drop("owner")
    )


def _is_legacy() -> Column:
    return is_blank("source_path")


def _get_legacy_names(entries_df: DataFrame) -> DataFrame:
    return entries_df.filter(_is_legacy()).selectExpr(
        "lower(file_name) AS name_key", "entry_id"
    )


def _compare_with_ledger(files_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add the latest ``entry_id`` for each file's path and an ``unchanged`` flag."""
    versions_df = entries_df.select(
        "entry_id", "source_path", "size_bytes", "modified_at"
    )
    latest_df = get_latest_entries(versions_df).selectExpr(
        "path_key",
        "entry_id",
        "size_bytes AS recorded_size",
        "modified_at AS recorded_time",
    )
    return files_df.join(latest_df, "path_key", "left").selectExpr(
        *files_df.columns,
        "entry_id",
        "(size_bytes = recorded_size AND modified_at = recorded_time) IS TRUE AS unchanged",
    )
