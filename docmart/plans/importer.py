"""Import XML files into the tables of a layout.

Each batch is parsed once into a scratch table. Id allocation and duplicate matching use only its
keys. The mart tables, archive, quarantine, outcomes, events and statistics are then written in
parallel and made visible in a single commit.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.text import is_xml_name
from docmart.layout import Layout
from docmart.mart import Mart
from docmart.operators import merge
from docmart.operators.documents import with_stored_values
from docmart.operators.frames import observe_metrics
from docmart.operators.identity import compute_stored_keys
from docmart.operators.lookups import shuffled, anti_join_history
from docmart.operators.merge import Duplicates
from docmart.operators.ordered import add_prefix_sums
from docmart.operators.unique_keys import (
    resolve_unique_key_matches,
    get_multi_key_tables,
)
from docmart.plans.audit_trail import build_audit_changes
from docmart.plans.gate import (
    FILE_COLUMNS,
    build_archive_change,
    parse_files,
    build_quarantine_change,
)
from docmart.plans.statistics import build_event_changes
from docmart.scratch import Scratch
from docmart.sources.event_log import FAILURE, SUCCESS
from docmart.sources.files import Folder
from docmart.sources.key_index import rows_near
from docmart.sources.store import Append, Change, Notes, Replace, Store

# Bookkeeping tables stored alongside the layout's tables. The underscores prevent name collisions.
OUTCOMES = "file_outcomes"
ROW_KEYS = "row_keys"
DECISIONS = "record_decisions"

# Builds additional changes for an import's commit from its file outcomes.
ExtraChangesHook = Callable[[DataFrame], Mapping[str, Change]]

# Each table write broadcasts the batch's ids separately, so larger batches use a shuffle join.
_MAX_BROADCAST_RECORDS = 1_000_000
# Treat ids of missing parents as used; reusing one would link their orphans to an unrelated row.
_MAX_ID_SQL = "greatest(max(row_id), max(parent_id), 0)"
_OUTCOME_COLUMNS = FILE_COLUMNS | {
    "status": "string",
    "reason": "string",
    "detail": "string",
    "total_rows": "bigint",
    "by_table": "map<string, bigint>",
    "records_read": "bigint",
    "read_by_table": "map<string, bigint>",
    "values_replaced": "bigint",
    "parse_ms": "bigint",
    "finished_at": "timestamp",
}


class _InsertPlan(NamedTuple):
    files: DataFrame
    next_id: int
    growing_tables: set[str]


@dataclass(frozen=True)
class Importer:
    """Imports files of one ``layout`` into a ``store``, each file atomically.

    Source files are never moved or modified. Their contents are stored in the archive or the
    quarantine, and the outcomes table tracks which files have been processed. ``audit`` logs every
    decision as CSV. ``decisions`` stores every record, including skipped ones, with its target row.
    """

    store: Store
    layout: Layout
    duplicates: Duplicates = Duplicates.WITHIN_ANCHOR
    audit: bool = False
    decisions: bool = False

    def mart(self) -> Mart:
        return self.store.mart(self.layout)

    def outcomes(self) -> DataFrame:
        return read_outcomes(self.store)

    def import_folder(
        self, inbox: str, settle_seconds: float = 0, recursive: bool = False
    ) -> None:
        """Import a folder's XML files that are new or have changed since they were processed."""
        folder = Folder(self.store.spark, inbox, recursive)
        with Scratch(self.store.spark) as scratch:
            self.import_listed(
                folder, self.waiting_files(folder, scratch, settle_seconds)
            )

    def waiting_files(
        self, folder: Folder, scratch: Scratch, settle_seconds: float
    ) -> DataFrame:
        """Return the XML files in a folder whose current version has no outcome yet.

        Files that change within ``settle_seconds`` are still being written and are deferred.
        """
        listing = folder.list_files(scratch).filter(is_xml_name("file_name"))
        settle_deadline = time.monotonic() + settle_seconds
        pending = listing.withColumn("local_path", F.col("source_path"))
        if OUTCOMES in self.store:
            read_path = F.coalesce("local_path", "source_path")
            processed = self.outcomes().withColumn("local_path", read_path)
            join_keys = ["local_path", "size_bytes", "modified_at"]
            pending = scratch.save(anti_join_history(pending, processed, join_keys))
        if settle_seconds and not pending.isEmpty():
            time.sleep(max(settle_deadline - time.monotonic(), 0))
            pending = scratch.save(folder.unchanged(pending))
        return pending

    def import_listed(
        self,
        folder: Folder,
        pending: DataFrame,
        changes_hook: ExtraChangesHook | None = None,
    ) -> None:
        """Assign ids to the files returned by ``waiting_files``, if any, and import them."""
        if not pending.isEmpty():
            files, notes = self.number_files(pending)
            self.import_files(folder.read(files, "local_path"), notes, changes_hook)

    def import_unfinished(self, files: DataFrame) -> None:
        """Import the ``files`` whose ``file_id`` has no outcome yet, e.g. after a restart."""
        processed_ids = self.outcomes().select("file_id")
        if (
            not files.select("file_id")
            .join(processed_ids, "file_id", "left_anti")
            .isEmpty()
        ):
            self.import_files(files.join(processed_ids, "file_id", "left_anti"))

    def import_files(
        self,
        files: DataFrame,
        notes: Notes | None = None,
        changes_hook: ExtraChangesHook | None = None,
    ) -> DataFrame:
        """Import ``files`` in a single commit and return their outcomes.

        Each row needs a unique ``file_id``, a ``file_name`` and ``content``. The commit includes
        ``notes`` and any changes that ``changes_hook`` builds from the outcomes.
        """
        if self._spans_files:
            self._refresh_keys()
        with Scratch(self.store.spark) as scratch:
            staged = scratch.save(self._parse(files, scratch), fan_out=True)
            first_id = self._next_id()
            planned, next_id, tables_with_inserts = self._place(
                staged, first_id, scratch
            )
            outcomes = planned.selectExpr(*_OUTCOME_COLUMNS)
            ids = (
                shuffled(planned)
                if next_id - first_id > _MAX_BROADCAST_RECORDS
                else planned
            )
            documents = staged.select("file_id", *self._bulky_columns).join(
                ids, "file_id"
            )
            changes = {
                **(changes_hook(outcomes) if changes_hook else {}),
                **build_event_changes(self.store, build_outcome_events(outcomes)),
                **(build_audit_changes(documents, self.layout) if self.audit else {}),
                **self._row_changes(documents, planned, tables_with_inserts),
                **build_archive_change(staged),
                **build_quarantine_change(staged),
                OUTCOMES: Append(outcomes),
            }
            self.store.commit(
                changes,
                {
                    **(notes or {}),
                    "next_id": next_id,
                    "keys_for": self.duplicates.value,
                },
                forget=[] if self._spans_files else [ROW_KEYS],
            )
        return self.store.read_last_write(OUTCOMES)

    def number_files(self, listing: DataFrame) -> tuple[DataFrame, Notes]:
        """Assign unused file ids in name order; return the files and a note with the next id."""
        first_id = self.store.notes.get("next_file_id", 1)
        lower_keys = {"_name": F.lower("file_name"), "_path": F.lower("source_path")}
        order_by = [*lower_keys, "source_path"]
        numbered, totals = add_prefix_sums(
            listing.withColumns(lower_keys), order_by, file_id=F.lit(1)
        )
        files = numbered.withColumn("file_id", F.col("file_id") + first_id).drop(
            *lower_keys
        )
        return files, {"next_file_id": first_id + totals["file_id"]}

    @property
    def _spans_files(self) -> bool:
        return self.duplicates.spans_files(self.layout)

    @property
    def _bulky_columns(self) -> list[str]:
        return [*merge.get_record_column_names(self.layout), "unknown"]

    def _place(self, staged: DataFrame, first_id: int, scratch: Scratch) -> _InsertPlan:
        """Plan each file's ids and outcome, without its records, and find tables with inserts."""
        file_metadata = staged.drop("content", *self._bulky_columns)
        planned, next_id = merge.allocate_ids(file_metadata, first_id)
        if self._spans_files:
            stored_keys = self.store.read(ROW_KEYS, "row_key binary, row_id bigint")
            batch_keys = staged.select(F.explode("row_keys").alias("row_key"))
            candidate_keys = rows_near(
                stored_keys, self.store.size_bytes(ROW_KEYS), batch_keys, "row_key"
            )
            planned = merge.match_duplicates_across_files(planned, candidate_keys)
        insert_counts = [F.sum(F.col("by_table")[name]) for name in self.layout.names]
        planned, metrics = observe_metrics(
            self._with_outcomes(planned), new_rows=F.array(*insert_counts)
        )
        saved = scratch.save(planned, fan_out=True)
        return _InsertPlan(
            saved, next_id, set(compress(self.layout.names, metrics.get["new_rows"]))
        )

    def _parse(self, files: DataFrame, scratch: Scratch) -> DataFrame:
        """Parse each file into one row and apply all steps that do not need allocated ids."""
        layout = self.layout
        documents = with_stored_values(parse_files(files, layout), layout)
        if self.duplicates is Duplicates.KEEP:
            return merge.split_by_table(merge.mark_all_for_insert(documents), layout)
        with_signatures = merge.with_signatures(
            documents, layout, self.duplicates, self.store.version
        )
        if get_multi_key_tables(layout):
            with_signatures = resolve_unique_key_matches(
                with_signatures, self.mart(), scratch
            )
        staged = merge.split_by_table(
            merge.match_duplicates_within_files(with_signatures, layout), layout
        )
        return staged if self._spans_files else staged.drop("row_keys")

    def _next_id(self) -> int:
        """Return the next unused row id. Externally loaded tables are scanned once to find it."""
        if self.store.notes.get("next_id"):
            return self.store.notes["next_id"]
        tables = [table for table in self.layout.tables if table.name in self.store]
        if not tables:
            return 1
        return self.mart().links(tables).selectExpr(_MAX_ID_SQL).head()[0] + 1

    def _refresh_keys(self) -> None:
        """Rebuild the row key table if it is missing or was built for another deduplication mode.

        The rebuild scans every id, so it also records the next unused id if that is not yet known.
        """
        store = self.store
        is_current = (
            ROW_KEYS in store and store.notes["keys_for"] == self.duplicates.value
        )
        if not is_current and any(name in store for name in self.layout.names):
            keys = compute_stored_keys(
                self.mart(), self.layout.tables, ids=["row_id", "parent_id"]
            )
            keys, metrics = observe_metrics(
                keys.drop("table_name"), last_id=F.expr(_MAX_ID_SQL)
            )
            change = Replace(keys.select("row_key", "row_id"), sorted_by="row_key")
            store.commit({ROW_KEYS: change}, {"keys_for": self.duplicates.value})
            # Spark drops the observation when it optimizes away an empty shuffle.
            if not store.notes.get("next_id") and not store.read(ROW_KEYS).isEmpty():
                store.commit({}, {"next_id": metrics.get["last_id"] + 1})

    def _row_changes(
        self, documents: DataFrame, planned: DataFrame, tables_with_inserts: set[str]
    ) -> dict[str, Change]:
        """Build the appends. Tables without inserts write only their schema and skip the scan."""
        changes = {}
        for table in self.layout.tables:
            rows = merge.get_inserted_rows(documents, self.layout, table)
            changes[table.name] = Append(
                rows if table.name in tables_with_inserts else rows.limit(0)
            )
        if self._spans_files:
            keys = merge.get_inserted_keys(planned)
            changes[ROW_KEYS] = Append(
                keys if tables_with_inserts else keys.limit(0), sorted_by="row_key"
            )
        if self.decisions:
            changes[DECISIONS] = Append(
                merge.get_record_decisions(documents, self.layout)
            )
        return changes

    def _with_outcomes(self, documents: DataFrame) -> DataFrame:
        with_counts = documents.withColumns(
            {
                "by_table": merge.count_inserted_per_table(self.layout),
                "read_by_table": merge.count_records_per_table(self.layout),
                "finished_at": F.lit(datetime.now(UTC)),
            }
        )
        return with_counts.selectExpr(
            "*",
            "if(reason IS NULL, 'imported', 'failed') AS status",
            "aggregate(map_values(by_table), 0L, (total, count) -> total + count) AS total_rows",
            "bigint(size(offsets)) AS records_read",
        )


def read_outcomes(store: Store) -> DataFrame:
    """Return each processed file's status ('imported' or 'failed') and insert counts per table.

    ``values_replaced`` counts text values overwritten by a later occurrence of the same leaf. This
    happens in repeating groups, whose members map to columns.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTCOME_COLUMNS.items()
    )
    return store.read(OUTCOMES, schema)


def build_outcome_events(outcomes: DataFrame) -> DataFrame:
    """Build a success or failure event per file. Imports are batched, so none has a duration."""
    return outcomes.selectExpr(
        "finished_at AS ts",
        f"if(reason IS NULL, '{SUCCESS}', '{FAILURE}') AS event_type",
        "file_name",
        "if(reason IS NULL, total_rows, NULL) AS total_rows",
        "if(reason IS NULL, by_table, NULL) AS by_table",
        "if(reason IS NULL, NULL, concat_ws(': ', reason, detail)) AS error_text",
    )
