"""A directory of tables with atomic multi-table commits.

Spark writes one table at a time, but a file's rows belong to many tables. So each write goes to
a new subfolder, ``<root>/<table>/<write_id>``, and becomes visible only once a versioned manifest
in ``<root>/_commits`` lists it. A failed job leaves uncommitted folders that readers ignore.
Commits never overwrite or delete data, so concurrent readers are unaffected.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from docmart.functions.dates import JSON_TIMESTAMP_OPTIONS
from docmart.layout import Layout, Table
from docmart.mart import Mart
from docmart.operators.frames import no_rows
from docmart.scratch import new_scratch_path
from docmart.sources.hadoop import HadoopPath

# Reader and writer options that let each format round-trip data unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": JSON_TIMESTAMP_OPTIONS,
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
COMMITS = "_commits"
# Long-running jobs compact a table once it has more folders than this.
MAX_FOLDERS = 32

_PARALLEL_WRITES = 16
_WRITE_PATTERN = "[0-9]" * 10 + "-" + "[0-9a-f]" * 12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table. They are sorted by ``sorted_by`` on write and on compaction."""

    rows: DataFrame
    format: str = "parquet"
    sorted_by: str | None = None


@dataclass(frozen=True)
class Replace:
    """Rows that replace a table's contents, except for its oldest ``kept_folders`` folders."""

    rows: DataFrame
    format: str = "parquet"
    sorted_by: str | None = None
    kept_folders: int = 0


Change = Append | Replace
Notes = Mapping[str, object]


class ConcurrentCommit(RuntimeError):
    """Raised when another job has committed since this store was opened."""


class Store:
    """A snapshot of the tables under ``root`` at open time, plus this instance's own commits.

    ``notes`` holds small metadata values committed with the tables, such as the next free row id.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            HadoopPath(spark, root).qualified()
            if root
            else new_scratch_path(spark, "store")
        )
        self.version = self._latest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_bytes())
            if self.version
            else {}
        )
        self.notes: dict[str, object] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._own_folders: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        write_ids = self._tables[name]["writes"] if name in self else []
        return [f"{self.root}/{name}/{write_id}" for write_id in write_ids]

    def read(self, name: str, fallback_schema: str | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty if ``fallback_schema`` is given."""
        if name not in self and fallback_schema is not None:
            return no_rows(self.spark, fallback_schema)
        return self._load(name, self.folders(name))

    def size_bytes(self, name: str) -> int:
        return sum(self._folder_sizes(name))

    def read_last_write(self, name: str) -> DataFrame:
        """Read only the rows from a table's most recent write."""
        return self._load(name, self.folders(name)[-1:])

    def mart(self, layout: Layout) -> Mart:
        """Return a snapshot of a layout's tables, isolated from later commits."""
        snapshot = copy.copy(self)
        return Mart(
            self.spark, layout, lambda table: snapshot.read(table.name, table.schema)
        )

    def mart_beyond(self, layout: Layout, other: Store) -> Mart:
        """Return a mart of only the folders that are not in ``other``, another store version.

        Folders are immutable, so two versions can be compared without reading those they share.
        """
        snapshot, other = copy.copy(self), copy.copy(other)

        def load_table(table: Table) -> DataFrame:
            other_folders = set(other.folders(table.name))
            diff = [
                folder
                for folder in snapshot.folders(table.name)
                if folder not in other_folders
            ]
            return (
                snapshot._load(table.name, diff)
                if diff
                else no_rows(self.spark, table.schema)
            )

        return Mart(self.spark, layout, load_table)

    def commit(
        self,
        changes: Mapping[str, Change],
        notes: Notes | None = None,
        forget: Collection[str] = (),
    ) -> None:
        """Write all changes in parallel, then publish them atomically.

        Tables named in ``forget`` are dropped from the manifest.
        """
        write_id = f"{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        futures = []
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            for name, change in changes.items():
                # Each thread needs its own copy of the caller's job group and tags.
                write_table = inheritable_thread_target(self.spark)(self.write_table)
                futures.append(pool.submit(write_table, name, write_id, change))
        for future in futures:
            future.result()

        tables = self._tables_without(forget)
        for name, change in changes.items():
            write_ids = tables[name]["writes"] if name in tables else []
            retained_ids = (
                write_ids
                if isinstance(change, Append)
                else write_ids[: change.kept_folders]
            )
            tables[name] = {
                "format": change.format,
                "schema": change.rows.schema.toNullable().toDDL(),
                "sorted_by": change.sorted_by,
                "writes": [*retained_ids, write_id],
            }
        self._publish(tables, {**self.notes, **(notes or {})})

    def truncate(self, name: str, forget: Collection[str] = ()) -> None:
        """Empty a table but keep its schema. This only updates metadata and runs no Spark job."""
        if name in self:
            truncated = {name: {**self._tables[name], "writes": []}}
            self._publish(self._tables_without(forget) | truncated, self.notes)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each table that has more than ``max_folders`` folders into well-sized files.

        An old folder larger than all newer ones combined is retained if ``max_folders`` allows, so
        a job that compacts as it runs rewrites each row only a logarithmic number of times.
        """
        changes = {}
        for name, table in self._tables.items():
            if len(table["writes"]) > max_folders:
                sizes, num_retained = self._folder_sizes(name), 0
                while num_retained < max_folders - 1 and sizes[num_retained] > sum(
                    sizes[num_retained + 1 :]
                ):
                    num_retained += 1
                df = self._load(name, self.folders(name)[num_retained:]).hint(
                    "rebalance"
                )
                changes[name] = Replace(
                    df, table["format"], table.get("sorted_by"), num_retained
                )
        if changes:
            self.commit(changes)

    def superseded_folders(self) -> list[str]:
        """Return folders from past or failed commits that no table currently references."""
        referenced = {folder for name in self for folder in self.folders(name)}
        all_folders = HadoopPath(self.spark, self.root).matches(f"*/{_WRITE_PATTERN}")
        candidates = (
            f for f in all_folders if int(f.rpartition("/")[2][:10]) <= self.version
        )
        return [folder for folder in candidates if folder not in referenced]

    def purge(self) -> list[str]:
        """Delete the superseded folders written by this instance and return the remaining ones.

        Folders from earlier runs are left for their owner to delete. Older snapshots become
        unreadable.
        """
        superseded = self.superseded_folders()
        for folder in self._own_folders.intersection(superseded):
            HadoopPath(self.spark, folder).delete()
        return [folder for folder in superseded if folder not in self._own_folders]

    def write_table(self, name: str, write_id: str, change: Change) -> None:
        """Write the data files for one change. They are invisible until ``commit`` lists them."""
        folder = f"{self.root}/{name}/{write_id}"
        df = change.rows
        if change.sorted_by:
            # A global sort samples its input, so shuffle first to avoid computing it twice.
            df = df.hint("rebalance").orderBy(change.sorted_by)
        df.write.save(folder, change.format, **FORMAT_OPTIONS[change.format])
        self._own_folders.add(folder)

    def _manifest(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{COMMITS}/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so skip listing."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._manifest(v).exists()
        )

    def _folder_sizes(self, name: str) -> list[int]:
        return [
            HadoopPath(self.spark, folder).size_bytes() for folder in self.folders(name)
        ]

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        schema = self._tables[name]["schema"]
        file_format = self._tables[name]["format"]
        if not folders:
            return no_rows(self.spark, schema)
        return self.spark.read.load(
            folders, file_format, schema, **FORMAT_OPTIONS[file_format]
        )

    def _tables_without(self, names: Collection[str]) -> dict[str, dict]:
        return {
            name: table for name, table in self._tables.items() if name not in names
        }

    def _publish(self, tables: dict[str, dict], notes: dict[str, object]) -> None:
        version = self.version + 1
        manifest = json.dumps({"version": version, "notes": notes, "tables": tables})
        try:
            self._manifest(version).publish(manifest)
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"{self.root} already has a version {version}"
            ) from error
        self.version, self._tables, self.notes = version, tables, notes
        _log.info("committed version %d of %s", version, self.root)
