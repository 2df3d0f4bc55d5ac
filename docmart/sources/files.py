"""Distributed listing, reading and writing of delivered files.

Spark's file sources skip empty files and names that start with an underscore, fail the whole job
on one unreadable file, and cannot read just the paths listed in a DataFrame. None of this is
acceptable for an importer, so this module uses Arrow file systems (mounted, HDFS, S3, GCS).
"""

import math
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docmart.operators.frames import union_all
from docmart.operators.python_rows import map_rows
from docmart.scratch import Scratch
from docmart.sources.hadoop import HadoopPath

# Local and mounted paths are always recorded without a scheme, even if given with one.
_LOCAL_SCHEME = "^file:(//)?"

_ENTRY_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_PAGE = 10_000
_BYTES_PER_TASK = 128 * 1024 * 1024
_MAX_READ_ATTEMPTS = 3
# Matches the encoding name in an XML declaration; group 1 captures everything before it.
_DECLARED_ENCODING = (
    r"""\A(\x{FEFF}?<\?xml[^>]*?\sencoding\s*=\s*["'])[A-Za-z][A-Za-z0-9._-]*"""
)


class Folder:
    """A directory, with its subdirectories if ``recursive``. File paths start with ``location``."""

    def __init__(self, spark: SparkSession, location: str, recursive: bool = False):
        qualified_path = HadoopPath(spark, location).qualified()
        uri = quote(re.sub("^s3a:", "s3:", qualified_path), safe=":/@")
        self._files, self._base = fs.FileSystem.from_uri(uri)
        self._recursive = recursive
        self.location = re.sub(_LOCAL_SCHEME, "", qualified_path)

    def exists(self) -> bool:
        return self._files.get_file_info(self._base).type == fs.FileType.Directory

    def create(self) -> None:
        self._files.create_dir(self._base)

    def list_files(self, scratch: Scratch) -> DataFrame:
        """Return ``source_path``, ``file_name``, ``size_bytes`` and ``modified_at`` for every file.

        Directories at each depth are listed in parallel. For mounted directories, names are listed
        in pages and the size and modification time lookups are distributed across all tasks. The
        listing is materialized, so downstream steps see the same files if the directory changes.
        """
        if not self.exists():
            raise FileNotFoundError(f"{self.location} cannot be reached")
        spark = scratch.spark
        schema = from_arrow_schema(_ENTRY_SCHEMA)
        cores = spark.sparkContext.defaultParallelism
        listings = []
        dirs = spark.range(0, 1, 1, 1).select(F.lit(self.location).alias("source_path"))
        while True:
            entries = dirs.mapInArrow(self._list_folders, schema).repartition(
                cores, "source_path"
            )
            listings.append(
                scratch.save(entries.mapInArrow(self._complete_entries, schema))
            )
            dirs = listings[-1].where("is_folder").repartition(cores, "source_path")
            if not self._recursive or listings[-1].where("is_folder").isEmpty():
                return union_all(listings).where("NOT is_folder").drop("is_folder")

    def unchanged(self, files: DataFrame) -> DataFrame:
        """Return the files whose size and modification time have not changed since listing."""
        stat_schema = "size_now bigint, time_now timestamp"
        stats = map_rows(
            files, self._size_and_time, ["source_path"], stat_schema, files.columns
        )
        unchanged_files = stats.where(
            "size_bytes <=> size_now AND modified_at <=> time_now"
        )
        return unchanged_files.select(files.columns)

    def read(self, files: DataFrame, path_column: str = "source_path") -> DataFrame:
        """Add each file's bytes as ``content``, or null if the file cannot be read.

        The listing is small regardless of file size, so ``size_bytes`` sets the partition count.
        """
        cores = files.sparkSession.sparkContext.defaultParallelism
        total_bytes = files.agg(F.sum("size_bytes")).head()[0] or 0
        num_partitions = max(cores, math.ceil(total_bytes / _BYTES_PER_TASK))
        df = files.repartition(num_partitions, path_column)
        return map_rows(
            df,
            self._read_file,
            [path_column],
            "content binary",
            files.columns,
            "size_bytes",
        )

    def write(self, files: DataFrame, path_column: str) -> None:
        """Write each row's ``content`` to its path, raising ``OSError`` if any write fails."""
        error = self.try_writing(files, path_column, []).agg(F.max("error")).head()[0]
        if error:
            raise OSError(error)

    def try_writing(
        self, files: DataFrame, path_column: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns and any ``error``. Evaluating the result writes the files.

        Partially written files never appear at the target path. Text is written as UTF-8, and the
        encoding in any XML declaration is updated to match.
        """
        if dict(files.dtypes)["content"] == "string":
            utf8_content = F.regexp_replace("content", _DECLARED_ENCODING, "$1utf-8")
            files = files.withColumn("content", utf8_content.cast("binary"))
        return map_rows(
            files, self._write_file, [path_column, "content"], "error string", keep
        )

    def _list_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["source_path"].to_pylist()
        ):
            entries = self._entries_in(path)
            while page := list(islice(entries, _ENTRIES_PER_PAGE)):
                yield pa.RecordBatch.from_pylist(page, _ENTRY_SCHEMA)

    def _entries_in(self, directory: str) -> Iterator[dict]:
        if isinstance(self._files, fs.LocalFileSystem):
            with os.scandir(self._native(directory)) as entries:
                yield from (_named_entry(directory, entry.name) for entry in entries)
        else:
            selector = fs.FileSelector(self._native(directory))
            yield from map(self._entry, self._files.get_file_info(selector))

    def _complete_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page = batch.to_pylist()
            entries = [
                e if e["file_name"] else self._look_up(e["source_path"]) for e in page
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    def _look_up(self, path: str) -> dict:
        return self._entry(self._files.get_file_info(self._native(path)))

    def _entry(self, info: fs.FileInfo) -> dict:
        """Build a listing entry. ``is_folder`` is null for missing paths and special files."""
        return {
            "source_path": self.location + info.path.removeprefix(self._base),
            "file_name": info.base_name,
            "size_bytes": info.size,
            "modified_at": None if info.mtime_ns is None else info.mtime_ns // 1000,
            "is_folder": {fs.FileType.Directory: True, fs.FileType.File: False}.get(
                info.type
            ),
        }

    def _size_and_time(self, path: str) -> tuple[int | None, int | None]:
        entry = self._look_up(path)
        return entry["size_bytes"], entry["modified_at"]

    def _read_file(self, path: str) -> tuple[bytes | None]:
        for _ in range(_MAX_READ_ATTEMPTS):
            try:
                with self._files.open_input_file(self._native(path)) as stream:
                    return (stream.read(),)
            except OSError:
                # If the whole directory is unavailable, fail rather than mark the file unreadable.
                if not self.exists():
                    raise
        return (None,)

    def _write_file(self, path: str, content: bytes | None) -> tuple[str | None]:
        target = self._native(path)
        if content is None:
            return ("the source cannot be read",)
        parent_dir = target.rpartition("/")[0]
        temp_path = f"{parent_dir}/{uuid.uuid4().hex}.part"
        try:
            self._files.create_dir(parent_dir)
            with self._files.open_output_stream(temp_path) as stream:
                stream.write(content)
            self._files.move(temp_path, target)
        except OSError as error:
            return (str(error),)
        return (None,)

    def _native(self, path: str) -> str:
        relative_path = path.removeprefix(self.location)
        if not (path + "/").startswith(
            self.location + "/"
        ) or ".." in relative_path.split("/"):
            raise ValueError(f"{path} is not in {self.location}")
        return self._base + relative_path


def _named_entry(directory: str, name: str) -> dict:
    """Build a listing entry from a name alone.

    A name that is not valid UTF-8 cannot be opened, so it is listed as an unreadable file.
    """
    escaped = os.fsencode(name).decode(errors="backslashreplace")
    entry = {"source_path": f"{directory}/{escaped}"}
    return (
        entry if escaped == name else entry | {"file_name": escaped, "is_folder": False}
    )
