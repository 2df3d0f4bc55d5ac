"""Scratch directories under ``spark.checkpoint.dir``, accessible to every executor.

Intermediate results are written there as Parquet. Unlike cached data they survive executor
loss, and downstream steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docmart.sources.hadoop import HadoopPath

_MIN_BYTES_PER_TASK = 8 * 1024 * 1024


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage."""
    name = f"docmart-{purpose}-{uuid.uuid4().hex}"
    return HadoopPath(spark, f"{_shared_root(spark)}/{name}").qualified()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and save it. The result is readable until the application ends."""
    return Scratch(df.sparkSession).save(df)


class Scratch:
    """A temporary directory for intermediate tables.

    It is deleted when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        HadoopPath(spark, self._folder).create_temporary()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        HadoopPath(self.spark, self._folder).delete_temporary()

    def save(self, df: DataFrame, fan_out: bool = False) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back.

        Set ``fan_out`` when many tables will be written from the result in parallel. Each task
        writes a file per table, so the result is coalesced by size to limit small files.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        if not fan_out:
            return saved
        return saved.coalesce(
            2 + HadoopPath(self.spark, path).size_bytes() // _MIN_BYTES_PER_TASK
        )

    def pile(self, schema: StructType) -> AppendableTable:
        return AppendableTable(self.spark, f"{self._folder}/{uuid.uuid4().hex}", schema)


class AppendableTable:
    """A scratch table for iterative appends. All appended batches are read in a single scan."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._folder = folder
        self._reader = spark.read.schema(schema).option("recursiveFileLookup", True)

    def add(self, df: DataFrame) -> DataFrame:
        """Append a batch and return a DataFrame that reads back only that batch."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._reader.parquet(path)

    def read(self) -> DataFrame:
        return self._reader.parquet(self._folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docmart-"))
    return sc.getCheckpointDir()
