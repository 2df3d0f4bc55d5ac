"""Read text and CSV files as numbered lines, the input format of the log and audit reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.rendering import csv_cell
from docmart.operators.ordered import add_row_numbers
from docmart.sources.audit_csv import AUDIT_COLUMNS
from docmart.sources.store import FORMAT_OPTIONS

Paths = str | Sequence[str]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files into a DataFrame with ``line_id`` and ``line`` columns."""
    return with_row_number(spark.read.text(paths), "line_id").selectExpr(
        "line_id", "value AS line"
    )


def read_log_files(spark: SparkSession, paths: Paths, log_name: str) -> DataFrame:
    """Read log lines and tag them with ``log_name``, such as 'events' or 'startup'."""
    return read_lines(spark, paths).select(
        "line_id", F.lit(log_name).alias("log_name"), "line"
    )


def read_audit_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read audit files as one ``line`` per record, even if a quoted field contains line breaks."""
    schema = ", ".join(
        f"`{column}` string" for column in [*AUDIT_COLUMNS, "_miscounted"]
    )
    options = {
        name: value
        for name, value in FORMAT_OPTIONS["csv"].items()
        if name != "lineSep"
    }
    records = spark.read.csv(
        paths, schema, columnNameOfCorruptRecord="_miscounted", **options
    )
    line = F.coalesce("_miscounted", F.concat_ws(",", *map(csv_cell, AUDIT_COLUMNS)))
    return with_row_number(records, "line_id").select("line_id", line.alias("line"))


def with_row_number(df: DataFrame, column: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and then position in the file.

    Directly after a scan, ``monotonically_increasing_id`` is deterministic across task retries.
    """
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    return add_row_numbers(df.withColumns(sort_keys), [], list(sort_keys), column).drop(
        *sort_keys
    )
