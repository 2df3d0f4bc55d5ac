"""Validate input files for import and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.layout import Layout
from docmart.operators.documents import validate_documents, parse_documents
from docmart.scratch import Scratch, materialize
from docmart.sources.store import Append, Change, Store

ARCHIVE = "archived_files"
QUARANTINE = "quarantined_files"

# File metadata columns, recorded when the input provides them. Only id and name are required.
FILE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "sender": "string",
    "source_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
    "local_path": "string",
}
_RAW_FILE_COLUMNS = (*FILE_COLUMNS, "binary(content) AS content")


def validate_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse and validate files, keeping their content and metadata."""
    return validate_documents(
        _select_file_columns(files_df), layout, keep=[*FILE_COLUMNS, "content"]
    )


def parse_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse files like ``validate_files``, for jobs that validate values during conversion."""
    return parse_documents(
        _select_file_columns(files_df), layout, keep=[*FILE_COLUMNS, "content"]
    )


def build_quarantine_change(validated_df: DataFrame) -> dict[str, Change]:
    """Build the change that quarantines invalid files with their content and rejection reason."""
    invalid_df = validated_df.filter("reason IS NOT NULL")
    return {
        QUARANTINE: Append(
            invalid_df.selectExpr(*_RAW_FILE_COLUMNS, "reason", "detail")
        )
    }


def build_rejection_change(
    files_df: DataFrame, rejections_df: DataFrame
) -> dict[str, Change]:
    """Build the change that quarantines rejected files with their ``reason`` and ``detail``."""
    return build_quarantine_change(
        _select_file_columns(files_df).join(rejections_df, "file_id")
    )


def build_archive_change(validated_df: DataFrame) -> dict[str, Change]:
    """Build the change that archives valid files with their original content."""
    return {
        ARCHIVE: Append(
            validated_df.filter("reason IS NULL").selectExpr(*_RAW_FILE_COLUMNS)
        )
    }


def archive_or_quarantine_files(
    files_df: DataFrame, layout: Layout, store: Store
) -> None:
    """Write each file, unchanged, to either the archive or the quarantine without importing it."""
    with Scratch(store.spark) as scratch:
        validated_df = scratch.save(
            validate_files(files_df, layout).drop("records", "unknown"), fan_out=True
        )
        store.commit(
            build_archive_change(validated_df) | build_quarantine_change(validated_df)
        )


def quarantine_invalid_files(validated_df: DataFrame, store: Store) -> DataFrame:
    """Quarantine the invalid files and return the valid ones without the ``content`` column."""
    content_if_invalid = F.when(F.isnotnull("reason"), F.col("content"))
    validated_df = materialize(validated_df.withColumn("content", content_if_invalid))
    store.commit(build_quarantine_change(validated_df))
    return validated_df.filter("reason IS NULL").drop("content")


def _select_file_columns(files_df: DataFrame) -> DataFrame:
    metadata_exprs = [
        name if name in files_df.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in FILE_COLUMNS.items()
    ]
    return files_df.selectExpr(*metadata_exprs, "content")
