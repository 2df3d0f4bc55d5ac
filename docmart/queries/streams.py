"""Streaming jobs that process all available data in their input table and then stop.

When rerun with the same ``out_dir``, a job resumes and processes only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from docmart.feeds import EXPORT_FEED, REQUISITION
from docmart.functions.text import is_xml_name
from docmart.sources.store import Store
from docmart.sources.tables import load_stored_mart, stream_table
from docmart.streaming.daily_counters import DAILY_COUNTERS, count_events
from docmart.streaming.file_versions import track_file_versions, numbered_versions
from docmart.streaming.new_rows import append_new_rows, read_appended_rows


def stream_daily_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the importer's event stream into daily counters."""
    store = Store(spark, out_dir)
    count_events(stream_table(spark, data_dir, "log_lines"), store).awaitTermination()
    return DAILY_COUNTERS.read(store)


def stream_distinct_requisitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate requisitions from the export stream, excluding those already in the mart."""
    store = Store(spark, out_dir)
    files = stream_table(spark, data_dir, "export_files").filter(
        is_xml_name("file_name")
    )
    append_new_rows(
        files, load_stored_mart(spark, data_dir), REQUISITION, store
    ).awaitTermination()
    return read_appended_rows(store, EXPORT_FEED[REQUISITION]).drop("row_key")


def stream_changed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track every observed version of each remote file from the stream of directory listings."""
    store = Store(spark, out_dir)
    track_file_versions(
        stream_table(spark, data_dir, "folder_listings"), store
    ).awaitTermination()
    return numbered_versions(store)
