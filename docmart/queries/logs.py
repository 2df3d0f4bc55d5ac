"""Queries on the importer's audit trail and logs."""

from pyspark.sql import DataFrame, SparkSession

from docmart.feeds import EXPORT_FEED
from docmart.functions.rendering import format_counts
from docmart.learning.import_durations import predict_durations
from docmart.plans.statistics import rebuild_statistics
from docmart.reports import operations
from docmart.sources.audit_csv import read_audit, unreadable_audit_lines
from docmart.sources.event_log import read_events, malformed_event_lines
from docmart.sources.store import Replace, Store
from docmart.sources.tables import read_table


def audit_read_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw audit trail into a typed table, writing malformed lines to a separate table."""
    store = Store(spark, out_dir)
    lines = _read_audit_lines(spark, data_dir)
    store.commit(
        {
            "audit_records": Replace(read_audit(lines).drop("reported_rows")),
            "unreadable_audit_lines": Replace(unreadable_audit_lines(lines)),
        }
    )
    return store.read("audit_records")


def audit_reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's reported row count with the inserts recorded in the audit trail."""
    return operations.reconcile_files(_read_audit_lines(spark, data_dir))


def audit_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate durations per table and decision type, and per file."""
    return operations.compute_duration_totals(_read_audit_lines(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of insert duration per table."""
    return operations.estimate_duration_percentiles(_read_audit_lines(spark, data_dir))


def audit_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each inserted row to its root row and report gaps in the lineage."""
    return operations.trace_row_lineage(_read_audit_lines(spark, data_dir))


def event_log_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw event log into a typed table, writing malformed lines to a separate table."""
    store = Store(spark, out_dir)
    lines = _read_log_lines(spark, data_dir)
    store.commit(
        {
            "event_records": Replace(read_events(lines)),
            "unreadable_event_lines": Replace(malformed_event_lines(lines)),
        }
    )
    return store.read("event_records").withColumn("by_table", format_counts("by_table"))


def ingest_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the cumulative import statistics from the event log."""
    statistics = rebuild_statistics(
        Store(spark, out_dir), read_events(_read_log_lines(spark, data_dir))
    )
    return statistics.withColumn("per_table", format_counts("per_table"))


def copy_to_import_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute copy-to-import latency per file and identify files that are still pending."""
    return operations.compute_copy_latencies(_read_log_lines(spark, data_dir))


def failed_file_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files with any failed import and whether a later delivery succeeded."""
    return operations.failed_files(_read_log_lines(spark, data_dir))


def redact_log_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact connection strings and passwords from all log lines so they can be shared."""
    return operations.redact_log_lines(_read_log_lines(spark, data_dir))


def startup_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the importer parsed its startup flags and which values it treated as false."""
    return operations.summarize_startup_flags(_read_log_lines(spark, data_dir))


def learn_import_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each import's actual duration with a prediction from its per-table row counts."""
    return predict_durations(_read_log_lines(spark, data_dir), EXPORT_FEED)


def _read_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_lines")


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")
