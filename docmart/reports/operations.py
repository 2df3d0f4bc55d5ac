"""Operational reports built from the importer's audit trail, logs and folder listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import to_utc_date
from docmart.functions.rendering import redact_secrets
from docmart.functions.text import base_name, folder_name, is_truthy
from docmart.operators.graphs import find_roots
from docmart.operators.ledger import filter_remote_listings
from docmart.operators.lookups import join_lookup
from docmart.operators.ordered import add_previous_non_null
from docmart.operators.picking import get_first_per_key
from docmart.scratch import materialize
from docmart.sources.audit_csv import (
    ANCHOR_INSERT,
    FILE_SUMMARY,
    INSERT,
    SKIP,
    read_audit,
)
from docmart.sources.event_log import COPY, FAILURE, SUCCESS, read_events

_SETTING_LINE_PATTERN = r"(?s)\A[^ ]+ Setting ([A-Za-z0-9_]+)=(.*)"
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def reconcile_files(audit_lines: DataFrame) -> DataFrame:
    """Reconcile each file's audited insert count with the total reported in its summaries."""
    records = read_audit(audit_lines).filter("file_name IS NOT NULL")
    totals = records.groupBy("file_name").agg(
        F.expr(f"count_if(event IN ('{INSERT}', '{ANCHOR_INSERT}')) AS counted_rows"),
        F.expr(f"count_if(event = '{SKIP}') AS skipped_rows"),
        F.expr(f"count_if(event = '{FILE_SUMMARY}') AS summaries"),
        F.expr("coalesce(sum(reported_rows), 0) AS reported_rows"),
    )
    return totals.selectExpr(
        "*",
        """CASE WHEN summaries = 0 THEN 'no_summary'
                WHEN reported_rows = counted_rows THEN 'balanced' ELSE 'mismatch' END AS verdict""",
    )


def compute_duration_totals(audit_lines: DataFrame) -> DataFrame:
    """Aggregate import durations by event type and table."""
    records = read_audit(audit_lines, INSERT, SKIP, FILE_SUMMARY)
    return records.groupBy(
        "event", F.expr("coalesce(table_name, '') AS table_name")
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("count(duration_ms) AS timed_records"),
        F.expr("sum(duration_ms) AS total_ms"),
        F.expr("avg(duration_ms) AS mean_ms"),
        F.expr("max(duration_ms) AS max_ms"),
    )


def estimate_duration_percentiles(audit_lines: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 insert durations per table."""
    inserts = read_audit(audit_lines, INSERT).dropna(
        subset=["table_name", "duration_ms"]
    )
    quantiles = F.percentile_approx(
        "duration_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
    )
    estimates = inserts.groupBy("table_name").agg(
        F.expr("count(*) AS n"), quantiles.alias("ms")
    )
    return estimates.selectExpr(
        "table_name",
        "n AS timed_records",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
    )


def trace_row_lineage(audit_lines: DataFrame) -> DataFrame:
    """Trace each inserted row to its root ancestor, which is null if the parent chain is broken."""
    inserts = read_audit(audit_lines, INSERT, ANCHOR_INSERT).dropna(
        subset=["table_name", "new_id"]
    )
    edges = inserts.selectExpr(
        "line_id",
        "struct(table_name AS name, new_id AS id) AS node",
        "if(parent_table IS NULL, NULL, struct(parent_table AS name, parent_id AS id)) AS parent",
    )
    return find_roots(get_first_per_key(edges, ["node"], ["line_id"])).selectExpr(
        "node.name AS table_name",
        "node.id AS new_id",
        "root.name AS root_table",
        "root.id AS root_id",
        "int(depth) AS depth",
    )


def compute_copy_latencies(log_lines: DataFrame) -> DataFrame:
    """Compute the latency from each file copy to the next outcome for the same file name.

    Copy and outcome events are partitioned by file name and scanned in reverse chronological order,
    so the previous non-null outcome is the next one in time. This avoids joining each copy to every
    outcome with the same file name.
    """
    is_copy = F.col("event_type") == COPY
    local_name = F.lower(
        F.when(is_copy, base_name("dest_path")).otherwise(F.col("file_name"))
    )
    events = read_events(log_lines).withColumns(
        {"local_name": local_name, "is_copy": is_copy}
    )
    timeline = materialize(
        events.filter("is_copy OR local_name IS NOT NULL").selectExpr(
            "line_id", "local_name", "ts", "event_type", "is_copy"
        )
    )
    with_sort_keys = timeline.selectExpr(
        "*", "-unix_micros(ts) AS ago", "~line_id AS lines_ago"
    )
    outcome = F.expr("if(is_copy, NULL, struct(event_type, ts))")
    sort_keys = ["ago", "is_copy", "lines_ago"]
    with_next_outcome = add_previous_non_null(
        with_sort_keys, ["local_name"], sort_keys, outcome, "next"
    )
    return with_next_outcome.filter("is_copy").selectExpr(
        "line_id",
        "local_name",
        "ts AS copied_at",
        "coalesce(next.event_type, 'waiting') AS outcome",
        "unix_micros(next.ts) - unix_micros(ts) AS latency_us",
    )


def failed_files(log_lines: DataFrame) -> DataFrame:
    """Find files that failed at least once, with the first success time after the last failure."""
    events = read_events(log_lines, SUCCESS, FAILURE).filter("file_name IS NOT NULL")
    outcomes = materialize(
        events.selectExpr(
            "lower(file_name) AS file_key",
            f"event_type = '{FAILURE}' AS failed",
            "struct(ts, line_id) AS moment",
        )
    )
    last_failures = (
        outcomes.filter("failed")
        .groupBy("file_key")
        .agg(F.max("moment").alias("last_failure"))
    )
    return (
        join_lookup(outcomes, last_failures, ["file_key"], "inner")
        .groupBy("file_key")
        .agg(
            F.expr("count_if(failed) AS failures"),
            F.expr("count_if(NOT failed) AS successes"),
            F.expr("min(moment.ts) FILTER (WHERE failed) AS first_failure_at"),
            F.expr("max(last_failure.ts) AS last_failure_at"),
            F.expr(
                "min(moment.ts) FILTER (WHERE moment > last_failure) AS recovered_at"
            ),
        )
    )


def find_delivery_gaps(listings: DataFrame) -> DataFrame:
    """Find date ranges in which a remote folder received no files.

    Deliveries are deduplicated first, so each window partition has at most one row per day.
    """
    deliveries = filter_remote_listings(listings).select(
        F.lower(folder_name("full_path")).alias("folder"),
        to_utc_date("modified_at").alias("day"),
    )
    intervals = deliveries.distinct().selectExpr(
        "folder",
        "lag(day) OVER (PARTITION BY folder ORDER BY day) + 1 AS gap_start",
        "day - 1 AS gap_end",
    )
    gaps = intervals.filter("gap_start <= gap_end")
    return gaps.selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_days")


def redact_log_lines(log_lines: DataFrame) -> DataFrame:
    """Deduplicate log lines and redact connection strings and passwords."""
    lines = log_lines.select("line_id", "line").distinct()
    return lines.withColumn("redacted", redact_secrets("line")).selectExpr(
        "line_id", "redacted", "redacted IS DISTINCT FROM line AS changed"
    )


def summarize_startup_flags(log_lines: DataFrame) -> DataFrame:
    """Count startup log lines per flag and raw value, and report whether the value is truthy."""
    lines = log_lines.filter("log_name = 'startup'").filter(
        F.col("line").rlike(_SETTING_LINE_PATTERN)
    )
    settings = lines.select(
        "line_id",
        F.upper(F.regexp_extract("line", _SETTING_LINE_PATTERN, 1)).alias("flag"),
        F.regexp_extract("line", _SETTING_LINE_PATTERN, 2).alias("value_text"),
    )
    return settings.groupBy(
        "flag", "value_text", is_truthy("value_text").alias("is_on")
    ).agg(F.expr("count(DISTINCT line_id) AS line_count"))
