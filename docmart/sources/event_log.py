"""The importer's event log: one JSON object per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import ISO_DATE_PATTERN, ISO_TIME_PATTERN
from docmart.functions.text import matches
from docmart.operators.frames import no_rows, union_all, with_columns_once

SUCCESS = "file-success"
FAILURE = "file-failure"
COPY = "remote-copy"
EVENT_TYPES = (SUCCESS, FAILURE, COPY)

# Maps each JSON field of an event, except the timestamp, to (column name, data type).
_FIELDS = {
    "type": ("event_type", "string"),
    "file": ("file_name", "string"),
    "totalRows": ("total_rows", "bigint"),
    "durationMs": ("duration_ms", "bigint"),
    "byTable": ("by_table", "map<string, bigint>"),
    "error": ("error_text", "string"),
    "source": ("source_path", "string"),
    "dest": ("dest_path", "string"),
}


def read_events(log_lines: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types (default: all), deduplicated by ``line_id``.

    Deduplication runs after parsing, so only the columns in use are shuffled.
    """
    events = _parse(log_lines).filter("is_event").drop("line", "is_event")
    if event_types:
        events = events.filter(F.col("event_type").isin(*event_types))
    return events.dropDuplicates(["line_id"])


def malformed_event_lines(log_lines: DataFrame) -> DataFrame:
    """Return event log lines that are not valid events: truncated, blank or of an unknown type."""
    return _parse(log_lines).filter("NOT is_event").select("line_id", "line").distinct()


def add_missing_event_columns(events: DataFrame) -> DataFrame:
    """Add any missing columns of the event schema, filled with nulls."""
    columns = ", ".join(
        f"{column} {data_type}" for column, data_type in _FIELDS.values()
    )
    return union_all([no_rows(events.sparkSession, f"ts timestamp, {columns}"), events])


def as_log_records(events: DataFrame) -> DataFrame:
    """Rename columns to the log's field names for the JSON writer. Requires all event columns."""
    return events.selectExpr(
        "ts", *(f"{name} AS `{key}`" for key, (name, _) in _FIELDS.items())
    )


def _parse(log_lines: DataFrame) -> DataFrame:
    fields_ddl = ", ".join(
        f"`{key}` {data_type}" for key, (_, data_type) in _FIELDS.items()
    )
    fields = F.from_json(
        "line", f"ts string, {fields_ddl}", {"allowSingleQuotes": "false"}
    )
    lines = log_lines.filter("log_name = 'events'")
    parsed = with_columns_once(lines, fields=fields).select(
        "line_id", "line", "fields.*"
    )

    is_iso_ts = matches("ts", rf"{ISO_DATE_PATTERN}T{ISO_TIME_PATTERN}(?:\.[0-9]+)?Z")
    with_ts = parsed.withColumn(
        "ts", F.when(is_iso_ts, F.expr("try_cast(ts AS timestamp)"))
    )
    # from_json partially parses truncated lines and ignores trailing content; this rejects both.
    is_object = F.expr(r"""
        btrim(line, ' \t\r\n') LIKE '{%}' AND json_array_length(concat('[', line, ']')) = 1
    """)
    is_event = F.isnotnull("ts") & F.col("type").isin(*EVENT_TYPES) & is_object
    return with_ts.withColumn(
        "is_event", F.equal_null(is_event, F.lit(True))
    ).selectExpr(
        "line_id",
        "ts",
        *(f"`{key}` AS {name}" for key, (name, _) in _FIELDS.items()),
        "line",
        "is_event",
    )
