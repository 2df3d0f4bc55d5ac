"""Parse the audit trail, which has one eleven-field CSV record per import decision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.dates import ISO_DATE_PATTERN, ISO_TIME_PATTERN
from docmart.functions.text import parse_digits, matches
from docmart.operators.frames import with_columns_once

# The header of an audit file.
AUDIT_COLUMNS = (
    "Timestamp",
    "File",
    "Event",
    "Element",
    "Table",
    "NewId",
    "ParentTable",
    "ParentId",
    "FkColumn",
    "Reason",
    "Params",
)
INSERT = "insert"
ANCHOR_INSERT = "default-row-insert"
SKIP = "skip"
UNKNOWN_ELEMENT = "skip-no-table"
FILE_SUMMARY = "file-summary"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+)'
_MAX_DIGITS = 18


def read_audit(audit_lines: DataFrame, *event_types: str) -> DataFrame:
    """Return typed records of the given event types (default: all), deduplicated by ``line_id``."""
    records = _parse(audit_lines).filter("is_record")
    if event_types:
        records = records.filter(F.col("Event").isin(*event_types))

    duration = F.expr(f"""CASE WHEN Event IN ('{INSERT}', '{SKIP}') THEN Reason
                               WHEN Event = '{FILE_SUMMARY}' THEN FkColumn END""")
    reported_rows = F.expr(f"if(Event = '{FILE_SUMMARY}', Params, NULL)")
    numeric_cols = {
        "new_id": parse_digits(F.col("NewId"), _MAX_DIGITS),
        "parent_id": parse_digits(F.col("ParentId"), _MAX_DIGITS),
        "duration_ms": parse_digits(duration, _MAX_DIGITS),
        "reported_rows": parse_digits(reported_rows, _MAX_DIGITS),
    }
    typed_records = records.withColumns(numeric_cols).selectExpr(
        "line_id",
        "logged_at",
        "File AS file_name",
        "Event AS event",
        "Element AS element_name",
        "`Table` AS table_name",
        "new_id",
        "ParentTable AS parent_table",
        "parent_id",
        "duration_ms",
        "Params AS params",
        "reported_rows",
    )
    return typed_records.dropDuplicates(["line_id"])


def unreadable_audit_lines(audit_lines: DataFrame) -> DataFrame:
    """Return lines that are not valid audit records: headers, truncated lines and nulls."""
    return (
        _parse(audit_lines)
        .filter("is_record IS NOT TRUE")
        .select("line_id", "line")
        .distinct()
    )


def _parse(audit_lines: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"`{column}` string" for column in [*AUDIT_COLUMNS, "_miscounted"]
    )
    cells = F.from_csv("line", schema, _CSV_OPTIONS)
    parsed = with_columns_once(audit_lines, cells=cells).select(
        "line_id", "line", "cells.*"
    )
    with_ts = parsed.selectExpr(
        "*", "try_cast(concat(`Timestamp`, 'Z') AS timestamp) AS logged_at"
    )

    has_valid_ts = matches(
        "Timestamp", f"{ISO_DATE_PATTERN}T{ISO_TIME_PATTERN}"
    ) & F.isnotnull("logged_at")
    # The CSV parser accepts a line truncated inside its last quoted field; the regex rejects it.
    has_quoting = F.expr(
        r"""contains(line, '"') OR contains(line, '\n') OR contains(line, '\r')"""
    )
    is_well_formed = ~has_quoting | matches(
        "line", f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
    )
    return with_ts.withColumn(
        "is_record", F.isnull("_miscounted") & has_valid_ts & is_well_formed
    )
