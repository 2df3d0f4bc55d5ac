"""Build the audit trail of an import, with one record per decision for each element."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.arrays import nested_literal
from docmart.functions.dates import format_utc
from docmart.functions.rendering import format_counts, preview_style, format_row_preview
from docmart.layout import Layout, Table
from docmart.operators.frames import union_all
from docmart.operators.merge import build_decisions_sql
from docmart.sources import audit_csv
from docmart.sources.store import Append, Change

AUDIT = "audit_trail"
AUDIT_COUNTS = "audit_counts"

_AUDIT_FILE_COLUMNS = ("file_id", "Timestamp", "File")
_TABLE_METADATA_TYPE = (
    "array<struct<name: string, element: string, parent: string, insert_event: string, "
    "skip_reason: string, columns: array<string>, styles: array<string>>>"
)


def build_audit_changes(documents_df: DataFrame, layout: Layout) -> dict[str, Change]:
    """Build the changes that append to the audit CSV and its control totals.

    The CSV identifies files only by name. The totals give its expected record count per
    ``file_id``, event and table.
    """
    audit_df = build_audit_records(documents_df, layout)
    counts_df = audit_df.groupBy(
        "file_id",
        F.expr("Event AS event"),
        F.expr("coalesce(`Table`, '') AS table_name"),
    ).agg(F.expr("count(*) AS audit_records"))
    return {
        AUDIT: Append(audit_df.drop("file_id"), "csv"),
        AUDIT_COUNTS: Append(counts_df),
    }


def build_audit_records(documents_df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``file_id`` and the eleven audit columns for the valid files in an import.

    Rows and files are processed in bulk, so their duration fields are left empty.
    """
    valid_df = documents_df.filter("reason IS NULL").withColumns(
        {
            "Timestamp": format_utc("finished_at", "yyyy-MM-dd'T'HH:mm:ss"),
            "File": F.col("file_name"),
        }
    )
    table_metadata = nested_literal(
        [_get_table_metadata(table) for table in layout.tables], _TABLE_METADATA_TYPE
    )
    event_dfs = [
        _build_decision_events(valid_df, layout, table_metadata),
        _build_unknown_element_events(valid_df, table_metadata),
        _build_summary_events(valid_df),
    ]
    return union_all(event_dfs).select("file_id", *audit_csv.AUDIT_COLUMNS)


def _get_table_metadata(table: Table) -> dict[str, object]:
    matched_by = "unique key" if table.unique_keys else "parent and values"
    return {
        "name": table.name,
        "element": table.element,
        "parent": table.parent,
        "insert_event": (
            audit_csv.ANCHOR_INSERT if table.is_anchor else audit_csv.INSERT
        ),
        "skip_reason": f"A row with the same {matched_by} is stored",
        "columns": table.columns,
        "styles": [preview_style(field) for field in table.fields],
    }


def _build_decision_events(
    valid_df: DataFrame, layout: Layout, table_metadata: Column
) -> DataFrame:
    decisions_df = valid_df.selectExpr(
        *_AUDIT_FILE_COLUMNS, f"inline({build_decisions_sql(layout, layout.tables)})"
    )
    records_df = decisions_df.withColumn("facts", F.get(table_metadata, "table_no"))
    preview = format_row_preview(
        F.col("texts"), F.col("facts.columns"), F.col("facts.styles")
    )
    return records_df.withColumn("preview", preview).selectExpr(
        *_AUDIT_FILE_COLUMNS,
        f"if(inserted, facts.insert_event, '{audit_csv.SKIP}') AS Event",
        "facts.element AS Element",
        "facts.name AS `Table`",
        "string(row_id) AS NewId",
        "facts.parent AS ParentTable",
        "string(parent_id) AS ParentId",
        "if(parent_id IS NULL, NULL, 'parent_id') AS FkColumn",
        "if(inserted, preview, facts.skip_reason) AS Params",
    )


def _build_unknown_element_events(
    valid_df: DataFrame, table_metadata: Column
) -> DataFrame:
    elements_df = valid_df.selectExpr(
        *_AUDIT_FILE_COLUMNS,
        """inline(transform(`unknown`, e -> struct(
            e.element, table_nos[e.parent] AS table_no, first_id + offsets[e.parent] AS parent_id
        )))""",
    )
    return elements_df.withColumn(
        "facts", F.get(table_metadata, "table_no")
    ).selectExpr(
        *_AUDIT_FILE_COLUMNS,
        f"'{audit_csv.UNKNOWN_ELEMENT}' AS Event",
        "element AS Element",
        "facts.name AS ParentTable",
        "string(parent_id) AS ParentId",
        "'The schema has no such element here; records inside it were read' AS Reason",
    )


def _build_summary_events(valid_df: DataFrame) -> DataFrame:
    return valid_df.withColumn("summary", format_counts("by_table")).selectExpr(
        *_AUDIT_FILE_COLUMNS,
        f"'{audit_csv.FILE_SUMMARY}' AS Event",
        "summary AS Reason",
        "string(total_rows) AS Params",
    )
