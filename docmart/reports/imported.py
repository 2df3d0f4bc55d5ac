"""Import summaries built from the committed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.feeds import DIAGNOSIS, MATERIAL, REQUISITION
from docmart.functions.rendering import format_counts
from docmart.functions.text import is_xml_name
from docmart.mart import Mart
from docmart.operators.frames import sum_by_name, union_all


def summarize_files(outcomes: DataFrame) -> DataFrame:
    """Return each file's status and inserted row count, in total and per table."""
    summary = format_counts("by_table").alias("summary")
    return outcomes.select("file_id", "file_name", "status", "total_rows", summary)


def summarize_senders(outcomes: DataFrame) -> DataFrame:
    """Count imported files, failed files and rows stored in the main tables, per export sender."""
    tables = {
        "requisition_rows": REQUISITION,
        "material_rows": MATERIAL,
        "diagnosis_rows": DIAGNOSIS,
    }
    return outcomes.groupBy("sender").agg(
        F.expr("count_if(status = 'imported') AS imported_files"),
        F.expr("count_if(status = 'failed') AS failed_files"),
        *(
            F.expr(f"coalesce(sum(by_table['{t}']), 0) AS {alias}")
            for alias, t in tables.items()
        ),
    )


def count_rows_per_file(mart: Mart) -> DataFrame:
    """Count inserted rows and distinct parent IDs per file and table."""
    rows = mart.links(mart.layout.tables, "file_id")
    return rows.groupBy("file_id", "table_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT parent_id) AS parent_count"),
    )


def summarize_merge(mart_before: Mart, outcomes: DataFrame) -> DataFrame:
    """Count inserts, skips and rows before and after an import, per non-anchor table."""
    tables = mart_before.layout.below_anchors
    table_names = [table.name for table in tables]
    existing_rows = mart_before.links(tables).selectExpr(
        "table_name", "1L AS rows_before"
    )
    read_counts = outcomes.selectExpr(
        "by_table", "explode(read_by_table) AS (table_name, records)"
    )
    merge_counts = read_counts.filter(F.col("table_name").isin(table_names)).selectExpr(
        "table_name", "records", "by_table[table_name] AS inserted"
    )
    return sum_by_name(
        union_all([existing_rows, merge_counts]), "table_name", table_names
    ).selectExpr(
        "table_name",
        "rows_before",
        "inserted",
        "records - inserted AS skipped",
        "rows_before + inserted AS rows_after",
    )


def classify_poll_actions(polled_files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Label each polled XML file 'known', 'imported' or 'failed', with the count of records read."""
    xml_files = polled_files.filter(is_xml_name("file_name")).select(
        "file_id", "source_path"
    )
    processed_files = outcomes.select("file_id", "status", "records_read")
    return xml_files.join(processed_files, "file_id", "left").selectExpr(
        "file_id",
        "source_path",
        "coalesce(status, 'known') AS action",
        "coalesce(records_read, 0) AS records_read",
    )
