"""Build the standard views of a mart as DataFrames and register them as temporary views."""

from pyspark.sql import DataFrame, SparkSession

from docmart.mart import Mart
from docmart.operators.frames import sum_by_name, union_all
from docmart.schemas import view_sql


def with_parsed_dates(mart: Mart, table_name: str) -> DataFrame:
    """Add ``<column>_date`` and ``<column>_date_valid`` for each date string column of a table."""
    return mart.sql(view_sql.table_view(mart.layout[table_name]))


def find_invalid_dates(mart: Mart, table_name: str) -> DataFrame:
    """Return the rows of a table that contain an invalid date string."""
    return mart.sql(view_sql.date_issues_view(mart.layout[table_name]))


def with_child_counts(mart: Mart, table_name: str) -> DataFrame:
    """Return a table with a child row count column for each of its child tables."""
    return mart.sql(view_sql.with_counts_view(mart.layout, mart.layout[table_name]))


def build_code_view(mart: Mart) -> DataFrame:
    """Return every code with its person and its requisition's identifiers and dates."""
    return mart.sql(view_sql.code_view(mart.layout))


def publish_views(mart: Mart) -> list[str]:
    """Create or replace a temporary view for each standard view and return the view names."""
    views = view_sql.standard_views(mart.layout)
    for name, query in views.items():
        mart.sql(query).createOrReplaceTempView(f"`{name}`")
    return list(views)


def count_view_rows(
    spark: SparkSession, database: str, view_names: list[str]
) -> DataFrame:
    """Count ``rows`` per published view, and sum ``child_rows`` for views with child counts."""

    def select_counts(name: str) -> DataFrame:
        view = spark.table(f"`{database}`.`{name}`")
        child_sql = " + ".join(
            ["0L", *(f"`{c}`" for c in view.columns if c.endswith("_count"))]
        )
        return view.selectExpr(
            f"'{name}' AS view_name", "1 AS rows", f"{child_sql} AS child_rows"
        )

    totals = sum_by_name(
        union_all(map(select_counts, view_names)), "view_name", view_names
    )
    child_total_sql = (
        "if(endswith(view_name, '_WithCounts'), child_rows, NULL) AS child_rows"
    )
    return totals.selectExpr("view_name", "rows", child_total_sql)
