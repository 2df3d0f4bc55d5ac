"""Checks on stored tables: key uniqueness, referential integrity, versions and date quality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.feeds import DIAGNOSIS, MATERIAL, REQUISITION, REQUISITION_LEAVES
from docmart.functions.arrays import string_array_sql, nested_literal
from docmart.functions.dates import display_day, parse_day
from docmart.functions.text import is_blank
from docmart.functions.values import broken_rules
from docmart.layout import Table
from docmart.mart import Mart
from docmart.operators.documents import column_names, map_values, table_name
from docmart.operators.frames import union_all
from docmart.operators.ordered import add_previous_non_null
from docmart.schemas.view_sql import date_string_columns

# The columns a laboratory uses to identify a row. Child rows repeat their parent's key columns.
NATURAL_KEYS = {
    REQUISITION: ("inst", "rekvnr"),
    MATERIAL: ("inst", "rekvnr", "matnr"),
    DIAGNOSIS: ("inst", "rekvnr", "matnr", "sekvensnr"),
}


def find_duplicate_keys(
    mart: Mart, keys: Mapping[str, Sequence[str]] = NATURAL_KEYS
) -> DataFrame:
    """Find duplicate key values in each table, with their row count and ID range."""

    def find_table_duplicates(name: str) -> DataFrame:
        key_counts = (
            mart[name]
            .groupBy(F.lit(name).alias("table_name"), *keys[name])
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("min(row_id) AS first_id"),
                F.expr("max(row_id) AS last_id"),
            )
        )
        return key_counts.filter("row_count > 1")

    key_columns = dict.fromkeys(column for key in keys.values() for column in key)
    duplicates = union_all(map(find_table_duplicates, keys))
    return duplicates.select(
        "table_name", *key_columns, "row_count", "first_id", "last_id"
    )


def count_constraint_violations(mart: Mart) -> DataFrame:
    """Count stored rows violating each not-null, length or range constraint, with the lowest ID."""
    layout = mart.layout
    records = union_all(
        mart[table.name].selectExpr(
            "row_id",
            f"{layout.number(table.name)} AS table_no",
            f"{string_array_sql(table.columns)} AS texts",
        )
        for table in layout.below_anchors
    )
    violations_by_column = map_values(
        layout, F.struct("table_no", "texts"), broken_rules
    )
    counts = (
        records.select(
            "row_id",
            "table_no",
            F.posexplode(violations_by_column).alias("slot", "rules"),
        )
        .selectExpr("*", "explode(rules) AS rule")
        .groupBy("table_no", "slot", "rule")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(row_id) AS first_id"))
    )
    return counts.select(
        table_name(layout, F.struct("table_no")).alias("table_name"),
        F.get(column_names(layout, F.struct("table_no")), "slot").alias("column_name"),
        "rule",
        "row_count",
        "first_id",
    )


def find_orphans(mart: Mart, parent_tables: Sequence[Table]) -> DataFrame:
    """Find child rows of ``parent_tables`` whose parent ID is null or has no matching row."""

    def find_table_orphans(parent: Table) -> DataFrame:
        parent_ids = mart[parent.name].selectExpr("row_id AS parent_id")
        children = mart.links(mart.layout.children(parent.name))
        return children.join(parent_ids, "parent_id", "left_anti").select(
            "table_name",
            "row_id",
            F.lit(parent.name).alias("parent_table"),
            "parent_id",
        )

    return union_all(
        find_table_orphans(parent)
        for parent in parent_tables
        if mart.layout.children(parent.name)
    )


def find_parent_key_mismatches(
    mart: Mart, keys: Mapping[str, Sequence[str]] = NATURAL_KEYS
) -> DataFrame:
    """Return one row per child row and parent key column where child and parent values differ."""

    def select_key_values(table: Table, key_columns: Sequence[str]) -> DataFrame:
        """Wrap each key value in a struct to distinguish a null value from a missing column."""
        structs_sql = ", ".join(
            f"struct(string(`{column}`) AS text)" if column in table.columns else "NULL"
            for column in key_columns
        )
        return mart.links([table], f"array({structs_sql}) AS cells")

    def find_table_mismatches(parent: Table) -> DataFrame:
        key_columns = keys[parent.name]
        children = union_all(
            select_key_values(child, key_columns)
            for child in mart.layout.children(parent.name)
        )
        parents = select_key_values(parent, key_columns).selectExpr(
            "row_id AS parent_id", "cells AS above"
        )
        return (
            children.join(parents, "parent_id")
            .selectExpr("*", "posexplode(cells) AS (slot, cell)")
            .filter("cell IS NOT NULL AND cell.text IS DISTINCT FROM above[slot].text")
            .withColumn(
                "column_name",
                F.get(nested_literal(key_columns, "array<string>"), "slot"),
            )
            .selectExpr(
                "table_name",
                "row_id",
                "column_name",
                "cell.text AS child_value",
                "above[slot].text AS parent_value",
            )
        )

    return union_all(
        find_table_mismatches(mart.layout[name])
        for name in keys
        if mart.layout.children(name)
    )


def diff_requisition_versions(mart: Mart) -> DataFrame:
    """List changes between consecutive stored versions of a requisition, treating null as ''."""
    key_columns = NATURAL_KEYS[REQUISITION]
    requisitions = mart[REQUISITION].filter(~is_blank("inst") & ~is_blank("rekvnr"))
    versions = requisitions.selectExpr(
        *key_columns, "row_id", f"{string_array_sql(REQUISITION_LEAVES)} AS leaves"
    )
    with_previous = add_previous_non_null(
        versions, key_columns, ["row_id"], F.struct("row_id", "leaves"), "previous"
    )
    return (
        with_previous.filter("previous.leaves <> leaves")
        .selectExpr("*", "posexplode(leaves) AS (slot, new_value)")
        .withColumn(
            "column_name",
            F.get(nested_literal(REQUISITION_LEAVES, "array<string>"), "slot"),
        )
        .selectExpr(
            "row_id AS rekv_id",
            "column_name",
            "previous.row_id AS previous_rekv_id",
            *key_columns,
            "previous.leaves[slot] AS old_value",
            "new_value",
        )
        .filter("coalesce(old_value, '') <> coalesce(new_value, '')")
    )


def profile_date_quality(mart: Mart) -> DataFrame:
    """Count null, blank, valid and invalid date strings per laboratory and date column.

    The code report displays any eight digits while the date view requires a valid calendar date,
    so values on which the two disagree are also counted.
    """
    date_columns = date_string_columns(mart.layout[REQUISITION])
    unpivoted = mart[REQUISITION].unpivot("inst", date_columns, "column_name", "text")
    # Date strings repeat thousands of times, so aggregate first and validate only distinct values.
    validated = (
        unpivoted.groupBy("inst", "column_name", "text")
        .count()
        .withColumns(
            {
                "blank": is_blank("text"),
                "valid": F.isnotnull(parse_day("text")),
                "shown": F.isnotnull(display_day("text")),
            }
        )
    )
    conditions = {
        "null_rows": "text IS NULL",
        "blank_rows": "blank AND text IS NOT NULL",
        "valid_rows": "valid",
        "invalid_rows": "NOT blank AND NOT valid",
        "valid_not_shown": "valid AND NOT shown",
        "shown_not_valid": "shown AND NOT valid",
    }
    return validated.groupBy("inst", "column_name").agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
