"""Stored rows rendered as text: full reports, audit previews, CSV lines and SQL values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.feeds import DIAGNOSIS, MATERIAL, REPORT_TEXTS, REQUISITION
from docmart.functions.arrays import string_array_sql, nested_literal
from docmart.functions.rendering import (
    masked,
    preview_style,
    format_row_preview,
    sql_literal,
)
from docmart.functions.text import normalize_code, sequence_position
from docmart.mart import Mart
from docmart.operators.frames import union_all
from docmart.operators.ordered import concat_in_order

_REPORT_SECTIONS = {
    "gross_text": REPORT_TEXTS["MAKR"],
    "microscopy_text": REPORT_TEXTS["MIKR"],
    "conclusion_text": REPORT_TEXTS["KONK"],
}


def get_text_fragments(df: DataFrame, text: Column) -> DataFrame:
    """Return the non-empty ``text`` values of a specimen's child rows, with their sort keys."""
    position = sequence_position("sekvensnr")
    fragments = df.select("parent_id", position, "row_id", text)
    return fragments.toDF("mate_id", "place", "row_id", "text").filter("text <> ''")


def assemble_specimen_reports(mart: Mart) -> DataFrame:
    """Concatenate each specimen's fragments into its three report sections and its code list."""
    sources = {
        name: (table, F.col("fritekst")) for name, table in _REPORT_SECTIONS.items()
    }
    sources["codes"] = (DIAGNOSIS, F.concat(F.lit(" "), normalize_code("snomedkode")))
    fragments = union_all(
        get_text_fragments(mart[table], text).withColumn("section", F.lit(index))
        for index, (table, text) in enumerate(sources.values())
    )
    sections = concat_in_order(
        fragments, ["mate_id", "section"], ["place", "row_id"], "text"
    )
    pivot_exprs = (
        f"max(if(section = {index}, text, NULL)) AS {name}"
        for index, name in enumerate(sources)
    )
    reports = sections.groupBy("mate_id").agg(*map(F.expr, pivot_exprs))
    specimens = mart[MATERIAL].selectExpr("row_id AS mate_id")
    joined = specimens.join(reports, "mate_id", "left")
    return joined.withColumn("codes", F.expr("substr(codes, 2)"))


def build_row_previews(mart: Mart, table_name: str, parent_column: str) -> DataFrame:
    """Format each row as ``name=value; ...``, masking personal IDs and truncating long text."""
    table = mart.layout[table_name]
    preview = format_row_preview(
        F.expr(string_array_sql(["parent_id", *table.columns])),
        nested_literal([parent_column, *table.columns], "array<string>"),
        nested_literal(["plain", *map(preview_style, table.fields)], "array<string>"),
    )
    return (
        mart[table_name]
        .select(F.lit(table_name), "row_id", preview)
        .toDF("table_name", "row_id", "preview")
    )


def mask_diagnoses(mart: Mart) -> DataFrame:
    """Return diagnoses with the personal ID (``cprnr``) masked for external sharing."""
    masked_ids = mart[REQUISITION].select("row_id", masked("cprnr").alias("cprnr"))
    return mart.inherit(DIAGNOSIS, REQUISITION, masked_ids).selectExpr(
        "row_id AS diag_id", "cprnr", "snomedkode", "fritekst"
    )


def build_seed_values(mart: Mart, table_name: str) -> DataFrame:
    """Format each row of a table as a SQL VALUES tuple, starting with its parent ID."""
    literals = [
        sql_literal(F.col(column)) for column in mart.layout[table_name].columns
    ]
    values = F.concat_ws(", ", F.expr("coalesce(string(parent_id), 'NULL')"), *literals)
    values_tuple = F.concat(F.lit("("), values, F.lit(")"))
    return mart[table_name].select("row_id", values_tuple.alias("values_text"))
