"""Flattened views of pathology exports, built directly from the parsed files without joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart import feeds
from docmart.feeds import EXPORT_FEED
from docmart.functions.arrays import nested_literal
from docmart.functions.dates import format_date_sql
from docmart.operators.merge import Duplicates, build_keyed_documents
from docmart.operators.shred import Record, shred, build_unpack_exprs
from docmart.schemas.view_sql import date_string_columns


def extract_requisitions(documents: DataFrame) -> DataFrame:
    """Extract requisitions as delivered, leaving missing values null."""
    rows = shred(
        documents,
        EXPORT_FEED,
        [feeds.REQUISITION],
        lambda record: {"rekv_no": record.number, "texts": record.texts},
    )
    return rows.selectExpr(
        "file_id", "rekv_no", *build_unpack_exprs(EXPORT_FEED[feeds.REQUISITION])
    )


def extract_keyed_diagnoses(documents: DataFrame) -> DataFrame:
    """Extract each diagnosis with its stored values, content key and ancestors' content keys."""

    def get_hex_key(record: Record) -> Column:
        return F.hex(F.get("row_keys", record.position))

    def build_columns(record: Record) -> dict[str, Column]:
        return {
            "diag_no": record.number,
            "rekv_key": get_hex_key(record.ancestor(feeds.REQUISITION)),
            "mate_key": get_hex_key(record.parent),
            "diag_key": get_hex_key(record),
            "texts": record.texts,
        }

    keyed_documents = build_keyed_documents(
        documents, EXPORT_FEED, Duplicates.ACROSS_FILES
    )
    rows = shred(keyed_documents, EXPORT_FEED, [feeds.DIAGNOSIS], build_columns)
    return rows.selectExpr(
        "* EXCEPT (texts)", *build_unpack_exprs(EXPORT_FEED[feeds.DIAGNOSIS])
    )


def report_texts(documents: DataFrame) -> DataFrame:
    """Extract the text fragments of all three report sections, with requisition and specimen keys."""

    def build_columns(record: Record) -> dict[str, Column]:
        requisition = record.ancestor(feeds.REQUISITION)
        return {
            "text_kind": F.lit(record.table.element),
            "text_no": record.number,
            "inst": requisition.value("inst"),
            "rekvnr": requisition.value("rekvnr"),
            "matnr": record.parent.value("matnr"),
            "sekvensnr": record.value("sekvensnr"),
            "fritekst": record.value("fritekst"),
        }

    return shred(
        documents, EXPORT_FEED, list(feeds.REPORT_TEXTS.values()), build_columns
    )


def lab_counts(documents: DataFrame) -> DataFrame:
    """Extract the non-null leaf values of requisition-level and specimen-level production counts."""

    def build_columns(record: Record) -> dict[str, Column]:
        return {
            "table_name": F.lit(record.table.name),
            "lprp_no": record.number,
            "parent_no": record.parent.number,
            "texts": record.texts,
        }

    tables = [feeds.REQUISITION_COUNTS, feeds.MATERIAL_COUNTS]
    leaf_names = [
        None if field.is_attribute else field.name
        for field in EXPORT_FEED[tables[0]].fields
    ]
    return (
        shred(documents, EXPORT_FEED, tables, build_columns)
        .selectExpr("*", "posexplode(texts) AS (slot, leaf_value)")
        .withColumn(
            "leaf_name", F.get(nested_literal(leaf_names, "array<string>"), "slot")
        )
        .filter("leaf_name IS NOT NULL AND leaf_value IS NOT NULL")
        .select(
            "file_id", "table_name", "lprp_no", "parent_no", "leaf_name", "leaf_value"
        )
    )


def count_dataset_requisitions(documents: DataFrame) -> DataFrame:
    """Count total and distinct requisitions per dataset anchor."""

    def build_columns(record: Record) -> dict[str, Column]:
        row_key = F.expr("binary(NULL)") if record.table.is_anchor else record.key
        return {"dset_no": record.ancestor(feeds.DATASET).number, "row_key": row_key}

    rows = shred(
        documents, EXPORT_FEED, [feeds.DATASET, feeds.REQUISITION], build_columns
    )
    return rows.groupBy("file_id", "dset_no").agg(
        F.expr("count(row_key) AS records_sent"),
        F.expr("count(DISTINCT row_key) AS rekv_count"),
    )


def build_code_report(documents: DataFrame) -> DataFrame:
    """List the codes that importing each file would store, with their requisition details."""
    requisition_table = EXPORT_FEED[feeds.REQUISITION]

    def build_columns(record: Record) -> dict[str, Column]:
        return {
            "is_first": F.get("offsets", record.position) == record.position,
            "snomedkode": record.value("snomedkode"),
            "texts": record.ancestor(feeds.REQUISITION).texts,
        }

    keyed_documents = build_keyed_documents(
        documents, EXPORT_FEED, Duplicates.WITHIN_ANCHOR
    )
    return (
        shred(keyed_documents, EXPORT_FEED, [feeds.DIAGNOSIS], build_columns)
        .filter("is_first")
        .selectExpr("file_id", "snomedkode", *build_unpack_exprs(requisition_table))
        .selectExpr(
            "file_id",
            "snomedkode",
            "cprnr",
            "stamansv AS rekv_stamansv",
            "left(rekvnr, 64) AS rekv_nr",
            *(
                f"{format_date_sql(name)} AS {name}"
                for name in date_string_columns(requisition_table)
            ),
        )
    )
